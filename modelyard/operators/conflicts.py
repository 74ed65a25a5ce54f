"""Detect conflicts that arise when an area's models are merged into one warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    expr,
    lower,
    sort_array,
)

from modelyard.functions.names import canonicalize_name
from modelyard.functions.text import remove_whitespace
from modelyard.operators import keys, targets
from modelyard.operators.entities import business_links
from modelyard.operators.frames import tagged_union
from modelyard.operators.grain import (
    ATTRIBUTE_KEY,
    ENTITY_KEY,
    ENTITY_ENDPOINTS,
    MODEL_KEY,
    TABLE_KEY,
)
from modelyard.operators.joins import lookup
from modelyard.operators.sequences import Sequences, position
from modelyard.scratch import checkpoint


def name_collisions(
    tables: DataFrame, columns: DataFrame, measures: DataFrame
) -> DataFrame:
    """Return canonical names shared by multiple raw names among a model's tables or measures, or a table's columns."""
    names_by_scope = {
        "table": tables.selectExpr(*MODEL_KEY, "table_name AS raw_name"),
        "column": columns.selectExpr(*TABLE_KEY, "column_name AS raw_name"),
        "measure": measures.selectExpr(*MODEL_KEY, "measure_name AS raw_name"),
    }
    return (
        tagged_union(names_by_scope, "scope")
        .groupBy(
            *MODEL_KEY,
            "scope",
            "table_name",
            canonicalize_name("raw_name").alias("canonical_name"),
        )
        .agg(sort_array(collect_set("raw_name")).alias("spellings"))
        .filter("size(spellings) > 1")
        .selectExpr(
            "*",
            "bigint(size(spellings)) AS n_names",
            "array_join(spellings, ' | ') AS raw_names",
        )
        .drop("spellings")
    )


def type_conflicts(attributes: DataFrame) -> DataFrame:
    """Return one row per type for attributes with conflicting types, flagging the type used by the most models."""
    type_counts = attributes.groupBy(*ATTRIBUTE_KEY, "type_canon").agg(
        count_distinct("model").alias("n_models"), F.min("model").alias("first_model")
    )
    usage = checkpoint(type_counts).filter("type_canon IS NOT NULL")
    conflicting_attributes = (
        usage.groupBy(*ATTRIBUTE_KEY)
        .agg(
            expr("count(*) AS n_types"),
            expr("min(struct(-n_models, type_canon)) AS majority"),
        )
        .filter("n_types > 1")
    )
    return lookup(usage, conflicting_attributes, ATTRIBUTE_KEY, "inner").selectExpr(
        *usage.columns, "type_canon = majority.type_canon AS is_majority"
    )


def formula_conflicts(measures: DataFrame) -> DataFrame:
    """Return the conflicting formulas for each measure name, ranked by usage. Case and whitespace are ignored."""
    measure_key = ["area", "measure"]
    formula = remove_whitespace(lower("dax")).alias("formula")
    grouped = measures.groupBy(
        "area", canonicalize_name("measure_name").alias("measure"), formula
    )
    variants = checkpoint(
        grouped.agg(count_distinct("model").alias("n_models"))
    ).filter("formula != ''")
    conflicting_measures = variants.groupBy(*measure_key).count().filter("count > 1")
    conflicts = lookup(
        variants, conflicting_measures, measure_key, "left_semi"
    ).withColumn("rarity", -col("n_models"))
    ranked = (
        Sequences.of(conflicts, measure_key, ["rarity", "formula"])
        .scan(place=position())
        .rows
    )
    return ranked.selectExpr(
        *measure_key, "int(place) AS variant_rank", "formula", "n_models"
    )


def foreign_key_mismatches(attributes: DataFrame, links: DataFrame) -> DataFrame:
    """Return business links that do not reference the parent's inferred primary key, or whose key types differ."""
    attribute_types = checkpoint(
        attributes.groupBy(*ATTRIBUTE_KEY).agg(
            targets.agreed_type(), F.min(keys.key_rank()).alias("rank")
        )
    )
    parent_keys = (
        attribute_types.groupBy(*ENTITY_KEY)
        .agg(expr("min(struct(rank, target_type)) AS key"))
        .selectExpr(
            "area",
            "entity AS to_entity",
            "key.rank.attribute AS ref_pk",
            "key.target_type AS parent_type",
        )
    )
    child_types = attribute_types.selectExpr(
        "area",
        "entity AS from_entity",
        "attribute AS from_attribute",
        "target_type AS child_type",
    )
    declared_links = (
        business_links(links)
        .dropna(subset=list(ENTITY_ENDPOINTS))
        .groupBy("area", *ENTITY_ENDPOINTS)
        .agg(count_distinct("model").alias("n_models"))
    )
    links_with_parent_key = lookup(
        declared_links, parent_keys, ["area", "to_entity"], "inner"
    )
    return (
        lookup(
            links_with_parent_key,
            child_types,
            ["area", "from_entity", "from_attribute"],
        )
        .selectExpr(
            "area",
            *ENTITY_ENDPOINTS,
            "ref_pk",
            "child_type",
            "parent_type",
            "to_attribute != ref_pk AS wrong_target",
            "coalesce(child_type != parent_type, false) AS type_clash",
            "n_models",
        )
        .filter("wrong_target OR type_clash")
    )

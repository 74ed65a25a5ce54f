"""Build the canonical model: map tables to entities, columns to attributes and relationships to links.

All functions take normalised relations. Within an area, models are consolidated by canonical name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if

from modelyard import labels
from modelyard.functions.classes import get_entity_kind
from modelyard.functions.names import identifier_or_raw, is_key_candidate
from modelyard.operators.frames import tagged_union
from modelyard.operators.grain import (
    ENTITY_ENDPOINTS,
    LINK_ENDPOINTS,
    MODEL_KEY,
    TABLE_KEY,
)
from modelyard.operators.joins import lookup
from modelyard.rules import DEFAULT_RULES, Rules
from modelyard.scratch import checkpoint


def as_entities(tables: DataFrame) -> DataFrame:
    """Map each table row to an entity and its kind. Duplicates are kept to avoid a shuffle before aggregation."""
    return tables.select(
        *TABLE_KEY,
        "class_canon",
        identifier_or_raw("table_canon", "table_name").alias("entity"),
        get_entity_kind(col("class_canon")).alias("entity_kind"),
    )


def as_attributes(columns: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Map each column row to an entity attribute. Duplicates are kept."""
    attributes = columns.select(
        *TABLE_KEY,
        "column_name",
        "source_type",
        identifier_or_raw("table_canon", "table_name").alias("entity"),
        identifier_or_raw("column_canon", "column_name").alias("attribute"),
        "type_canon",
    )
    return attributes.withColumn(
        "is_key_candidate", is_key_candidate(col("attribute"), rules)
    )


def as_links(relationships: DataFrame) -> DataFrame:
    """Map each relationship row to a link from a child attribute to a parent attribute. Duplicates are kept."""
    endpoints = (
        identifier_or_raw(f"{raw}_canon", raw).alias(name)
        for raw, name in zip(LINK_ENDPOINTS, ENTITY_ENDPOINTS)
    )
    return relationships.select(*MODEL_KEY, *LINK_ENDPOINTS, *endpoints, "rel_class")


def business_links(links: DataFrame) -> DataFrame:
    """Filter out links to or from an auto-generated date table."""
    return links.filter(col("rel_class") == labels.BUSINESS_RELATIONSHIP)


def summarize(
    entities: DataFrame,
    attributes: DataFrame,
    links: DataFrame,
    areas: DataFrame | None = None,
) -> DataFrame:
    """Return five row-count metrics, including zeros, for each area in the inputs or in ``areas``."""
    # Maps each metric name to the predicate for the rows it counts.
    metrics = {
        "entidades": col("part") == "entities",
        "atributos": col("part") == "attributes",
        "relaciones": col("part") == "links",
        "entidades_fact": col("entity_kind") == labels.FACT,
        "entidades_dimension": col("entity_kind") == labels.DIMENSION,
    }
    parts = {
        "entities": entities.select("area", "entity_kind"),
        "attributes": attributes.select("area"),
        "links": links.select("area"),
        **({} if areas is None else {"areas": areas}),
    }
    return (
        tagged_union(parts, "part")
        .groupBy("area")
        .agg(*(count_if(predicate).alias(name) for name, predicate in metrics.items()))
        .unpivot("area", list(metrics), "metric", "metric_value")
    )


def fact_dimension_matrix(entities: DataFrame, links: DataFrame) -> DataFrame:
    """Return directly linked fact-dimension pairs, resolving entity kinds within each link's own model."""

    def filter_by_kind(df: DataFrame, entity_col: str, kind: str) -> DataFrame:
        kind_flags = entities.groupBy(*MODEL_KEY, "entity").agg(
            bool_or(col("entity_kind") == kind).alias("has_kind")
        )
        return lookup(
            df,
            kind_flags.filter("has_kind").selectExpr(
                *MODEL_KEY, f"entity AS {entity_col}"
            ),
            [*MODEL_KEY, entity_col],
            "inner",
        )

    candidates = business_links(links).withColumnsRenamed(
        {"from_entity": "fact_entity", "to_entity": "dimension_entity"}
    )
    fact_dim_links = filter_by_kind(
        filter_by_kind(candidates, "fact_entity", labels.FACT),
        "dimension_entity",
        labels.DIMENSION,
    )
    pairs = fact_dim_links.groupBy("area", "fact_entity", "dimension_entity").agg(
        count_distinct("model").alias("n_models"),
        count_distinct("from_attribute").alias("n_link_attributes"),
    )
    matrix = checkpoint(pairs).filter("fact_entity != dimension_entity")
    fact_counts = matrix.groupBy("area", "dimension_entity").agg(
        count("*").alias("n_facts_sharing")
    )
    return lookup(matrix, fact_counts, ["area", "dimension_entity"]).selectExpr(
        *matrix.columns, "n_facts_sharing", "n_facts_sharing > 1 AS is_shared"
    )

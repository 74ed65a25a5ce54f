"""Detect schema drift between two versions of a catalog.

Each comparison aggregates the union of both sides instead of joining them. This needs only one shuffle,
treats nulls as equal and combines duplicate rows map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_set,
    count,
    expr,
    inline,
    sort_array,
    when,
)

from modelyard.functions.text import empty_to_null
from modelyard.operators import policies
from modelyard.operators.catalog import FLAT_COLUMNS, Catalog, flatten
from modelyard.operators.frames import tagged_union
from modelyard.operators.grain import ENTITY_KEY, MODEL_KEY
from modelyard.operators.joins import lookup
from modelyard.rules import DEFAULT_RULES, Rules
from modelyard.scratch import checkpoint


def diff_catalogs(expected: Catalog, actual: Catalog) -> DataFrame:
    """Compare two catalogs as multisets, returning rows that occur more often on one side and the count difference.

    Table classes are not compared because stored classes are edited manually.
    """
    row_key = [*MODEL_KEY, "relation", *FLAT_COLUMNS]
    return (
        tagged_union({"expected": flatten(expected), "actual": flatten(actual)}, "side")
        .withColumn("detail", expr("if(relation = 'tables', NULL, detail)"))
        .groupBy(*row_key)
        .agg(expr("sum(if(side = 'expected', 1, -1)) AS excess"))
        .filter("excess != 0")
        .selectExpr(
            *row_key,
            "if(excess > 0, 'expected', 'actual') AS side",
            "abs(excess) AS n_rows",
        )
    )


def attribute_drift(old: DataFrame, new: DataFrame, links: DataFrame) -> DataFrame:
    """Return added, removed or retyped attributes with their link counts, for models present in both versions."""
    attribute_key = [*MODEL_KEY, "entity", "attribute"]
    combined = tagged_union({"old": old, "new": new}, "side")

    def collect_types(side: str) -> Column:
        types = sort_array(collect_set(when(col("side") == side, col("type_canon"))))
        return empty_to_null(array_join(types, "|")).alias(f"{side}_types")

    comparison = checkpoint(
        combined.groupBy(*attribute_key).agg(
            *_presence_flags(), collect_types("old"), collect_types("new")
        )
    )
    drift_type = _added_or_removed().when(expr("old_types != new_types"), "retyped")
    changed_attributes = comparison.withColumn("drift", drift_type).filter(
        "drift IS NOT NULL"
    )
    common_models = (
        comparison.groupBy(*MODEL_KEY)
        .agg(expr("bool_or(in_old) AND bool_or(in_new) AS in_both"))
        .filter("in_both")
    )
    return (
        lookup(changed_attributes, common_models, MODEL_KEY, "left_semi")
        .join(_count_links_per_attribute(links), attribute_key, "left")
        .selectExpr(
            *attribute_key,
            "drift",
            "old_types",
            "new_types",
            "coalesce(n_links, 0) AS n_links",
        )
    )


def design_changes(
    old: DataFrame, new: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare two attribute sets and return entities added, removed or with a changed primary key or partition column."""
    design_aggs = [
        expr(f"min({column}) FILTER (WHERE side = '{side}') AS {side}_{column}")
        for column in ("best_rank", "partition_column")
        for side in ("old", "new")
    ]
    is_changed = expr(
        "old_pk != new_pk OR old_partition_column IS DISTINCT FROM new_partition_column"
    )
    return (
        policies.with_signals(tagged_union({"old": old, "new": new}, "side"), rules)
        .groupBy(*ENTITY_KEY)
        .agg(*_presence_flags(), *design_aggs)
        .selectExpr(
            "*",
            "old_best_rank.attribute AS old_pk",
            "new_best_rank.attribute AS new_pk",
        )
        .withColumn("outcome", _added_or_removed().when(is_changed, "changed"))
        .filter("outcome IS NOT NULL")
        .select(
            *ENTITY_KEY,
            "outcome",
            "old_pk",
            "new_pk",
            "old_partition_column",
            "new_partition_column",
        )
    )


def _presence_flags() -> list[Column]:
    return [expr(f"bool_or(side = '{side}') AS in_{side}") for side in ("old", "new")]


def _added_or_removed() -> Column:
    return when(~col("in_old"), "added").when(~col("in_new"), "removed")


def _count_links_per_attribute(links: DataFrame) -> DataFrame:
    endpoints = (
        expr(f"struct({side}_entity AS entity, {side}_attribute AS attribute)")
        for side in ("from", "to")
    )
    return (
        links.distinct()
        .select(*MODEL_KEY, inline(array_distinct(array(*endpoints))))
        .groupBy(*MODEL_KEY, "entity", "attribute")
        .agg(count("*").alias("n_links"))
    )

"""Discover keys from the data alone, using the latest snapshot of each exported table."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    inline_outer,
    md5,
    sort_array,
    struct,
    to_json,
)

from modelyard.functions import cells
from modelyard.operators.exports import build_salted_join, latest_snapshots
from modelyard.operators.grain import MODEL_KEY, TABLE_KEY
from modelyard.operators.joins import SaltedJoin, lookup, disable_broadcast
from modelyard.operators.sequences import Sequences, position
from modelyard.scratch import checkpoint, iterate, materialize

MIN_CHILD_VALUES = 3
MIN_CONTAINMENT = Fraction(9, 10)

# Field pairs are tested in batches, in order of preference. The number of first fields per batch grows
# by this factor each iteration, and the search stops for a table as soon as a key is found.
SEARCH_WIDTH_GROWTH = 8

_FIELD_KEY = (*TABLE_KEY, "field_name")
_VALUE_KEY = (*MODEL_KEY, "raw_value")


def find_unique_keys(exports: DataFrame) -> DataFrame:
    """Return each table's first single-field key in name order, else its first two-field key, else nulls."""
    rows = materialize(_latest_rows(exports))
    row_counts = _table_row_counts(rows)
    salted_join = build_salted_join(rows, TABLE_KEY)
    complete_fields = _field_statistics(_value_counts(rows), row_counts).filter(
        "is_complete"
    )
    # Complete fields appear in every row, so the collected list is bounded by the number of cells in a row.
    sorted_fields = sort_array(
        collect_list(struct("field_name", "n_values", "most_repeats"))
    )
    table_stats = complete_fields.groupBy(*TABLE_KEY).agg(
        count_if("is_unique").alias("n_single_keys"),
        expr("min(field_name) FILTER (WHERE is_unique) AS key_field_1"),
        sorted_fields.alias("untried"),
    )
    candidate_tables = table_stats.join(
        _tables_with_duplicate_rows(rows), list(TABLE_KEY), "left_anti"
    )
    initial_state = row_counts.join(
        candidate_tables, list(TABLE_KEY), "left"
    ).selectExpr(
        *row_counts.columns,
        "coalesce(n_single_keys, 0) AS n_single_keys",
        "key_field_1",
        "string(NULL) AS key_field_2",
        "untried",
    )
    is_pending = expr("key_field_1 IS NULL AND array_size(untried) > 1")

    def search_next_batch(state: DataFrame, iteration: int) -> DataFrame:
        width = SEARCH_WIDTH_GROWTH**iteration
        key_pairs = _lowest_key_pairs(
            rows, salted_join, state.filter(is_pending), width
        )
        return state.join(key_pairs, list(TABLE_KEY), "left").selectExpr(
            *row_counts.columns,
            "n_single_keys",
            "coalesce(key_field_1, pair.first) AS key_field_1",
            "coalesce(key_field_2, pair.second) AS key_field_2",
            f"slice(untried, {width + 1}, array_size(untried)) AS untried",
        )

    return iterate(initial_state, search_next_batch, count_if(is_pending)).drop(
        "untried"
    )


def find_inclusion_dependencies(
    exports: DataFrame,
    min_values: int = MIN_CHILD_VALUES,
    min_containment: Fraction = MIN_CONTAINMENT,
) -> DataFrame:
    """Find fields whose distinct values nearly all occur in a unique field of another table in the same model.

    Values such as ``1`` occur in many fields, so joining on them would be quadratic. Prefix filtering avoids
    this: a child's most common values cannot reach the threshold alone, so a parent must also contain one of
    its rarest. Candidate pairs are generated from those rare values and then verified in full. No pair is missed.

    Most values occur in only one table. They add to their field's distinct count but are excluded from all joins.
    """

    def meets_containment_sql(count_col: str) -> str:
        return f"{count_col} * {min_containment.denominator} >= n_values * {min_containment.numerator}"

    rows = _latest_rows(exports)
    value_counts = materialize(_with_value_overlap(_value_counts(rows)))
    candidate_fields = checkpoint(
        _field_statistics(
            value_counts, _table_row_counts(rows), n_shared=count_if("is_shared")
        )
        .selectExpr(
            *_FIELD_KEY,
            "n_values",
            "is_unique",
            f"n_values >= {min_values} AND {meets_containment_sql('n_shared')} AS is_child",
        )
        .filter("is_child OR is_unique")
    )
    shared_values = value_counts.filter("is_shared").select(
        *_FIELD_KEY, "raw_value", "rarity"
    )
    salted_join = SaltedJoin.fitted_to(shared_values, _FIELD_KEY, spread_by="raw_value")
    values_with_stats = materialize(
        salted_join.lookup(shared_values, candidate_fields, "inner")
    )
    parent_exprs = (
        "table_name AS parent_table",
        "field_name AS parent_field",
        "n_values AS n_parent_values",
    )
    parents = disable_broadcast(
        values_with_stats.filter("is_unique").selectExpr(*_VALUE_KEY, *parent_exprs)
    )
    children = Sequences.of(
        values_with_stats.filter("is_child").drop("is_child", "is_unique"),
        _FIELD_KEY,
        ["rarity", "raw_value"],
    )
    pair_key = [*_FIELD_KEY, "parent_table", "parent_field"]
    candidate_pairs = (
        lookup(
            children.scan(place=position()).rows.filter(meets_containment_sql("place")),
            parents,
            _VALUE_KEY,
            "inner",
        )
        .filter(
            f"table_name != parent_table AND {meets_containment_sql('n_parent_values')}"
        )
        .select(*pair_key)
        .distinct()
    )
    return (
        salted_join.lookup(children.rows, candidate_pairs, "inner")
        .join(parents, [*_VALUE_KEY, "parent_table", "parent_field"])
        .groupBy(*pair_key, "n_values")
        .agg(count("*").alias("n_matched"))
        .filter(meets_containment_sql("n_matched"))
        .withColumn("containment", expr("n_matched / n_values"))
        .withColumnsRenamed({"table_name": "child_table", "field_name": "child_field"})
    )


def _latest_rows(exports: DataFrame) -> DataFrame:
    fields = cells.deduplicate_fields(cells.filter_named_cells("cells"))
    return latest_snapshots(exports).select("row_id", *TABLE_KEY, fields.alias("cells"))


def _table_row_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TABLE_KEY).agg(count("*").alias("n_rows"))


def _value_counts(rows: DataFrame) -> DataFrame:
    values = rows.select(*TABLE_KEY, inline_outer("cells")).filter(
        "raw_value IS NOT NULL"
    )
    return values.groupBy(*_FIELD_KEY, "raw_value").agg(count("*").alias("repeats"))


def _with_value_overlap(value_counts: DataFrame) -> DataFrame:
    """Add ``is_shared`` (the value occurs in several tables and may be in a key) and its ``rarity`` among possible keys.

    A key has no duplicate values. Each window has at most one row per field of the model, however frequent the value.
    """
    value_window = Window.partitionBy(*_VALUE_KEY)
    n_possible_keys = count_if(col("repeats") == 1).over(value_window)
    in_several_tables = F.min("table_name").over(value_window) != F.max(
        "table_name"
    ).over(value_window)
    return value_counts.withColumns(
        {
            "is_shared": in_several_tables & (n_possible_keys > 0),
            "rarity": -n_possible_keys,
        }
    )


def _field_statistics(
    value_counts: DataFrame, row_counts: DataFrame, **extra_aggs: Column
) -> DataFrame:
    statistics = value_counts.groupBy(*_FIELD_KEY).agg(
        count("*").alias("n_values"),
        F.sum("repeats").alias("n_filled"),
        F.max("repeats").alias("most_repeats"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    flag_exprs = ("n_filled = n_rows AS is_complete", "n_values = n_rows AS is_unique")
    return lookup(statistics, row_counts, TABLE_KEY, "inner").selectExpr(
        *_FIELD_KEY, "n_values", "most_repeats", *flag_exprs, *extra_aggs
    )


def _tables_with_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Find tables whose duplicate rows rule out any key: the most common no-key case, and the costliest to search."""
    row_hash = md5(to_json(sort_array("cells")))
    return (
        rows.groupBy(*TABLE_KEY, row_hash)
        .count()
        .filter("count > 1")
        .select(*TABLE_KEY)
        .distinct()
    )


def _lowest_key_pairs(
    rows: DataFrame, salted_join: SaltedJoin, tables: DataFrame, width: int
) -> DataFrame:
    """Return each table's first unique ``pair`` in name order that starts with one of its next ``width`` untried fields."""
    # Rows that share a value in one field must all differ in the other. This prunes most pairs
    # using field statistics alone, before any rows are scanned.
    may_be_unique = (
        "one.most_repeats <= other.n_values AND other.most_repeats <= one.n_values"
    )
    later_fields = "slice(untried, index + 2, size(untried))"
    candidates = (
        tables.selectExpr(
            *TABLE_KEY,
            "untried",
            f"posexplode(slice(untried, 1, {width})) AS (index, one)",
        )
        .selectExpr(
            *TABLE_KEY,
            "one.field_name AS first",
            f"filter({later_fields}, other -> {may_be_unique}).field_name AS seconds",
        )
        .filter("size(seconds) > 0")
    )
    return (
        salted_join.lookup(rows, candidates, "inner")
        .withColumn("first_value", cells.get_field_value("cells", col("first")))
        .select(
            *TABLE_KEY,
            "first",
            "first_value",
            explode(cells.select_fields("cells", "seconds")).alias(
                "second", "second_value"
            ),
        )
        .groupBy(*TABLE_KEY, "first", "second", "first_value", "second_value")
        .count()
        .groupBy(*TABLE_KEY, "first", "second")
        .agg(F.max("count").alias("most_repeats"))
        .filter("most_repeats = 1")
        .groupBy(*TABLE_KEY)
        .agg(F.min(struct("first", "second")).alias("pair"))
    )

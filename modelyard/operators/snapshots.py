"""Derive change records (CDC) from successive full snapshots of exported tables, and apply history strategies.

Rows with a null ``key_value`` are ignored. Duplicate keys within a snapshot resolve to the row with the
highest ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array_join, col, desc, expr, lag, lead, when

from modelyard import labels
from modelyard.functions import cells
from modelyard.operators.exports import build_salted_join, with_entity
from modelyard.operators.frames import top_n_per_key, union_all
from modelyard.operators.grain import ENTITY_KEY, SNAPSHOT_KEY, TABLE_KEY
from modelyard.operators.joins import lookup

# After deduplication, a window partitioned by this key has at most one row per snapshot of the table.
_RECORD_KEY = (*TABLE_KEY, "key_value")


def normalize_cells(exports: DataFrame) -> DataFrame:
    """Normalize the cells of exported rows for comparison and storage."""
    return exports.withColumn("cells", cells.normalize_content("cells"))


def diff_snapshots(exports: DataFrame, primary_keys: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of each table."""
    snapshot_window = Window.partitionBy(*TABLE_KEY).orderBy("snapshot_at")
    snapshots = (
        exports.select(*SNAPSHOT_KEY)
        .distinct()
        .withColumn("next_snapshot", lead("snapshot_at").over(snapshot_window))
    )
    snapshots_with_pk = lookup(
        with_entity(snapshots), primary_keys, ENTITY_KEY, "inner"
    )
    # Emit each row as the new state of its own snapshot and the old state of the next. A single aggregation
    # then deduplicates each side and pairs the old state with the new.
    stack_expr = (
        "stack(2, snapshot_at, 'new', next_snapshot, 'old') AS (snapshot_at, side)"
    )
    paired_states = (
        _rows_with_key(
            build_salted_join(exports, SNAPSHOT_KEY).lookup(
                normalize_cells(exports), snapshots_with_pk, "inner"
            )
        )
        .selectExpr(*_RECORD_KEY, "struct(row_id, cells) AS state", stack_expr)
        .filter("snapshot_at IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "key_value")
        .agg(
            *(
                expr(f"max(if(side = '{side}', state, NULL)).cells AS {side}")
                for side in ("old", "new")
            )
        )
    )
    return paired_states.filter("old IS DISTINCT FROM new").select(
        *SNAPSHOT_KEY,
        "key_value",
        expr(
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind"
        ),
        array_join(cells.diff_fields("old", "new"), ",").alias("changed_fields"),
    )


def apply_history(rows: DataFrame) -> DataFrame:
    """Retain rows according to each table's ``history_strategy`` and add ``valid_to``.

    ``rows`` are landed rows or :func:`normalize_cells` output, with their table's ``pk_attribute`` and ``last_snapshot_at``.
    Reprocessing the result together with later or replayed snapshots is equivalent to a full recompute.
    """
    keyed_rows = _rows_with_key(rows)
    is_scd2 = col("history_strategy").eqNullSafe(labels.SCD_TYPE_2)
    return union_all(
        [
            _versions(keyed_rows.filter(is_scd2)),
            _deduplicate_by_key(keyed_rows.filter(~is_scd2)),
        ]
    )


def _versions(rows: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions: keep the rows that change a key's state, each valid until the next change."""
    record_window = Window.partitionBy(*_RECORD_KEY).orderBy("snapshot_at")
    # Normalize after the last shuffle to avoid shuffling both the original and the normalized cells.
    deduplicated = top_n_per_key(
        rows, [*SNAPSHOT_KEY, "key_value"], [desc("row_id")]
    ).repartition(*_RECORD_KEY)
    return (
        normalize_cells(deduplicated.withColumn("given_cells", col("cells")))
        .withColumn(
            "altered", ~lag("cells").over(record_window).eqNullSafe(col("cells"))
        )
        .filter("altered")
        .withColumns(
            {
                "valid_to": lead("snapshot_at").over(record_window),
                "cells": col("given_cells"),
            }
        )
        .drop("altered", "given_cells")
    )


def _deduplicate_by_key(rows: DataFrame) -> DataFrame:
    """Keep each key's earliest row if append-only, else its latest. Tables without history use only the latest snapshot."""
    strategy = col("history_strategy")
    snapshot_at = col("snapshot_at")
    is_eligible = strategy.isin(labels.APPEND_ONLY, labels.SCD_TYPE_1) | (
        snapshot_at == col("last_snapshot_at")
    )
    appended_at = when(strategy == labels.APPEND_ONLY, snapshot_at)
    return top_n_per_key(
        rows.filter(is_eligible),
        _RECORD_KEY,
        [appended_at.asc_nulls_last(), snapshot_at.desc(), desc("row_id")],
    )


def _rows_with_key(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "key_value", cells.get_field_value("cells", col("pk_attribute"))
    ).filter("key_value IS NOT NULL")

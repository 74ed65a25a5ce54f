"""Shared transformations for exported data rows, which arrive as string cells in full table snapshots.

The data is skewed: one table may hold a third of all rows. Rows are therefore shuffled by ``row_id`` or
by key value, and per-table metadata is attached with a salted join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct

from modelyard.functions import cells
from modelyard.functions.names import canonicalize_name
from modelyard.functions.periods import moment
from modelyard.operators.grain import ENTITY_KEY, SNAPSHOT_KEY, TABLE_KEY
from modelyard.operators.joins import SaltedJoin

ROWS_PER_BLOCK = 4_096

# Target input size for a task that sorts full rows. Rows are tens of times larger in memory than on disk.
BYTES_PER_TASK = 64 << 20
_BYTES_PER_ROW = 160
_BYTES_PER_CELL = 56


def from_table(
    df: DataFrame,
    area: str,
    model: str,
    table_name: str,
    snapshot_at: datetime,
    row_id: Column,
) -> DataFrame:
    """Convert a regular table to an export snapshot, ready to be landed, typed, validated and loaded.

    ``row_id`` must be unique across all snapshots that are processed together.
    """

    def build_cell(name: str) -> Column:
        value = col(f"`{name.replace('`', '``')}`").cast("string")
        return struct(lit(name).alias("field_name"), value.alias("raw_value"))

    table_key_cols = (
        lit(value).alias(name)
        for name, value in zip(TABLE_KEY, (area, model, table_name))
    )
    return df.select(
        row_id.cast("bigint").alias("row_id"),
        *table_key_cols,
        moment(snapshot_at).alias("snapshot_at"),
        array(*map(build_cell, df.columns)).alias("cells"),
    )


def deduplicate_rows(exports: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of exported rows by ``row_id``."""
    return exports.dropDuplicates(["row_id"])


def with_entity(df: DataFrame) -> DataFrame:
    """Add ``entity``, the canonical name of each row's table."""
    return df.withColumn("entity", canonicalize_name("table_name"))


def repartition_by_entity(df: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Repartition by entity and block of consecutive row ids, so that a large entity spans many partitions."""
    blocks = df.withColumn("_block", expr(f"row_id DIV {ROWS_PER_BLOCK}"))
    key_cols = (*ENTITY_KEY, "_block")
    return (
        blocks.repartition(n_tasks, *key_cols)
        if n_tasks
        else blocks.hint("rebalance", *key_cols)
    ).drop("_block")


def estimate_task_count(exports: DataFrame) -> int | None:
    """Estimate the number of tasks needed to sort the rows in memory. Return None if one task is enough."""
    row_bytes = f"{_BYTES_PER_ROW} + {_BYTES_PER_CELL} * greatest(size(cells), 0)"
    (n_bytes,) = exports.selectExpr(
        f"sum({row_bytes} + octet_length(concat_ws('', cells.raw_value)))"
    ).first()
    min_tasks = ceil((n_bytes or 0) / BYTES_PER_TASK)
    return (
        max(min_tasks, exports.sparkSession.sparkContext.defaultParallelism)
        if min_tasks > 1
        else None
    )


def build_salted_join(
    exports: DataFrame, join_keys: Sequence[str], n_tasks: int | None = None
) -> SaltedJoin:
    """Build a join that salts the rows of the largest tables by ``row_id``."""
    return SaltedJoin.fitted_to(exports, join_keys, spread_by="row_id", n_tasks=n_tasks)


def latest_snapshots(exports: DataFrame) -> DataFrame:
    """Return the deduplicated rows of each table's latest snapshot."""
    latest = exports.groupBy(*TABLE_KEY).agg(F.max("snapshot_at").alias("snapshot_at"))
    return build_salted_join(
        exports, SNAPSHOT_KEY, estimate_task_count(exports)
    ).lookup(exports, latest, "inner", once=True)


def with_key_value(df: DataFrame) -> DataFrame:
    """Add ``key_value``, the value of the row's ``pk_attribute``."""
    return df.withColumn(
        "key_value", cells.get_attribute_value("cells", col("pk_attribute"))
    )

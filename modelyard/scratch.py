"""Checkpoint and materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A checkpoint inherits its plan's size estimate, and repeated joins multiply the estimates until they have
# millions of digits. Materializing to Parquet every N iterations resets the estimate to the actual size.
_MATERIALIZE_INTERVAL = 5


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="modelyard-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which enables column pruning and accurate size estimates."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a :func:`materialize` variant that writes to a new temporary directory, deleted on exit."""
    temp_dir = new_scratch_path(spark, "passing")
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(temp_dir)
    try:
        yield lambda rows: _write_and_reload(rows, f"{temp_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def measured(
    rows: DataFrame, metric: Column, keep: Callable[[DataFrame], DataFrame] = checkpoint
) -> tuple[DataFrame, Any]:
    """Truncate the lineage of ``rows`` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized_df = keep(rows.observe(observation, metric.alias("metric")))
    return materialized_df, observation.get["metric"]


def iterate(
    state_df: DataFrame,
    step_fn: Callable[[DataFrame, int], DataFrame],
    pending_metric: Column,
) -> DataFrame:
    """Apply ``step_fn(state_df, step)`` for steps 1, 2, ... until the aggregate ``pending_metric`` is zero."""
    for step in count(1):
        state_df, remaining = measured(
            state_df,
            pending_metric,
            checkpoint if step % _MATERIALIZE_INTERVAL else materialize,
        )
        if not remaining:
            break
        state_df = step_fn(state_df, step)
    return state_df

"""Helpers for building small input tables and comparing results as multisets of rows."""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modelyard.sources.filesystem import FileSystem
from modelyard.sources.schemas import INPUT_TABLES

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    schema = INPUT_TABLES.get(schema, schema)
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(name, [])), folder / f"{name}.parquet"
        )
    assert not tables
    return str(folder)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect(
        config={"memory_limit": "4GB", "temp_directory": ""}
    ) as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(name, name)
            for name in (str(dtype).lower() for dtype in result.types)
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    columns, rows = run_duckdb_query(data_dir, sql)
    assert result.dtypes == columns
    actual = to_multiset(result)
    expected = to_multiset(rows)
    assert {
        "unexpected": list(actual - expected)[:5],
        "missing": list(expected - actual)[:5],
    } == {
        "unexpected": [],
        "missing": [],
    }
    return len(rows)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> dict:
    """Evaluate a column expression on each text and return the results keyed by input."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", expression(df["text"])).collect())


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def count_shuffles_with_column(column: str, df: DataFrame) -> int:
    """Count the shuffle exchanges in the query plan whose input includes ``column``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return len(re.findall(rf"\) Exchange\nInput .*\b{column}#", output.getvalue()))


def measure_shuffle_volume(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> tuple[list[Row], int, int]:
    """Run a job and return its rows, plus the shuffle records and bytes written across all stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        rows = job().collect()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    tracked_stage_ids = filter(
        sc.statusTracker().getStageInfo,
        {stage_id for job_info in job_infos for stage_id in job_info.stageIds},
    )
    stages = list(map(jvm_sc.statusStore().lastStageAttempt, tracked_stage_ids))
    return (
        rows,
        sum(stage.shuffleWriteRecords() for stage in stages),
        sum(stage.shuffleWriteBytes() for stage in stages),
    )


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def simulate_crash_on_publish(
    store_name: str, version: int, after_publishing: bool = False
) -> Iterator[None]:
    """Inject and expect a crash just before or after a store publishes a version whose data is already written."""
    original_write_text = FileSystem.write_text

    def write_or_crash(fs: FileSystem, path: str, text: str) -> None:
        should_crash = store_name in Path(path).parts and path.endswith(
            f"published/{version:06d}.json"
        )
        if after_publishing or not should_crash:
            original_write_text(fs, path, text)
        if should_crash:
            raise SimulatedCrash("stopped on purpose")

    with patch.object(FileSystem, "write_text", write_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped on purpose"
        ):
            yield

"""Read the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from modelyard.sources.filesystem import FileSystem
from modelyard.sources.schemas import INPUT_TABLES

logger = logging.getLogger(__name__)


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, raising an error if it is missing."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(get_table_path(data_dir, name))


def read_table_lenient(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but log a warning and treat a missing table or corrupt file as empty.

    Files are skipped only if a Parquet footer check detects corruption. A transient read error in a
    healthy table therefore still fails its task and is retried, instead of silently dropping rows.
    """
    path = get_table_path(data_dir, name)
    if not FileSystem(spark, path).exists(path):
        logger.warning("%s is missing at %s and gives no rows", name, path)
        return create_empty_df(spark, INPUT_TABLES[name])
    try:
        spark.read.parquet(path, mergeSchema=True)
    except (PySparkException, Py4JJavaError):
        logger.warning(
            "%s at %s cannot be read in full; its damaged files give no rows",
            name,
            path,
        )
        return (
            spark.read.schema(INPUT_TABLES[name])
            .option("ignoreCorruptFiles", True)
            .parquet(path)
        )
    return read_table(spark, data_dir, name)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns in ``schema``, filling missing columns with null and dropping extra ones."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (col(field.name) if field.name in existing_columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(1)
        .limit(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
    )

"""Build the input tables by scanning directory trees.

Trees are traversed one level per Spark stage, and entries are repartitioned between levels. This
parallelizes reads for areas with many models and for models with many files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    explode,
    lit,
    regexp_replace,
    when,
)

from modelyard.functions import tmdl
from modelyard.operators.frames import union_all
from modelyard.operators.grain import MODEL_KEY
from modelyard.reporting import log_rows
from modelyard.scratch import measured
from modelyard.sources.file_tasks import list_entries, missing_folders, read_texts
from modelyard.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

# Relative paths of an area's settings, a model's signature, and the file whose mtime is the model's unpack time.
SETTINGS_FILE = "config/pipeline.json"
SIGNATURE_FILE = ".extract_meta.json"
VERSION_FILE = "Version.txt"


def areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """Return ``area`` and ``path`` for each subdirectory of ``base_dir``."""
    root_df = spark.range(1).select(
        lit(FileSystem(spark, base_dir).qualify(base_dir)).alias("path")
    )
    return list_entries(root_df).filter("is_folder").selectExpr("name AS area", "path")


def models(unpack_dirs_df: DataFrame) -> DataFrame:
    """Return ``area, model, path, folder_mtime_ns`` for every subdirectory of each area's ``path``."""
    model_dirs_df = list_entries(unpack_dirs_df.select("area", "path")).filter(
        "is_folder"
    )
    # Directories on object stores have no modification time.
    return model_dirs_df.selectExpr(
        "area", "name AS model", "path", "coalesce(mtime_ns, 0) AS folder_mtime_ns"
    )


def area_settings(areas_df: DataFrame) -> DataFrame:
    """Build the ``area_settings`` table from the output of :func:`areas`."""
    return read_texts(_below(areas_df, SETTINGS_FILE)).selectExpr(
        "area", "content AS config_json"
    )


def source_files(input_dirs_df: DataFrame) -> DataFrame:
    """Build the ``source_files`` table from each area's ``path``. Missing directories are skipped with a warning."""
    input_dirs_df = input_dirs_df.select("area", "path")
    log_rows(
        logger,
        logging.WARNING,
        "Input folders are missing",
        missing_folders(input_dirs_df),
    )
    local_path = regexp_replace("path", "^file:/*/", "/").alias("file_path")
    files_df = list_entries(input_dirs_df).filter("NOT is_folder")
    return files_df.select(
        "area", col("name").alias("rel_path"), local_path, "size_bytes", "mtime_ns"
    )


def model_folders(models_df: DataFrame) -> DataFrame:
    """Build the ``model_folders`` table from the output of :func:`models`."""
    rel_path = col("rel_path")
    is_folder = col("is_folder")
    metadata_df = (
        _list_entries(models_df, "", tmdl.MODEL_FOLDER)
        .groupBy(*MODEL_KEY)
        .agg(
            bool_or(is_folder & (rel_path == tmdl.MODEL_FOLDER)).alias("has_model"),
            bool_or(is_folder & (rel_path == tmdl.TABLES_FOLDER)).alias("has_tables"),
            F.max(when(rel_path == VERSION_FILE, col("mtime_ns"))).alias(
                "version_mtime_ns"
            ),
        )
    )
    return (
        read_texts(_below(models_df, SIGNATURE_FILE))
        .join(metadata_df, list(MODEL_KEY), "left")
        .fillna(False, ["has_model", "has_tables"])
        .selectExpr(
            *MODEL_KEY,
            "has_model",
            "has_tables",
            "folder_mtime_ns",
            "version_mtime_ns",
            "content AS signature_json",
        )
    )


def model_files(models_df: DataFrame) -> DataFrame:
    """Build the ``model_files`` table from the output of :func:`models`, reading only table and relationship files."""
    rel_path = col("rel_path")
    is_definition = tmdl.is_table_file(rel_path) | tmdl.is_relationships_file(rel_path)
    files_df = _list_entries(models_df, tmdl.MODEL_FOLDER, tmdl.TABLES_FOLDER).filter(
        ~col("is_folder") & is_definition
    )
    return read_texts(files_df.select(*MODEL_KEY, "rel_path", "path")).drop("path")


def output_files(output_dirs_df: DataFrame, prefix: str) -> DataFrame:
    """Build ``output_files`` by recursively listing each area's ``path``, prepending ``prefix`` to relative paths."""
    files_by_level, num_dirs = [], 1
    dirs_df = output_dirs_df.select("area", "path", lit(prefix).alias("rel_path"))
    while num_dirs:
        entries_df = list_entries(dirs_df).withColumn(
            "rel_path", concat_ws("/", "rel_path", "name")
        )
        entries_df, num_dirs = measured(entries_df, count_if("is_folder"))
        files_by_level.append(entries_df.filter("NOT is_folder"))
        dirs_df = entries_df.filter("is_folder")
    modified_at_utc = "timestampadd(MICROSECOND, mtime_ns DIV 1000, TIMESTAMP_NTZ '1970-01-01') AS modified_at"
    return union_all(files_by_level).selectExpr(
        "area", "rel_path", "size_bytes", modified_at_utc
    )


def _below(dirs_df: DataFrame, rel_path: str) -> DataFrame:
    return dirs_df.withColumn("path", concat_ws("/", "path", lit(rel_path)))


def _list_entries(models_df: DataFrame, *subdirs: str) -> DataFrame:
    """List the entries in each model's ``subdirs`` with their ``rel_path``. An empty name means the model root."""
    dirs_df = models_df.select(
        *MODEL_KEY,
        "path",
        explode(lit([name or None for name in subdirs])).alias("subfolder"),
    )
    entries_df = list_entries(
        dirs_df.withColumn("path", concat_ws("/", "path", "subfolder"))
    )
    return entries_df.withColumn("rel_path", concat_ws("/", "subfolder", "name"))

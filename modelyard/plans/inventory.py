"""Jobs that inventory areas, source models and unpacked folders."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, when

from modelyard.functions import tmdl
from modelyard.operators import artifacts, catalog, inventory, settings
from modelyard.operators.grain import MODEL_KEY
from modelyard.plans.inputs import Inputs
from modelyard.reporting import log_rows
from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import checkpoint
from modelyard.sinks.workspace import Workspace
from modelyard.sources import folders
from modelyard.sources.filesystem import FileSystem
from modelyard.sources.schemas import INPUT_TABLES
from modelyard.sources.store import StoreLayout, DatasetSpec
from modelyard.sources.tables import read_table, get_table_path

logger = logging.getLogger(__name__)

SCANNED = StoreLayout(
    "scanned",
    {"model_files": DatasetSpec(INPUT_TABLES["model_files"], sort_by=MODEL_KEY)},
)


def resolve_area_settings(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    base_dir: str = settings.DEFAULT_BASE_DIR,
) -> DataFrame:
    """Validate each area's settings and resolve its paths, falling back to defaults for invalid settings."""
    return _resolve_settings(
        Inputs(spark, data_dir, run).table("area_settings"), base_dir
    )


def list_sources(
    spark: SparkSession,
    data_dir: str,
    run: Run = DEFAULT_RUN,
    input_folders: Mapping[str, str] | None = None,
) -> DataFrame:
    """List every source model with its signature fields: name, path, size and modification time.

    If given, ``input_folders`` maps areas to directories to scan instead of reading ``source_files``.
    """
    if input_folders is None:
        return Inputs(spark, data_dir, run).sources
    area_paths = [
        (area, FileSystem(spark, path).qualify(path))
        for area, path in input_folders.items()
    ]
    areas = run.restrict(spark.createDataFrame(area_paths, "area string, path string"))
    return inventory.sources(folders.source_files(areas))


def load_signatures(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Read each unpacked folder's signature. Corrupt signatures log a warning and are treated as missing."""
    signed_folders = Inputs(spark, data_dir, run).signed_folders
    log_rows(
        logger,
        logging.WARNING,
        "Corrupt signatures",
        signed_folders.filter("signature_state = 'corrupt'").select(*MODEL_KEY),
    )
    return signed_folders.select(*MODEL_KEY, "signature_state", "signature.*")


def detect_model_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Determine whether each source should be skipped, extracted from its folder or unpacked again."""
    inputs = Inputs(spark, data_dir, run)
    return inventory.detect_changes(inputs.sources, inputs.signed_folders).select(
        *MODEL_KEY, "state", "reusable", "action"
    )


def model_status(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate the structure of each source's unpacked folder and report the reason for any failure."""
    return Inputs(spark, data_dir, run).status


def orphan_models(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """List catalog models whose source file no longer exists, with their remaining row counts."""
    inputs = Inputs(spark, data_dir, run)
    return catalog.orphan_models(inputs.dictionaries, inputs.sources)


def scan_model_tree(
    spark: SparkSession, tree_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Ingest definition files from an ``<area>/<model>`` directory tree and return their lengths and hashes."""
    workspace = Workspace(spark, run)
    model_files = folders.model_files(
        folders.models(run.restrict(folders.areas(spark, tree_dir)))
    )
    workspace.store(SCANNED).publish(
        workspace.run_id, {"model_files": model_files}, workspace.scope()
    )
    return workspace.read(SCANNED, "model_files").select(
        *MODEL_KEY,
        when(tmdl.is_table_file(col("rel_path")), "table")
        .otherwise("relationships")
        .alias("kind"),
        tmdl.file_name("rel_path").alias("file_name"),
        length("content").cast("bigint").alias("n_chars"),
        sha2("content", 256).alias("text_sha256"),
    )


def ingest_areas(
    spark: SparkSession, base_dir: str, data_dir: str, run: Run = DEFAULT_RUN
) -> None:
    """Scan the areas in ``base_dir`` and write the five inventory tables to a new ``data_dir``.

    Each area's settings define the paths of its sources, unpacked models and outputs.
    """

    def write_table(name: str, df: DataFrame) -> None:
        df.write.parquet(get_table_path(data_dir, name))

    base_dir = FileSystem(spark, base_dir).qualify(base_dir)
    write_table(
        "area_settings",
        folders.area_settings(run.restrict(folders.areas(spark, base_dir))),
    )
    resolved_settings = checkpoint(
        _resolve_settings(read_table(spark, data_dir, "area_settings"), base_dir)
    )
    input_paths, unpack_paths, output_paths = (
        resolved_settings.selectExpr("area", f"{setting} AS path")
        for setting in ("input_path", "unpack_path", "output_path")
    )
    models = checkpoint(folders.models(unpack_paths))
    write_table("source_files", folders.source_files(input_paths))
    write_table("model_folders", folders.model_folders(models))
    write_table("model_files", folders.model_files(models))
    write_table(
        "output_files", folders.output_files(output_paths, artifacts.OUTPUT_FOLDER)
    )


def _resolve_settings(area_settings: DataFrame, base_dir: str) -> DataFrame:
    resolved_settings = settings.resolve(area_settings, base_dir)
    invalid_areas = resolved_settings.filter("config_state = 'invalid'").select("area")
    log_rows(
        logger, logging.WARNING, "Invalid settings, using the defaults", invalid_areas
    )
    return resolved_settings

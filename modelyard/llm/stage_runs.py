"""Run corpus pipeline stages with checkpointing, so that an interrupted run can resume.

::

    1_<stage>-<attempt>/   stage output, as Parquet
    1_<stage>.json         manifest with the output directory, row count and run inputs

A stage's manifest is written after its output. Attempts without a manifest are never read, and nothing is deleted.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modelyard.llm.sharding import write_sharded_rows
from modelyard.sources.filesystem import FileSystem

logger = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    docs: DataFrame, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> DataFrame:
    """Run each stage on the previous stage's saved output, skipping stages with a manifest in ``output_dir``.

    The last stage must add ``shard`` and ``slot``. Its output is written partitioned by shard and returned.

    Raises:
        ValueError: If ``output_dir`` contains a run with a different ``data_dir`` or different stages.
    """
    spark = docs.sparkSession
    fs = FileSystem(spark, output_dir)
    run_config = {
        "data_dir": data_dir.rstrip("/"),
        "stages": [name for name, _ in stages],
    }
    for number, (name, stage) in enumerate(stages, start=1):
        manifest_path = f"{output_dir}/{number}_{name}.json"
        if not fs.exists(manifest_path):
            result = stage(spark, docs, data_dir)
            attempt_dir = f"{number}_{name}-{uuid.uuid4().hex}"
            stored = (write_sharded_rows if number == len(stages) else _store)(
                result, f"{output_dir}/{attempt_dir}"
            )
            manifest = {
                "origin": run_config,
                "folder": attempt_dir,
                "n_rows": stored.count(),
                "schema": result.schema.jsonValue(),
            }
            fs.write_text(manifest_path, json.dumps(manifest))

        manifest = json.loads(fs.read_text(manifest_path))
        if manifest["origin"] != run_config:
            raise ValueError(f"{output_dir} holds another run: {manifest['origin']}")
        logger.info(
            "%s: %d rows in %s/%s",
            name,
            manifest["n_rows"],
            output_dir,
            manifest["folder"],
        )
        schema = StructType.fromJson(manifest["schema"])
        docs = (
            spark.read.schema(schema)
            .parquet(f"{output_dir}/{manifest['folder']}")
            .to(schema.toNullable())
        )
    return docs


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

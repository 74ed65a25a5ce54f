"""Pipeline that turns raw documents into shuffled training shards.

Every stage takes the Spark session, the previous stage's output and the input table directory. All but
the last return rows of their input with no columns added or modified. The last adds ``shard`` and
``slot``. Configuration is defined in :mod:`modelyard.llm.recipe`.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from modelyard.llm import recipe
from modelyard.llm.decontamination import drop_contaminated
from modelyard.llm.mixing import mix_corpus
from modelyard.llm.quality_classifier import drop_low_quality
from modelyard.llm.sharding import shuffle_into_shards
from modelyard.llm.simhash import drop_near_duplicates
from modelyard.llm.stage_runs import run_stages
from modelyard.scratch import new_scratch_path
from modelyard.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled documents.

    Documents with no words are always dropped; if there are no labelled documents, all others are kept.
    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, recipe.fit_quality_model(spark, docs, sf_dir), recipe.MIN_QUALITY_SCORE
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs, recipe.NEAR_DUPLICATE_SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs, recipe.read(spark, sf_dir, "benchmark"), recipe.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target. Upsampled rows keep their id."""
    return mix_corpus(docs, recipe.MIXTURE)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique random slot in one of the equally sized shards."""
    return shuffle_into_shards(docs, recipe.N_SHARDS)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    Output is written to ``output_dir``, or to a new path in the shared scratch directory by default. Reusing
    an ``output_dir`` resumes the run after its last completed stage.
    """
    docs = recipe.read(spark, sf_dir, "documents")
    return run_stages(
        docs, STAGES, sf_dir, output_dir or new_scratch_path(spark, "corpus")
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, logging what each stage retains and its output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the results; repeat it to resume a stopped run",
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("modelyard").setLevel(logging.INFO)
    run(
        SparkSession.getActiveSession() or build_session(arguments.master),
        arguments.data,
        arguments.output,
    )


if __name__ == "__main__":
    main()

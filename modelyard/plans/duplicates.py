"""Jobs that detect duplicate models and entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import duplicates
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run


def similar_models(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find model pairs, within or across areas, that share at least 70 percent of their attributes."""
    return duplicates.find_similar_models(Inputs(spark, data_dir, run).attributes)


def model_duplicate_clusters(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cluster duplicate models within each area and select one canonical model per cluster."""
    return duplicates.cluster_duplicate_models(Inputs(spark, data_dir, run).attributes)


def entity_merge_candidates(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find entities whose names differ only by accents, separators or a single typo."""
    return duplicates.find_merge_candidates(Inputs(spark, data_dir, run).entities)

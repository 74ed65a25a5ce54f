"""Input tables and configuration for corpus preparation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from modelyard.llm import quality_classifier
from modelyard.llm.mixing import MixtureConfig
from modelyard.llm.simhash import SimHash
from modelyard.llm.url_filter import ALLOW, BLOCK, SiteRule
from modelyard.sources.tables import get_table_path

MIN_QUALITY_SCORE = 0.3
LABEL_FOLDS = 5
NEAR_DUPLICATE_SIMHASH = SimHash(shingle_words=3, radius=2, seed=42)
BENCHMARK_WINDOW = 10
MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
N_SHARDS = 8
SITE_RULES = (
    SiteRule(BLOCK, "net"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the quality classifier's holdout set. False for a null ID."""
    return (crc32(col("doc_id").cast("string")) % LABEL_FOLDS).eqNullSafe(0)


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Fit the quality classifier on the labeled rows of ``docs``, excluding the holdout set."""
    labels = (
        read(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", col("quality").alias("label"))
    )
    return quality_classifier.fit(docs, labels)

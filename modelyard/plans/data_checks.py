"""Jobs that validate the design inferred from names against the exported data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.operators import key_checks, key_discovery, keys, profiles
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run


def check_primary_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count null and duplicate values of the inferred primary key in every exported snapshot."""
    inputs = Inputs(spark, data_dir, run)
    return key_checks.check_exported_primary_keys(
        inputs.table("table_exports"), inputs.primary_keys
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Validate the inferred foreign keys against the latest exports and return orphaned child values."""
    inputs = Inputs(spark, data_dir, run)
    foreign_keys = keys.foreign_keys(inputs.links, inputs.primary_keys)
    return key_checks.check_exported_foreign_keys(
        inputs.table("table_exports"), foreign_keys
    )


def discover_unique_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find a unique key of one or two fields for each exported table, to replace low-confidence inferred keys."""
    return key_discovery.find_unique_keys(
        Inputs(spark, data_dir, run).table("table_exports")
    )


def discover_foreign_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Find fields that reference another table's key, whether or not a relationship is declared."""
    return key_discovery.find_inclusion_dependencies(
        Inputs(spark, data_dir, run).table("table_exports")
    )


def profile_bronze_fields(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Profile each attribute's exported values to assess its type and its suitability as a key or partition column."""
    return profiles.field_profiles(Inputs(spark, data_dir, run).table("table_exports"))

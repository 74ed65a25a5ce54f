"""Tests comparing sketch-based estimates with exact values."""

from pyspark.sql import functions as F

from modelyard import sql_text
from modelyard.operators import profiles
from modelyard.plans.data_checks import profile_bronze_fields
from modelyard.plans.design import approx_catalog_cardinalities
from tests.support import run_duckdb_query


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, exact * 0.05)


def test_catalog_cardinalities(spark, medium_dir):
    exact = {
        area: counts
        for area, *counts in run_duckdb_query(
            medium_dir, sql_text.build_query("exact_catalog_cardinalities")
        )[1]
    }
    estimates = {
        area: counts
        for area, *counts in approx_catalog_cardinalities(spark, medium_dir).collect()
    }
    assert {area: counts[0] for area, counts in estimates.items()} == {
        area: counts[0] for area, counts in exact.items()
    }
    assert all(all(map(is_close, estimates[area], exact[area])) for area in exact)


def test_large_estimates_are_within_tolerance_and_ignore_duplicates_and_order(spark):
    df = spark.range(300_000).selectExpr(
        "string(id % 2) AS area",
        "string(id % 50001) AS entity",
        "string(id) AS attribute",
    )
    estimates = (
        profiles.catalog_cardinalities(df).orderBy("area").drop("n_rows").collect()
    )
    assert all(map(is_close, estimates[0][1:], (50_001, 300_000, 300_000)))
    duplicated_df = df.union(df).repartition(5, F.hash("attribute"))
    assert (
        profiles.catalog_cardinalities(duplicated_df)
        .orderBy("area")
        .drop("n_rows")
        .collect()
        == estimates
    )

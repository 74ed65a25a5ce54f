"""Split a table into batches to backfill it through an incremental load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def build_range_predicates(
    df: DataFrame, column: str, num_batches: int
) -> list[Column]:
    """Build predicates that split a non-null column into contiguous ranges with roughly equal row counts.

    Equal values fall in the same range. Only simple comparisons are used, to allow predicate pushdown.
    """
    percentiles = lit([i / num_batches for i in range(1, num_batches + 1)])
    (quantiles,) = df.select(
        percentile_approx(column, percentiles).cast("array<string>")
    ).first()
    bounds = [
        lit(quantile).cast(df.schema[column].dataType)
        for quantile in (quantiles or [])[:-1]
    ]
    lower_predicates = [lit(True), *(col(column) > bound for bound in bounds)]
    upper_predicates = [*(col(column) <= bound for bound in bounds), lit(True)]
    return [lower & upper for lower, upper in zip(lower_predicates, upper_predicates)]


def split_by_range(df: DataFrame, column: str, num_batches: int) -> list[DataFrame]:
    """Return one DataFrame for each range from :func:`build_range_predicates`."""
    return [
        df.filter(predicate)
        for predicate in build_range_predicates(df, column, num_batches)
    ]

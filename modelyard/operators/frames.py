"""DataFrame reshaping helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode_outer, lit


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def tagged_union(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Apply :func:`union_all`, adding a column that names each row's source DataFrame.

    Grouping a tagged union replaces an outer join with a single shuffle, and partially aggregates the
    rows of a hot key on the map side.
    """
    return union_all(df.withColumn(tag_col, lit(name)) for name, df in frames.items())


def unnest(df: DataFrame, array_col: str, *keep_cols: str) -> DataFrame:
    """Explode an array of structs into one row per struct, with its fields after ``keep_cols``.

    A plain ``explode`` makes the optimizer push a non-empty filter below the projection that
    computes the array, which evaluates an expensive array expression three times.
    """
    exploded = df.select(*keep_cols, explode_outer(array_col).alias("item"))
    return exploded.filter("item IS NOT NULL").select(*keep_cols, "item.*")


def top_n_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int = 1,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked by ``order_by``.

    Spark applies the limit to every input partition before the shuffle, so a hot key sends at most
    ``limit`` rows per partition to its task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {limit}")
        .drop("_position")
    )

"""Equi-joins that keep partitions balanced when join keys are skewed.

The joined tables grow with the corpus, so none has a broadcast hint. Spark broadcasts a side
when its size is under the session's threshold and shuffles otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, xxhash64

from modelyard.scratch import measured

# Target number of right-side rows per key that one task handles in a many-to-many join.
ROWS_PER_CHUNK = 256

# A key gets one salt per ROWS_PER_SALT rows, capped at a few per shuffle partition. If the total would
# exceed MAX_SALTS, each salt covers more rows instead. This bounds the list of salted keys.
ROWS_PER_SALT = 10_000
MAX_SALTS = 1_000_000
_SALTS_PER_PARTITION = 4


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a lookup ``table`` with few rows per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and no later step relies on the join's partitioning. This fails when ``table`` was just aggregated by
    the key or the result is grouped by it. Adding a hash of the key to the join keys, and dropping it
    afterwards, satisfies both conditions. The key columns must have the same types on both sides.
    """
    key_hash = _digest(on)
    hashed_rows = rows.withColumn("_digest", key_hash)
    hashed_table = table.withColumn("_digest", key_hash)
    return hashed_rows.join(hashed_table, ["_digest", *on], how).drop("_digest")


def disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join of ``rows`` broadcasts neither side.

    Spark estimates size from the compressed source files and ignores the rows that ``explode`` adds. It can
    mistake millions of rows derived from repetitive names for a small table and collect them into one JVM heap.
    """
    return rows.hint("merge")


def with_membership_flag(
    rows: DataFrame, members: DataFrame, on: Sequence[str], name: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members``. Preserves the row count."""
    member_flags = members.select(*on).distinct().withColumn(name, lit(True))
    return lookup(rows, member_flags, on).fillna(False, [name])


@dataclass(frozen=True)
class SaltedJoin:
    """A :func:`lookup` that salts hot keys to distribute their rows across tasks.

    AQE detects skew by compressed size. It misses a hot key whose rows compress well but are
    expensive to process, such as the data rows of one large table. Counting the keys up front takes an
    extra pass over the key columns, so this works best on rows that come directly from a scan.

    For the same reason, AQE can assign a task more rows than fit in memory. With ``n_tasks``, the join
    and all downstream steps up to the next shuffle run in exactly that many tasks.
    """

    on: tuple[str, ...]
    spread_by: str
    salts: DataFrame | None
    n_tasks: int | None = None

    @classmethod
    def fitted_to(
        cls,
        rows: DataFrame,
        on: Sequence[str],
        spread_by: str,
        n_tasks: int | None = None,
    ) -> SaltedJoin:
        """Compute salt counts for the hot keys of ``rows``. ``spread_by`` is a column that varies within a key."""
        n_rows = col("count")
        key_counts = rows.groupBy(_digest(on).alias("_hot_key")).count()
        hot_keys, n_hot_rows = measured(
            key_counts.filter(n_rows > ROWS_PER_SALT), F.sum(n_rows)
        )
        if not n_hot_rows:
            return cls(tuple(on), spread_by, None, n_tasks)
        rows_per_salt = max(ROWS_PER_SALT, n_hot_rows // MAX_SALTS)
        max_salts_per_key = _SALTS_PER_PARTITION * max(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            n_tasks or 0,
        )
        salts = hot_keys.filter(n_rows > rows_per_salt).selectExpr(
            "_hot_key",
            f"least({max_salts_per_key}, 1 + count DIV {rows_per_salt}) AS _salts",
        )
        return cls(tuple(on), spread_by, salts, n_tasks)

    def lookup(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "left",
        also_on: Sequence[str] = (),
        once: bool = False,
    ) -> DataFrame:
        """Run a salted :func:`lookup` on the key plus ``also_on``. ``rows`` need not be the fitted DataFrame.

        With ``once``, rows are deduplicated on ``spread_by``. Duplicates get the same salt, so this
        needs no extra shuffle. ``table`` must then have one row per key.
        """
        join_keys = [*self.on, *also_on]
        row_salt = lit(0)
        exploded_salts = lit(0)
        if self.salts is not None:
            rows, table = (
                df.join(
                    broadcast(self.salts), _digest(self.on) == col("_hot_key"), "left"
                )
                for df in (rows, table)
            )
            row_salt = expr(f"pmod(xxhash64({self.spread_by}), coalesce(_salts, 1))")
            exploded_salts = expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")

        def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
            hashed = df.withColumn("_salt", salt).withColumn(
                "_digest", _digest([*join_keys, "_salt"])
            )
            hashed = hashed.drop("_hot_key", "_salts", "_salt")
            return (
                disable_broadcast(
                    hashed.repartition(self.n_tasks, "_digest", *join_keys)
                )
                if self.n_tasks
                else hashed
            )

        joined = apply_salt(rows, row_salt).join(
            apply_salt(table, exploded_salts), ["_digest", *join_keys], how
        )
        return (
            joined.dropDuplicates(["_digest", *join_keys, self.spread_by])
            if once
            else joined
        ).drop("_digest")


def fan_out(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join in which a key may be hot on both sides.

    The output can be far larger than the input, which AQE cannot predict. The rows of a hot key
    in ``other`` are therefore split into chunks, and each chunk is joined in its own task.
    """
    chunk_counts = _chunk_counts(other, on, at_least=1)
    return _join_by_chunk(
        lookup(rows, chunk_counts, on, "inner"),
        lookup(other, chunk_counts, on, "inner"),
        on,
    )


def generate_candidate_pairs(
    postings: DataFrame, bucket_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Return pairs of items that share a bucket, as ``bucket_cols..., left, right`` with ``left < right``.

    This is the blocking step of a similarity join, whose buckets hold only likely matches. Single-item
    buckets are dropped before the join, and large ones are chunked as in :func:`fan_out`.
    """
    candidates = lookup(
        postings.select(*bucket_cols, item_col),
        _chunk_counts(postings, bucket_cols, at_least=2),
        bucket_cols,
        "inner",
    )
    left = candidates.withColumnRenamed(item_col, "left")
    right = candidates.withColumnRenamed(item_col, "right")
    return _join_by_chunk(left, right, bucket_cols).filter(col("left") < col("right"))


def _digest(on: Sequence[str]) -> Column:
    return expr(f"xxhash64({', '.join(on)})")


def _chunk_counts(rows: DataFrame, on: Sequence[str], at_least: int) -> DataFrame:
    key_counts = rows.groupBy(*on).count().filter(col("count") >= at_least)
    return key_counts.select(*on, ceil(col("count") / ROWS_PER_CHUNK).alias("_chunks"))


def _join_by_chunk(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    replicated = rows.withColumn("_chunk", expr("explode(sequence(0L, _chunks - 1))"))
    chunked = other.withColumn("_chunk", pmod(xxhash64(*other.columns), "_chunks"))
    return lookup(
        replicated.drop("_chunks"), chunked.drop("_chunks"), [*on, "_chunk"], "inner"
    ).drop("_chunk")

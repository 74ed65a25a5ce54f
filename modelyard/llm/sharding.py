"""Shuffle a corpus and split it into shards using a two-pass external shuffle.

The first pass partitions the records by a seeded hash, using enough buckets that each fits in memory. The
second shuffles each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation
of all records.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from modelyard.llm.columns import get_arrow_return_type
from modelyard.scratch import materialize

BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 256

# Duplicate rows are collapsed into one row with a count. Each task expands it to at most this many copies.
REPEATS_PER_TASK = 4096

_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def shuffle_into_shards(
    rows: DataFrame, n_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous ``slot``, both zero-based. Shard sizes differ by at most one row.

    Accepts any columns, including nullable ones. Duplicate rows, such as those from an upsampled source, are
    all kept and shuffled independently. The result depends only on the rows and the parameters, not on input
    partitioning or order, so task retries produce the same slots.
    """
    if n_shards < 1 or bucket_bytes < 1:
        raise ValueError("n_shards and bucket_bytes must be positive")
    record_json = to_json("record", _LOSSLESS_JSON_OPTIONS)
    records = rows.drop("shard", "slot").select(struct("*").alias("record"))
    records = records.select(
        "record",
        unhex(sha2(record_json, 256)).alias("digest"),
        octet_length(record_json).alias("size"),
    )
    stats = materialize(
        records.groupBy("digest").agg(
            count("*").alias("n_equal"), F.sum("size").alias("size")
        )
    )
    totals = stats.agg(F.sum("n_equal"), F.sum("size"), F.max("n_equal")).first()
    n_rows, n_bytes, max_copies = (total or 0 for total in totals)

    if max_copies > 1:
        distinct = records.groupBy("digest").agg(
            count("*").alias("n_equal"), first("record").alias("record")
        )
        numbered = _explode_duplicates(distinct, max_copies)
    else:
        numbered = records.withColumn("repeat", lit(0).cast("bigint"))
    n_buckets = max(MIN_BUCKETS, math.ceil(n_bytes / bucket_bytes))
    bucket = pmod(xxhash64(lit(seed), "digest", "repeat"), lit(n_buckets)).alias(
        "bucket"
    )
    bucketed = numbered.select(bucket, "digest", "repeat", "record")
    rows_before = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = (
        _explode_duplicates(stats, max_copies)
        .groupBy(bucket)
        .count()
        .select("bucket", rows_before.alias("start"))
    )
    record_type = get_arrow_return_type(bucketed, "record")

    def shuffle_bucket(bucket_rows: pa.Table, offset: pa.Table) -> pa.Table:
        sorted_indices = pc.sort_indices(
            bucket_rows, [("digest", "ascending"), ("repeat", "ascending")]
        )
        order = sorted_indices.take(
            fisher_yates(len(bucket_rows), [seed % 2**64, offset["bucket"][0].as_py()])
        )
        positions = offset["start"][0].as_py() + np.arange(len(bucket_rows))
        return pa.table(
            {
                "record": bucket_rows["record"].take(order).cast(record_type),
                "position": positions,
            }
        )

    schema = StructType(
        [bucketed.schema["record"], StructField("position", LongType())]
    )
    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("bucket"))
        .applyInArrow(shuffle_bucket, schema)
    )
    shard = expr(f"int(position * {n_shards} DIV {max(n_rows, 1)})")
    slot = expr(
        f"position - (bigint(shard) * {n_rows} + {n_shards - 1}) DIV {n_shards}"
    )
    return shuffled.withColumn("shard", shard).select(
        "record.*", "shard", slot.alias("slot")
    )


def write_shards(
    rows: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Run :func:`shuffle_into_shards`, write ``shard=N`` partitions to a new ``path``, and return the written rows."""
    return write_sharded_rows(
        shuffle_into_shards(rows, n_shards, seed, bucket_bytes), path
    )


def write_sharded_rows(sharded: DataFrame, path: str) -> DataFrame:
    """Write rows that already have ``shard`` and ``slot``, and read them back. Used by :func:`write_shards`.

    The task that shuffles a bucket also writes it, so a shard consists of multiple files, each sorted by slot.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def fisher_yates(n: int, seed: list[int]) -> np.ndarray:
    """Return a uniformly random permutation of ``range(n)``.

    Uses raw generator output, which is stable across NumPy releases.
    """
    order = list(range(n))
    draws = np.random.PCG64(seed).random_raw(n).tolist()
    for i in range(n - 1, 0, -1):
        j = draws[i] * (i + 1) >> 64
        order[i], order[j] = order[j], order[i]
    return np.array(order, np.int64)


def _explode_duplicates(distinct: DataFrame, max_copies: int) -> DataFrame:
    """Expand each row into ``n_equal`` copies with a zero-based ``repeat`` index."""
    chunks = distinct.withColumn(
        "run", expr(f"explode(sequence(0L, n_equal - 1, {REPEATS_PER_TASK}L))")
    )
    if max_copies > REPEATS_PER_TASK:
        chunks = chunks.repartition(
            int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "digest",
            "run",
        )
    return chunks.withColumn(
        "repeat",
        expr(f"explode(sequence(run, least(run + {REPEATS_PER_TASK}, n_equal) - 1))"),
    )

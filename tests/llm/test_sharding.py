from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from modelyard.llm import sharding
from modelyard.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    preserves_conflicting_columns,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def assert_shards_balanced(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    counts = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1


def test_fisher_yates_permutations_are_uniformly_distributed():
    counts = Counter(tuple(fisher_yates(4, [seed, 0])) for seed in range(12_000))
    assert (
        len(counts) == 24 and 400 < min(counts.values()) and max(counts.values()) < 600
    )


def test_shuffle_order_is_random_and_depends_only_on_seed(spark, many_tasks):
    docs = with_conflicting_columns(
        create_texts_df(spark, [*EDGE_CASE_TEXTS, *map(str, range(2003))]),
        "shard",
        "SLOT",
        "size",
    )
    rows = shuffle_into_shards(docs, 7, bucket_bytes=2000).collect()
    assert_shards_balanced(rows, 7)
    assert preserves_conflicting_columns(rows)
    ids = [row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))]
    assert sorted(ids) == list(range(2011))
    assert abs(np.corrcoef(ids, range(2011))[0, 1]) < 0.1
    assert to_multiset(
        shuffle_into_shards(docs.repartition(5), 7, bucket_bytes=2000)
    ) == to_multiset(rows)
    assert (
        len(
            to_multiset(shuffle_into_shards(docs, 7, seed=-1, bucket_bytes=2000))
            & to_multiset(rows)
        )
        < 10
    )


def test_duplicate_rows_do_not_cause_skew_and_similar_rows_stay_distinct(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(sharding, "REPEATS_PER_TASK", 64)
    timestamps = [datetime(2026, 1, 1, microsecond=n) for n in (1, 2)]
    records = [
        ("a", None, timestamps[0]),
        (None, "a", timestamps[0]),
        ("a", None, timestamps[1]),
        *[(None, None, None)] * 1000,
    ]
    sharded_df = shuffle_into_shards(
        create_df(spark, "left string, right string, at timestamp_ntz", records), 8
    )
    rows = sharded_df.withColumn("task", spark_partition_id()).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(records)
    assert_shards_balanced(rows, 8)
    assert max(Counter(row.task for row in rows).values()) < 300


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    docs = create_texts_df(
        spark, [*EDGE_CASE_TEXTS, "long " * 500_000, *map(str, range(100))]
    )
    assert to_multiset(
        write_shards(docs, str(tmp_path / "shards"), 3).select("doc_id", "text")
    ) == to_multiset(docs)
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert {file.parent.name for file in files} == {"shard=0", "shard=1", "shard=2"}
    assert all(
        np.all(np.diff(pq.ParquetFile(file).read()["slot"]) > 0) for file in files
    )


def test_fewer_rows_than_shards(spark):
    assert_shards_balanced(
        shuffle_into_shards(create_texts_df(spark, "abc"), 8).collect(), 8
    )

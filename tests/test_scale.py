"""Cluster scalability tests: efficient query plans, data skew handling and the shared checkpoint directory."""

import logging
import re
from datetime import datetime
from itertools import combinations
from random import Random
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from modelyard import Run, scratch
from modelyard.jobs import JOBS
from modelyard.operators import conforming, joins, key_checks, key_discovery, landing
from modelyard.sources.tables import read_table
from tests.support import (
    to_multiset,
    get_executed_plan,
    create_df,
    measure_shuffle_volume,
    count_shuffles_with_column,
    write_tables,
)


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize(
    "name",
    [
        "extract_tables",
        "extract_columns",
        "extract_measures",
        "extract_relationships",
        "recover_full_measures",
    ],
)
def test_extraction_uses_single_scan_without_shuffle_or_python_udfs(
    spark, small_dir, name
):
    plan = get_executed_plan(JOBS[name](spark, small_dir))
    assert plan.count("FileScan") == 1
    assert not re.search("Exchange|Python|Arrow", plan)
    assert not re.search(r"Filter .*split\(", plan), "the text would be parsed twice"


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    assert "content" not in get_executed_plan(JOBS["extract_tables"](spark, small_dir))
    assert "EqualTo(area,x)" in get_executed_plan(
        JOBS["invalid_measures"](spark, small_dir, Run(area="x"))
    )


def test_blueprint_scans_each_table_once_without_repeating_name_normalization(
    spark, small_dir
):
    plan = get_executed_plan(JOBS["entity_blueprint"](spark, small_dir))
    assert plan.count("FileScan") == 3
    assert not re.search("Filter .*regexp", plan)


def test_lookup_on_aggregate_uses_aqe_skew_join_unlike_plain_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    skewed_df = session.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "id"
    )
    aggregated_df = skewed_df.groupBy("key").agg(F.max("id").alias("highest"))

    def get_aggregation_plan(joined_df):
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.sum(col("highest") - col("id")))
        )

    assert "skew=true" not in get_aggregation_plan(
        skewed_df.join(aggregated_df, "key", "left")
    )
    assert "skew=true" in get_aggregation_plan(
        joins.lookup(skewed_df, aggregated_df, ["key"])
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_distributes_hot_key_and_matches_plain_join(
    spark, many_tasks, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(3_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 3_000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = joins.SaltedJoin.fitted_to(skewed_df, ["key"], "id").lookup(
        skewed_df, lookup_df, how
    )
    assert to_multiset(joined_df) == to_multiset(skewed_df.join(lookup_df, "key", how))
    assert max(count_rows_per_partition(joined_df)) < 600


def test_distributes_candidate_pairs_of_large_bucket_across_tasks(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_CHUNK", 4)
    postings_df = create_df(
        spark,
        "bucket int, item int",
        [*((1, item) for item in range(100)), (2, 0), (None, 1), (None, 2)],
    )
    pairs_df = joins.generate_candidate_pairs(postings_df, ["bucket"], "item")
    assert to_multiset(pairs_df) == to_multiset(
        (1, *pair) for pair in combinations(range(100), 2)
    )
    assert max(count_rows_per_partition(pairs_df)) < 4950 / 2


def test_writes_scratch_data_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_result_survives_loss_of_shuffle_output_and_cache(spark, many_tasks, small_dir):
    result_df = JOBS["silver_table_schemas"](spark, small_dir)
    expected = to_multiset(result_df)
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.sc().env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert to_multiset(result_df) == expected


def test_cluster_requires_shared_checkpoint_dir():
    session = MagicMock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_salted_join_distributes_all_hot_keys(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    df = spark.range(20_000).selectExpr("id % 200 AS key", "id")
    joined_df = joins.SaltedJoin.fitted_to(df, ["key"], "id").lookup(
        df, spark.range(200).toDF("key"), "inner"
    )
    tasks_per_key = to_multiset(
        row[:1] for row in set(joined_df.select("key", spark_partition_id()).collect())
    )
    assert len(tasks_per_key) == 200 and min(tasks_per_key.values()) > 2


@pytest.fixture
def hot_exports(spark, tmp_path, many_tasks, monkeypatch):
    """Return exports of a large table with no single-column key and of the small table it references."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    rows = [("Trips", [("bus", str(i // 2)), ("leg", str(i % 2))]) for i in range(600)]
    rows += [("Buses", [("id", str(i))]) for i in range(299)]
    exports = [
        (row_id, "a", "m", table, datetime(2025, 1, 1), cells)
        for row_id, (table, cells) in enumerate(rows)
    ]
    return read_table(
        spark, write_tables(tmp_path, table_exports=exports), "table_exports"
    )


def test_shuffles_cells_once_for_landing_and_twice_for_conforming(spark, hot_exports):
    types_df = create_df(
        spark,
        "area string, entity string, attribute string, target_type string",
        [("a", "trips", "bus", "int")],
    )
    assert (
        count_shuffles_with_column(
            "cells",
            landing.validate_exports(
                hot_exports,
                create_df(spark, "dict_tables", [("a", "m", "Trips", None)]),
            ),
        )
        == 1
    )
    assert (
        count_shuffles_with_column("cells", conforming.cast_rows(hot_exports, types_df))
        == 2
    )


def test_conforming_avoids_redundant_shuffles_of_field_names_and_unused_types(
    spark, tmp_path, many_tasks
):
    n_rows = 100
    n_columns = 3_000
    long_name = Random(7).randbytes(35_000).hex()
    data_dir = write_tables(
        tmp_path,
        table_exports=[
            (
                row_id,
                "a",
                "m",
                "Trips",
                datetime(2025, 1, 1),
                [("f0", "1"), (long_name, "x")],
            )
            for row_id in range(n_rows)
        ],
        dict_columns=[("a", "m", "Trips", f"f{i}", "int64") for i in range(n_columns)],
    )
    conformed_rows, n_records, n_bytes = measure_shuffle_volume(
        spark, lambda: JOBS["conform_entity_values"](spark, data_dir)
    )
    assert to_multiset(
        (row["attribute"], row["int_value"]) for row in conformed_rows
    ) == {("f0", 1): n_rows}
    assert n_records < 1.5 * n_columns
    assert n_bytes < n_rows * len(long_name) / 4


def test_rows_excluded_from_history_are_shuffled_only_for_landing_and_load_plan_join(
    spark, tmp_path, many_tasks
):
    rng = Random(3)
    n_keys = 40
    n_snapshots = 10
    note_bytes = 4_000
    exports = [
        (
            day * n_keys + key,
            "a",
            "m",
            "Trips",
            datetime(2025, 1, day),
            [("Id", str(key)), ("Note", note)],
        )
        for day in range(1, n_snapshots + 1)
        for key in range(n_keys)
        for note in [rng.randbytes(note_bytes // 2).hex()]
    ]
    data_dir = write_tables(
        tmp_path,
        table_exports=exports,
        dict_tables=[("a", "m", "Trips", "HECHO")],
        dict_columns=[("a", "m", "Trips", name, "string") for name in ("Id", "Note")],
    )
    load_stats, _, n_bytes = measure_shuffle_volume(
        spark, lambda: JOBS["load_warehouse_end_to_end"](spark, data_dir)
    )
    assert sorted(row["n_loaded"] for row in load_stats) == [0] * (n_snapshots - 1) + [
        n_keys
    ]
    assert n_bytes < 3 * len(exports) * note_bytes


@pytest.mark.parametrize("search", ["orphans", "unique keys", "inclusions"])
def test_key_checks_and_discovery_distribute_skewed_table(
    spark, hot_exports, monkeypatch, search
):
    max_partition_shares = []
    original_lookup = joins.SaltedJoin.lookup

    def spy_lookup(*args, **kwargs):
        joined_df = original_lookup(*args, **kwargs)
        partition_sizes = count_rows_per_partition(joined_df)
        max_partition_shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    monkeypatch.setattr(joins.SaltedJoin, "lookup", spy_lookup)
    if search == "orphans":
        schema = "area string, entity string, fk_attribute string, ref_entity string, ref_pk string"
        orphans_df = key_checks.check_exported_foreign_keys(
            hot_exports,
            create_df(spark, schema, [("a", "trips", "bus", "buses", "id")]),
        )
        assert orphans_df.select("orphan_value", "n_rows").collect() == [("299", 2)]
    elif search == "unique keys":
        assert ("bus", "leg") in key_discovery.find_unique_keys(hot_exports).select(
            "key_field_1", "key_field_2"
        ).collect()
    else:
        assert key_discovery.find_inclusion_dependencies(hot_exports).select(
            "child_field", "n_matched"
        ).collect() == [("bus", 299)]
    assert len(max_partition_shares) > 1 and max(max_partition_shares) < 0.4


def test_foreign_key_discovery_skips_values_found_in_only_one_table(
    spark, tmp_path, many_tasks
):
    n_rows, n_notes = 200, 20
    rows = [
        (
            "Trips",
            [
                ("bus", str(i % 5)),
                *((f"note{field}", f"{field}/{i}") for field in range(n_notes)),
            ],
        )
        for i in range(n_rows)
    ]
    rows += [("Buses", [("id", str(i))]) for i in range(5)]
    exports = [
        (row_id, "a", "m", table, datetime(2025, 1, 1), cells)
        for row_id, (table, cells) in enumerate(rows)
    ]
    data_dir = write_tables(tmp_path, table_exports=exports)
    foreign_keys, n_records, _ = measure_shuffle_volume(
        spark, lambda: JOBS["discover_foreign_keys"](spark, data_dir)
    )
    assert foreign_keys == [("a", "m", "Trips", "bus", "Buses", "id", 5, 5, 1.0)]
    assert n_records < 3 * n_rows * n_notes


@pytest.mark.parametrize("n_rows", [1_000, 4_000])
def test_landing_partition_size_stays_bounded_as_input_grows(spark, trips, n_rows):
    landed_df = landing.validate_exports(
        trips(n_rows), create_df(spark, "dict_tables", [("a", "m", "Trips", None)])
    )
    partition_sizes = count_rows_per_partition(landed_df)
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 400


@pytest.fixture
def trips(spark, tmp_path, monkeypatch):
    """Return a factory for single-table exports with every row duplicated, sized to about 100 rows per task."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr("modelyard.operators.exports.ROWS_PER_BLOCK", 10)
    monkeypatch.setattr("modelyard.operators.exports.BYTES_PER_TASK", 64_000)

    def create_exports_df(n_rows):
        rows = [
            (row_id, "a", "m", "Trips", datetime(2025, 1, 1), [("note", "x" * 100)])
            for row_id in range(n_rows)
        ]
        return read_table(
            spark, write_tables(tmp_path, table_exports=rows * 2), "table_exports"
        )

    return create_exports_df


@pytest.mark.parametrize("n_rows", [1_000, 4_000])
def test_casting_partition_size_stays_bounded_as_input_grows(spark, trips, n_rows):
    schema = "area string, entity string, attribute string, target_type string"
    partition_sizes = count_rows_per_partition(
        conforming.cast_rows(
            trips(n_rows), create_df(spark, schema, [("a", "trips", "note", "int")])
        )
    )
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < 400

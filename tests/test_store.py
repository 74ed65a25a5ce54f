from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from modelyard.sources.filesystem import FileSystem
from modelyard.sources.formats import JSON
from modelyard.sources.store import StoreLayout, DatasetSpec, VersionedStore
from modelyard.sources.tables import conform_to_schema, read_table, read_table_lenient
from tests.support import (
    to_multiset,
    create_df,
    simulate_crash_on_publish,
    write_tables,
)

SCHEMA = "area string, value int"
LAYOUT = StoreLayout(
    "things",
    {"things": DatasetSpec(SCHEMA), "log": DatasetSpec(SCHEMA, partition_by=("area",))},
)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedStore(spark, str(tmp_path), LAYOUT)


def publish(store, rows, areas=None):
    scope_df = (
        None
        if areas is None
        else create_df(store.spark, "area string", [(area,) for area in areas])
    )
    return store.publish(
        "run", {"things": create_df(store.spark, SCHEMA, rows)}, scope_df
    )


def test_unwritten_dataset_reads_as_empty(store):
    assert not store.holds("things")
    assert store.read("things").dtypes == [("area", "string"), ("value", "int")]
    assert store.read("things").isEmpty()


def test_scoped_version_overwrites_or_deletes_keys_in_scope(store):
    publish(store, [("a", 1), ("b", 1), ("c", 1)])
    publish(store, [("a", 2), ("a", 2)], areas=["a", "b"])
    publish(store, [("d", 3)], areas=["d"])
    assert to_multiset(store.read("things", "version")) == to_multiset(
        [("a", 2, 2), ("a", 2, 2), ("c", 1, 1), ("d", 3, 3)]
    )

    publish(store, [("e", 4)])
    assert store.read("things").collect() == [("e", 4)]
    assert store.read_version("things", store.versions()[0]).count() == 3


def test_store_tracks_published_keys(store):
    publish(store, [], areas=["a"])
    assert store.holds("things", {"area": "a"})
    assert not store.holds("things", {"area": "b"})


def test_compaction_preserves_all_appended_rows(spark, store):
    for value in (1, 2):
        with store.new_version("run") as draft:
            draft.append(log=create_df(spark, SCHEMA, [("007", value)]))
    assert store.compact("tidy").rows == {"log": 2}
    assert to_multiset(store.read("log", "version")) == to_multiset(
        [("007", 1, 3), ("007", 2, 3)]
    )


def test_incremental_store_compacts_automatically(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("modelyard.sources.store.MAX_LIVE_VERSIONS", 2)
    store = VersionedStore(spark, str(tmp_path), replace(LAYOUT, incremental=True))
    for area, value in [("a", 1), ("b", 2), ("a", 3)]:
        publish(store, [(area, value)], areas=[area])
    assert to_multiset(store.read("things", "version")) == to_multiset(
        [("a", 3, 4), ("b", 2, 4)]
    )


def test_uncommitted_versions_are_not_visible(spark, store, tmp_path):
    publish(store, [("a", 1)])
    with simulate_crash_on_publish("things", 2):
        publish(store, [("a", 2)])
    failing_df = spark.range(1).selectExpr(
        "'a' AS area", "int(raise_error('no luck')) AS value"
    )
    with pytest.raises(Exception, match="no luck"):
        store.publish(
            "run", {"things": create_df(spark, SCHEMA, [("a", 3)]), "log": failing_df}
        )
    assert VersionedStore(spark, str(tmp_path), LAYOUT).read("things").collect() == [
        ("a", 1)
    ]

    version = publish(store, [("a", 4)])
    assert (version.number, version.rows) == (2, {"things": 1})
    assert version.size_bytes["things"] > 0
    assert store.read("things").collect() == [("a", 4)]


def test_concurrent_write_conflict_rejects_later_commit(spark, store, tmp_path):
    with pytest.raises(FileExistsError), store.new_version("slow") as draft:
        draft.replace(things=create_df(spark, SCHEMA, [("slow", 1)]))
        publish(VersionedStore(spark, str(tmp_path), LAYOUT), [("fast", 1)])
    assert store.read("things").collect() == [("fast", 1)]


def test_schema_evolution_adds_missing_and_drops_extra_columns(spark, store, tmp_path):
    old_schema = "area string, extra string"
    old_df = create_df(spark, old_schema, [("a", "x")])
    VersionedStore(
        spark, str(tmp_path), StoreLayout("things", {"things": DatasetSpec(old_schema)})
    ).publish("old", {"things": old_df})
    assert (
        store.read("things").collect()
        == conform_to_schema(old_df, SCHEMA).collect()
        == [("a", None)]
    )


def test_json_round_trip_preserves_microseconds(spark, tmp_path):
    rows = [(datetime(2025, 1, 2, 3, 4, 5, 6),)]
    path = str(tmp_path / "out")
    JSON.write(create_df(spark, "time timestamp_ntz", rows), path)
    assert JSON.reader(spark, "time timestamp_ntz").load(path).collect() == rows


def test_lenient_read_skips_only_corrupt_files(spark, tmp_path, caplog):
    valid_file = Path(
        write_tables(tmp_path / "sound", dict_tables=[("a", "m", "T", None)]),
        "dict_tables.parquet",
    )
    table_dir = tmp_path / "dict_tables.parquet"
    table_dir.mkdir()
    (table_dir / "good.parquet").write_bytes(valid_file.read_bytes())
    (table_dir / "bad.parquet").write_bytes(b"made up for the test, and not Parquet")
    assert read_table_lenient(spark, str(tmp_path), "dict_tables").count() == 1
    assert read_table_lenient(spark, str(tmp_path), "dict_columns").isEmpty()
    assert (
        "cannot be read in full" in caplog.text
        and "dict_columns is missing" in caplog.text
    )
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_table(spark, str(tmp_path), "dict_columns")


def test_compacts_small_batches_without_rewriting_large_base(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("modelyard.sources.store.MAX_LIVE_VERSIONS", 3)
    store = VersionedStore(spark, str(tmp_path), replace(LAYOUT, incremental=True))
    expected = {str(i): i for i in range(20_000)}
    publish(store, expected.items())
    for i in range(0, 12, 2):
        publish(store, [(str(i), -1)], areas=[str(i), str(i + 1)])
        expected[str(i)] = -1
        del expected[str(i + 1)]
        live_versions = store.live_versions("things")
        assert len(live_versions) <= 3 and live_versions[0].number == 1

    read_paths = []
    original_read_text = FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: read_paths.append(path) or original_read_text(fs, path),
    )
    assert to_multiset(
        VersionedStore(spark, str(tmp_path), LAYOUT).read("things")
    ) == to_multiset(expected.items())
    assert len(read_paths) <= 3 < store.newest().number


def test_single_key_batch_reads_only_its_bucket(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("modelyard.sources.store.BUCKET_BYTES", 10_000)
    store = VersionedStore(spark, str(tmp_path), replace(LAYOUT, incremental=True))
    publish(store, [(str(i), i) for i in range(5_000)])
    publish(store, [("8", -8)], areas=["8"])
    assert to_multiset(
        store.read("things").filter("abs(value) < 9").select("value")
    ) == to_multiset(zip([*range(8), -8]))

    bucket_files = list(tmp_path.rglob("key_bucket=*/*.parquet"))
    other_bucket_files = [
        file
        for file in bucket_files
        if "7" not in pq.ParquetFile(file).read()["area"].to_pylist()
    ]
    assert len(other_bucket_files) == len(bucket_files) - 1 >= 3
    for file in other_bucket_files:
        file.write_bytes(b"spoilt on purpose, so that reading it would fail")
    with store.new_version("run", create_df(spark, "area string", [("7",)])) as draft:
        assert draft.stored("things").collect() == [("7", 7)]


def test_merging_versions_distributes_hot_key(spark, store, many_tasks, monkeypatch):
    monkeypatch.setattr("modelyard.sources.store.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("modelyard.operators.joins.ROWS_PER_SALT", 20)
    publish(store, [("cold", 0), *(("hot", i) for i in range(1_000))])
    publish(store, [("cold", 1)], areas=["cold"])
    partition_sizes = to_multiset(
        store.read("things").selectExpr("spark_partition_id()")
    )
    assert partition_sizes.total() == 1_001 and max(partition_sizes.values()) < 400


def test_run_lookup_skips_earlier_versions(spark, tmp_path, monkeypatch):
    layout = StoreLayout("ledger", {})
    store = VersionedStore(spark, str(tmp_path), layout)
    for version_number in range(1, 41):
        store.publish(f"run {version_number // 2}", {})

    read_paths = []
    original_read_text = FileSystem.read_text
    monkeypatch.setattr(
        FileSystem,
        "read_text",
        lambda fs, path: read_paths.append(path) or original_read_text(fs, path),
    )
    reopened_store = VersionedStore(spark, str(tmp_path), layout)
    assert (
        reopened_store.version_of("new run") is None
        and reopened_store.version_of("run 19").number == 39
    )
    assert len(read_paths) < 10
    assert reopened_store.version_of("run 0").number == 1


def test_run_lookup_works_without_start_markers(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path), StoreLayout("ledger", {}))
    original_write_text = FileSystem.write_text
    with monkeypatch.context() as patch:
        patch.setattr(
            FileSystem,
            "write_text",
            lambda *args: "/runs/" in args[1] or original_write_text(*args),
        )
        for run_id in "ab":
            store.publish(run_id, {})
    store.publish("a", {})
    assert [store.version_of(run_id).number for run_id in "ab"] == [3, 2]

"""Test that incremental and streaming results are independent of late data, replays, restarts and batch boundaries."""

from dataclasses import replace
from datetime import datetime

import pytest

from modelyard import Run
from modelyard.jobs import JOBS
from modelyard.sinks import increments
from modelyard.sinks.routes import ROUTE_CHANGES, ROUTE_HISTORY, USAGE
from modelyard.sinks.warehouse import BRONZE
from modelyard.sinks.workspace import Workspace
from modelyard.sources import batches
from modelyard.sources.schemas import INPUT_TABLES
from modelyard.sources.tables import read_table
from modelyard.streaming import writers
from tests.support import to_multiset, create_df, write_tables


@pytest.fixture
def run(tmp_path):
    return Run(output_dir=str(tmp_path / "output"), batches=2)


def make_route_change(change_id, day, operator):
    return (
        change_id,
        1,
        datetime(2025, 1, day),
        "line",
        "bus",
        operator,
        "open",
        None,
        datetime(2025, 2, 1),
    )


def test_deduplicates_rows_across_micro_batches(spark, run, tmp_path):
    rows = [
        (row_id, "a", "m", "T", datetime(2025, 1, 1), [("Id", "1")])
        for row_id in (1, 2, 1)
    ]
    for row in rows:
        create_df(spark, "table_exports", [row]).coalesce(1).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
    stream_df = (
        spark.readStream.schema(INPUT_TABLES["table_exports"])
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    workspace = Workspace(spark, run)
    tables_df = create_df(spark, "dict_tables", [("a", "m", "T", None)])
    writers.land_exports(stream_df, workspace, tables_df).trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(workspace.store(BRONZE).versions()) == 3
    assert to_multiset(
        workspace.read(BRONZE, "rows").select("row_id", "zone")
    ) == to_multiset([(1, "landed"), (2, "landed")])


def test_late_changes_split_backdate_and_remove_scd2_versions(spark, run):
    store = Workspace(spark, run).store(ROUTE_HISTORY)

    def merge_and_read_history(*changes):
        increments.merge_versions(
            store, create_df(spark, "route_changes", changes), ROUTE_CHANGES, "run"
        )
        versions_df = store.read("versions").orderBy("version_no")
        return versions_df.selectExpr(
            "operator_name", "day(valid_from)", "day(valid_to)"
        ).collect()

    assert merge_and_read_history(
        make_route_change(1, 2, "A"), make_route_change(2, 6, "A")
    ) == [("A", 2, None)]
    assert merge_and_read_history(
        make_route_change(3, 4, "B"), make_route_change(4, 1, "A")
    ) == [("A", 1, 4), ("B", 4, 6), ("A", 6, None)]
    assert merge_and_read_history(make_route_change(5, 4, "A")) == [("A", 1, None)]


def test_batches_cover_all_rows_and_keep_equal_timestamps_together(spark):
    rows = [
        (datetime(2025, 1, 1, microsecond=microsecond),)
        for microsecond in (1, 2, 2, 2, 2, 3, 4, 5, 6)
    ]
    actual_batches = [
        batch_df.collect()
        for batch_df in batches.split_by_range(
            create_df(spark, "at timestamp_ntz", rows), "at", 3
        )
    ]
    assert actual_batches == [rows[:5], rows[5:6], rows[6:]]


def make_payment(usage_id):
    return usage_id, 1, None, datetime(2025, 1, 1), 1, None, datetime(2025, 1, usage_id)


def test_second_replay_ingests_new_source_rows(spark, run, tmp_path):
    for name, usage_ids in (("first", [1]), ("grown", [1, 2, 3])):
        totals_df = JOBS["stream_usage_append"](
            spark,
            write_tables(tmp_path / name, route_usage=map(make_payment, usage_ids)),
            run,
        )
        assert totals_df.first().n_payments == len(usage_ids)


def test_stream_with_new_checkpoint_appends_to_existing_store(spark, run, tmp_path):
    workspace = Workspace(spark, run)
    for usage_id in (1, 2):
        source_dir, checkpoint_dir = (
            str(tmp_path / f"{name}-{usage_id}") for name in ("feed", "checkpoint")
        )
        create_df(spark, "route_usage", [make_payment(usage_id)]).write.parquet(
            source_dir
        )
        writer = writers.append_payments(
            spark.readStream.schema(INPUT_TABLES["route_usage"]).parquet(source_dir),
            workspace,
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_dir
        ).awaitTermination()
    assert to_multiset(
        workspace.read(USAGE, "facts").select("usage_id")
    ) == to_multiset([(1,), (2,)])

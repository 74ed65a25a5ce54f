"""Merge incremental batches into fact and dimension tables.

Each merge commits one version atomically, so an interrupted load leaves the table unchanged. Merges are
also idempotent by content: replaying all or part of a batch changes no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from modelyard.operators import history
from modelyard.operators.history import ChangeFeed, FactFeed
from modelyard.sources.store import PendingVersion, VersionedStore


def read_existing_ids(
    store: VersionedStore, relation: str, batch_df: DataFrame, id_column: str
) -> DataFrame:
    """Return the existing IDs to deduplicate a batch against.

    Only IDs within the batch's min/max range are read. When IDs increase over time, Parquet statistics
    allow old files to be skipped, so load cost stays flat as the table grows.
    """
    ids_df = store.read(relation).select(id_column)
    if not store.holds(relation):
        return ids_df
    min_id, max_id = batch_df.agg(F.min(id_column), F.max(id_column)).first()
    return ids_df.filter(col(id_column).between(min_id, max_id))


def append_facts(
    store: VersionedStore, batch_df: DataFrame, feed: FactFeed, run_id: str
) -> None:
    """Append the first record received for each new key to ``facts``. Existing rows are never updated."""
    existing_ids_df = read_existing_ids(store, "facts", batch_df, feed.key)
    new_facts_df = history.deduplicate_facts(batch_df, feed).join(
        existing_ids_df, feed.key, "left_anti"
    )
    with store.new_version(run_id) as pending:
        pending.append(facts=new_facts_df.hint("rebalance", feed.month))


def upsert_latest_states(
    store: VersionedStore, batch_df: DataFrame, feed: ChangeFeed, run_id: str
) -> None:
    """Upsert the latest record per key into ``states``. A late-arriving change never overwrites a newer one."""
    with store.new_version(run_id, _distinct_keys(batch_df, feed)) as pending:
        pending.replace(
            states=history.latest_states(
                pending.stored("states").unionByName(batch_df), feed
            )
        )
        _quarantine(store, pending, batch_df, feed)


def merge_versions(
    store: VersionedStore, batch_df: DataFrame, feed: ChangeFeed, run_id: str
) -> None:
    """Append the batch to the ``changes`` log and rebuild the SCD Type 2 ``versions`` of the affected keys.

    The full change log is required: a no-op change creates no version at first, but does if a
    late-arriving change is inserted before it.
    """
    with store.new_version(run_id, _distinct_keys(batch_df, feed)) as pending:
        change_log_df = pending.stored("changes")
        pending.append(
            changes=_filter_new_changes(
                change_log_df, history.filter_valid_changes(batch_df, feed), feed
            )
        )
        pending.replace(
            versions=history.versions(change_log_df.unionByName(batch_df), feed)
        )
        _quarantine(store, pending, batch_df, feed)


def _distinct_keys(batch_df: DataFrame, feed: ChangeFeed) -> DataFrame:
    return history.filter_valid_changes(batch_df, feed).select(*feed.key).distinct()


def _quarantine(
    store: VersionedStore,
    pending: PendingVersion,
    batch_df: DataFrame,
    feed: ChangeFeed,
) -> None:
    rejected_df = batch_df.withColumn("reason", history.rejection_reason(feed)).filter(
        "reason IS NOT NULL"
    )
    existing_ids_df = read_existing_ids(
        store, "quarantine", rejected_df, feed.change_id
    )
    pending.append(quarantine=_filter_new_changes(existing_ids_df, rejected_df, feed))


def _filter_new_changes(
    existing_df: DataFrame, changes_df: DataFrame, feed: ChangeFeed
) -> DataFrame:
    return changes_df.dropDuplicates([feed.change_id]).join(
        existing_df.select(feed.change_id), feed.change_id, "left_anti"
    )

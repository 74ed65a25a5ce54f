"""History policies (fact deduplication, SCD type 1 and SCD type 2) as pure transformations of any feed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from modelyard.functions import periods
from modelyard.operators.frames import top_n_per_key, union_all
from modelyard.operators.sequences import Sequences, following, position, previous


@dataclass(frozen=True)
class FactFeed:
    """Column mapping for a fact feed.

    Attributes:
        key: Identifies a fact across duplicate deliveries. Never null.
        happened_at: The event time of the fact.
        precedence: Sort columns for the deliveries of one key, nulls last. The first row is kept.
        month: The name of the month column derived from ``happened_at``.
    """

    key: str
    happened_at: str
    precedence: tuple[str, ...]
    month: str


@dataclass(frozen=True)
class ChangeFeed:
    """Column mapping for a dimension's change feed, in which each row holds a member's full state.

    Attributes:
        key: Identifies a member of the dimension.
        changed_at: The effective time of the change.
        change_id: Identifies a change, so rows that share it are duplicates. The highest id breaks timestamp ties.
        tracked: The columns in which a change creates a new version.
    """

    key: tuple[str, ...]
    changed_at: str
    change_id: str
    tracked: tuple[str, ...]


def deduplicate_facts(facts: DataFrame, feed: FactFeed) -> DataFrame:
    """Keep the first delivery of each key and add its event month."""
    deduplicated = top_n_per_key(
        facts, [feed.key], [asc_nulls_last(column) for column in feed.precedence]
    )
    return deduplicated.withColumn(feed.month, periods.month(col(feed.happened_at)))


def rejection_reason(feed: ChangeFeed) -> Column:
    """Return the reason a change is rejected, or null if it is valid."""
    has_null_key = expr(" OR ".join(f"{column} IS NULL" for column in feed.key))
    return when(has_null_key, "no_key").when(isnull(feed.changed_at), "no_time")


def filter_valid_changes(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Keep the changes with a non-null key and timestamp."""
    return changes.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*feed.key, feed.changed_at))
    )


def latest_states(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Return the latest change for each key (slowly changing dimension, type 1)."""
    return top_n_per_key(
        filter_valid_changes(changes, feed),
        feed.key,
        [desc(feed.changed_at), desc(feed.change_id)],
    )


def versions(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Build each key's versions, valid in ``[valid_from, valid_to)`` (slowly changing dimension, type 2).

    A change creates a version only if it alters a tracked value. Arrival order and duplicates have no effect.
    """
    state = struct(*feed.tracked)
    changed_at = col(feed.changed_at)
    versioned = (
        Sequences.of(
            _latest_change_per_timestamp(changes, feed), feed.key, [feed.changed_at]
        )
        .scan(earlier=previous(state))
        .filter(~state.eqNullSafe(col("earlier")))
        .scan(version_no=position(), valid_to=following(changed_at))
    )
    return versioned.rows.selectExpr(
        *feed.key,
        "int(version_no) AS version_no",
        feed.change_id,
        *feed.tracked,
        f"{feed.changed_at} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def join_state_as_of(
    facts: DataFrame, fact_feed: FactFeed, changes: DataFrame, change_feed: ChangeFeed
) -> DataFrame:
    """As-of join each fact to the tracked values in effect at its event time, and add a ``matched`` flag.

    Facts and changes are unioned into one timeline per key, and the state is forward-filled. A join on
    the key with a range condition would instead compare each fact with every version of its key.
    """
    events = facts.withColumns(
        {"instant": col(fact_feed.happened_at), "is_fact": lit(True)}
    )
    states = _latest_change_per_timestamp(changes, change_feed).select(
        *change_feed.key,
        col(change_feed.changed_at).alias("instant"),
        lit(False).alias("is_fact"),
        struct(*change_feed.tracked).alias("state"),
    )
    timeline = Sequences.of(
        union_all([events, states]),
        change_feed.key,
        ["instant", "is_fact", fact_feed.key],
    )
    enriched_facts = timeline.scan(held=previous(col("state"))).rows.filter("is_fact")
    return enriched_facts.selectExpr(
        *facts.columns, "held IS NOT NULL AS matched", "held.*"
    )


def _latest_change_per_timestamp(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    states = filter_valid_changes(changes, feed).select(
        *feed.key, feed.changed_at, feed.change_id, *feed.tracked
    )
    return top_n_per_key(states, [*feed.key, feed.changed_at], [desc(feed.change_id)])

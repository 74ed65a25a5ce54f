"""Jobs that load and analyze the fare payment and route change feeds."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from modelyard.operators import history, key_checks
from modelyard.operators.joins import with_membership_flag
from modelyard.plans.inputs import Inputs
from modelyard.run import DEFAULT_RUN, Run
from modelyard.sinks import increments
from modelyard.sinks.routes import PAYMENTS, ROUTE_CHANGES, ROUTE_HISTORY, ROUTES, USAGE
from modelyard.sinks.workspace import Workspace
from modelyard.sources import batches


def load_append_only(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append deduplicated payments in arrival order to a fact table partitioned by month, and return it."""
    workspace = Workspace(spark, run)
    for batch in _read_feed_batches(Inputs(spark, data_dir, run), "route_usage"):
        increments.append_facts(
            workspace.store(USAGE), batch, PAYMENTS, workspace.run_id
        )
    return workspace.read(USAGE, "facts")


def load_scd1(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Upsert route changes in arrival order into an SCD Type 1 table and return each route's latest state."""
    workspace = Workspace(spark, run)
    for batch in _read_feed_batches(Inputs(spark, data_dir, run), "route_changes"):
        increments.upsert_latest_states(
            workspace.store(ROUTES), batch, ROUTE_CHANGES, workspace.run_id
        )
    return workspace.read(ROUTES, "states").select(
        "route_id", "change_id", "changed_at", *ROUTE_CHANGES.tracked, "note"
    )


def load_scd2(spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN) -> DataFrame:
    """Merge route changes into an SCD Type 2 table, correcting history for late-arriving changes, and return it."""
    workspace = Workspace(spark, run)
    for batch in _read_feed_batches(Inputs(spark, data_dir, run), "route_changes"):
        increments.merge_versions(
            workspace.store(ROUTE_HISTORY), batch, ROUTE_CHANGES, workspace.run_id
        )
    return workspace.read(ROUTE_HISTORY, "versions")


def check_usage_keys(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Count duplicate and conflicting payment IDs per route and flag unknown routes, as a pre-load check."""
    inputs = Inputs(spark, data_dir, run)
    compare_columns = ("card_id", "used_at", "passengers", "amount")
    report = key_checks.key_report(
        inputs.table("route_usage"), "usage_id", ["route_id"], compare_columns
    )
    return with_membership_flag(
        report, inputs.table("route_changes"), ["route_id"], "is_known"
    ).selectExpr(
        "route_id",
        "n_rows",
        "n_distinct_keys AS n_ids",
        "n_duplicated_keys AS n_duplicated_ids",
        "n_conflicting_keys AS n_conflicting_ids",
        "route_id IS NOT NULL AND NOT is_known AS is_orphan",
    )


def usage_by_route_version(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Aggregate payments by month and by the route's operator and service type as of the payment time."""
    inputs = Inputs(spark, data_dir, run)
    payments = history.deduplicate_facts(inputs.table("route_usage"), PAYMENTS).drop(
        "received_at"
    )
    route_spec = replace(ROUTE_CHANGES, tracked=("operator_name", "service_type"))
    return (
        history.join_state_as_of(
            payments, PAYMENTS, inputs.table("route_changes"), route_spec
        )
        .groupBy(PAYMENTS.month, "matched", *route_spec.tracked)
        .agg(
            count("*").alias("n_payments"),
            count_distinct("card_id").alias("n_cards"),
            *payment_totals(),
        )
    )


def payment_totals() -> list[Column]:
    """Return aggregate expressions for exact passenger and amount totals, treating nulls as zero."""
    return [
        expr("coalesce(sum(passengers), 0) AS total_passengers"),
        expr("CAST(coalesce(sum(amount), 0) AS decimal(28,4)) AS total_amount"),
    ]


def _read_feed_batches(inputs: Inputs, table_name: str) -> list[DataFrame]:
    return batches.split_by_range(
        inputs.table(table_name), "received_at", inputs.run.batches
    )

"""Jobs that apply the warehouse design to data exported from the models' tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from modelyard.operators import conforming, landing, policies, snapshots, targets
from modelyard.operators import exports as export_rows
from modelyard.operators.grain import ENTITY_KEY, SNAPSHOT_KEY, TABLE_KEY
from modelyard.plans.inputs import Inputs
from modelyard.reporting import log_rows
from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import materialize
from modelyard.sinks import warehouse
from modelyard.sinks.warehouse import BRONZE, CONFORMED, PARTITIONED, REFINED, SILVER
from modelyard.sinks.workspace import Workspace
from modelyard.sources import batches

logger = logging.getLogger(__name__)


def land_bronze_snapshots(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Ingest exported snapshots into the bronze layer, quarantine invalid rows and return the landed cells."""
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    exports = inputs.table("table_exports")
    tables = inputs.table("dict_tables")
    warehouse.land_snapshots(workspace.store(BRONZE), exports, tables, workspace.run_id)
    return landing.landed_cells(workspace.read(BRONZE, "rows"))


def bronze_contract_drift(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Check every exported snapshot against the bronze schema contract for missing and unexpected fields."""
    inputs = Inputs(spark, data_dir, run)
    return landing.contract_drift(
        inputs.table("table_exports"), targets.bronze_fields(inputs.columns)
    )


def conform_entity_values(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Cast each entity's exports to its target types, persist them and return every value, flagging failed casts."""
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    typed_rows = conforming.cast_rows(
        inputs.table("table_exports"), targets.target_types(inputs.attributes)
    )
    workspace.store(CONFORMED).publish(
        workspace.run_id, {"rows": typed_rows}, workspace.scope()
    )
    values = workspace.read(CONFORMED, "rows").select(
        "row_id", *ENTITY_KEY, "failed_attributes", inline("values")
    )
    value_columns = (
        "int_value",
        "number_value",
        "bool_value",
        "time_value",
        "text_value",
    )
    cast_failed_expr = "array_contains(failed_attributes, attribute) AS cast_failed"
    return values.selectExpr(
        "row_id",
        "attribute",
        *ENTITY_KEY,
        "target_type",
        *value_columns,
        cast_failed_expr,
    )


def write_partitioned_entities(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Write each entity's exports partitioned by month or quarter per its load plan, and count rows per partition.

    An entity whose planned partition column is not temporal is written unpartitioned, with a warning.
    """
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    target_types = targets.target_types(inputs.attributes)
    with workspace.store(PARTITIONED).new_version(
        workspace.run_id, workspace.scope()
    ) as draft:
        draft.replace(
            layouts=conforming.partition_layouts(_load_plans(inputs), target_types)
        )
        layouts = draft.read("layouts")
        rows = conforming.with_partition_value(inputs.table("table_exports"), layouts)
        draft.replace(rows=rows.hint("rebalance", "layout", "partition_value"))
        non_temporal_layouts = layouts.filter(
            col("layout") == conforming.NOT_TEMPORAL
        ).drop("layout")
        log_rows(
            logger,
            logging.WARNING,
            "Partition columns that hold no dates",
            non_temporal_layouts,
            draft.path("layouts"),
        )
    return (
        workspace.read(PARTITIONED, "rows")
        .groupBy(*ENTITY_KEY, "partition_value", "partition_column", "layout")
        .agg(count("*").alias("n_rows"))
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Diff each table's consecutive snapshots on its inferred primary key to derive inserts, updates and deletes."""
    inputs = Inputs(spark, data_dir, run)
    return snapshots.diff_snapshots(inputs.table("table_exports"), inputs.primary_keys)


def load_entities_by_plan(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load each exported table in batches using its entity's history policy and return the silver rows."""
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    plans = materialize(_load_plans(inputs))
    for batch in batches.split_by_range(
        inputs.table("table_exports"), "snapshot_at", run.batches
    ):
        warehouse.load_by_policy(
            workspace.store(SILVER), batch, plans, workspace.run_id
        )
    unplanned_tables = (
        workspace.read(SILVER, "tables").filter("NOT planned").select(*TABLE_KEY)
    )
    log_rows(
        logger, logging.WARNING, "Exported tables without a plan", unplanned_tables
    )
    return workspace.read(SILVER, "rows").selectExpr(
        "row_id",
        *TABLE_KEY,
        "history_strategy",
        "key_value",
        "snapshot_at AS valid_from",
        "valid_to",
    )


def load_warehouse_end_to_end(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Load exports through the bronze layer into typed tables with history, and reconcile row counts.

    Returns one row per exported snapshot. Each layer is published atomically. Rerunning with the
    same ``run_id`` and ``output_dir`` reuses completed layers and builds the remaining ones.
    """
    inputs = Inputs(spark, data_dir, run)
    workspace = Workspace(spark, run)
    exports = inputs.table("table_exports")
    bronze_store = workspace.store(BRONZE)
    refined_store = workspace.store(REFINED)
    if not (run.run_id and bronze_store.version_of(workspace.run_id)):
        warehouse.land_snapshots(
            bronze_store, exports, inputs.table("dict_tables"), workspace.run_id
        )
    bronze_rows = workspace.read(BRONZE, "rows")
    refined_version = run.run_id and refined_store.version_of(workspace.run_id)
    # Also rebuild the layer if it was written by a release that did not store key counts.
    if not (refined_version and "key_counts" in refined_version.rows):
        landed_rows = bronze_rows.filter(col("zone") == landing.LANDED)
        tables = exports.select(*TABLE_KEY).distinct()
        target_types = targets.target_types(inputs.attributes)
        warehouse.refine(
            refined_store,
            landed_rows,
            tables,
            _load_plans(inputs),
            target_types,
            workspace.run_id,
        )

    plans = workspace.read(REFINED, "tables")
    key_counts = workspace.read(REFINED, "key_counts")
    log_rows(
        logger,
        logging.WARNING,
        "Exported tables without a plan",
        plans.filter("NOT planned").select(*TABLE_KEY),
    )
    reconciliation = landing.reconcile_row_counts(
        bronze_rows, plans, key_counts, workspace.read(REFINED, "rows")
    )
    return reconciliation.join(
        exports.select(*SNAPSHOT_KEY).distinct(), list(SNAPSHOT_KEY), "left_semi"
    )


def _load_plans(inputs: Inputs) -> DataFrame:
    """Return load plans for the small subset of entities that have exports."""
    exported_entities = (
        export_rows.with_entity(inputs.table("table_exports"))
        .select(*ENTITY_KEY)
        .distinct()
    )
    return policies.load_plans(
        inputs.entities, inputs.attributes, inputs.run.rules
    ).join(exported_entities, list(ENTITY_KEY))

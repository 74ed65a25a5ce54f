"""Jobs that replay an input table through a streaming writer and return the resulting state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, count_if, expr

from modelyard.functions import tmdl
from modelyard.operators import catalog, landing
from modelyard.operators.catalog import Catalog
from modelyard.operators.grain import MODEL_KEY
from modelyard.plans.inputs import Inputs
from modelyard.plans.routes import payment_totals
from modelyard.run import DEFAULT_RUN, Run
from modelyard.scratch import materialize
from modelyard.sinks.routes import PAYMENTS, ROUTE_HISTORY, USAGE
from modelyard.sinks.warehouse import BRONZE
from modelyard.sinks.workspace import Workspace
from modelyard.streaming import writers
from modelyard.streaming.replay import WriterFactory, replay_as_stream

LATE_ARRIVAL_THRESHOLD = "INTERVAL 24 HOURS"


def stream_catalog_extraction(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Extract catalog rows from a stream of model files and return file and row counts per model."""
    workspace = _replay_input_table(
        Inputs(spark, data_dir, run), "model_files", writers.extract_catalog
    )
    read_relation = partial(workspace.read, writers.STREAMING_CATALOG)
    file_stats_df = (
        read_relation("files")
        .groupBy(*MODEL_KEY)
        .agg(
            count("*").alias("n_files"),
            count_if("unreadable").alias("n_unreadable"),
            bool_or(tmdl.is_relationships_file(col("rel_path"))).alias(
                "has_relationships"
            ),
        )
    )
    return file_stats_df.join(
        catalog.count_rows_per_model(Catalog(*map(read_relation, Catalog._fields))),
        list(MODEL_KEY),
        "left",
    ).fillna(0)


def stream_unpack_queue(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stream source files and return the queue of models that must be unpacked again."""
    inputs = Inputs(spark, data_dir, run)
    writer_factory = partial(
        writers.queue_unpacking, signed_folders=materialize(inputs.signed_folders)
    )
    return writers.read_unpack_queue(
        _replay_input_table(inputs, "source_files", writer_factory)
    )


def stream_entity_design(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Update each entity's key, partition column and history signal from a stream of catalog columns."""
    return writers.read_streaming_design(
        _replay_input_table(
            Inputs(spark, data_dir, run), "dict_columns", writers.maintain_design
        )
    )


def stream_bronze_landing(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Stream exported rows into the bronze layer exactly once and return the load report for each snapshot."""
    inputs = Inputs(spark, data_dir, run)
    workspace = _replay_input_table(
        inputs,
        "table_exports",
        partial(writers.land_exports, tables=inputs.table("dict_tables")),
    )
    return landing.load_report(workspace.read(BRONZE, "rows"))


def stream_usage_append(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Append streamed payments, including late arrivals, and return totals by month and route."""
    workspace = _replay_input_table(
        Inputs(spark, data_dir, run),
        "route_usage",
        writers.append_payments,
        ordered_by="received_at",
    )
    n_late = expr(
        f"count_if(received_at > used_at + {LATE_ARRIVAL_THRESHOLD}) AS n_late"
    )
    grouped_payments = workspace.read(USAGE, "facts").groupBy(
        PAYMENTS.month, "route_id"
    )
    return grouped_payments.agg(
        count("*").alias("n_payments"), n_late, *payment_totals()
    )


def stream_route_history(
    spark: SparkSession, data_dir: str, run: Run = DEFAULT_RUN
) -> DataFrame:
    """Maintain and return each route's version history from a stream of out-of-order changes."""
    workspace = _replay_input_table(
        Inputs(spark, data_dir, run), "route_changes", writers.maintain_route_history
    )
    return workspace.read(ROUTE_HISTORY, "versions")


def _replay_input_table(
    inputs: Inputs,
    table: str,
    writer_factory: WriterFactory,
    ordered_by: str | None = None,
) -> Workspace:
    workspace = Workspace(inputs.spark, inputs.run)
    replay_as_stream(inputs.table(table), workspace, table, writer_factory, ordered_by)
    return workspace

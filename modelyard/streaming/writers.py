"""Streaming writers that load input rows into the tables of a workspace.

Each writer factory takes a streaming DataFrame from any source and returns a writer; the caller sets the
trigger and starts it. Late data is always accepted, so there are no watermarks. State between
micro-batches is kept in the stored tables instead of a state store, which would grow without bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from modelyard.operators import catalog, entities, extraction, inventory, keys, policies
from modelyard.operators.grain import ATTRIBUTE_KEY, ENTITY_KEY, MODEL_KEY
from modelyard.scratch import checkpoint, materialize
from modelyard.sinks import increments, warehouse
from modelyard.sinks.dictionaries import EXTRACTED_RELATIONS
from modelyard.sinks.routes import PAYMENTS, ROUTE_CHANGES, ROUTE_HISTORY, USAGE
from modelyard.sinks.workspace import Workspace
from modelyard.sources import schemas
from modelyard.sources.filesystem import FileSystem
from modelyard.sources.store import StoreLayout, DatasetSpec, VersionedStore
from modelyard.sources.tables import create_empty_df

STREAMING_CATALOG = StoreLayout(
    "arrived_catalog",
    {
        **EXTRACTED_RELATIONS,
        "files": DatasetSpec(f"{schemas.MODEL}, rel_path string, unreadable boolean"),
    },
    key_schema=schemas.MODEL,
    incremental=True,
)

_ENTITY = "area string, entity string"
_KEY_RANK = "struct<priority: int, attribute: string, model: string, untyped: boolean, type_canon: string>"
STREAMING_DESIGN = StoreLayout(
    "live_design",
    {
        "attributes": DatasetSpec(f"{_ENTITY}, attribute string"),
        "signals": DatasetSpec(
            f"{_ENTITY}, n_rows bigint, n_attributes bigint, best_rank {_KEY_RANK}, partition_column string, "
            "has_validity boolean, has_audit boolean"
        ),
    },
    key_schema=_ENTITY,
    incremental=True,
)

_QUERY_ID_PROPERTY = "sql.streaming.queryId"
_UNPACK_QUEUE = "unpack_queue"
_QUEUE_SCHEMA = f"{schemas.MODEL}, state string, file_path string, size_bytes bigint, mtime_ns bigint"


def extract_catalog(model_files: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Append each incoming file's rows to :data:`STREAMING_CATALOG` and record the file, even if unreadable.

    Each file is expected to arrive only once. Use a catalog refresh for models that are unpacked again.
    """
    rules = workspace.run.rules

    def append_batch(store: VersionedStore, batch: DataFrame, batch_id: str) -> None:
        parsed_df = materialize(
            extraction.parse_files(batch, rules).drop("n_measure_headers")
        )
        with store.new_version(batch_id) as pending:
            pending.append(
                files=parsed_df, **extraction.build_catalog(parsed_df, rules)._asdict()
            )

    return _create_idempotent_batch_writer(
        model_files, workspace, STREAMING_CATALOG, append_batch
    )


def queue_unpacking(
    source_files: DataFrame, workspace: Workspace, signed_folders: DataFrame
) -> DataStreamWriter:
    """Queue incoming sources whose folders must be unpacked again. Read the queue with :func:`read_unpack_queue`."""
    changes = inventory.detect_changes(inventory.sources(source_files), signed_folders)
    queued_df = changes.filter("action = 'unpack'").select(
        *MODEL_KEY, "state", "file_path", "size_bytes", "mtime_ns"
    )
    return (
        _create_checkpointed_writer(queued_df, workspace, _UNPACK_QUEUE)
        .format("parquet")
        .option("path", _get_queue_path(workspace))
    )


def read_unpack_queue(workspace: Workspace) -> DataFrame:
    """Read the entries queued so far by :func:`queue_unpacking`."""
    spark = workspace.spark
    path = _get_queue_path(workspace)
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, _QUEUE_SCHEMA)
    return spark.read.schema(_QUEUE_SCHEMA).parquet(path)


def maintain_design(columns: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Upsert each entity's signals into :data:`STREAMING_DESIGN`. Read them with :func:`read_streaming_design`.

    Merging signals is order-independent, so earlier input is never reprocessed. A batch needs only the stored
    row for each affected entity, plus the list of known attributes to count the new ones.
    """
    rules = workspace.run.rules
    attributes_df = entities.as_attributes(
        catalog.normalize_columns(columns, rules), rules
    )
    return _create_idempotent_batch_writer(
        policies.with_signals(attributes_df, rules),
        workspace,
        STREAMING_DESIGN,
        _merge_signals,
    )


def read_streaming_design(workspace: Workspace) -> DataFrame:
    """Return each entity's key, partition column and history signal, based on the columns processed so far."""
    return workspace.read(STREAMING_DESIGN, "signals").select(
        *ENTITY_KEY,
        "n_rows",
        "n_attributes",
        *keys.describe_key(col("best_rank")),
        "partition_column",
        policies.history_signal().alias("history_signal"),
    )


def land_exports(
    exports: DataFrame, workspace: Workspace, tables: DataFrame
) -> DataStreamWriter:
    """Validate exported rows against the catalog's ``tables``, then load or quarantine each exactly once."""

    def ingest_batch(store: VersionedStore, batch: DataFrame, batch_id: str) -> None:
        warehouse.land_new_rows(store, batch, tables, batch_id)

    return _create_idempotent_batch_writer(
        exports, workspace, warehouse.BRONZE, ingest_batch
    )


def append_payments(payments: DataFrame, workspace: Workspace) -> DataStreamWriter:
    """Append each payment to the month-partitioned table exactly once, however late it or its duplicates arrive."""

    def append_batch(store: VersionedStore, batch: DataFrame, batch_id: str) -> None:
        increments.append_facts(store, batch, PAYMENTS, batch_id)

    return _create_idempotent_batch_writer(payments, workspace, USAGE, append_batch)


def maintain_route_history(
    changes: DataFrame, workspace: Workspace
) -> DataStreamWriter:
    """Keep each route's version history consistent after every batch, even if changes arrive out of order."""

    def merge_batch(store: VersionedStore, batch: DataFrame, batch_id: str) -> None:
        increments.merge_versions(store, batch, ROUTE_CHANGES, batch_id)

    return _create_idempotent_batch_writer(
        changes, workspace, ROUTE_HISTORY, merge_batch
    )


def _get_queue_path(workspace: Workspace) -> str:
    return f"{workspace.root}/{workspace.own(_UNPACK_QUEUE)}"


def _merge_signals(store: VersionedStore, batch: DataFrame, batch_id: str) -> None:
    signal_aggs = policies.combined_signals()
    per_attribute_df = checkpoint(batch.groupBy(*ATTRIBUTE_KEY).agg(*signal_aggs))
    with store.new_version(
        batch_id, scope=per_attribute_df.select(*ENTITY_KEY).distinct()
    ) as pending:
        existing_df = pending.stored("attributes").withColumn("n_attributes", lit(0))
        incoming_df = per_attribute_df.join(
            existing_df, list(ATTRIBUTE_KEY), "left"
        ).fillna(1, ["n_attributes"])
        pending.append(attributes=incoming_df.filter("n_attributes = 1"))
        combined_df = pending.stored("signals").unionByName(
            incoming_df.drop("attribute")
        )
        pending.replace(
            signals=combined_df.groupBy(*ENTITY_KEY).agg(
                F.sum("n_attributes").alias("n_attributes"), *signal_aggs
            )
        )


def _create_checkpointed_writer(
    stream_df: DataFrame, workspace: Workspace, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", f"{workspace.root}/checkpoints/{workspace.own(name)}"
    )


def _create_idempotent_batch_writer(
    stream_df: DataFrame,
    workspace: Workspace,
    layout: StoreLayout,
    publish: Callable[[VersionedStore, DataFrame, str], None],
) -> DataStreamWriter:
    """Create a writer that skips already published batches, since Spark can rerun the last batch on restart.

    Each version records its batch ID, which includes the query ID because a new checkpoint restarts numbering at zero.
    """
    store = workspace.store(layout)

    def publish_once(batch: DataFrame, epoch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        if query_id is None:
            raise RuntimeError(
                "The id of the streaming query is out of reach; leave PYSPARK_PIN_THREAD on."
            )
        batch_id = f"stream-{query_id}-batch-{epoch_id}"
        if store.version_of(batch_id) is None:
            publish(store, batch, batch_id)

    return _create_checkpointed_writer(stream_df, workspace, layout.name).foreachBatch(
        publish_once
    )

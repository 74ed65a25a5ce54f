"""Replay a stored table as a series of micro-batches, so backfills use the same code as live streams."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lpad, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from modelyard.scratch import materialize
from modelyard.sinks.workspace import Workspace
from modelyard.sources.batches import build_range_predicates
from modelyard.sources.filesystem import FileSystem

WriterFactory = Callable[[DataFrame, Workspace], DataStreamWriter]


def replay_as_stream(
    df: DataFrame,
    workspace: Workspace,
    name: str,
    writer_factory: WriterFactory,
    ordered_by: str | None = None,
) -> None:
    """Stream ``df`` unchanged into the writer from ``writer_factory``, blocking until all rows are stored.

    Batches are staged in ``feeds/<name>/outbox`` and moved to the inbox one at a time while the stream
    is idle, so each becomes one micro-batch regardless of its file count. With ``ordered_by``, batches are
    consecutive ranges of that column; otherwise rows are assigned by hash. A later call first resumes any
    interrupted replay, then streams the rows added to the table since.
    """
    spark = workspace.spark
    feed_dir = f"{workspace.root}/feeds/{workspace.own(name)}"
    outbox = f"{feed_dir}/outbox"
    inbox = f"{feed_dir}/inbox"
    fs = FileSystem(spark, feed_dir)

    def process_inbox() -> None:
        stream_df = spark.readStream.schema(df.schema).parquet(
            inbox, recursiveFileLookup=True
        )
        writer_factory(stream_df, workspace).trigger(
            availableNow=True
        ).start().awaitTermination()

    def replay_staged_batches(replay_id: str) -> None:
        for batch_dir in fs.names(f"{outbox}/{replay_id}"):
            fs.rename(
                f"{outbox}/{replay_id}/{batch_dir}", f"{inbox}/{replay_id}-{batch_dir}"
            )
            process_inbox()

    if fs.names(inbox):
        process_inbox()
    for replay_id in fs.names(outbox):
        replay_staged_batches(replay_id)

    new_df = df
    if fs.names(inbox):
        new_df = materialize(
            df.exceptAll(
                spark.read.schema(df.schema).parquet(inbox, recursiveFileLookup=True)
            )
        )
    replay_id = uuid.uuid4().hex
    batched_df = new_df.withColumn(
        "delivery", _assign_batch_id(new_df, ordered_by, workspace.run.batches)
    )
    batched_df.write.parquet(f"{feed_dir}/pending-{replay_id}", partitionBy="delivery")
    fs.make_folder(inbox)
    fs.make_folder(outbox)
    fs.rename(f"{feed_dir}/pending-{replay_id}", f"{outbox}/{replay_id}")
    replay_staged_batches(replay_id)


def _assign_batch_id(df: DataFrame, ordered_by: str | None, n_batches: int) -> Column:
    if ordered_by is None:
        batch_index = pmod(xxhash64(*df.columns), lit(n_batches))
    else:
        predicates = build_range_predicates(df, ordered_by, n_batches)
        batch_index = coalesce(
            *(when(predicate, index) for index, predicate in enumerate(predicates))
        )
    return lpad(batch_index.cast("string"), len(str(n_batches)), "0")

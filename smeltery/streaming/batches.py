"""Helpers for processing micro-batches with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from smeltery.plans.segments.model import ModelStore
from smeltery.sources.tables import Table

Target = Table | ModelStore
BatchHandler = Callable[[DataFrame, int], object]

# A partition is compacted once more batches than this have added files to it.
MOST_BATCHES_PER_PARTITION = 100


def start(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    target: Target,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The checkpoint is stored under the target's path, so they share a lifecycle."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{target.path}/checkpoint"
    )
    return writer.foreachBatch(batch_handler).trigger(**trigger).start()


def await_query(query: StreamingQuery) -> None:
    """Block until the query terminates, and raise if it failed."""
    query.awaitTermination()


def get_pending_progress(target: Target, batch_id: int) -> dict | None:
    """Return the progress to publish with a batch, or None if the batch was committed before a restart."""
    last_batch_id = target.progress().get("batch_id", -1)
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"{target.path} holds batch {last_batch_id}, but its checkpoint is back at batch {batch_id}"
        )
    return {"batch_id": batch_id} if batch_id > last_batch_id else None


def append_once(table: Table, rows: DataFrame, batch_id: int) -> None:
    """Append a batch idempotently, then compact the table as needed to limit small files."""
    if progress := get_pending_progress(table, batch_id):
        table.append(rows, progress)
    if table.layout:
        table.compact(MOST_BATCHES_PER_PARTITION)
    else:
        table.merge_writes(MOST_BATCHES_PER_PARTITION)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires the ``update`` output mode.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines duplicates
    before the shuffle, and a row is new as long as its earliest and latest batch timestamps are equal.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )

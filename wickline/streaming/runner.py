"""Run streaming queries with checkpoints stored in the job's workspace."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from wickline.settings import Pace
from wickline.sources.compaction import compact_days
from wickline.sources.folders import checkpoint
from wickline.sources.journal import Journal
from wickline.sources.plain_tables import Write
from wickline.sources.workspace import Workspace

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], list[Write]]

COMPACT_EVERY_SECONDS = 3600


def get_committed_batch_count(journal: Journal) -> int:
    return journal.notes.get("batches", 0)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    journal: Journal,
    batch_handler: BatchHandler,
    after_batch: Callable[[], None] = lambda: None,
) -> DataStreamWriter:
    """Build a writer that commits `batch_handler`'s writes per batch, then calls `after_batch`.

    Spark replays the last micro-batch on restart. The journal records whether it was committed, so
    each batch is applied exactly once and its handler sees the table state from the previous batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with journal.lock:
            journal.catch_up()
            committed_count = get_committed_batch_count(journal)
            if committed_count not in (batch_id, batch_id + 1):
                raise RuntimeError(
                    f"The stream is at batch {batch_id}, but its outputs at {committed_count}"
                )
            if committed_count == batch_id:
                # Checkpoint the batch so it is read and computed once even if the handler reuses it.
                writes = batch_handler(checkpoint(batch_df), batch_id)
                journal.commit(writes, writer="stream", batches=batch_id + 1)
        after_batch()

    return stream_df.writeStream.foreachBatch(process_batch)


def build_parquet_stream_writer(stream_df: DataFrame, path: str) -> DataStreamWriter:
    """Build a writer that appends a stream to a Parquet table with exactly-once semantics."""
    return stream_df.writeStream.format("parquet").option("path", path)


def run_streams(workspace: Workspace, pace: Pace, **writers: DataStreamWriter) -> None:
    """Run the named queries until they terminate. If one fails, stop the others.

    While they run, this thread compacts their internal tables' closed daily partitions between
    micro-batches.
    """
    trigger = {"availableNow": True}
    if pace.every_seconds:
        trigger = {"processingTime": f"{pace.every_seconds} seconds"}
    active_queries, last_compacted_at = [], time.monotonic()
    try:
        for name, writer in writers.items():
            checkpoint_path = workspace.path(f"progress/{name}")
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
            )
        while active_queries := [
            query for query in active_queries if not query.awaitTermination(1)
        ]:
            if (
                pace.every_seconds
                and time.monotonic() - last_compacted_at > COMPACT_EVERY_SECONDS
            ):
                for journal in workspace.journals.values():
                    for day in compact_days(journal):
                        log.info("%s", day)
                last_compacted_at = time.monotonic()
    finally:
        for query in active_queries:
            query.stop()

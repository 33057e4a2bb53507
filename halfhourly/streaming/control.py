"""Helpers for starting and awaiting streaming queries."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfhourly.storage.folder import Folder


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint_path: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that resumes from ``checkpoint_path``.

    An ``interval`` such as ``"1 minute"`` sets a processing-time trigger. Without one, the query
    processes all available input and stops, which suits scheduled jobs.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def for_each_batch(
    writer: DataStreamWriter, handler: Callable[[DataFrame], None]
) -> StreamingQuery:
    """Start a query that calls ``handler`` per micro-batch. Interrupted batches are replayed."""

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        handler(batch)

    return writer.foreachBatch(process_batch).start()


def for_each_named_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    interval: str | None,
    handler: Callable[[DataFrame, str], object],
) -> StreamingQuery:
    """Start a query that passes ``handler`` each micro-batch and its unique, replay-stable name."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            Folder(batch.sparkSession, checkpoint_path).read_text("metadata")
        )["id"]
        handler(batch, f"{query_id}-{batch_id}")

    return (
        create_checkpointed_writer(stream_df, checkpoint_path, interval)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def read_once(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across jobs. Blocks lost with an executor are recomputed."""
    batch.persist()
    try:
        batch.count()
        yield
    finally:
        batch.unpersist()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()

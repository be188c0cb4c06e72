"""Helpers for starting and awaiting streaming queries.

Each ``start_*`` job takes a trigger interval, ``every``. If omitted, the job processes the available
input and stops; otherwise it keeps running at that interval. Both modes resume from the checkpoint.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tidewatt.sources.partitioned import Batch


def start(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    """Start a streaming query from ``writer`` with its own checkpoint location."""
    writer = writer.option("checkpointLocation", checkpoint)
    if every is None:
        return writer.trigger(availableNow=True).start()
    interval_ms = every // timedelta(milliseconds=1)
    return writer.trigger(processingTime=f"{interval_ms} milliseconds").start()


def start_foreach_batch(
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_handler``, which must be idempotent because batches can be retried."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_handler(batch_df, Batch.of(batch_df, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(writer, checkpoint, every)


def drain(*queries: StreamingQuery) -> None:
    """Wait for each running query, in order, to process all available input."""
    for query in queries:
        query.processAllAvailable()


def finish(*queries: StreamingQuery) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()

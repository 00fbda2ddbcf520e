"""Start streaming queries that resume from checkpoints in the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from newsrank.sources.scratch import scratch_scope
from newsrank.sources.warehouse import Warehouse

# The partition column of the tables that streams append to.
BATCH_COLUMN = "batch"


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch of new or updated rows.

    On restart, Spark replays the uncommitted batch with the same batch ID and the same rows,
    so `process_batch` must be idempotent.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch_with_cleanup)
        .option("checkpointLocation", warehouse.path("streams", name))
        .trigger(**trigger)
        .start()
    )

"""Start streaming queries that write their micro-batches to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clipmill.sources.tables import Warehouse


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    checkpoint_name: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, label)`` per micro-batch, resuming from the named checkpoint.

    ``every`` is the trigger interval, such as ``"1 minute"``. With ``None``, the query processes
    all available input and stops. A batch that Spark replays after a failure gets the same label,
    so table writes that use the label are committed exactly once.
    """

    def write_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_labelled_batch)
        .option("checkpointLocation", warehouse.path(f"checkpoints/{checkpoint_name}"))
        .trigger(**trigger)
        .start()
    )

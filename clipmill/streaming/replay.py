"""Replay historical rows through a streaming job to backfill its tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from clipmill.sources import folders

NUM_DELIVERIES = 3
IMMEDIATE_TRIGGER = "0 seconds"


def delivery_number(df: DataFrame, arrival: Column) -> Column:
    """Return each row's bucket index among ``NUM_DELIVERIES`` buckets of roughly equal size.

    ``arrival`` must be a numeric column that increases with arrival order.
    """
    quantiles = [i / NUM_DELIVERIES for i in range(1, NUM_DELIVERIES)]
    boundaries = df.agg(percentile_approx(arrival, quantiles, 100)).first()[0] or []
    return sum(((arrival > boundary).cast("int") for boundary in boundaries), lit(0))


class ReplaySource:
    """A file stream source that replays a table's rows, unchanged, in ``arrival_col`` order."""

    def __init__(self, df: DataFrame, arrival_col: str) -> None:
        self._spark = df.sparkSession
        self._root = folders.new_scratch_folder(self._spark, "feed")
        deliveries_df = df.withColumn("delivery", delivery_number(df, col(arrival_col)))
        deliveries_df.write.partitionBy("delivery").parquet(f"{self._root}/waiting")
        folders.make_folder(self._spark, f"{self._root}/delivered")
        self.stream = (
            self._spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", "true")
            .parquet(f"{self._root}/delivered")
        )

    def deliver(self, delivery_index: int) -> None:
        """Atomically move one delivery partition into the stream's input folder."""
        partition_path = f"{self._root}/waiting/delivery={delivery_index}"
        if folders.exists(self._spark, partition_path):
            folders.rename(
                self._spark, partition_path, f"{self._root}/delivered/{delivery_index}"
            )


def replay(
    start_query: Callable[..., StreamingQuery], *deliver_fns: Callable[[int], None]
) -> None:
    """Replay all deliveries through a job. ``start_query`` takes the trigger interval as ``every``.

    The query is stopped before the last delivery and then restarted, so a backfill also exercises
    checkpoint recovery.
    """
    query = start_query(every=IMMEDIATE_TRIGGER)
    try:
        for delivery_index in range(NUM_DELIVERIES - 1):
            for deliver in deliver_fns:
                deliver(delivery_index)
            query.processAllAvailable()
    finally:
        query.stop()
    for deliver in deliver_fns:
        deliver(NUM_DELIVERIES - 1)
    start_query(every=None).awaitTermination()

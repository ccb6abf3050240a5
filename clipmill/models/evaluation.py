"""Compute and record model evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, inline, lit, sqrt, struct

from clipmill.schemas import DOUBLE, TEXT, TIMESTAMP, UTC_NOW, TableSpec
from clipmill.sources.tables import Warehouse

logger = logging.getLogger(__name__)

MODEL_METRICS = TableSpec(
    "model_metrics",
    dict(model=TEXT, metric=TEXT, value=DOUBLE, measured_at=TIMESTAMP),
    defaults=dict(measured_at=UTC_NOW),
)


def report_metrics(
    warehouse: Warehouse, model_name: str, predictions: DataFrame, **metrics: Column
) -> None:
    """Compute aggregates over held-out rows, log them and append them to ``model_metrics``."""
    values = predictions.agg(
        *(m.cast(DOUBLE).alias(name) for name, m in metrics.items())
    ).first()
    logger.info("%s: %s", model_name, values.asDict())
    rows = (
        struct(lit(name).alias("metric"), lit(value).cast(DOUBLE).alias("value"))
        for name, value in values.asDict().items()
    )
    metrics_df = warehouse.spark.range(1, numPartitions=1).select(inline(array(*rows)))
    warehouse[MODEL_METRICS].append(metrics_df.withColumn("model", lit(model_name)))


def root_mean_square(error: Column) -> Column:
    return sqrt(avg(error * error))

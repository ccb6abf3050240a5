"""Lineage truncation that tolerates executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clipmill.sources.folders import new_scratch_folder, temporary_folder

# Holds the current job's folder for intermediate tables. Thread-local to isolate concurrent jobs.
STEPS_PROPERTY = "clipmill.stepsFolder"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet in the shared folder and reading them back.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics.
    """
    return _write_and_reload(rows, _new_step_folder(rows.sparkSession))


def materialize_result(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables.

    Cleanup runs even if the job fails. Calls can be nested: an inner job's result is an
    intermediate table of the outer job.
    """
    sc = spark.sparkContext
    result_folder = _new_step_folder(spark)
    outer_steps_folder = sc.getLocalProperty(STEPS_PROPERTY)
    with temporary_folder(spark, "steps") as steps_folder:
        sc.setLocalProperty(STEPS_PROPERTY, steps_folder)
        try:
            return _write_and_reload(job(), result_folder)
        finally:
            sc.setLocalProperty(STEPS_PROPERTY, outer_steps_folder)


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` into a temporary table that is deleted when the context exits."""
    with temporary_folder(rows.sparkSession, "step") as folder:
        yield _write_and_reload(rows, folder)


def materialize_and_measure(rows: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return the materialized ``rows``, followed by the ``metrics`` computed in the same pass."""
    observation = Observation()
    named_metrics = {f"measure{index}": metric for index, metric in enumerate(metrics)}
    materialized = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in named_metrics.items()))
    )
    values = observation.get
    return materialized, *(values[name] for name in named_metrics)


def _new_step_folder(spark: SparkSession) -> str:
    steps_folder = spark.sparkContext.getLocalProperty(STEPS_PROPERTY)
    return (
        f"{steps_folder}/step-{uuid.uuid4().hex}"
        if steps_folder
        else new_scratch_folder(spark, "step")
    )


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)

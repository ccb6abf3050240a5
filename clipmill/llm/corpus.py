"""Input readers for the text operators, and helpers for running their NumPy code on Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    sha2,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipmill.llm.arrays import iter_bounded_slices, sizes_to_offsets, find_run_offsets
from clipmill.operators.lineage import (
    materialize,
    materialize_and_measure,
    materialize_result,
)
from clipmill.session import session_settings

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time, sized so intermediate arrays stay in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead counted toward the slice size, in addition to the text.
ROW_BYTES = 256

# Lower than Spark's 64 MB default: a task and its Python worker hold several copies of each batch.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 << 20

# Once a step is materialized as a table, its shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items to exclude from training: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the chat turns: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def digest(data: Column) -> Column:
    """Return a 128-bit hash of a string or binary column for equality comparisons."""
    return unhex(substring(sha2(data, 256), 1, 32))


def in_fold(id_col: str, fold: int, folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``folds`` equals ``fold``. False for null ids."""
    return (crc32(col(id_col).cast("string")) % folds).eqNullSafe(fold)


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    schema: pa.Schema,
    func: Callable[[pa.Array], Sequence[Any]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` receives the string or binary values of ``input_col``, which must not be null, in
    slices of about ``slice_bytes`` bytes. It returns one sequence per field.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in iter_bounded_slices(
                pc.binary_length(values).to_numpy() + ROW_BYTES, slice_bytes
            ):
                columns = map(pa.array, func(values[row_slice]), schema.types)
                yield pa.StructArray.from_arrays(list(columns), fields=list(schema))
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    udf = arrow_udf(process_batches, from_arrow_schema(schema)).asNondeterministic()
    result_col = get_unused_column_name(
        df.withColumns(dict.fromkeys(schema.names, lit(0))), "result"
    )
    return (
        df.withColumn(result_col, udf(input_col))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, declaring its output with an Arrow schema."""

    def process_batches(batches: Batches) -> Batches:
        yield from func(batches)
        _release_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_batches, from_arrow_schema(schema))


def _release_memory() -> None:
    """Release unused memory to the OS.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain
    their peak allocation.
    """
    for pool in pa.default_memory_pool(), pa.system_memory_pool():
        pool.release_unused()


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has already configured it.

    The setting is not restored afterward because Spark only reads it at execution time.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def rebatch_by_group(
    batches: Batches, key: str, sized_by: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by an integer ``key`` on group boundaries. Group sizes must be bounded.

    Yields batches of complete groups, with about ``size`` bytes in the ``sized_by`` column, along
    with their group offsets.
    """

    def split_batch(rows: pa.RecordBatch, group_offsets: np.ndarray) -> Iterator:
        byte_offsets = sizes_to_offsets(pc.binary_length(rows[sized_by]).to_numpy())
        for group_slice in iter_bounded_slices(
            np.diff(byte_offsets[group_offsets]), size
        ):
            offsets = group_offsets[group_slice.start : group_slice.stop + 1]
            yield rows[offsets[0] : offsets[-1]], offsets - offsets[0]

    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_offsets = find_run_offsets(rows[key].to_numpy())
        yield from split_batch(rows, group_offsets[:-1])
        pending = [rows[group_offsets[-2] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and clean up its shuffle files to free disk space."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Like ``materialize_step`` for the result of ``job``, then delete its intermediate tables."""
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        return materialize_result(spark, job)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Like ``materialize_step``, but also return aggregate metrics computed in the same pass."""
    with session_settings(df.sparkSession, SHUFFLE_CLEANUP_CONF):
        return materialize_and_measure(df, *metrics)

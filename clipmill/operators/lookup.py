"""Skew-resistant many-to-one joins.

Lookup tables within the broadcast threshold are broadcast. Larger ones use a shuffle join that
salts hot keys across partitions and replicates only those keys' lookup rows. The salt is a hash
of the ``spread_by`` column, so it is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
    xxhash64,
)

from clipmill.operators.skew import find_hot_keys
from clipmill.session import parallelism

MAX_TASKS_IF_SMALL = 16


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small DataFrame so that expensive per-row work does not run in one task."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(min(num_cores, MAX_TASKS_IF_SMALL))
        if fits_broadcast(rows)
        else rows
    )


def lookup_join(
    rows: DataFrame,
    lookup_tables: Mapping[str, DataFrame],
    spread_by: str,
    how: str = "left",
    hot_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_tables``, a mapping of join key to a table unique on that key.

    Hot keys are detected by counting and sampling ``rows``. If that is expensive, pass a cheaper
    DataFrame with the same keys as ``hot_in``.
    """
    shuffle_keys = [
        key for key, table in lookup_tables.items() if not fits_broadcast(table)
    ]
    # Run the shuffle joins first, before the broadcast joins widen the rows.
    for key, hot_keys in find_hot_keys(
        rows if hot_in is None else hot_in, shuffle_keys
    ).items():
        salter = _KeySalter(key, hot_keys)
        rows = salter.join(salter.spread(rows, spread_by), lookup_tables[key], how)
    for key, table in lookup_tables.items():
        if key not in shuffle_keys:
            rows = rows.join(broadcast(table), key, how)
    return rows


@contextmanager
def repeated_lookup(
    rows: DataFrame, key: str, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner ``lookup_join`` of ``rows``, for iterative algorithms.

    The rows are salted, shuffled and sorted at most once, and cached until the context exits.
    """

    @cache
    def salt_and_partition() -> tuple[_KeySalter, DataFrame]:
        salter = _KeySalter(key, find_hot_keys(rows, [key])[key])
        partitioned = (
            salter.spread(rows, spread_by)
            .repartition(parallelism(rows.sparkSession), *salter.join_columns)
            .sortWithinPartitions(*salter.join_columns)
            .persist()
        )
        cleanup.callback(partitioned.unpersist)
        return salter, partitioned

    def join(table: DataFrame) -> DataFrame:
        if fits_broadcast(table):
            return rows.join(broadcast(table), key)
        salter, partitioned = salt_and_partition()
        return salter.join(partitioned, table, "inner")

    with ExitStack() as cleanup:
        yield join


class _KeySalter:
    """Salts each hot join key value, including null, with one bucket per block of its rows."""

    def __init__(self, key: str, hot_keys: Mapping[int, int]) -> None:
        self._key = key
        self._salts_by_hash = {
            key_hash: num_blocks + 1 for key_hash, num_blocks in hot_keys.items()
        }
        self.join_columns = [key, "_salt"] if hot_keys else [key]

    def spread(self, rows: DataFrame, spread_by: str) -> DataFrame:
        return rows.withColumn(
            "_salt", pmod(xxhash64(spread_by), self._salts()).cast("int")
        )

    def join(self, salted_rows: DataFrame, table: DataFrame, how: str) -> DataFrame:
        if self._salts_by_hash:
            table = table.withColumn(
                "_salt", explode(sequence(lit(0), self._salts() - 1))
            )
        return salted_rows.join(table, self.join_columns, how).drop("_salt")

    def _salts(self) -> Column:
        hot_hashes = list(self._salts_by_hash)
        salt_counts = list(self._salts_by_hash.values())
        if not hot_hashes:
            return lit(1)
        key_hash = xxhash64(self._key)
        salt_count = map_from_arrays(lit(hot_hashes), lit(salt_counts))[key_hash]
        return when(key_hash.isin(hot_hashes), salt_count).otherwise(1)

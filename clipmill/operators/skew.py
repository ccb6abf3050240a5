"""Detection of hot keys, which have too many rows for a single task.

A *block* is a chunk of a table that one task can comfortably process. A small sample estimates how
many blocks each key fills. Sampling affects only how work is partitioned, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from clipmill.session import parallelism

# Keys with roughly this many rows or fewer are not worth splitting.
MIN_BLOCK_ROWS_SETTING = "spark.clipmill.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 10_000

BLOCKS_PER_TASK = 16
MAX_BLOCKS = 8_192
SAMPLES_PER_BLOCK = 16


def get_min_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS)))


def sample_blocks(df: DataFrame, min_blocks: int = 0) -> DataFrame:
    """Return a sorted sample of about ``SAMPLES_PER_BLOCK`` rows per block, small enough to collect."""
    spark, row_count = df.sparkSession, df.count()
    num_blocks = min(
        row_count // get_min_block_rows(spark),
        BLOCKS_PER_TASK * parallelism(spark),
        MAX_BLOCKS,
    )
    sample_size = SAMPLES_PER_BLOCK * max(num_blocks, min_blocks)
    sample = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    return sample.orderBy(*df.columns).limit(2 * sample_size)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[str, dict[int, int]]:
    """For each key column, map the ``xxhash64`` of each hot value to its estimated block count."""
    if not keys:
        return {}
    sample = sample_blocks(
        df.select(*(xxhash64(key).alias(key) for key in keys))
    ).collect()

    def estimate_block_counts(key: str) -> dict[int, int]:
        counts = Counter(row[key] for row in sample).items()
        return {
            key_hash: n // SAMPLES_PER_BLOCK
            for key_hash, n in counts
            if n >= SAMPLES_PER_BLOCK
        }

    return {key: estimate_block_counts(key) for key in keys}


def deduplicate_hot_keys(df: DataFrame, key: str, hot_in: DataFrame) -> DataFrame:
    """Drop duplicate rows from ``df``, but only for ``key`` values that are hot in ``hot_in``."""
    hot_keys = find_hot_keys(hot_in, [key])[key]
    is_hot = xxhash64(key).isin(list(hot_keys))
    return df.filter(~is_hot).union(df.filter(is_hot).distinct()) if hot_keys else df

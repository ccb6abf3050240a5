"""A Bloom filter of stored video ids that lets crawlers identify videos that are definitely new.

This is a blocked Bloom filter: a table of 64-bit words, with all bits for an id in a single word
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). It can
therefore be built with an aggregation and probed with a join, and no process has to hold the
whole filter in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from clipmill.functions.text import numeric_id
from clipmill.schemas import CRAWL_ITEMS, DIM_VIDEOS
from clipmill.sources.folders import new_scratch_folder
from clipmill.sources.tables import read_table

# Two bytes per id gives a false positive rate of about 0.4%.
IDS_PER_WORD = 4
BITS_PER_ID = 6


def write_bloom_filter(ids_df: DataFrame, filter_path: str) -> None:
    """Build a Bloom filter from a single-column DataFrame and write it to a new folder."""
    (id_column,) = ids_df.columns
    num_words = ids_df.count() // IDS_PER_WORD + 1
    (
        ids_df.groupBy(_word(id_column, num_words))
        .agg(
            bit_or(_bit_mask(id_column)).alias("bits"),
            lit(num_words).cast("bigint").alias("words"),
        )
        .sortWithinPartitions("word")
        # Delta encoding compresses the sorted word indexes to a few bits each.
        .write.option("parquet.writer.version", "PARQUET_2_0")
        .parquet(filter_path)
    )


def probe_bloom_filter(df: DataFrame, id_column: str, filter_path: str) -> DataFrame:
    """Add a ``maybe_known`` column that is false only if the id is definitely not in the filter."""
    bloom_df = df.sparkSession.read.schema(
        "word bigint, bits bigint, words bigint"
    ).parquet(filter_path)
    num_words = bloom_df.agg(F.max("words")).first()[0] or 1
    maybe_known = zeroifnull("bits").bitwiseAND(_bit_mask(id_column)) == _bit_mask(
        id_column
    )
    return (
        df.select("*", _word(id_column, num_words))
        .join(bloom_df, "word", "left")
        .select(*df.columns, maybe_known.alias("maybe_known"))
    )


def _word(id_column: str, num_words: int) -> Column:
    return pmod(xxhash64(id_column), lit(num_words)).alias("word")


def _bit_mask(id_column: str) -> Column:
    positions = (
        f"int(xxhash64({id_column}, {seed}) & 63)" for seed in range(BITS_PER_ID)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in positions))


def known_video_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Bloom filter of the stored video ids and check every crawled video against it."""
    filter_path = new_scratch_folder(spark, "known-videos")
    write_bloom_filter(
        read_table(spark, data_dir, DIM_VIDEOS).select("video_id"), filter_path
    )
    crawled_df = (
        read_table(spark, data_dir, CRAWL_ITEMS)
        .groupBy(numeric_id(col("id")).alias("video_id"))
        .agg(count_distinct("seq").alias("sightings"))
        .filter("video_id IS NOT NULL")
    )
    return probe_bloom_filter(crawled_df, "video_id", filter_path)

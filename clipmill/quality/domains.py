"""Quarantine rows that would violate the constraints of a relational copy of the warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    octet_length,
    size,
)

from clipmill.functions.documents import is_valid_json
from clipmill.functions.text import numeric_id
from clipmill.operators.constraints import broken_rules, union_all
from clipmill.schemas import CRAWL_ITEMS, STAGING_RAW
from clipmill.session import run_concurrently
from clipmill.sources.folders import new_scratch_folder
from clipmill.sources.tables import read_distinct, read_table

# Column limits of the relational schema. Lengths are in characters unless the name says bytes.
MAX_NAME_LENGTH = 255
MAX_TEXT_BYTES = 65_535
MAX_LINEAGE_LENGTHS = {"device_id": 128, "run_id": 255, "file_path": 1_024}
INT_COUNTERS = ("digg_count", "share_count", "comment_count", "collect_count")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


class QuarantineResult(NamedTuple):
    clean: DataFrame
    quarantined: DataFrame


def item_rules() -> dict[str, Column]:
    """Return the violation conditions for crawl items, keyed by rule name."""

    def is_invalid_bigint(value: Column) -> Column:
        return value.isNotNull() & numeric_id(value).isNull()

    return {
        "id_null": col("id").isNull(),
        "id_not_bigint": is_invalid_bigint(col("id")),
        "author_id_not_bigint": is_invalid_bigint(col("author_meta.id")),
        "name_too_long": length("author_meta.name") > MAX_NAME_LENGTH,
        "text_too_long": octet_length("text_content") > MAX_TEXT_BYTES,
        "counter_not_int": (least(*INT_COUNTERS) < INT_MIN)
        | (greatest(*INT_COUNTERS) > INT_MAX),
    }


def staging_rules() -> dict[str, Column]:
    """Return the violation conditions for staged rows, keyed by rule name."""
    too_long = [length(name) > limit for name, limit in MAX_LINEAGE_LENGTHS.items()]
    return {
        "invalid_json": ~expr(is_valid_json("raw_json")),
        "lineage_too_long": greatest(*too_long),
    }


def quarantine_invalid_rows(
    df: DataFrame, rules: Mapping[str, Column], output_dir: str
) -> QuarantineResult:
    """Write clean and quarantined rows to separate partitions of a new directory in one pass.

    Quarantined rows keep all their columns and list every violated rule in ``reasons``.
    """
    validated = df.withColumn("reasons", broken_rules(rules))
    validated = validated.withColumn("quarantined", size("reasons") > 0)
    validated.write.partitionBy("quarantined").parquet(output_dir)
    stored = df.sparkSession.read.schema(validated.schema).parquet(output_dir)
    return QuarantineResult(
        clean=stored.filter("NOT quarantined").select(*df.columns),
        quarantined=stored.filter("quarantined").drop("quarantined"),
    )


def domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid crawl items and staged rows, and return one row per rule violation."""

    def validate_table(
        name: str, df: DataFrame, id_col: str, rules: Mapping[str, Column]
    ) -> DataFrame:
        return quarantine_invalid_rows(
            df, rules, new_scratch_folder(spark, name)
        ).quarantined.select(
            lit(name).alias("table_name"),
            col(id_col).alias("row_id"),
            explode("reasons").alias("reason"),
        )

    items = read_distinct(spark, data_dir, CRAWL_ITEMS)
    staged = read_table(spark, data_dir, STAGING_RAW)
    return union_all(
        run_concurrently(
            spark,
            partial(validate_table, CRAWL_ITEMS.name, items, "seq", item_rules()),
            partial(validate_table, STAGING_RAW.name, staged, "id", staging_rules()),
        )
    )

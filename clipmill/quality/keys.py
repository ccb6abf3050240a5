"""Data quality checks for primary, unique and foreign key constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipmill.operators.constraints import key_clashes, orphans, union_all
from clipmill.plans.sightings import from_items
from clipmill.schemas import (
    CONFIG_LOG,
    CONTROL_LOG,
    CRAWL_ITEMS,
    DIM_AUTHORS,
    DIM_DATE,
    DIM_VIDEOS,
    ENTITY_AUTHORS,
    ENTITY_VIDEOS,
    FACT_VIDEOS,
    VIDEO_INTERACTIONS,
)
from clipmill.sources.tables import Warehouse, read_table

# (target table, source key column in the sightings, whether it is a primary key)
LOADED_KEYS = (
    (FACT_VIDEOS, "seq", True),
    (DIM_VIDEOS, "video_id", True),
    (DIM_AUTHORS, "author_id", True),
    (VIDEO_INTERACTIONS, "video_id", False),
)

# (child table, foreign key column, parent table). The column has the same name in both tables.
FOREIGN_KEYS = (
    (CONTROL_LOG, "id_config", CONFIG_LOG),
    (DIM_VIDEOS, "author_id", DIM_AUTHORS),
    (FACT_VIDEOS, "author_id", DIM_AUTHORS),
    (FACT_VIDEOS, "video_id", DIM_VIDEOS),
    (FACT_VIDEOS, "date_key", DIM_DATE),
    (ENTITY_VIDEOS, "author_id", ENTITY_AUTHORS),
    (VIDEO_INTERACTIONS, "video_id", ENTITY_VIDEOS),
)


def find_key_conflicts(warehouse: Warehouse, sightings_df: DataFrame) -> DataFrame:
    """Return the key violations that a plain insert of ``sightings_df`` would cause."""
    return union_all(
        key_clashes(
            sightings_df.select(key_column),
            warehouse[spec].read().select(*spec.key),
            is_primary,
        ).select(lit(f"{spec.name}.{spec.key[0]}").alias("key_name"), "*")
        for spec, key_column, is_primary in LOADED_KEYS
    )


def find_all_orphans(warehouse: Warehouse) -> DataFrame:
    """Return one row per orphaned child row and violated foreign key."""
    return union_all(
        orphans(
            warehouse[child].read(), warehouse[parent].read(), fk_column, child.key[0]
        ).select(
            lit(f"{child.name}.{fk_column}").alias("foreign_key"),
            col(child.key[0]).alias("child_id"),
            col(fk_column).alias("missing_value"),
        )
        for child, fk_column, parent in FOREIGN_KEYS
    )


def unique_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the primary and unique key violations that loading the crawled items would cause."""
    warehouse = Warehouse.scratch(spark, data_dir, FACT_VIDEOS, DIM_VIDEOS, DIM_AUTHORS)
    return find_key_conflicts(
        warehouse, from_items(read_table(spark, data_dir, CRAWL_ITEMS))
    )


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows in the run log and star schema whose foreign keys have no matching parent."""
    tables = (CONFIG_LOG, CONTROL_LOG, DIM_AUTHORS, DIM_VIDEOS, DIM_DATE, FACT_VIDEOS)
    return find_all_orphans(Warehouse.scratch(spark, data_dir, *tables))

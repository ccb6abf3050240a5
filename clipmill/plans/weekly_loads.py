"""Weekly incremental loads of crawled items into tables that can be queried by catalog name."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from clipmill import schemas
from clipmill.functions.times import week_start
from clipmill.operators.constraints import union_all
from clipmill.operators.lineage import materialize, temporary_table
from clipmill.plans.dimensions import extend_calendar
from clipmill.plans.entities import load_entities
from clipmill.plans.sightings import from_items
from clipmill.plans.star import STAR, load_star
from clipmill.schemas import CRAWL_ITEMS, DATE, LONG, TEXT, TIMESTAMP, TableSpec
from clipmill.sources.catalog import Catalog
from clipmill.sources.tables import Warehouse, read_table

# The expression summed over each table, used with the row count to verify load completeness.
CONTROL_TOTAL_EXPRESSIONS = (
    (schemas.ENTITY_AUTHORS, "length(name)"),
    (schemas.ENTITY_VIDEOS, "length(text_content)"),
    (schemas.VIDEO_INTERACTIONS, "play_count"),
    (schemas.DIM_AUTHORS, "length(author_name)"),
    (schemas.DIM_VIDEOS, "length(text_content)"),
    (schemas.DIM_DATE, "0"),
    (schemas.FACT_VIDEOS, "play_count"),
)
CONTROL_TOTALS = TableSpec(
    "control_totals",
    dict(week_start=DATE, table_name=TEXT, row_count=LONG, control_total=LONG),
)


def load_weeks(warehouse: Warehouse, items: DataFrame) -> Iterator[date]:
    """Load the normalized tables and star schema, oldest week first, yielding each week's Monday.

    The date dimension is also extended to cover the days between loads.
    """
    fetched_at = col("fetched_at")
    day = fetched_at.cast(DATE).cast(TIMESTAMP).alias("fetched_at")
    days = materialize(items.select(day).distinct())
    for (monday,) in sorted(days.select(week_start(fetched_at)).distinct().collect()):
        start, end = (
            lit(monday + timedelta(weeks=weeks)).cast(TIMESTAMP) for weeks in (0, 1)
        )
        week_items = items.filter((fetched_at >= start) & (fetched_at < end))
        extend_calendar(warehouse, days.filter(fetched_at < end))
        with temporary_table(from_items(week_items)) as observations:
            load_entities(warehouse, observations)
            load_star(warehouse, observations)
        yield monday


def control_totals(catalog: Catalog) -> DataFrame:
    """Return the row count and control total of each loaded table, read by its catalog name."""
    return union_all(
        catalog.spark.table(catalog.name(spec)).selectExpr(
            f"'{catalog.name(spec).rpartition('.')[2]}' AS table_name",
            "count(*) AS row_count",
            f"zeroifnull(sum({expr})) AS control_total",
        )
        for spec, expr in CONTROL_TOTAL_EXPRESSIONS
    )


def catalog_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawled items week by week, recording catalog table control totals after each load."""
    catalog = Catalog.scratch(spark)
    warehouse = catalog.warehouse(
        {spec.name: read_table(spark, data_dir, spec) for spec in STAR}
    )
    for monday in load_weeks(warehouse, read_table(spark, data_dir, CRAWL_ITEMS)):
        totals = control_totals(catalog).withColumn("week_start", lit(monday))
        warehouse[CONTROL_TOTALS].append(totals)
    return warehouse[CONTROL_TOTALS].read()

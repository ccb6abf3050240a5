"""Helpers for building small input tables. Omitted columns default to null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clipmill import schemas
from clipmill.operators.skew import MIN_BLOCK_ROWS_SETTING
from clipmill.schemas import TableSpec
from clipmill.sources.landing import PART_BYTES_SETTING

# Force small tables to use the execution plans intended for large inputs.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_BLOCK_ROWS_SETTING: "1",
    PART_BYTES_SETTING: "7",
}

# This timestamp falls in the DST gap in New York, the test session's time zone.
START_TIME = datetime(2025, 3, 9, 2, 30)

INPUT_TABLES = (
    schemas.CRAWL_RUNS,
    schemas.CRAWL_ITEMS,
    schemas.LANDING_FILES,
    schemas.STAGING_RAW,
    schemas.CREATORS,
    schemas.VIDEOS,
    schemas.CONFIG_LOG,
    schemas.CONTROL_LOG,
    schemas.DIM_AUTHORS,
    schemas.DIM_VIDEOS,
    schemas.DIM_DATE,
    schemas.FACT_VIDEOS,
)


def at(**offset: float) -> datetime:
    return START_TIME + timedelta(**offset)


def make_df(spec: TableSpec, rows: Iterable[dict]) -> DataFrame:
    return SparkSession.active().createDataFrame(
        _arrow_table(spec, rows), _schema(spec)
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for spec in INPUT_TABLES:
        table = _arrow_table(spec, tables.get(spec.name, []))
        pq.write_table(table, data_dir / f"{spec.name}.parquet")
    return str(data_dir)


def item(
    seq: int, video: str | None = "1", author: str | None = "10", **overrides
) -> dict:
    """Build a crawl item row."""
    row = dict(seq=seq, attempt_id=1, pos=seq, fetched_at=START_TIME, id=video)
    return {**row, "author_meta": {"id": author, "name": f"name {seq}"}, **overrides}


def make_attempt(attempt_id: int, **overrides) -> dict:
    """Build a crawl attempt row, successful by default."""
    row = dict(
        attempt_id=attempt_id,
        device_id="edge",
        started_at=START_TIME,
        finished_at=at(minutes=attempt_id),
        source_name="clips",
        source_url="https://clips.example",
        file_path="/data",
    )
    return {**row, **overrides}


def _arrow_table(spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(_schema(spec)))


def _schema(spec: TableSpec) -> StructType:
    return StructType.fromDDL(schemas.ddl(spec.columns))

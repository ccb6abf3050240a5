"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

from __future__ import annotations

import io
import json
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from clipmill.definitions import Query, get_sql_definition
from clipmill.schemas import TableSpec
from clipmill.session import session_settings
from clipmill.sources.tables import Warehouse

# JSON columns, whose serialization may differ between engines.
JSON_COLUMNS = {"raw_json", "stats", "extra"}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def assert_matches_definition(spark: SparkSession, query: Query, data_dir: str) -> None:
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, get_sql_definition(query))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = map(tuple, frame.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_tables(warehouse: Warehouse, *specs: TableSpec) -> dict[str, list[tuple]]:
    return {spec.name: collect_sorted_rows(warehouse[spec].read()) for spec in specs}


def stored_bytes(directory: str) -> int:
    return sum(path.stat().st_size for path in Path(directory).rglob("*.parquet"))


def physical_plan(frame: DataFrame) -> str:
    with session_settings(
        frame.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(io.StringIO()) as output:
            frame.explain()
    return output.getvalue()


def largest_partition_share(frame: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = frame.withColumn("task", spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = [
        [_normalize_value(*cell) for cell in row.items()] for row in table.to_pylist()
    ]
    return sorted(
        rows, key=lambda row: [repr(v) for v in row if not isinstance(v, float)]
    )


def _normalize_value(column: str, value):
    if column in JSON_COLUMNS and value:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

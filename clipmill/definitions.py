"""Discovery of the built-in queries and their reference SQL definitions.

A query is a function that takes a SparkSession and a folder of input tables and returns a
DataFrame. If it can be expressed in SQL, a file named after the query is stored next to its module.
That SQL targets DuckDB and is not tuned for scale; the tests compare the Spark output against it.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from clipmill.schemas import TableSpec

Query = Callable[[SparkSession, str], DataFrame]

WAREHOUSE_PACKAGES = (
    "analytics",
    "graph",
    "models",
    "monitoring",
    "plans",
    "quality",
    "sketches",
    "sources",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return all queries on the video tables, keyed by name and ordered by package."""
    return {
        name: func
        for module in _iter_modules()
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and _is_query(func)
    }


def discover_tables() -> list[TableSpec]:
    """Return the spec with the widest schema for each table that a job reads or writes."""
    specs = (
        v
        for module in _iter_modules()
        for v in vars(module).values()
        if isinstance(v, TableSpec)
    )
    sorted_specs = sorted(specs, key=lambda spec: (spec.name, len(spec.stored_columns)))
    return list({spec.name: spec for spec in sorted_specs}.values())


def get_sql_definition(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None


def _iter_modules() -> Iterator[ModuleType]:
    for name in WAREHOUSE_PACKAGES:
        package = import_module(f"clipmill.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield import_module(module.name)


def _is_query(func: Callable) -> bool:
    signature = inspect.signature(func)
    required_params = [
        p.name for p in signature.parameters.values() if p.default is p.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )

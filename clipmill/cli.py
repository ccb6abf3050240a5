"""Command-line interface for scheduled or manual runs. Every job can be safely restarted."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from clipmill.definitions import discover_queries, discover_tables
from clipmill.plans.crawl import run_crawl
from clipmill.plans.dimensions import set_categories
from clipmill.plans.end_to_end import load_staged, run_whole_chain
from clipmill.plans.extract import BOTH_LAYOUTS, FLAT_ONLY
from clipmill.plans.purge import (
    PURGE_JOURNAL,
    PURGED_TABLES,
    find_private_accounts,
    purge_accounts,
)
from clipmill.plans.registry import DEFAULT_FILE_PATTERN
from clipmill.plans.staging import run_staging, stage_registered
from clipmill.plans.transform import flagged_staging, reprocess, run_transform
from clipmill.schemas import CRAWL_ITEMS, CRAWL_RUNS, STAGING_RAW
from clipmill.session import build_session, run_concurrently
from clipmill.sources.catalog import CORE_TABLES, Catalog, existing_tables
from clipmill.sources.tables import Warehouse, read_table
from clipmill.streaming.ingest import StreamingWarehouse

ARGUMENTS = {
    "warehouse": dict(help="the folder that holds the warehouse's tables"),
    "data": dict(help="a folder of input tables, each as NAME.parquet"),
    "first_day": dict(
        type=date.fromisoformat, help="the first day of fetching, as 2025-11-17"
    ),
    "last_day": dict(type=date.fromisoformat, help="the last day of fetching"),
    "labels": dict(
        help="a Parquet table of author_id and author_category, one row per author"
    ),
    "landing": dict(help="the root of the landing files"),
    "name": dict(help="a query; see the list command"),
    "root": dict(help="the folder below which the databases are kept"),
    "statement": dict(help="Spark SQL over the warehouse's tables"),
    "--batches": dict(type=int, default=1, help="commit the work in this many parts"),
    "--catalog": dict(
        metavar="PREFIX", help="keep the tables current under these catalog names"
    ),
    "--every": dict(help='keep running, at an interval such as "1 minute"'),
    "--flat-only": dict(
        action="store_true", help="ignore the scraper's own JSON layout"
    ),
    "--folder": dict(
        default="", help="stage only this folder of the root, such as /data/clips"
    ),
    "--pattern": dict(
        default=DEFAULT_FILE_PATTERN, help="stage only the file names that fit this"
    ),
    "--transform": dict(
        action="store_true", help="also keep creators and videos current"
    ),
    "--out": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "--prefix": dict(default="clipmill", help="the start of each database's name"),
    "--zone": dict(
        default="UTC", help="the time zone of the clocks that named the files"
    ),
}


def import_tables(warehouse: Warehouse, data: str) -> None:
    """Copy input tables into the warehouse, skipping those that already exist."""
    source_dfs = existing_tables(warehouse.spark, data)
    missing = [
        s for s in CORE_TABLES if s.name in source_dfs and not warehouse[s].exists()
    ]
    copy_tasks = (
        partial(warehouse[spec].replace, source_dfs[spec.name]) for spec in missing
    )
    run_concurrently(warehouse.spark, *copy_tasks)


def crawl(warehouse: Warehouse, data: str, landing: str) -> None:
    """Register new crawl attempts and write their landing files, logs and reports."""
    runs_df = read_table(warehouse.spark, data, CRAWL_RUNS)
    run_crawl(
        warehouse, runs_df, read_table(warehouse.spark, data, CRAWL_ITEMS), landing
    )


def chain(warehouse: Warehouse, data: str, landing: str) -> None:
    """Load new crawl attempts through landing and staging into all warehouse tables."""
    runs_df = read_table(warehouse.spark, data, CRAWL_RUNS)
    run_whole_chain(
        warehouse, runs_df, read_table(warehouse.spark, data, CRAWL_ITEMS), landing
    )


def stage(
    warehouse: Warehouse, landing: str, zone: str, folder: str, pattern: str
) -> None:
    """Stage new landing files."""
    run_staging(warehouse, landing, zone, folder, pattern)


def stage_sources(warehouse: Warehouse, landing: str, zone: str) -> None:
    """Stage and log each new file that matches an active source in the registry."""
    stage_registered(warehouse, landing, zone)


def watch(
    warehouse: Warehouse, landing: str, zone: str, every: str | None, transform: bool
) -> None:
    """Stream landing files into staging, either until caught up or continuously."""
    StreamingWarehouse(warehouse, landing, zone).run(every, transform)


def transform(warehouse: Warehouse, flat_only: bool, batches: int) -> None:
    """Merge the pending staged documents into creators and videos."""
    run_transform(warehouse, FLAT_ONLY if flat_only else BOTH_LAYOUTS, batches)


def replay(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Reset the staged rows in a date range to pending and reprocess them."""
    reprocess(warehouse, first_day, last_day)


def load(warehouse: Warehouse) -> None:
    """Load newly staged items into the normalised tables and the star schema."""
    load_staged(warehouse, with_entities=True)


def label(warehouse: Warehouse, labels: str) -> None:
    """Set the categories of existing authors."""
    set_categories(warehouse, warehouse.spark.read.parquet(labels))


def run(warehouse: Warehouse, landing: str, zone: str) -> None:
    """Run the stage, transform and load steps in sequence."""
    run_staging(warehouse, landing, zone)
    run_transform(warehouse, BOTH_LAYOUTS)
    load(warehouse)


def compact(warehouse: Warehouse) -> None:
    """Compact each table's files and print the folders that are no longer needed."""
    for table in (warehouse[spec] for spec in discover_tables()):
        if table.exists():
            table.compact()
            for folder in table.superseded_folders():
                print(folder)


def purge(warehouse: Warehouse, data: str) -> None:
    """Purge private accounts and print the obsolete folders that must then be deleted."""
    purge_accounts(
        warehouse, find_private_accounts(read_table(warehouse.spark, data, CRAWL_ITEMS))
    )
    for spec in (*PURGED_TABLES, PURGE_JOURNAL):
        for folder in warehouse[spec].dead_folders():
            print(folder)


def sql(warehouse: Warehouse, statement: str, out: str | None) -> None:
    """Run a SQL query over the warehouse."""
    for spec in (
        *CORE_TABLES,
        *(spec for spec in discover_tables() if warehouse[spec].exists()),
    ):
        warehouse[spec].read().createOrReplaceTempView(spec.name)
    flagged_staging(warehouse).createOrReplaceTempView(STAGING_RAW.name)
    _write_or_show(warehouse.spark.sql(statement), out)


def bootstrap(data: str, root: str, prefix: str) -> None:
    """Create the databases and tables in the Spark catalog and populate any empty tables."""
    spark = SparkSession.active()
    catalog = Catalog(spark, root, prefix)
    catalog.bootstrap(existing_tables(spark, data))
    catalog.summary().show()


def query(name: str, data: str, out: str | None) -> None:
    """Run a built-in query on a folder of input tables."""
    queries = discover_queries()
    if name not in queries:
        raise SystemExit(f"clipmill: no query is named {name}; see the list command")
    _write_or_show(queries[name](SparkSession.active(), data), out)


def list_queries() -> None:
    """List the built-in queries with their descriptions."""
    for name, query_func in discover_queries().items():
        print(f"{name:30}{_get_docstring_summary(query_func)}")


COMMANDS = {
    "import": (import_tables, "warehouse", "data"),
    "crawl": (crawl, "warehouse", "data", "landing"),
    "chain": (chain, "warehouse", "data", "landing"),
    "stage": (stage, "warehouse", "landing", "--zone", "--folder", "--pattern"),
    "stage-sources": (stage_sources, "warehouse", "landing", "--zone"),
    "watch": (watch, "warehouse", "landing", "--zone", "--every", "--transform"),
    "transform": (transform, "warehouse", "--flat-only", "--batches"),
    "replay": (replay, "warehouse", "first_day", "last_day"),
    "load": (load, "warehouse"),
    "label": (label, "warehouse", "labels"),
    "run": (run, "warehouse", "landing", "--zone"),
    "compact": (compact, "warehouse"),
    "purge": (purge, "warehouse", "data"),
    "sql": (sql, "warehouse", "statement", "--out"),
    "bootstrap": (bootstrap, "data", "root", "--prefix"),
    "query": (query, "name", "data", "--out"),
    "list": (list_queries,),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clipmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, *arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=_get_docstring_summary(command))
        subparser.set_defaults(command=command)
        for argument in arguments + ["--catalog"] * ("warehouse" in arguments):
            subparser.add_argument(argument, **ARGUMENTS[argument])

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if command is not list_queries:
        spark = build_session()
        if "warehouse" in options:
            root = options["warehouse"].rstrip("/")
            prefix = options.pop("catalog")
            catalog_warehouse = prefix and Catalog(spark, root, prefix).warehouse()
            options["warehouse"] = catalog_warehouse or Warehouse(spark, root)
    command(**options)


def _write_or_show(df: DataFrame, out: str | None) -> None:
    if out:
        df.write.parquet(out)
    else:
        df.show()


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).partition("\n")[0]


if __name__ == "__main__":
    main()

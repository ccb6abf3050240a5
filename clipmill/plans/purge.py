"""Purge private accounts and their videos, snapshots and documents from the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from clipmill import schemas
from clipmill.functions.documents import evaluate_once, json_text, parse_object
from clipmill.functions.text import null_if_empty
from clipmill.operators.constraints import ConstraintError, union_all
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.operators.merge import deduplicate_by_key
from clipmill.schemas import CRAWL_ITEMS, STAGING_RAW, TEXT, TableSpec
from clipmill.session import run_concurrently
from clipmill.sources.folders import new_scratch_folder, temporary_folder
from clipmill.sources.tables import Warehouse, read_table

# Child tables come before their parents, so an interrupted purge cannot leave orphaned rows.
PURGED_TABLES = (
    schemas.ENRICHED_FACTS,
    STAGING_RAW,
    schemas.DIM_VIDEOS,
    schemas.VIDEOS,
    schemas.DIM_AUTHORS,
    schemas.CREATORS,
)
# JSON paths of the account and video ids in a staged document.
ID_JSON_PATHS = {
    "account": "creator.id",
    "other_account": "authorMeta.id",
    "video": "id",
}
# Video ids of the purge in progress. Needed for recovery, because the rows linking a video to a
# private account may be deleted before the video's other rows.
PURGE_JOURNAL = TableSpec("purge_journal", dict(video=TEXT))


def find_private_accounts(items: DataFrame) -> DataFrame:
    """Return each ``account`` that was private when it was last crawled."""
    observations = items.selectExpr(
        "author_meta.id AS account", "author_meta.private_account", "fetched_at", "seq"
    )
    latest = deduplicate_by_key(
        observations.filter("account != ''"), ["account"], ["fetched_at", "seq"]
    )
    return latest.filter("private_account").select("account")


def purge_accounts(warehouse: Warehouse, accounts: DataFrame) -> DataFrame:
    """Rewrite the tables without the rows that reference the given accounts or their videos.

    A video belongs to an account if any row references both. Returns ``table_name``, ``row_id``
    and the deletion ``reason`` (null if retained) for every row. If interrupted, rerun to resume.
    Deleted rows remain in each table's older folders until retention cleanup removes them.
    """
    references = materialize(
        union_all(_extract_referenced_ids(warehouse, spec) for spec in PURGED_TABLES)
    )
    accounts, journal = materialize(accounts.distinct()), warehouse[PURGE_JOURNAL]
    account_lookups = {
        column: accounts.selectExpr(f"account AS {column}", f"'account' AS by_{column}")
        for column in ("account", "other_account")
    }
    flagged = lookup_join(references, account_lookups, spread_by="row_id")
    videos_to_purge = flagged.filter(
        "coalesce(by_account, by_other_account) IS NOT NULL"
    ).select("video")
    journal.replace(videos_to_purge.union(journal.read()).dropna().distinct())

    video_lookup = {"video": journal.read().selectExpr("video", "'video' AS by_video")}
    decisions = materialize(
        lookup_join(
            flagged, video_lookup, spread_by="row_id", hot_in=references
        ).selectExpr(
            *references.columns,
            "coalesce(by_account, by_other_account, by_video) AS reason",
        )
    )
    _require_no_new_orphans(decisions)
    for spec in PURGED_TABLES:
        to_delete = decisions.filter(col("table_name") == spec.name).dropna(
            subset="reason"
        )
        df = warehouse[spec].read().withColumn("row_id", _row_id(spec))
        warehouse[spec].replace(df.join(to_delete, "row_id", "left_anti"))
    journal.replace(journal.read().limit(0))
    return decisions.select("table_name", "row_id", "reason")


def _row_id(spec: TableSpec) -> Column:
    return col(spec.key[0]).cast(TEXT).alias("row_id")


def _extract_referenced_ids(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    """Return the account and video ids that each row of a table references, as strings."""
    df, null_col = warehouse[spec].read(), lit(None)
    if spec is STAGING_RAW:
        document = parse_object("raw_json", ID_JSON_PATHS.values())
        df = df.withColumn("document", evaluate_once(document))
        ids = [expr(json_text("document", path)) for path in ID_JSON_PATHS.values()]
    else:
        account = col("author_id" if "author_id" in spec.columns else "creator_id")
        ids = [
            account,
            null_col,
            col("video_id") if "video_id" in spec.columns else null_col,
        ]
    string_ids = (
        null_if_empty(value.cast(TEXT)).alias(name)
        for name, value in zip(ID_JSON_PATHS, ids)
    )
    return df.select(lit(spec.name).alias("table_name"), _row_id(spec), *string_ids)


def _require_no_new_orphans(decisions: DataFrame) -> None:
    """Raise if a retained row references an account or video whose parent row would be deleted."""
    references = decisions.selectExpr(
        "reason",
        """stack(2, 'account', account, table_name IN ('creators', 'dim_authors'),
                    'video', video, table_name IN ('videos', 'dim_videos')) AS (kind, id, own)""",
    )
    orphaned = (
        references.dropna(subset="id")
        .groupBy("kind", "id")
        .agg(
            expr(
                "bool_or(reason IS NULL) AND bool_or(own AND reason IS NOT NULL) AS broken"
            )
        )
        .filter("broken")
        .first()
    )
    if orphaned:
        raise ConstraintError(
            f"the purge would leave rows of {orphaned.kind} {orphaned.id}"
        )


def private_account_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables, purge private accounts, and report whether and why each row was deleted."""

    def load_table(spec: TableSpec) -> tuple[str, DataFrame]:
        unpurged[spec].replace(read_table(spark, data_dir, spec))
        return spec.name, unpurged[spec].read()

    with temporary_folder(spark, "unpurged") as folder:
        unpurged = Warehouse(spark, folder)
        base_tables = dict(
            run_concurrently(
                spark, *(partial(load_table, spec) for spec in PURGED_TABLES)
            )
        )
        warehouse = Warehouse(
            spark, new_scratch_folder(spark, "warehouse"), base_tables
        )
        accounts = find_private_accounts(read_table(spark, data_dir, CRAWL_ITEMS))
        decisions = purge_accounts(warehouse, accounts)
    retained = union_all(
        warehouse[spec].read().select(lit(spec.name).alias("table_name"), _row_id(spec))
        for spec in PURGED_TABLES
    ).withColumn("stored", lit(True))
    return decisions.join(retained, ["table_name", "row_id"], "left").fillna(
        {"stored": False}
    )

"""History that overwrites would lose: the creator change feed and author versions (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct, when

from clipmill.functions.text import strip_query_string
from clipmill.operators.lineage import materialize
from clipmill.operators.ordered import (
    OrderedGroups,
    following,
    previous,
    scan,
    sum_before,
)
from clipmill.plans.extract import pending_rows, with_fields
from clipmill.schemas import (
    CRAWL_ITEMS,
    CREATORS,
    BOOLEAN,
    LONG,
    STAGING_RAW,
    TEXT,
    TIMESTAMP,
    TableSpec,
)
from clipmill.sources.tables import Warehouse, read_table

CREATOR_CHANGES = TableSpec(
    "creator_changes",
    dict(
        staging_id=LONG,
        creator_id=TEXT,
        change_kind=TEXT,
        old_name=TEXT,
        new_name=TEXT,
        old_followers=LONG,
        new_followers=LONG,
    ),
)
AUTHOR_VERSIONS = TableSpec(
    "author_versions",
    dict(
        author_id=TEXT,
        version_no=LONG,
        author_name=TEXT,
        verified=BOOLEAN,
        avatar_path=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
    ),
)


def creator_changes(creators: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the inserts and updates staged documents would apply to ``creators``, excluding no-ops.

    Existing creators are included as rows with a null staging id, so they sort first.
    """
    state = struct("name", "followers").alias("new")
    incoming = (
        with_fields(staged, ["creator_id", "name", "followers"])
        .dropna(subset="creator_id")
        .select("creator_id", col("id").alias("staging_id"), state)
    )
    states = materialize(
        incoming.unionByName(
            creators.select("creator_id", state), allowMissingColumns=True
        )
    )
    return (
        scan(states, ["creator_id"], ["staging_id"], old=previous(col("new")))
        .filter("staging_id IS NOT NULL AND old IS DISTINCT FROM new")
        .select(
            "staging_id",
            "creator_id",
            when(col("old").isNull(), "insert")
            .otherwise("update")
            .alias("change_kind"),
            col("old.name").alias("old_name"),
            col("new.name").alias("new_name"),
            col("old.followers").alias("old_followers"),
            col("new.followers").alias("new_followers"),
        )
    )


def author_versions(items: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 versions of each author's name, verified status and avatar.

    Versions are ordered by fetch time, so late-arriving items are sequenced correctly.
    """
    profile = struct(
        col("author_meta.name").alias("author_name"),
        col("author_meta.verified").alias("verified"),
        strip_query_string(col("author_meta.avatar")).alias("avatar_path"),
    )
    observations = items.filter("author_meta.id IS NOT NULL").withColumns(
        {"author_id": col("author_meta.id"), "valid_from": col("fetched_at")}
    )
    keys, order_by = ["author_id"], ["valid_from"]
    snapshots = observations.groupBy(*order_by, *keys).agg(
        max_by(profile, "seq").alias("profile")
    )
    changes = materialize(
        OrderedGroups(observations, keys, order_by)
        .scan(snapshots, before=previous(col("profile")))
        .filter("before IS DISTINCT FROM profile")
        .select(*keys, *order_by, "profile.*")
    )
    versions = scan(
        changes,
        keys,
        order_by,
        earlier=sum_before(lit(1)),
        valid_to=following(col("valid_from")),
    )
    return versions.withColumn("version_no", col("earlier") + 1).select(
        *AUTHOR_VERSIONS.columns
    )


def creator_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``creators`` change feed for the pending staged rows."""
    pending = pending_rows(read_table(spark, data_dir, STAGING_RAW))
    feed = Warehouse.scratch(spark)[CREATOR_CHANGES]
    feed.append(creator_changes(read_table(spark, data_dir, CREATORS), pending))
    return feed.read()


def author_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history of every crawled author, as versions with validity periods."""
    history = Warehouse.scratch(spark)[AUTHOR_VERSIONS]
    history.replace(author_versions(read_table(spark, data_dir, CRAWL_ITEMS)))
    return history.read()

"""Theme detection: communities of hashtags that co-occur in videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, min_by, struct

from clipmill.analytics.hashtags import find_cooccurring_tags
from clipmill.analytics.snapshots import get_tagged_videos
from clipmill.graph.algorithms import detect_communities
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.schemas import CRAWL_ITEMS
from clipmill.sources.tables import read_table


def detect_tag_communities(items: DataFrame, iterations: int = 8) -> DataFrame:
    """Return each tag's video count and ``community``, which is named after its most used tag.

    Edges are weighted by co-occurrences above those expected by chance, so a generic tag that
    appears with everything links nothing. A tag too rare to have edges inherits the majority
    community of its labelled videos, and forms a singleton community only if there is none.
    """
    edges = (
        find_cooccurring_tags(items)
        .filter("lift > 1")
        .selectExpr(
            "tag_a AS source",
            "tag_b AS target",
            "videos_both * (1 - 1 / lift) AS weight",
        )
    )
    detected_labels = detect_communities(edges, iterations).toDF("tag", "label")
    video_tags = materialize(
        get_tagged_videos(items).select("video_id", explode("tags").alias("tag"))
    )
    labelled = lookup_join(video_tags, {"tag": detected_labels}, spread_by="video_id")
    video_labels = {
        "video_id": materialize(_get_most_common_label(labelled, "video_id"))
    }
    unlabelled = labelled.filter("label IS NULL").drop("label")
    inferred_labels = _get_most_common_label(
        lookup_join(unlabelled, video_labels, "tag", hot_in=video_tags),
        "tag",
        min_share=0.5,
    )
    tags = materialize(
        video_tags.groupBy("tag")
        .agg(count("*").alias("videos"))
        .join(detected_labels.union(inferred_labels), "tag", "left")
        .withColumn("label", coalesce("label", "tag"))
    )
    communities = tags.groupBy("label").agg(
        min_by("tag", struct(-col("videos"), "tag")).alias("community"),
        count("*").alias("community_size"),
    )
    return lookup_join(tags, {"label": communities}, spread_by="tag").select(
        "tag", "community", "community_size", "videos"
    )


def _get_most_common_label(
    df: DataFrame, group_key: str, min_share: float = 0
) -> DataFrame:
    label_counts = df.dropna(subset="label").groupBy(group_key, "label").count()
    return (
        label_counts.groupBy(group_key)
        .agg(
            expr("min_by(label, struct(-count, label))"),
            F.max("count") / F.sum("count"),
        )
        .toDF(group_key, "label", "share")
        .filter(col("share") > min_share)
        .drop("share")
    )


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all hashtags into themes by co-occurrence."""
    return detect_tag_communities(read_table(spark, data_dir, CRAWL_ITEMS))

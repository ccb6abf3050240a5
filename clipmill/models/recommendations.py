"""Hashtag recommendations based on the tags that similar authors use.

Authors are grouped into cohorts (the ``circle`` column) by their signature tag: the one with the
highest TF-IDF weight, after a penalty for rare tags. A tag's score is the share of the cohort that
uses it, smoothed towards its global share for small cohorts. There are no pairwise author
comparisons and no author-tag cross join, so the cost is linear in the number of observed
author-tag pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    min_by,
    row_number,
    split,
    struct,
    zeroifnull,
)

from clipmill.functions.hashtags import normalize_tags
from clipmill.models.evaluation import report_metrics
from clipmill.operators.lineage import materialize
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import number_rows, scan, sum_before
from clipmill.schemas import CRAWL_ITEMS, DIM_VIDEOS, DOUBLE, INT, LONG, TEXT, TableSpec
from clipmill.sources.tables import Warehouse, read_table

# Smoothing strength: the weight of a tag's global share, as a pseudo-count of authors.
PRIOR_AUTHORS = 10
# Tags with fewer than about this many authors are too rare to be useful signatures.
SIGNATURE_USERS = 50

RECOMMENDATIONS = TableSpec(
    "hashtag_recommendations",
    dict(author_id=LONG, rec_rank=INT, tag=TEXT, score=DOUBLE),
)


def count_author_tags(videos: DataFrame) -> DataFrame:
    """Count the videos per author and tag, as ``uses``."""
    tags = normalize_tags(split("hashtag_list", ","))
    return (
        videos.filter("author_id IS NOT NULL")
        .select("author_id", explode(tags).alias("tag"))
        .groupBy("author_id", "tag")
        .agg(count("*").alias("uses"))
    )


class TagRecommender:
    """Recommends up to ``length`` tags per author, fitted on ``count_author_tags`` output."""

    def __init__(self, author_tags: DataFrame, length: int) -> None:
        self.length = length
        self.known = materialize(author_tags)
        self.population = max(self.known.select("author_id").distinct().count(), 1)
        tag_counts = materialize(
            self.known.groupBy("tag").agg(count("*").alias("users"))
        )
        self.tags = materialize(
            number_rows(
                tag_counts.withColumn("order", -col("users")), ["order", "tag"], "place"
            )
        ).select(
            "tag", "place", "users", (col("users") / self.population).alias("share")
        )
        self.authors = materialize(self._circles())
        self.places = materialize(self._places())

    def recommend(self) -> DataFrame:
        """Return the highest-scoring tags that each author has not used yet.

        Tags used in the cohort are ranked by cohort score, and all others by global popularity.
        Taking ``length`` plus the author's tag count from each ranking guarantees an exact result.
        """
        join_key = struct("circle", "place").alias("slot")
        ranked = self._circle_rankings().select(join_key, "tag", "support")
        cohort_tags = lookup_join(
            self.places.select("*", join_key), {"slot": ranked}, "author_id", "inner"
        )
        candidates = (
            cohort_tags.select("author_id", "circle_size", "tag", "support")
            .unionByName(self._popular_tags())
            .groupBy("author_id", "circle_size", "tag")
            .agg(F.max("support").alias("support"))
        )
        return self._best_unknown(candidates)

    def most_popular(self) -> DataFrame:
        """Return the baseline: the most popular tags that each author has not used yet."""
        return self._best_unknown(self._popular_tags())

    def _circles(self) -> DataFrame:
        user_count = col("users")
        tag_weight = (
            col("uses") * -log("share") * user_count / (user_count + SIGNATURE_USERS)
        )
        authors = materialize(
            lookup_join(self.known, {"tag": self.tags}, spread_by="author_id")
            .groupBy("author_id")
            .agg(min_by("tag", struct(-tag_weight, "tag")).alias("circle"))
        )
        cohort_sizes = authors.groupBy("circle").agg(count("*").alias("circle_size"))
        return lookup_join(authors, {"circle": cohort_sizes}, spread_by="author_id")

    def _circle_rankings(self) -> DataFrame:
        cohort_tags = lookup_join(
            self.known, {"author_id": self.authors}, spread_by="tag"
        )
        counts = cohort_tags.groupBy("circle", "tag").count()
        support = col("count") + PRIOR_AUTHORS * col("share")
        scored = materialize(
            lookup_join(
                counts, {"tag": self.tags}, spread_by="circle", hot_in=self.known
            ).select(
                "circle", "tag", support.alias("support"), (-support).alias("order")
            )
        )
        ranked = scan(scored, ["circle"], ["order", "tag"], ahead=sum_before(lit(1)))
        return ranked.withColumn("place", col("ahead") + 1)

    def _places(self) -> DataFrame:
        """Generate candidate ranks (``place``) from 1 to ``length`` plus the author's tag count."""
        base_ranks = self.authors.selectExpr(
            "author_id", f"explode(sequence(1, {self.length}))"
        )
        indexed_tags = scan(
            self.known, ["author_id"], ["tag"], before=sum_before(lit(1))
        )
        extra_ranks = indexed_tags.selectExpr(
            "author_id", f"before + {self.length + 1} AS place"
        )
        author_lookup = {"author_id": self.authors}
        return lookup_join(
            extra_ranks.union(base_ranks),
            author_lookup,
            spread_by="place",
            hot_in=self.known,
        )

    def _popular_tags(self) -> DataFrame:
        return lookup_join(
            self.places, {"place": self.tags}, "author_id", "inner"
        ).select(
            "author_id",
            "circle_size",
            "tag",
            (PRIOR_AUTHORS * col("share")).alias("support"),
        )

    def _best_unknown(self, candidates: DataFrame) -> DataFrame:
        rank_window = Window.partitionBy("author_id").orderBy(desc("support"), "tag")
        return (
            candidates.join(self.known, ["author_id", "tag"], "left_anti")
            .withColumn("rec_rank", row_number().over(rank_window))
            .filter(col("rec_rank") <= self.length)
            .withColumn("score", col("support") / (col("circle_size") + PRIOR_AUTHORS))
            .select(*RECOMMENDATIONS.columns)
        )


def compute_adoption_hits(
    author_tags: DataFrame, items: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """For authors who adopted new tags in ``items``, flag whether each model recommended one."""
    join_keys = ["author_id", "tag"]
    author_id = col("author_meta.id")
    tag_usage = (
        items.filter(author_id.try_cast(LONG).cast(TEXT) == author_id)
        .select(
            author_id.try_cast(LONG).alias("author_id"),
            explode(normalize_tags(col("hashtags.name"))).alias("tag"),
        )
        .distinct()
        .join(author_tags, join_keys, "full")
    )
    for name, recommended in recommendations.items():
        tag_usage = tag_usage.join(
            recommended.select(*join_keys, lit(1).alias(name)), join_keys, "left"
        )
    return (
        tag_usage.groupBy("author_id")
        .agg(
            count("uses").between(1, count("*") - 1).alias("tested"),
            *(zeroifnull(F.max(name)).alias(name) for name in recommendations),
        )
        .filter("tested")
    )


def recommend_hashtags(
    warehouse: Warehouse, videos: DataFrame, test_items: DataFrame, length: int
) -> DataFrame:
    """Train on ``videos`` and write recommendations. ``test_items`` only measure the hit rate."""
    model = TagRecommender(count_author_tags(videos), length)
    table = warehouse[RECOMMENDATIONS]
    table.replace(model.recommend())
    hits = compute_adoption_hits(
        model.known, test_items, model=table.read(), base=model.most_popular()
    )
    report_metrics(
        warehouse,
        RECOMMENDATIONS.name,
        hits,
        hit_rate=avg("model"),
        baseline_hit_rate=avg("base"),
    )
    return table.read()


def hashtag_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unused hashtags to every author."""
    videos = read_table(spark, data_dir, DIM_VIDEOS)
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    return recommend_hashtags(Warehouse.scratch(spark), videos, items, length=10)

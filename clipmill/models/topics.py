"""Multilingual topic modelling of video captions.

Captions are too short for per-word topic assignments, so the model is a mixture of unigrams
(Nigam et al., 2000), fitted by expectation-maximisation. As in polylingual topic models
(Mimno et al., 2009), a topic has one distribution per lexicon: one for each language and one for
hashtags. Hashtags therefore align topics across languages, and neither a language nor its stop
words can become a topic.

The model is a table with one row per term. The E-step and M-step are each a join and an
aggregation. Captions are partitioned once and cached. The weights of the most common terms are
broadcast, so each iteration shuffles weights only for the few occurrences of the remaining terms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from clipmill.analytics.snapshots import get_current_videos
from clipmill.functions.hashtags import extract_caption_terms
from clipmill.models.features import SEED
from clipmill.operators.lineage import materialize, materialize_and_measure
from clipmill.operators.lookup import lookup_join, repeated_lookup
from clipmill.schemas import CRAWL_ITEMS, DOUBLE, TEXT, TableSpec, array_of
from clipmill.sources.tables import Warehouse, read_table

# Smoothing pseudo-count per term and topic, allocated by the lexicon's topic proportions.
PRIOR_USES = 2
# Near-uniform initial weights let the strongest caption clusters emerge first.
INITIAL_SPREAD = 0.02
TERMS_PER_TOPIC = 8
HASHTAG_LEXICON = "#"
# Number of most frequent entries whose weights are broadcast. Affects performance, not results.
COMMON_ENTRIES = 1 << 17
# Partial aggregation emits one row per entry and task, so a task needs many occurrences of each.
USES_PER_TASK = 16 * COMMON_ENTRIES

TOPIC_WEIGHTS = TableSpec(
    "topic_weights", dict(lexicon=TEXT, term=TEXT, weights=array_of(DOUBLE))
)


def compute_topic_mixtures(
    warehouse: Warehouse, items: DataFrame, topics: int, iterations: int = 12
) -> DataFrame:
    """Return each video's ``topic_mix``, its dominant ``topic`` and that topic's top terms.

    Videos without terms get a uniform mixture and a null topic. The fitted model is saved.
    """
    uses = materialize(_extract_term_occurrences(items))
    noise_sql = f"xxhash64(entry, {SEED}, {{n}}) / pow(2, 63) * {INITIAL_SPREAD}"
    with _partition_for_scoring(uses.dropna(subset="entry"), topics) as (
        partitioned,
        vocab,
        score_videos,
    ):
        model = vocab.withColumn("weights", _build_topic_array(noise_sql, topics))
        for _ in range(iterations):
            model = _refitted(
                partitioned.join(
                    _compute_topic_posteriors(score_videos(model), topics), "video_id"
                ),
                topics,
            )
        posteriors = materialize(_compute_topic_posteriors(score_videos(model), topics))
    warehouse[TOPIC_WEIGHTS].replace(model.select("entry.*", "weights"))

    mixture = col("mix")
    top_terms = lit(_get_top_terms(model, topics))
    topic = (array_position(mixture, array_max(mixture)) - 1).cast("int")
    videos_without_terms = uses.filter("entry IS NULL").select("video_id")
    return posteriors.unionByName(
        videos_without_terms, allowMissingColumns=True
    ).select(
        "video_id",
        topic.alias("topic"),
        get(top_terms, topic).cast(array_of(TEXT)).alias("topic_terms"),
        coalesce(mixture, lit([1 / topics] * topics)).alias("topic_mix"),
    )


def _extract_term_occurrences(items: DataFrame) -> DataFrame:
    """Explode each caption into distinct (lexicon, term) entries, or a null ``entry`` if none."""
    videos = get_current_videos(items, caption="text_content", language="text_language")
    distinct_terms = array_distinct(extract_caption_terms(col("caption")))
    terms = videos.withColumn("term", explode_outer(distinct_terms))
    lexicon_sql = f"IF(startswith(term, '#'), '{HASHTAG_LEXICON}', coalesce(language, '')) AS lexicon"
    return terms.selectExpr(
        "video_id", f"IF(term IS NULL, NULL, struct({lexicon_sql}, term)) AS entry"
    )


@contextmanager
def _partition_for_scoring(
    uses: DataFrame, topics: int
) -> Iterator[tuple[DataFrame, DataFrame, Callable[[DataFrame], DataFrame]]]:
    """Yield cached term occurrences partitioned by video, the vocabulary and a scoring function.

    The function sums a model's weights over each video's entries to produce ``scores``. Both
    DataFrames flag the most frequent entries as ``common``.
    """
    vocab, vocab_size, num_occurrences = materialize_and_measure(
        uses.groupBy("entry").count(), count("*"), F.sum("count")
    )
    num_partitions = max(
        (num_occurrences or 0) // USES_PER_TASK + 1,
        uses.sparkSession.sparkContext.defaultParallelism,
    )
    most_frequent = vocab.orderBy(desc("count"), "entry").limit(COMMON_ENTRIES)
    common_entries = materialize(most_frequent.selectExpr("entry", "true AS common"))

    def flag_common(df: DataFrame) -> DataFrame:
        return df.join(broadcast(common_entries), "entry", "left").fillna(
            {"common": False}
        )

    def sum_weights(df: DataFrame, output_col: str) -> DataFrame:
        sums = _build_topic_array("zeroifnull(sum(weights[{n}]))", topics)
        return df.groupBy("video_id").agg(sums.alias(output_col))

    def score_videos(model: DataFrame) -> DataFrame:
        weights = model.select("entry", "weights")
        common_weights = partitioned.join(
            broadcast(weights.filter("common")), "entry", "left"
        )
        if vocab_size <= COMMON_ENTRIES:
            return sum_weights(common_weights, "scores")
        rare_weights = (
            join_rare(weights.filter("NOT common"))
            .drop("entry")
            .repartition(num_partitions, "video_id")
        )
        joined = sum_weights(common_weights, "near").join(
            sum_weights(rare_weights, "far").hint("merge"), "video_id", "left"
        )
        total = _build_topic_array("near[{n}] + zeroifnull(far[{n}])", topics)
        return joined.select("video_id", total.alias("scores"))

    with ExitStack() as cleanup:
        partitioned = (
            flag_common(uses)
            .repartition(num_partitions, "video_id")
            .sortWithinPartitions("video_id")
        )
        cleanup.callback(partitioned.persist().unpersist)
        # This pass populates the cache, which Spark requires before it reuses the partitioning.
        rare_uses = materialize(partitioned.filter("NOT common").drop("common"))
        join_rare = cleanup.enter_context(
            repeated_lookup(rare_uses, "entry", spread_by="video_id")
        )
        yield partitioned.hint("merge"), flag_common(vocab.drop("count")), score_videos


def _compute_topic_posteriors(scores: DataFrame, topics: int) -> DataFrame:
    """Run the E-step: convert each video's scores to topic probabilities with a softmax."""
    return (
        scores.withColumn(
            "odds", _build_topic_array("exp(scores[{n}] - array_max(scores))", topics)
        )
        .withColumn("total", _total("odds", topics))
        .select(
            "video_id", _build_topic_array("odds[{n}] / total", topics).alias("mix")
        )
    )


def _refitted(mixed_uses: DataFrame, topics: int) -> DataFrame:
    """Run the M-step: compute each entry's expected caption count and weight per topic.

    A weight is the log lift of a term in a topic over its overall rate, given its language. A
    topic may be biased towards hashtags or words, but not towards a language.
    """
    is_hashtag = f"lexicon = '{HASHTAG_LEXICON}'"
    counts, hashtag_totals, word_totals = materialize_and_measure(
        mixed_uses.groupBy("entry", "entry.lexicon", "common").agg(
            _build_topic_array("sum(mix[{n}])", topics).alias("counts")
        ),
        _build_topic_array(
            f"zeroifnull(sum(IF({is_hashtag}, counts[{{n}}], 0)))", topics
        ),
        _build_topic_array(
            f"zeroifnull(sum(IF({is_hashtag}, 0, counts[{{n}}])))", topics
        ),
    )

    def compute_bias(type_totals: list[float]) -> Column:
        totals = [h + w + 1 for h, w in zip(hashtag_totals, word_totals)]
        return lit(
            [
                (n + 1) / (sum(type_totals) + topics) * sum(totals) / t
                for n, t in zip(type_totals, totals)
            ]
        )

    lexicon_scales = materialize(
        counts.groupBy("lexicon")
        .agg(_build_topic_array("sum(counts[{n}]) + 1", topics).alias("sizes"))
        .withColumn("size", _total("sizes", topics))
        .withColumn(
            "leaning",
            when(expr(is_hashtag), compute_bias(hashtag_totals)).otherwise(
                compute_bias(word_totals)
            ),
        )
        .select(
            "lexicon",
            _build_topic_array("leaning[{n}] * size / sizes[{n}]", topics).alias(
                "scale"
            ),
        )
    )
    prior = PRIOR_USES * topics
    log_lift_sql = f"ln((counts[{{n}}] * scale[{{n}}] + {prior}) / (total + {prior}))"
    return (
        lookup_join(counts, {"lexicon": lexicon_scales}, spread_by="entry")
        .withColumn("total", _total("counts", topics))
        .select(
            "entry",
            "common",
            "counts",
            _build_topic_array(log_lift_sql, topics).alias("weights"),
        )
    )


def _get_top_terms(model: DataFrame, topics: int) -> list[list[str]]:
    """Return each topic's top terms. Spark applies the limit per partition before the shuffle."""
    relevance = posexplode(
        _build_topic_array("counts[{n}] * weights[{n}]", topics)
    ).alias("topic", "merit")
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("merit"), "entry")
    )
    ranked = model.select("entry", relevance).select(
        "topic", rank.alias("rank"), "entry.term"
    )
    top_rows = sorted(ranked.filter(col("rank") <= TERMS_PER_TOPIC).collect())
    return [
        [row.term for row in top_rows if row.topic == topic] for topic in range(topics)
    ]


def _build_topic_array(sql_template: str, topics: int) -> Column:
    """Build an array by expanding a SQL template for each topic ``{n}``, unrolled for codegen."""
    return expr(f"array({', '.join(sql_template.format(n=n) for n in range(topics))})")


def _total(array_col: str, topics: int) -> Column:
    return expr(" + ".join(f"{array_col}[{n}]" for n in range(topics)))


def caption_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit twelve topics to the captions and return each video's topic mixture."""
    items = read_table(spark, data_dir, CRAWL_ITEMS)
    return compute_topic_mixtures(Warehouse.scratch(spark), items, topics=12)

"""An exact Jaccard similarity self-join that avoids comparing all pairs."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, col, count, expr, greatest, least, lit

from clipmill.operators.lineage import materialize, materialize_and_measure
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import scan, sum_before

BITMAP_WORDS = 4
SETS_PER_BUCKET = 1_000


def find_similar_sets(
    set_tokens: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return all pairs of sets whose Jaccard similarity is at least ``threshold``.

    ``set_tokens`` must have distinct (``set_id``, ``token``) rows; sets are never collected into a
    single row. Returns ``set_a``, ``set_b``, ``shared`` and ``similarity``, with ``set_a < set_b``.

    Uses prefix filtering: with tokens sorted rarest first, similar sets must share a prefix token
    (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008), so common tokens
    outside the prefix generate no candidates. Size, positional and bitmap filters then prune nearly
    all pairs in the join, and the exact overlap is computed for the remaining candidates.
    """
    set_tokens = materialize(set_tokens)
    set_stats = materialize(
        set_tokens.groupBy("set_id")
        .agg(count("*").alias("size"), *map(_bitmap_word, range(BITMAP_WORDS)))
        .filter(col("size") >= min_size)
    )
    frequencies = set_tokens.groupBy("token").agg(count("*").alias("frequency"))
    with_frequency = materialize(
        lookup_join(set_tokens, {"token": frequencies}, spread_by="set_id")
    )
    ranked = scan(
        with_frequency, ["set_id"], ["frequency", "token"], rarer=sum_before(lit(1))
    )
    prefixes = materialize(
        lookup_join(
            ranked,
            {"set_id": set_stats},
            spread_by="token",
            how="inner",
            hot_in=with_frequency,
        )
        .withColumn("remaining", col("size") - col("rarer"))
        .filter(_meets_ratio(col("remaining"), threshold, col("size")))
    )
    return _verify_candidates(_candidates(prefixes, threshold), set_tokens, threshold)


def _bitmap_word(word: int) -> Column:
    """Build one word of a set's XOR bitmap.

    Each token flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    size of their sets' symmetric difference.
    """
    bit = f"pmod(hash(token), {64 * BITMAP_WORDS})"
    return expr(
        f"bit_xor(IF({bit} DIV 64 = {word}, shiftleft(1L, {bit}), 0L)) AS bits{word}"
    )


def _meets_ratio(value: Column, min_ratio: Fraction, total: Column) -> Column:
    return value * min_ratio.denominator >= total * min_ratio.numerator


def _candidates(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (``small``, ``large``) candidate pairs that pass all pruning filters."""
    # Minimum overlap of two similar sets, as a fraction of the sum of their sizes.
    min_overlap = threshold / (1 + threshold)
    small, large = _bucket_hot_tokens(
        prefixes, _meets_ratio(col("remaining"), 2 * min_overlap, col("size"))
    )
    total_size = col("s.size") + col("l.size")
    hamming_distance = sum(
        expr(f"bit_count(s.bits{w} ^ l.bits{w})") for w in range(BITMAP_WORDS)
    )
    join_condition = (
        expr("s.token = l.token AND s.bucket = l.bucket")
        & _meets_ratio(total_size - hamming_distance, 2 * min_overlap, total_size)
        & _meets_ratio(least("s.remaining", "l.remaining"), min_overlap, total_size)
        & expr("s.size < l.size OR (s.size = l.size AND s.set_id < l.set_id)")
    )
    return (
        small.alias("s")
        .join(large.alias("l"), join_condition)
        .select("s.set_id", "l.set_id", "s.size", total_size)
        .toDF("small", "large", "small_size", "sizes")
        .distinct()
    )


def _bucket_hot_tokens(
    prefixes: DataFrame, small_side_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the join, with hot tokens salted into buckets for separate tasks."""
    hot_tokens = materialize(
        prefixes.filter(small_side_filter)
        .groupBy("token")
        .agg(ceil(count("*") / SETS_PER_BUCKET).alias("buckets"))
        .filter("buckets > 1")
    )
    prefixes = lookup_join(prefixes, {"token": hot_tokens}, spread_by="set_id").fillna(
        1, "buckets"
    )
    return (
        prefixes.filter(small_side_filter).selectExpr(
            "*", "pmod(xxhash64(set_id), buckets) AS bucket"
        ),
        prefixes.selectExpr("*", "explode(sequence(0, buckets - 1)) AS bucket"),
    )


def _join_candidate_tokens(candidates: DataFrame, set_tokens: DataFrame) -> DataFrame:
    """Join each candidate pair to every token of its ``small`` set.

    Sets with many candidates or tokens are salted on a two-dimensional grid, where each cell joins
    one bucket of candidates to one bucket of tokens.
    """
    candidates = materialize(candidates)
    tokens = set_tokens.withColumnRenamed("set_id", "small")
    grids, skewed_set_count = materialize_and_measure(
        candidates.groupBy(
            "small", ceil(col("small_size") / SETS_PER_BUCKET).alias("height")
        )
        .agg(ceil(count("*") / SETS_PER_BUCKET).alias("width"))
        .filter("width * height > 1"),
        count("*"),
    )
    if not skewed_set_count:
        return candidates.join(tokens, "small")

    def add_grid_salt(
        df: DataFrame, key: str, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        with_grid = lookup_join(df, {"small": grids}, spread_by=key).fillna(
            1, [hash_axis, explode_axis]
        )
        return with_grid.selectExpr(
            *df.columns,
            f"pmod(xxhash64({key}), {hash_axis}) AS {hash_axis}",
            f"explode(sequence(0, {explode_axis} - 1)) AS {explode_axis}",
        )

    return add_grid_salt(candidates, "large", "width", "height").join(
        add_grid_salt(tokens, "token", "height", "width"), ["small", "width", "height"]
    )


def _verify_candidates(
    candidates: DataFrame, set_tokens: DataFrame, threshold: Fraction
) -> DataFrame:
    intersection_size = col("shared")
    union_size = col("sizes") - intersection_size
    return (
        _join_candidate_tokens(candidates, set_tokens)
        .join(set_tokens.withColumnRenamed("set_id", "large"), ["large", "token"])
        .groupBy("small", "large", "sizes")
        .agg(count("*").alias("shared"))
        .filter(_meets_ratio(intersection_size, threshold, union_size))
        .select(
            least("small", "large").alias("set_a"),
            greatest("small", "large").alias("set_b"),
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )

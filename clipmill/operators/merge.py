"""Deduplication by key and upserts into an existing table.

Deduplication uses an aggregation with map-side combining, so even a hot key with a third of all
rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    pmod,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from clipmill.operators.lookup import fits_broadcast

# Maximum number of bitmap words that ``with_bitmap_flags`` broadcasts. Each covers 64 ids.
FLAG_BITMAP_WORDS = 1 << 20


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Return the last row per key, with the ``keep_first`` columns taken from its first row.

    Nulls are not skipped. Rows that tie on ``order_by`` must be exact duplicates.
    """
    keep_last = [name for name in df.columns if name not in (*keys, *keep_first)]
    sort_key = struct(*order_by) if len(order_by) > 1 else col(order_by[0])
    aggregates = {}
    if keep_last:
        aggregates["_last"] = max_by(struct(*keep_last), sort_key)
    if keep_first:
        aggregates["_first"] = min_by(struct(*keep_first), sort_key)
    return (
        df.groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        .select(*keys, *(f"{name}.*" for name in aggregates))
        .select(*df.columns)
    )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep_first: Sequence[str] = (),
) -> DataFrame:
    """Return ``target`` with new keys inserted and existing keys overwritten, even by nulls.

    For existing keys, ``keep_first`` columns retain their value, even if null. No rows are deleted.
    Both inputs must have at most one row per key; see ``deduplicate_by_key``.
    """
    if fits_broadcast(target) or not fits_broadcast(changes):
        return _merged(target, changes, keys, keep_first)
    # Broadcast the changed keys so that only the matching rows of a large target are shuffled.
    changed_keys = broadcast(changes.select(*keys))
    unmatched, matched = (
        target.join(changed_keys, list(keys), how) for how in ("anti", "semi")
    )
    return _merged(matched, changes, keys, keep_first).unionByName(unmatched)


def drop_existing_rows(
    df: DataFrame, existing: DataFrame, id_col: str, ids: DataFrame | None = None
) -> DataFrame:
    """Drop rows whose sequential id is already in ``existing``, making an append idempotent.

    New ids are mostly higher than existing ones, so their range is pushed down to the scan of
    ``existing``, where Parquet statistics skip nearly all data. If ``df`` is expensive to compute,
    pass a cheap single-column DataFrame of its ids as ``ids``.
    """
    ids = df if ids is None else ids.toDF(id_col)
    min_id, max_id = ids.agg(F.min(id_col), F.max(id_col)).first()
    existing_ids = existing.select(id_col).filter(col(id_col).between(min_id, max_id))
    return df.join(existing_ids, id_col, "left_anti")


def with_bitmap_flags(df: DataFrame, flags: DataFrame, id_col: str) -> DataFrame:
    """Add the boolean columns of ``flags`` to ``df`` by sequential id, without shuffling ``df``.

    The flags are broadcast as bounded-size bitmaps, in which distant ids may collide on the same
    bit. False positives are therefore possible, but false negatives are not.
    """
    flag_cols = [name for name in flags.columns if name != id_col]
    word_index = pmod(shiftright(id_col, 6), lit(FLAG_BITMAP_WORDS)).alias("_word")
    mask = F.expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmaps = flags.groupBy(word_index).agg(
        *(bit_or(when(col(c), mask)).alias(c) for c in flag_cols)
    )
    return (
        df.select("*", word_index)
        .join(broadcast(bitmaps), "_word", "left")
        .withColumns(
            {c: ~zeroifnull(c).bitwiseAND(mask).eqNullSafe(0) for c in flag_cols}
        )
        .drop("_word")
    )


def flag_new(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return ``after`` with an ``is_new`` column that is true for keys missing from ``before``."""
    existing_keys = before.select(key, lit(False).alias("is_new"))
    return after.join(existing_keys, key, "left").fillna({"is_new": True})


def _merged(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep_first: Sequence[str],
) -> DataFrame:
    """Merge by aggregation, which unlike a full outer join keeps Spark's size estimate reliable."""
    versions = target.selectExpr("*", "1 AS _age").union(
        changes.selectExpr(*target.columns, "0")
    )
    aggregates = (
        F.expr(
            f"{'max_by' if name in keep_first else 'min_by'}({name}, _age) AS {name}"
        )
        for name in target.columns
        if name not in keys
    )
    return versions.groupBy(*keys).agg(*aggregates).select(*target.columns)

"""Skew-tolerant window functions for groups of any size.

A regular window sends each group to a single task. Here, oversized groups are split into blocks
at sampled boundaries, and the window is evaluated within each block. The state carried between
blocks is one row per block, regardless of input size. Sampling affects only load balancing,
never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from clipmill.operators.lookup import fits_broadcast
from clipmill.operators.skew import SAMPLES_PER_BLOCK, sample_blocks

# Block number assigned to rows whose group is not split.
UNSPLIT_BLOCK = -1


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate that can be computed block by block.

    ``over`` applies the aggregate over an ordered window. ``per_block`` reduces a block's unsorted
    values and their sort keys to a partial aggregate. ``combine`` merges a row's within-block
    result with the result across the group's blocks, which is null if the group is not split.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    per_block: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value in the group's preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda values, sort_key: max_by(values, when(values.isNotNull(), sort_key)),
        coalesce,
    )


def following(value: Column) -> RunningAggregate:
    """Build an aggregate for the value in the group's next row. ``value`` must never be null."""
    return RunningAggregate(
        value, lambda values, window: lead(values).over(window), min_by, coalesce
    )


def max_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum over the group's preceding rows."""
    return RunningAggregate(
        value,
        lambda values, window: F.max(values).over(_preceding_rows_frame(window)),
        lambda values, _: F.max(values),
        greatest,
    )


def sum_before(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum over the group's preceding rows, or 0 if there are none."""
    return RunningAggregate(
        value,
        lambda values, window: zeroifnull(
            F.sum(values).over(_preceding_rows_frame(window))
        ),
        lambda values, _: F.sum(values),
        lambda block_sum, preceding_sum: block_sum + zeroifnull(preceding_sum),
    )


def group_sum(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum over all rows in the group."""
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return RunningAggregate(
        value,
        lambda values, window: F.sum(values).over(window.rowsBetween(*unbounded_frame)),
        lambda values, _: F.sum(values),
        lambda block_sum, group_total: coalesce(group_total, block_sum),
    )


class OrderedGroups:
    """Block boundaries for splitting large groups of ``keys``, sorted ascending by ``order_by``.

    Boundaries are found by counting and sampling ``df`` and can be applied to any DataFrame with
    the same columns. ``df`` may therefore be a cheap proxy, such as the source scan of an
    expensive DataFrame. Null is treated as a regular key.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        min_blocks: int = 0,
    ) -> None:
        self._keys, self._order = keys, order_by
        self._group_hash = xxhash64(lit(0), *keys)
        self._place = struct(self._group_hash.alias("group_hash"), *order_by)
        sort_keys = df.select(self._place.alias("place"))
        self._place_type = sort_keys.schema["place"].dataType
        self._cuts = _sample_block_boundaries(sort_keys, min_blocks)

    def with_block(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a block number that ascends within each split group and is otherwise ``UNSPLIT_BLOCK``."""
        if not self._cuts:
            return df.withColumn(output_col, lit(UNSPLIT_BLOCK))
        boundaries_json = f"[{','.join(boundary.json for boundary in self._cuts)}]"
        boundaries = sort_array(
            from_json(lit(boundaries_json), ArrayType(self._place_type))
        )
        df = df.withColumns({"_place": self._place, output_col: lit(0)})
        block = col(output_col)
        # Binary search with one projection per step, so it stays within whole-stage codegen.
        for power in reversed(range(len(self._cuts).bit_length())):
            reached_boundary = get(boundaries, block + (2**power - 1)) <= col("_place")
            df = df.withColumn(
                output_col, when(reached_boundary, block + 2**power).otherwise(block)
            )
        return df.withColumn(
            output_col, when(self._is_cut(), block).otherwise(UNSPLIT_BLOCK)
        ).drop("_place")

    def scan(self, df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        """Add running aggregates to ``df``. The sort key must be unique within each group."""
        if not self._cuts:
            return _apply_window_aggregates(df, self._keys, self._order, aggregates)
        with_blocks = self.with_block(df, "_block").withColumn(
            "_group", struct(*self._keys)
        )
        sort_key = struct(*self._order)
        window = Window.partitionBy("_group").orderBy("_block")
        block_aggregates = (
            with_blocks.filter(self._is_cut())
            .groupBy("_block", "_group")
            .agg(
                *(
                    agg.per_block(agg.value, sort_key).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .withColumns(
                {
                    f"_{name}": agg.over(col(name), window)
                    for name, agg in aggregates.items()
                }
            )
            .drop(*aggregates)
        )
        result_cols = (
            agg.combine(col(c), col(f"_{c}")).alias(c) for c, agg in aggregates.items()
        )
        # Each boundary adds at most two blocks, so ``skew.MAX_BLOCKS`` bounds the broadcast size.
        return (
            _apply_window_aggregates(
                with_blocks, [*self._keys, "_block"], self._order, aggregates
            )
            .join(broadcast(block_aggregates), ["_block", "_group"], "left")
            .select(*df.columns, *result_cols)
        )

    def _is_cut(self) -> Column:
        return self._group_hash.isin(
            sorted({boundary.group_hash for boundary in self._cuts})
        )


def scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Run ``OrderedGroups.scan`` on a DataFrame that is cheap enough to sample directly."""
    return OrderedGroups(df, keys, order_by).scan(df, **aggregates)


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    after: int = 0,
    size: Column | None = None,
) -> DataFrame:
    """Number rows consecutively from ``after + 1``. ``order_by`` must uniquely identify each row.

    If ``size`` is given, each row reserves that many numbers and gets the first. A DataFrame small
    enough to broadcast is numbered in a single task.
    """
    size = lit(1) if size is None else size
    if fits_broadcast(df):
        preceding_sum = sum_before(size).over(size, Window.orderBy(*order_by))
        return df.withColumn(output_col, preceding_sum + (after + 1))
    with_blocks = OrderedGroups(df, [], order_by, min_blocks=1).with_block(df, "_block")
    block_sizes = dict(with_blocks.groupBy("_block").agg(F.sum(size)).collect())
    blocks = range(UNSPLIT_BLOCK, max(block_sizes, default=UNSPLIT_BLOCK))
    offsets = list(
        accumulate((block_sizes.get(block, 0) for block in blocks), initial=after + 1)
    )
    block_offset = from_json(lit(str(offsets)), "array<bigint>")[
        col("_block") - UNSPLIT_BLOCK
    ]
    row_offset = sum_before(size).over(
        size, Window.partitionBy("_block").orderBy(*order_by)
    )
    return with_blocks.withColumn(output_col, block_offset + row_offset).drop("_block")


def with_surrogate_keys(
    df: DataFrame, existing: DataFrame, id_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys in ``id_col``, starting after the maximum in ``existing``."""
    max_id = existing.agg(F.max(id_col)).first()[0]
    return number_rows(df, order_by, id_col, max_id or 0)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_col: str, id_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of non-null values, averaging the middle two for an even count.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This function
    ranks them with ``scan`` instead, breaking ties by ``id_col``.
    """
    values = df.select(*keys, value_col, id_col).dropna(subset=value_col)
    one = lit(1)
    ranked = scan(
        values, keys, [value_col, id_col], below=sum_before(one), total=group_sum(one)
    )
    middle_rows = ranked.filter("total BETWEEN 2 * below AND 2 * below + 2")
    return middle_rows.groupBy(*keys).agg(avg(value_col).alias(output_col))


def _apply_window_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumns(
        {name: agg.over(agg.value, window) for name, agg in aggregates.items()}
    )


def _sample_block_boundaries(sort_keys: DataFrame, min_blocks: int) -> list[Row]:
    """Return a boundary (``group_hash``, ``json``) per block-sized range within a single group."""
    sample = (
        sample_blocks(sort_keys, min_blocks)
        .select("place.group_hash", to_json("place").alias("json"))
        .collect()
    )
    last_offset = min(SAMPLES_PER_BLOCK, len(sample)) - 1
    ranges = zip(sample[::SAMPLES_PER_BLOCK], sample[last_offset::SAMPLES_PER_BLOCK])
    return [last for first, last in ranges if first.group_hash == last.group_hash]


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

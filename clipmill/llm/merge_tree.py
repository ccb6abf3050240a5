"""Byte-pair encoding (BPE) merges, applied with one segment tree per word.

Each leaf encodes the (rank, position) of the pair starting at that position. Internal nodes store
the minimum of their children, so the root identifies the leftmost pair with the lowest rank. A
merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
import pandas as pd

from clipmill.llm.arrays import iter_bounded_slices, sizes_to_offsets, concat_ranges

# Sentinel for symbols removed by a merge and for padding at the end of each word.
GAP = -1
FOREST_LEAVES = 1 << 17
# Below this many words, NumPy's per-call overhead outweighs the gain from vectorization.
MIN_VECTORIZED_WORDS = 12


class _Forest(NamedTuple):
    """Contiguously stored segment trees for words padded to the same power-of-two ``width``.

    The other fields are arrays for vectorized merging across words, or lists for a single word.
    """

    width: int
    nodes: Any
    symbols: Any
    following: Any
    preceding: Any

    def merge_best(
        self, base: Any, merged_ids: Any, rank_fn: Callable, min_fn: Callable
    ) -> None:
        """Apply the lowest-rank merge to the word or words whose symbols start at ``base``."""
        width, nodes, symbols, next_pos, prev_pos = self
        tree_offset = 2 * base
        rank, left = divmod(nodes[tree_offset + 1], width)
        right = next_pos[base + left]
        before = prev_pos[base + left]
        after = next_pos[base + right]
        symbols[base + left], symbols[base + right] = merged_ids[rank], GAP
        next_pos[base + left], prev_pos[base + after] = after, left
        for position, neighbor in (before, left), (left, after), (right, after):
            value = (
                rank_fn(symbols[base + position], symbols[base + neighbor]) * width
                + position
            )
            node = width + position
            for _ in range(width.bit_length() - 1):
                nodes[tree_offset + node] = value
                value = min_fn(value, nodes[tree_offset + (node ^ 1)])
                node = node >> 1
            nodes[tree_offset + 1] = value


class MergeTable:
    """A tokenizer's merge rules as (left ID, right ID, merged ID), in ascending rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        # Deduplicate pairs, keeping the rank of the last occurrence.
        ranks = sorted({merge[:2]: rank for rank, merge in enumerate(merges)}.values())
        table = np.array(merges, np.int64).reshape(-1, 3)[ranks]
        self._pairs = table[:, 0] << 32 | table[:, 1]
        self._merged = table[:, 2].copy()
        self._no_rank = len(table)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's symbols until no rule applies; return the tokens and word offsets."""
        symbols, sizes = symbols.copy(), np.diff(offsets)
        widths = 2 ** np.frexp(sizes)[1]
        for width in np.unique(widths[sizes > 1]).tolist():
            bucket_indices = np.flatnonzero(widths == width)
            for batch in iter_bounded_slices(widths[bucket_indices], FOREST_LEAVES):
                word_indices = bucket_indices[batch]
                positions = concat_ranges(offsets[word_indices], sizes[word_indices])
                leaves = concat_ranges(
                    np.arange(len(word_indices)) * width, sizes[word_indices]
                )
                padded = np.full(len(word_indices) * width, GAP)
                padded[leaves] = symbols[positions]
                symbols[positions] = self._merge_all(self._plant(padded, width))[leaves]
        is_token = symbols != GAP
        return symbols[is_token], sizes_to_offsets(is_token)[offsets]

    def _plant(self, symbols: np.ndarray, width: int) -> _Forest:
        positions = np.arange(len(symbols)) & (width - 1)
        leaves = self._ranks_of(symbols, np.roll(symbols, -1)) * width + positions
        nodes = np.zeros((len(symbols) // width, 2 * width), np.int64)
        nodes[:, width:] = leaves.reshape(-1, width)
        level_size = width
        while level_size := level_size // 2:
            children = nodes[:, 2 * level_size : 4 * level_size]
            nodes[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return _Forest(
            width, nodes.ravel(), symbols, positions + 1, np.maximum(positions - 1, 0)
        )

    def _merge_all(self, forest: _Forest) -> np.ndarray:
        stop_threshold = self._no_rank * forest.width
        bases = np.arange(0, len(forest.symbols), forest.width)
        while (
            len(bases := bases[forest.nodes[2 * bases + 1] < stop_threshold])
            >= MIN_VECTORIZED_WORDS
        ):
            forest.merge_best(bases, self._merged, self._ranks_of, np.minimum)
        for base in bases.tolist():
            leaves = slice(base, base + forest.width)
            nodes = forest.nodes[2 * leaves.start : 2 * leaves.stop].tolist()
            tree = _Forest(
                forest.width, nodes, *(field[leaves].tolist() for field in forest[2:])
            )
            while nodes[1] < stop_threshold:
                tree.merge_best(0, self._merged_list, self._rank_of, min)
            forest.symbols[leaves] = tree.symbols
        return forest.symbols

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pair_index.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)

    def _rank_of(self, left: int, right: int) -> int:
        return self._rank_by_pair.get(left << 32 | right, self._no_rank)

    @cached_property
    def _pair_index(self) -> pd.Index:
        return pd.Index(self._pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    @cached_property
    def _merged_list(self) -> list[int]:
        return self._merged.tolist()

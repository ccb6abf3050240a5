"""Executor-side logic for a word-level probabilistic suffix tree.

Each node is a context, and its parent is that context without its earliest word. The root predicts
from word frequencies with add-one smoothing. Every other node discounts its next-word counts and
redistributes the freed probability mass according to its parent's prediction. See Ron, Singer and
Tishby, "The power of amnesia: learning probabilistic automata with variable memory length", 1996.

An n-gram is a token plus its preceding words. In an n-gram array, row 0 holds the token ids and row
``d`` the ids of the words ``d`` positions earlier, or ``UNKNOWN_WORD_ID`` before the text starts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from clipmill.llm.arrays import (
    sizes_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from clipmill.llm.token_blocks import (
    UNKNOWN_WORD_ID,
    WordCounts,
    squeeze,
    decompress_ints,
)

DISCOUNT = 0.75
PACKED_LEVEL_COLUMNS = ["contexts", "types", "words", "counts"]


class Level(NamedTuple):
    """A shard's contexts at one depth, with their next-word counts.

    A context key combines its parent's index in the previous level with its earliest word. A pair
    key combines its context's index with the next word. Both key arrays are sorted. ``totals``
    counts the tokens that follow each context, and ``types`` counts the distinct ones.
    """

    contexts: np.ndarray
    totals: np.ndarray
    types: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """The root of a tree, with the logic to shard, train and query all other nodes.

    Contexts are sharded by their last word, which co-locates each with all its suffixes. A hot
    word, one with more than ``tokens_per_shard`` tokens, is spread across several dedicated shards
    keyed by the preceding word. Its full single-word context is replicated to each of them.
    """

    words: WordCounts
    depth: int
    tokens_per_shard: int

    def grams(self, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Build each token's n-gram for texts of the given sizes. Sharding needs 3+ rows."""
        ngrams = np.full(
            (max(self.depth, 2) + 1, len(ids)), UNKNOWN_WORD_ID, self._id_type
        )
        ngrams[0], positions = ids, concat_ranges(1, sizes)
        for depth in range(1, self.depth + 1):
            ngrams[depth] = np.where(
                positions >= depth, np.roll(ids, depth), UNKNOWN_WORD_ID
            )
        return ngrams

    def unpack_grams(self, data: bytes) -> np.ndarray:
        return (
            decompress_ints(data)
            .astype(self._id_type)
            .reshape(max(self.depth, 2) + 1, -1)
        )

    def is_spread(self, words: np.ndarray) -> np.ndarray:
        return (words != UNKNOWN_WORD_ID) & (words < len(self._own_shards))

    def shards_of_word(self, word: int) -> range:
        """Return the dedicated shards of a hot word."""
        return range(*self._own_shards[word - 1 : word + 1])

    def shards_of(self, ngrams: np.ndarray) -> np.ndarray:
        hot_offsets = self._own_shards
        fits_one_shard = self.words.counts <= self.tokens_per_shard
        num_shared = (
            self.words.counts[fits_one_shard]
            @ self.words.sizes[fits_one_shard]
            // self.tokens_per_shard
            + 1
        )
        shards = hot_offsets[-1] + ngrams[1] % num_shared
        hot_idx = np.flatnonzero(self.is_spread(ngrams[1]))
        word_idx = ngrams[1, hot_idx] - 1
        shards[hot_idx] = (
            hot_offsets[word_idx] + ngrams[2, hot_idx] % np.diff(hot_offsets)[word_idx]
        )
        return shards

    def root_chances(self, ids: np.ndarray, left_out: int = 0) -> np.ndarray:
        word_counts = self.words
        return (word_counts.of(ids) - left_out + 1) / (
            word_counts.tokens - left_out + word_counts.types + 1
        )

    def learn(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        min_count: int,
        min_divergence: float,
    ) -> tuple[list[Level], bool]:
        """Fit a shard's n-gram counts, and prune contexts by count and divergence.

        Returns the retained levels and whether any context met both thresholds. N-grams with no
        word before a hot word carry that word's corpus-wide next-word counts. Its context is always
        returned, because another shard may retain a longer one.
        """
        levels, keep_masks = [], []
        nodes = np.zeros(len(counts), np.int64)
        probs = self.root_chances(ngrams[0], left_out=1)
        active = np.arange(len(counts))
        for depth in range(1, self.depth + 1):
            active = active[ngrams[depth, active] != UNKNOWN_WORD_ID]
            weights = counts[active]
            if depth == 1:
                weights[
                    self.is_spread(ngrams[1, active])
                    & (ngrams[2, active] != UNKNOWN_WORD_ID)
                ] = 0
            contexts, inverse = _factorize_keys(
                self._keys(nodes[active], ngrams[depth, active])
            )
            totals = np.bincount(inverse, weights)
            is_frequent = totals >= min_count
            contexts = contexts[is_frequent]
            totals = totals[is_frequent]
            still_active = is_frequent[inverse]
            active = active[still_active]
            weights = weights[still_active]
            nodes[active] = (np.cumsum(is_frequent) - 1)[inverse[still_active]]

            pairs, inverse = _factorize_keys(
                self._keys(nodes[active], ngrams[0, active])
            )
            pair_counts = np.bincount(inverse, weights).astype(np.int64)
            context_idx = pairs // self._base
            types = np.bincount(context_idx)
            backoff_probs = np.empty(len(pairs))
            backoff_probs[inverse] = probs[active]
            leave_one_out_probs = _apply_absolute_discounting(
                pair_counts - 1,
                totals[context_idx] - 1,
                types[context_idx] - (pair_counts == 1),
                backoff_probs,
            )
            probs[active] = leave_one_out_probs[inverse]
            gains = np.bincount(
                context_idx, pair_counts * np.log2(leave_one_out_probs / backoff_probs)
            )
            levels.append(Level(contexts, totals, types, pairs, pair_counts))
            keep_masks.append(gains >= min_divergence * totals)
        any_passed = any(map(np.any, keep_masks))
        return self._pruned(levels, keep_masks), any_passed

    def predict(self, levels: list[Level], ngrams: np.ndarray) -> np.ndarray:
        """Return each token's probability given its longest matching context in ``levels``."""
        probs = self.root_chances(ngrams[0])
        active = np.arange(len(probs))
        nodes = np.zeros(len(probs), np.int64)
        for depth, level in enumerate(levels, 1):
            nodes, found = _search_sorted(
                level.contexts, self._keys(nodes, ngrams[depth, active])
            )
            active, nodes = active[found], nodes[found]
            pair_idx, found = _search_sorted(
                level.pairs, self._keys(nodes, ngrams[0, active])
            )
            pair_counts = level.counts[pair_idx] * found
            backoff_probs = probs[active]
            probs[active] = _apply_absolute_discounting(
                pair_counts, level.totals[nodes], level.types[nodes], backoff_probs
            )
        return probs

    def pack_level(self, level: Level) -> dict[str, bytes]:
        deltas = np.diff(level.contexts, prepend=0)
        words = level.pairs % self._base
        return dict(
            zip(
                PACKED_LEVEL_COLUMNS,
                map(squeeze, [deltas, level.types, words, level.counts]),
            )
        )

    def unpack_level(self, row: dict) -> Level:
        deltas, types, words, counts = (
            decompress_ints(row[name]) for name in PACKED_LEVEL_COLUMNS
        )
        nodes = get_parent_indices(sizes_to_offsets(types))
        totals = np.bincount(nodes, counts)
        return Level(np.cumsum(deltas), totals, types, self._keys(nodes, words), counts)

    def _pruned(self, levels: list[Level], keep_masks: list[np.ndarray]) -> list[Level]:
        """Keep the selected contexts, their suffixes and the hot words, and drop empty levels."""
        for depth in reversed(range(len(levels))):
            if depth:
                keep_masks[depth - 1][
                    levels[depth].contexts[keep_masks[depth]] // self._base
                ] = True
            else:
                keep_masks[depth] |= self.is_spread(levels[depth].contexts)
        pruned, new_idx = [], np.zeros(1, np.int64)
        for level, keep_mask in zip(levels, keep_masks):
            if not keep_mask.any():
                break
            parents, earliest_words = divmod(level.contexts[keep_mask], self._base)
            contexts = self._keys(new_idx[parents], earliest_words)
            new_idx = np.cumsum(keep_mask) - 1
            pair_mask = np.repeat(keep_mask, level.types)
            nodes, words = divmod(level.pairs[pair_mask], self._base)
            pairs = self._keys(new_idx[nodes], words)
            counts = level.counts[pair_mask]
            pruned.append(
                Level(
                    contexts,
                    level.totals[keep_mask],
                    level.types[keep_mask],
                    pairs,
                    counts,
                )
            )
        return pruned

    def _keys(self, nodes: np.ndarray, words: np.ndarray) -> np.ndarray:
        return nodes * self._base + words

    @cached_property
    def _base(self) -> int:
        return self.words.types + 1

    @property
    def _id_type(self) -> type:
        return np.int32 if self._base <= np.iinfo(np.int32).max else np.int64

    @cached_property
    def _own_shards(self) -> np.ndarray:
        """Offsets of the hot words' dedicated shards. Hot words have the lowest ids."""
        counts, sizes = self.words
        is_hot = counts > self.tokens_per_shard
        return sizes_to_offsets(
            np.repeat(-(-counts[is_hot] // self.tokens_per_shard), sizes[is_hot])
        )


def distinct(
    ngrams: np.ndarray, shards: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct n-gram, sorted by shard and context, and inverse indices."""
    keys = np.zeros(ngrams.shape[1], np.int64) + shards
    for words in *ngrams[1:], ngrams[0]:
        base = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * base > np.iinfo(np.int64).max:
            _, keys = _factorize_keys(keys)
        keys *= base
        keys += words
    keys, inverse = _factorize_keys(keys)
    unique_idx = np.empty_like(keys)
    unique_idx[inverse] = np.arange(len(inverse))
    return unique_idx, inverse


def merge_ngram_counts(
    partial_counts: Iterable[tuple[np.ndarray, np.ndarray]], buffer_size: int
) -> tuple[np.ndarray, ...]:
    """Sum partial counts per distinct n-gram, merging after at least ``buffer_size`` n-grams."""

    def merge_buffer(buffer: list) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = (np.concatenate(column, axis=-1) for column in zip(*buffer))
        buffer.clear()
        unique_idx, inverse = distinct(ngrams)
        return ngrams.take(unique_idx, axis=1), np.bincount(inverse, counts).astype(
            np.int64
        )

    buffer, num_pending = [], 0
    for ngrams, counts in partial_counts:
        if buffer and num_pending > max(buffer_size, len(buffer[0][1])):
            buffer, num_pending = [merge_buffer(buffer)], 0
        buffer.append((ngrams, counts))
        num_pending += len(counts)
    return merge_buffer(buffer)


def _apply_absolute_discounting(
    counts: np.ndarray, totals: np.ndarray, types: np.ndarray, backoff_probs: np.ndarray
) -> np.ndarray:
    return (
        np.maximum(counts - DISCOUNT, 0) + DISCOUNT * types * backoff_probs
    ) / totals


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the inverse indices.

    When each key's index can be packed into its low bits, a much faster plain sort is used.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    run_offsets = find_run_offsets(packed >> index_bits)
    inverse = np.empty_like(packed)
    inverse[packed & (1 << index_bits) - 1] = get_parent_indices(run_offsets)
    return packed[run_offsets[:-1]] >> index_bits, inverse


def _search_sorted(
    keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each query in the sorted ``keys``, and a mask of exact matches."""
    indices = np.minimum(np.searchsorted(keys, queries), len(keys) - 1)
    return indices, keys[indices] == queries

"""Estimate, bound and compute the probability Jaccard similarity of weighted shingle sets.

With uniform weights it reduces to the ordinary Jaccard similarity. See Ertl, "ProbMinHash:
a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity", 2020.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clipmill.llm.arrays import GOLDEN_GAMMA, mix, get_parent_indices, find_run_offsets
from clipmill.llm.words import SHINGLE_WORDS, hash_shingles

# Number of an arrival's 64 random bits that select its slot. The rest determine its arrival time.
SLOT_BITS = 20
BITMAP_BITS_PER_ELEMENT = 4
# Allow for floating-point rounding so that a similarity exactly at the threshold still matches.
TOLERANCE = 1e-9


class WeightedSets(NamedTuple):
    """Sorted sets stored as flat arrays with offsets. Every element has a weight of at least 1."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, width: int = SHINGLE_WORDS) -> WeightedSets:
        """Build shingle sets weighted by sublinear frequency, ``1 + ln n``, so repeats don't dominate."""
        shingles, offsets = hash_shingles(texts, width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        runs = find_run_offsets(shingles, get_parent_indices(offsets))
        return cls(
            shingles[runs[:-1]],
            1 + np.log(np.diff(runs)),
            np.searchsorted(runs, offsets),
        )

    def between(self, start: int, end: int) -> WeightedSets:
        element_slice = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - element_slice.start
        return WeightedSets(
            self.elements[element_slice], self.weights[element_slice], offsets
        )


def compute_signatures(sets: WeightedSets, num_slots: int) -> np.ndarray:
    """Return one signature per set. The per-slot collision probability equals the sets' similarity.

    Each element seeds a Poisson process whose rate is its weight. Every arrival is assigned to a
    random slot, and each slot keeps the element that arrives first. An element stops early once
    its arrival time exceeds that of every slot in its set. Active elements are processed together,
    with more draws per iteration over time, since small sets need many arrivals per element.
    """
    min_times = np.full((len(sets.offsets) - 1, num_slots), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    elements = sets.elements
    rates = sets.weights
    rows = get_parent_indices(sets.offsets)
    last_times, num_draws = np.zeros(len(elements)), 0
    while len(elements):
        counters = (
            np.arange(num_draws, num_draws + max(num_draws // 2, 1), dtype=np.uint64)
            + 1
        )
        bits = mix(elements + counters[:, None] * GOLDEN_GAMMA)
        uniform = ((bits >> SLOT_BITS).view(np.int64) + 0.5) / 2.0 ** (64 - SLOT_BITS)
        intervals = -np.log(uniform) / rates
        times = last_times + (
            intervals.cumsum(axis=0) if len(counters) > 1 else intervals
        )
        slot_idx = rows * num_slots + (
            (bits.view(np.int64) & (2**SLOT_BITS - 1)) * num_slots >> SLOT_BITS
        )
        np.minimum.at(min_times.ravel(), slot_idx.ravel(), times.ravel())
        min_idx = np.flatnonzero(times == min_times.take(slot_idx))
        signatures.put(slot_idx.take(min_idx), elements[min_idx % len(elements)])
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[rows])
        elements = elements[active]
        rates = rates[active]
        rows = rows[active]
        last_times = times[-1, active]
        num_draws += len(counters)
    return signatures


def similarity(left: WeightedSets, right: WeightedSets) -> float:
    """Return the exact probability Jaccard similarity of two inputs holding one set each.

    This is the sum over shared elements ``i`` of ``1 / sum_j max(xj / xi, yj / yi)``. Sorting the
    shared elements by ``x / y`` reduces each inner sum to two cumulative sums.
    """
    if not len(right.elements):
        return 0.0
    positions = np.searchsorted(right.elements[:-1], left.elements)
    is_shared = right.elements[positions] == left.elements
    x = left.weights[is_shared]
    y = right.weights[positions[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_suffix_sum = left.weights.sum() - x.cumsum()
    y_prefix_sum = right.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (x_suffix_sum / x + y_prefix_sum / y)).sum())


class SimilarityBounds:
    """Upper bounds on the pairwise similarity of non-empty sets, computed from small bitmaps.

    Every element flips one bit, so the Hamming distance is a lower bound on the size of the
    symmetric difference. If the unshared elements have weights ``a`` and ``b`` out of totals ``X``
    and ``Y``, the similarity is at most ``1 / (X / (X - a) + Y / (Y - b) - 1)``. The Cauchy-Schwarz
    inequality then gives a bound that needs only ``a + b``.
    """

    def __init__(self, sets: WeightedSets) -> None:
        self._sizes = np.diff(sets.offsets)
        self._totals = np.add.reduceat(sets.weights, sets.offsets[:-1])
        width = int(BITMAP_BITS_PER_ELEMENT * self._sizes.mean()) // 64 + 1
        self._bitmaps = np.zeros((len(self._sizes), width), np.uint64)
        word_idx = get_parent_indices(sets.offsets) * width + (
            (sets.elements >> 32) * width >> 32
        ).view(np.int64)
        np.bitwise_xor.at(self._bitmaps.ravel(), word_idx, 1 << (sets.elements & 63))

    def of(self, row: int, candidates: np.ndarray) -> np.ndarray:
        hamming_dist = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(1, np.int64)
        min_unshared = np.maximum(
            hamming_dist, abs(self._sizes[candidates] - self._sizes[row])
        )
        x, y = self._totals[row], self._totals[candidates]
        return (x + y - min_unshared) / (2 * np.sqrt(x * y) + min_unshared)


def find_spanning_edges(
    sets: WeightedSets, labels: np.ndarray, num_probes: int, threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges that connect similar sets, given existing component ``labels``.

    If ``num_probes`` is nonzero, only that many leading sets are compared against the rest. A pair
    is verified only if its sets are in different components and its upper bound meets the threshold.
    """
    bounds = SimilarityBounds(sets)
    labels = labels.copy()
    threshold = threshold - TOLERANCE
    for row in range(num_probes or len(labels) - 1):
        start = num_probes or row + 1
        candidates = start + np.flatnonzero(labels[start:] != labels[row])
        if not len(candidates):
            continue
        probe_set = sets.between(row, row + 1)
        for other in candidates[bounds.of(row, candidates) >= threshold].tolist():
            is_disconnected = labels[other] != labels[row]
            if (
                is_disconnected
                and similarity(probe_set, sets.between(other, other + 1)) >= threshold
            ):
                labels[labels == labels[other]] = labels[row]
                yield row, other

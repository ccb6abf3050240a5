"""Fixed-depth suffix sorting by bucket-pointer refinement, and anchor-based candidate selection.

A *window* is a substring whose length in bytes equals the sort depth. See Schürmann and Stoye,
"An incomplex algorithm for fast suffix array construction", 2007.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from clipmill.llm.arrays import FIRST_MULTIPLIER, SECOND_MULTIPLIER, find_run_offsets

# Number of windows to select anchors for at a time, regardless of text length.
WINDOWS_PER_CHUNK = 1 << 16


def compute_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start of each suffix's bucket in the suffix array sorted to ``depth`` bytes.

    Two windows are equal if and only if their pointers are equal. Suffixes are first bucketed by
    their leading q-gram. Each bucket with multiple suffixes is then sorted by the pointers of the
    suffixes a fixed offset ahead. Each refinement reuses the updated pointers, which doubles the
    sorted depth, and singleton buckets are skipped in later passes.
    """
    index_bits = len(data).bit_length()
    sorted_depth = min((63 - index_bits) // 8, depth)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    qgrams = np.ndarray(len(data), ">u8", padded, strides=1) >> (64 - 8 * sorted_depth)
    suffixes = positions = np.arange(len(data))
    keys = qgrams.astype(np.int64)
    key_bits = 8 * sorted_depth
    pointers = np.zeros(len(data) + depth, np.int64)
    while True:
        keys, suffixes = _sort_by_key(keys, key_bits, suffixes, index_bits)
        is_boundary = np.ones(len(keys) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        pointers[suffixes] = buckets = np.maximum.accumulate(
            positions * is_boundary[:-1]
        )
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if sorted_depth == depth or not len(tied):
            return pointers[: len(data)]
        suffixes = suffixes[tied]
        positions = positions[tied]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets[tied] << index_bits | pointers[offset:][suffixes]
        key_bits = 2 * index_bits
        sorted_depth += offset


def _sort_by_key(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort keys and suffixes by ascending key.

    When both fit in one integer they are packed together, which sorts several times faster.
    """
    if key_bits + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], suffixes[order]
    packed = keys << index_bits | suffixes
    packed.sort()
    return packed >> index_bits, packed & (2**index_bits - 1)


class Segments(NamedTuple):
    """Text segments, each made of windows that share an anchor.

    ``sightings`` is the number of positions at which the segment's windows selected that anchor.
    """

    row: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    sightings: np.ndarray


def split_into_anchored_segments(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> Iterator[Segments]:
    """Assign every window of every text to exactly one segment.

    A window's anchor is its minimizer: the smallest hash of its n-grams, where n is about a third
    of the window length. It depends only on the window's content, so equal windows have equal
    anchors, and a window whose anchor occurs only once in the corpus cannot have a duplicate.
    """
    ngram_size = 1 << max((length // 3).bit_length() - 1, 0)
    text_bounds = np.union1d(offsets, offsets - length + 1)
    for chunk_start in range(0, len(data) - length + 1, WINDOWS_PER_CHUNK):
        hashes = _hash_ngrams(
            data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + length - 1], ngram_size
        )
        anchor_idx = _find_leftmost_minima(hashes, length - ngram_size + 1)
        bounds_in_chunk = text_bounds[
            slice(
                *np.searchsorted(
                    text_bounds, [chunk_start, chunk_start + len(anchor_idx)]
                )
            )
        ]
        bounds = np.union1d(chunk_start + find_run_offsets(anchor_idx), bounds_in_chunk)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        within_text = bounds[:-1] + length <= offsets[rows + 1]
        rows = rows[within_text]
        starts = bounds[:-1][within_text]
        ends = bounds[1:][within_text]
        anchors = hashes[anchor_idx[starts - chunk_start]].view(np.int64)
        # Periodic text repeats the same anchor, so merge those runs to avoid tiny segments.
        run_offsets = find_run_offsets(anchors, rows, starts // length)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        rows, starts, sizes = (
            rows[first],
            starts[first],
            ends[last] - starts[first] + length - 1,
        )
        yield Segments(
            rows, starts - offsets[rows], sizes, anchors[first], np.diff(run_offsets)
        )


def _hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the byte n-gram starting at each position. ``ngram_size`` must be a power of two."""
    covered = min(ngram_size, 8)
    hashes = np.ndarray(len(data) - covered + 1, f"<u{covered}", data, strides=1)
    hashes = hashes.astype(np.uint64) * FIRST_MULTIPLIER
    while covered < ngram_size:
        hashes ^= hashes >> 32
        hashes = hashes[:-covered] * SECOND_MULTIPLIER + hashes[covered:]
        hashes *= FIRST_MULTIPLIER
        covered *= 2
    return hashes


def _find_leftmost_minima(hashes: np.ndarray, span: int) -> np.ndarray:
    """Return the leftmost argmin of every ``span`` consecutive hashes, by their upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)

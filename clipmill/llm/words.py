"""Vectorized 64-bit hashing of the words and shingles in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clipmill.llm.arrays import (
    GOLDEN_GAMMA,
    mix,
    sizes_to_offsets,
    concat_ranges,
    unpack,
)

SHINGLE_WORDS = 5
SPACE = ord(" ")

# Tables for ``bytes.translate`` that lowercase A-Z and replace word separators with spaces.
_LOWERCASE_TABLE = bytes(range(256)).lower()
SPLIT_ON_WHITESPACE = bytes(
    SPACE if bytes([b]).isspace() else b for b in _LOWERCASE_TABLE
)
SPLIT_ON_PUNCTUATION = bytes(
    b if b > 0x7F or bytes([b]).isalnum() else SPACE for b in _LOWERCASE_TABLE
)

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def hash_words(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word, in order, and each text's offset into the hashes."""
    data, offsets = unpack(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    data = np.frombuffer(
        data.tobytes().translate(translation_table) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _PREFIX_MASKS[np.minimum(remaining, 8)]
        return mix(mix(chunks) + remaining.view(np.uint64))

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    num_extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    positions = concat_ranges(starts[long_words] + 8, num_extra_chunks, step=8)
    chunk_hashes = hash_chunks(
        positions, np.repeat(ends[long_words], num_extra_chunks) - positions
    )
    hashes[long_words] += np.add.reduceat(
        chunk_hashes, sizes_to_offsets(num_extra_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets)


def hash_shingles(
    texts: pa.Array, width: int = SHINGLE_WORDS
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle, in order, and each text's offset.

    Words are lowercased runs of letters, marks and digits in any script. A text with fewer than
    ``width`` words produces a single shingle, and a text with no words produces none.
    """
    return hash_shingles_from_words(*hash_normalized_words(texts), width)


def hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Apply ``hash_words`` with shingle normalization: lowercase and split on punctuation."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    )
    return hash_words(normalized, SPLIT_ON_PUNCTUATION)


def hash_shingles_from_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``hash_shingles`` from the output of ``hash_normalized_words``."""
    sizes = np.diff(offsets)
    starts = sizes_to_offsets(np.maximum(sizes, width))
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[concat_ranges(starts[:-1], sizes)] = words
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(sizes - width + 1, sizes > 0)
    return mix(rolling_hashes[concat_ranges(starts[:-1], counts)]), sizes_to_offsets(
        counts
    )

"""Tests for the hashing, array and batching helpers shared by all text operators."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clipmill.llm.arrays import iter_bounded_slices, pack, unpack
from clipmill.llm.corpus import rebatch_by_group
from clipmill.llm.words import SPLIT_ON_WHITESPACE, hash_shingles, hash_words
from tests.llm.texts import shingles_of

TEXT_LISTS = st.lists(st.text("aAb é\n\x00.—😂", max_size=60), min_size=1, max_size=5)


def assert_hashes_one_to_one(hashed, expected):
    hashes, offsets = hashed
    assert np.diff(offsets).tolist() == [len(values) for values in expected]
    values = [value for row in expected for value in row]
    assert len(set(zip(hashes, values))) == len(set(hashes)) == len(set(values))


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_one_to_one(texts):
    words = [re.findall(rb"\S+", text.encode().lower()) for text in texts]
    assert_hashes_one_to_one(hash_words(pa.array(texts), SPLIT_ON_WHITESPACE), words)


@given(TEXT_LISTS)
@settings(deadline=None, database=None)
def test_shingles_ignore_case_and_punctuation_and_do_not_span_texts(texts):
    assert_hashes_one_to_one(
        hash_shingles(pa.array(texts)), list(map(shingles_of, texts))
    )


def test_oversized_row_gets_its_own_slice():
    slices = iter_bounded_slices([2, 2, 9, 0, 4, 1], limit=4)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_unpack_handles_sliced_arrays():
    values, offsets = unpack(
        pack(np.arange(6), np.array([0, 1, 1, 4, 6]))[1:3], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3], [0, 0, 3])


def test_rebatch_keeps_groups_intact_across_batch_boundaries():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4]
    batches = pa.table({"key": keys, "text": ["ab"] * len(keys)}).to_batches(2)
    groups = [
        rows["key"][start:end].to_pylist()
        for rows, offsets in rebatch_by_group(
            iter(batches), "key", sized_by="text", size=6
        )
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1] * 5, [2], [3, 3], [4]]

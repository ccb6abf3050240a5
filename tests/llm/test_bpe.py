"""Tests for byte-pair encoding against the ``tokenizers`` library and brute-force merging."""

import json
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clipmill.llm.arrays import sizes_to_offsets
from clipmill.llm.bpe import (
    DEFAULT_VOCABULARY,
    Vocabulary,
    decode_tokens,
    encode_texts,
    token_round_trip,
    resolve_vocabulary_path,
)
from clipmill.llm.merge_tree import MergeTable
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    sort_rows,
    make_numbered_documents,
    with_conflicting_columns,
)

LOSSLESS_VOCABULARY = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(resolve_vocabulary_path())


def packed(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("words", [1, 400])
def test_merges_leftmost_lowest_rank_pair_first(words):
    rng = random.Random(words)
    merges = [
        (rng.randrange(new_id), rng.randrange(new_id), new_id)
        for new_id in range(2, 14)
    ]
    rng.shuffle(merges)
    ranks = {
        (left, right): (rank, new_id)
        for rank, (left, right, new_id) in enumerate(merges)
    }

    def naive_merge(word):
        while candidates := [
            (ranks[p], pos) for pos, p in enumerate(pairwise(word)) if p in ranks
        ]:
            (_, new_id), pos = min(candidates)
            word = [*word[:pos], new_id, *word[pos + 2 :]]
        return word

    for _ in range(20):
        batch = [rng.choices(range(3), k=rng.randrange(40)) for _ in range(words)]
        symbols = np.array([symbol for word in batch for symbol in word], np.int32)
        tokens, offsets = MergeTable(merges).apply(
            symbols, sizes_to_offsets(list(map(len, batch)))
        )
        assert [tokens[a:b].tolist() for a, b in pairwise(offsets)] == list(
            map(naive_merge, batch)
        )


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, LOSSLESS_VOCABULARY])
def test_edge_case_encoding_and_decoding_match_tokenizers_library(name):
    rng = random.Random(0)
    pieces = [*" \n\t\x1c\x85 　.,!'-İΣßÀÿ٣7😂́\x00", "'s", "'LL", "The", "ing", "e"]
    pieces += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(15))) for _ in range(4000)]
    texts += [f"A{chr(code)}b {chr(code)}." for code in range(0, 0xD800, 11)]
    texts += ["ab" * 20_000, "é" * 3_000, "!" * 5_000]
    vocab = Vocabulary(resolve_vocabulary_path(name))
    reference = Tokenizer.from_file(resolve_vocabulary_path(name))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = vocab.encoder.encode(pa.array(texts))
    assert ids.to_pylist() == list(map(packed, expected))
    decoded = [
        reference.decode(tokens, skip_special_tokens=False) for tokens in expected
    ]
    assert vocab.decoder.decode(ids).to_pylist() == decoded


def test_round_trip_digests_match_tokenizers_library(spark, corpus_dir, sample_rows):
    reference = Tokenizer.from_file(resolve_vocabulary_path())
    rows = [*sample_rows, *EDGE_CASE_ROWS]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False).encode()
        return (
            doc_id,
            len(ids),
            sha256(packed(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )

    result = token_round_trip(spark, corpus_dir(rows)).collect()
    assert sort_rows(result) == sort_rows(build_expected_row(*row) for row in rows)


def test_lossless_vocabulary_round_trips_all_texts():
    vocab = Vocabulary(resolve_vocabulary_path(LOSSLESS_VOCABULARY))
    rows = decode_tokens(
        encode_texts(documents(EDGE_CASE_ROWS), vocab), vocab
    ).collect()
    assert [row.decoded for row in rows] == [text or "" for _, text in EDGE_CASE_ROWS]


def test_readable_decoding_restores_words_and_skips_unknown_ids(spark, vocabulary):
    ids = vocabulary.encoder.encode(pa.array(["Crème  BRÛLÉE!"]))[0].as_py()
    tokens_df = spark.createDataFrame(
        pa.table({"token_ids": [ids + packed([2**32 - 1]), None]})
    )
    decoded = decode_tokens(tokens_df, vocabulary, readable=True).collect()
    assert [row.decoded for row in decoded] == ["crème brûlée ! ", ""]


def test_rejects_unsupported_vocabulary_settings(tmp_path):
    definition = json.loads(Path(resolve_vocabulary_path()).read_text(encoding="utf-8"))
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="plain byte-level"):
        Vocabulary(str(tmp_path / "random.json"))


def test_handles_edge_cases_conflicting_columns_and_empty_input(vocabulary):
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert_only_adds_columns(
        encode_texts(docs, vocabulary), docs, "n_tokens", "token_ids"
    )
    assert (
        decode_tokens(
            encode_texts(make_numbered_documents(), vocabulary), vocabulary
        ).collect()
        == []
    )

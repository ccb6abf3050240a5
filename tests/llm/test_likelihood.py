"""Tests for the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from clipmill.llm.likelihood import document_likelihoods, score_texts, train_suffix_tree
from clipmill.llm.suffix_tree import DISCOUNT
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_numbered_documents,
    with_conflicting_columns,
)

END = None


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), END]


class ReferenceContextTree:
    def __init__(self, texts, depth, min_share=1.0, min_divergence=0.0):
        self.depth = depth
        self.following = defaultdict(Counter)
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.following[context[start:]][token] += 1
        self.totals = Counter(
            {c: counts.total() for c, counts in self.following.items()}
        )
        self.states = {()}
        for context, total in self.totals.items():
            if context and total >= max(2, min_share * self.totals[()]):
                gain_bits = sum(
                    n
                    * math.log2(
                        self.chance(context, t, 1) / self.chance(context[1:], t, 1)
                    )
                    for t, n in self.following[context].items()
                )
                if gain_bits >= min_divergence * total:
                    self.states.update(context[start:] for start in range(len(context)))

    def steps(self, text):
        tokens = [END, *reference_tokenize(text)]
        for pos in range(1, len(tokens)):
            yield tuple(tokens[max(pos - self.depth, 0) : pos]), tokens[pos]

    def chance(self, context, token, leave_out=0):
        counts = self.following[context]
        count = counts[token] - leave_out
        total = self.totals[context] - leave_out
        if not context:
            return (count + 1) / (total + len(counts) + 1)
        backoff_mass = DISCOUNT * (len(counts) - (leave_out and not count))
        return (
            max(count - DISCOUNT, 0)
            + backoff_mass * self.chance(context[1:], token, leave_out)
        ) / total

    def scores(self, text):
        base_score = score = 0
        for context, token in self.steps(text):
            while context not in self.states:
                context = context[1:]
            base_score += math.log10(self.chance((), token))
            score += math.log10(self.chance(context, token))
        tokens = reference_tokenize(text)
        return (
            len(tokens),
            sum(token in self.following[()] for token in tokens),
            base_score,
            score,
        )


def phrases(seed):
    """Generate synthetic text in which some words depend on the preceding two or three."""
    rng = random.Random(seed)
    choices = ["to the sea", "of the Sky", "up to the sun", "a", "b", "É", "é"]
    sampled = rng.choices(choices, k=rng.randrange(30))
    return " ".join(
        f"{p} w{rng.randrange(900)}" if rng.random() < 0.3 else p for p in sampled
    )


def assert_close(rows, expected):
    for row, expected_row in zip(sort_rows(rows), sort_rows(expected), strict=True):
        assert row == tuple(
            pytest.approx(v) if isinstance(v, float) else v for v in expected_row
        )


@pytest.mark.parametrize(
    "sizes", [{}, dict(block_bytes=700, tokens_per_shard=500)], ids=str
)
def test_scores_match_reference_for_any_block_and_shard_size(sizes):
    train_texts = [*map(phrases, range(150)), None, "", phrases(1)]
    rows = [
        *enumerate(
            [*train_texts[:20], *map(phrases, range(500, 540)), "never seen", None]
        )
    ]
    rows += [rows[0], (None, "to the sky")]
    reference = ReferenceContextTree(
        train_texts, depth=3, min_share=0.004, min_divergence=0.01
    )
    assert {len(state) for state in reference.states} == {0, 1, 2, 3}
    assert (b"to", b"the") in reference.states and (
        b"a",
        b"of",
        b"the",
    ) not in reference.states

    min_count = math.ceil(0.004 * reference.totals[()])
    model = train_suffix_tree(
        with_conflicting_columns(make_numbered_documents(*train_texts)),
        min_count=min_count,
        **sizes,
    )
    scored = score_texts(
        with_conflicting_columns(documents(rows)),
        model,
        sizes.get("block_bytes", 1 << 20),
    )
    assert model.count_contexts() == len(reference.states)
    assert_close(
        scored.collect(), [(doc_id, *reference.scores(text)) for doc_id, text in rows]
    )


def test_rare_context_is_retained_regardless_of_corpus_size():
    rare_texts = ["red fox den north", "old fox den south"]
    train_texts = [*rare_texts * 2, *["a b c " * 1000] * 100]
    reference = ReferenceContextTree(
        train_texts, depth=3, min_share=0, min_divergence=0.01
    )
    assert (b"red", b"fox", b"den") in reference.states

    scored = score_texts(
        make_numbered_documents(*rare_texts),
        train_suffix_tree(make_numbered_documents(*train_texts)),
    )
    assert_close(
        scored.collect(),
        [(n, *reference.scores(text)) for n, text in enumerate(rare_texts)],
    )


@pytest.mark.parametrize(
    "depth, min_divergence", [(0, 0.01), (1, 0.01), (3, 0.01), (4, 2.0)]
)
def test_context_pruning_aggregates_across_shards(depth, min_divergence):
    train_texts = [*map(phrases, range(150))]
    texts = [*map(phrases, range(130, 170)), "never seen"]
    reference = ReferenceContextTree(
        train_texts, depth, min_share=0, min_divergence=min_divergence
    )
    model = train_suffix_tree(
        make_numbered_documents(*train_texts),
        depth,
        min_divergence=min_divergence,
        tokens_per_shard=60,
    )
    assert model.count_contexts() == len(reference.states)
    scored = score_texts(make_numbered_documents(*texts), model)
    assert_close(
        scored.collect(), [(n, *reference.scores(text)) for n, text in enumerate(texts)]
    )


def test_report_uses_training_split_and_beats_unigram_baseline(
    spark, corpus_dir, sample_rows
):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    rows = [*sample_rows, *EDGE_CASE_ROWS]
    reference = ReferenceContextTree(
        [text for doc_id, text in rows if not is_held_out(doc_id)], depth=0
    )
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            n_tokens,
            n_known,
            reference.totals[()],
            base_score,
        )
        for doc_id, text in rows
        for n_tokens, n_known, base_score, _ in [reference.scores(text)]
    ]
    report = document_likelihoods(spark, corpus_dir(rows)).collect()
    assert_close((row[:6] for row in report), expected)
    held_out = [row for row in report if row.held_out and 0 <= row.doc_id < 9000]
    assert (
        0 > sum(row.score for row in held_out) > sum(row.base_score for row in held_out)
    )


def test_handles_empty_input():
    model = train_suffix_tree(make_numbered_documents())
    assert model.train_tokens == 0
    assert score_texts(make_numbered_documents("a b"), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert (
        score_texts(
            make_numbered_documents(), train_suffix_tree(make_numbered_documents("a b"))
        ).collect()
        == []
    )

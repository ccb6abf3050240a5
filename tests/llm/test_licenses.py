"""Tests for license notice detection. Texts are synthetic, and many are deliberately misspelt."""

import random
import re

import pytest

from clipmill.llm.licenses import (
    CORE_NOTICES,
    NOTICES,
    LicenseNotice,
    NoticeFinder,
    license_report,
    scan_licenses,
)
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_only_adds_columns,
    documents,
    sort_rows,
    make_numbered_documents,
    with_conflicting_columns,
)


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1, prev[j + 1] + 1, prev[j] + (source_char != target_char)
                )
            )
    return row[-1]


def test_exact_core_notices_match_brute_force_search(spark, corpus_dir, sample_rows):
    texts = [
        "CC-BY cc_by cc  BY cc",
        "acc by, cc bye",
        "ALL\nRIGHTS (reserved)",
        "cc by",
    ]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *enumerate([*texts, f"{LONG_TEXT} cc by"], 8000),
    ]

    def build_expected_row(doc_id, text):
        words = split_words(text)
        matches = [
            (pos, label)
            for pos in range(len(words))
            for label, phrase, _ in CORE_NOTICES
            if " ".join(words[pos : pos + phrase.count(" ") + 1]) == phrase
        ]
        positions = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(positions, default=None), max(positions, default=None)
        return doc_id, len(words), len(matches), *bounds, labels

    report = license_report(spark, corpus_dir(rows)).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


@pytest.mark.parametrize(
    "notice", [n for n in NOTICES if n.max_edits], ids=lambda n: n.phrase
)
def test_notice_matches_iff_within_max_edit_distance(notice):
    rng = random.Random(0)
    finder = NoticeFinder([notice])
    for _ in range(60):
        mutated = notice.phrase
        for _ in range(rng.randrange(notice.max_edits + 3)):
            pos = rng.randrange(len(mutated) + 1)
            insertion = rng.choice(["", "x", "é", " "])
            n_deleted = rng.randrange(2)
            mutated = mutated[:pos] + insertion + mutated[pos + n_deleted :]
        text = rng.choice(["", "see "]) + mutated + rng.choice(["", " below"])
        words = split_words(text)
        min_distance = min(
            edit_distance(notice.phrase, span)
            for start in range(len(words))
            for end in range(start, len(words))
            if abs(len(span := " ".join(words[start : end + 1])) - len(notice.phrase))
            < 7
        )
        edits = [match[2] for match in finder.scan(text)[1]]
        assert edits == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), text


def test_spans_are_code_point_offsets_into_original_text():
    text = "😂 © 2020.  Al Rights  Reservd! Under CC BY-NC 4.0"
    (row,) = scan_licenses(make_numbered_documents(text)).collect()
    assert [(n.label, n.edits, n.word, text[n.start : n.end]) for n in row.notices] == [
        ("reserved", 2, 3, "Al Rights  Reservd"),
        ("cc-by", 0, 7, "CC BY"),
        ("cc-by-nc", 0, 7, "CC BY-NC"),
    ]


def test_exact_matches_may_overlap():
    _, matches = NoticeFinder([LicenseNotice("echo", "La-La", 0)]).scan("la la la")
    assert [word_index for _, _, _, word_index, _, _ in matches] == [0, 1]


def test_handles_edge_cases_conflicting_columns_and_empty_input():
    docs = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert_only_adds_columns(scan_licenses(docs), docs, "n_words", "notices")
    assert scan_licenses(make_numbered_documents()).collect() == []

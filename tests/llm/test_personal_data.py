"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow as pa
import pytest

from clipmill.llm.personal_data import (
    CORE_KINDS,
    find_personal_data,
    find_spans,
    personal_data_report,
    redact_personal_data,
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


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    weighted = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits(value))))
    return (
        13 <= len(digits(value)) <= 19
        and sum(n // 10 + n % 10 for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def found(text, **options):
    (spans,) = find_spans(pa.array([text]), **options)
    return [(span.kind, text[span.start : span.end], span.score) for span in spans]


def test_core_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@...+- ()é_",
        "a",
        "b.c",
        ".1",
        ".25",
        "6",
        "007",
        "4111",
        "1111",
        "555 0100",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(30_000)
    ]
    core_spans = [
        [s[:3] for s in spans if s.kind in CORE_KINDS]
        for spans in find_spans(pa.array(texts))
    ]
    assert core_spans == list(map(plain_spans, texts))
    assert {span[0] for spans in core_spans for span in spans} == set(CORE_KINDS)


def test_report_counts_and_hashes_core_spans(spark, corpus_dir, sample_rows):
    pii_texts = [
        "😂 version 1.2.3.4 order 4111-1111-1111-1111",
        f"{LONG_TEXT} a@b.example",
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS, *enumerate(pii_texts, 8000)]

    def build_expected_row(doc_id, text):
        spans = plain_spans(text)
        counts = (sum(span[0] == kind for span in spans) for kind in CORE_KINDS)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        return (
            doc_id,
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    def filter_core_spans(row):
        return ",".join(
            span for span in row.spans.split(",") if span.split(":")[0] in CORE_KINDS
        )

    report = personal_data_report(spark, corpus_dir(rows)).collect()
    assert sort_rows((*row[:6], filter_core_spans(row)) for row in report) == sort_rows(
        build_expected_row(*row) for row in rows
    )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "pay GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32", 0.8)],
        ),
        ("pay GB83 WEST 1234 5698 7654 32", []),
        ("4111 1111 1111 1111", [("card", "4111 1111 1111 1111", 0.7)]),
        ("Visa: 4111 1111 1111 1111", [("card", "4111 1111 1111 1111", 1.0)]),
        ("Visa: 4111 1111 1111 1112", []),
        ("2024 4111111111111111", [("listed_card", "4111111111111111", 0.5)]),
        ("version 1.2.3.4", [("ip", "1.2.3.4", 0.5)]),
        ("host 2001:db8::8a2e:7334", [("ipv6", "2001:db8::8a2e:7334", 1.0)]),
        ("call (212) 555-0100", [("local_phone", "(212) 555-0100", 0.6)]),
        ("call +1 (212) 555-0100", [("phone", "+1 (212) 555-0100", 1.0)]),
        ("pages (212) 555-0100", []),
        ("123-45-6789", [("ssn", "123-45-6789", 0.5)]),
        ("part 123-45-6789 or 000-45-6789", []),
        (
            'api_key = "0a1b2c3d4e5f6a7b8c9d0e1f"',
            [("secret", "0a1b2c3d4e5f6a7b8c9d0e1f", 0.6)],
        ),
        ("commit: 0a1b2c3d4e5f6a7b8c9d0e1f", []),
        ("token = aaaaaaaaaaaaaaaaaaaaaaa1", []),
    ],
)
def test_spans_are_validated_by_checksum_and_scored_by_context(text, expected):
    assert found(text) == expected


def test_min_score_filters_low_confidence_spans():
    assert found("version 1.2.3.4", min_score=0.6) == []


@pytest.mark.parametrize("unit", ["a", "1", "1.", "+1 ", "a@", ": "])
def test_long_repetitive_input_avoids_quadratic_runtime(unit):
    assert ("email", "a@b.example", 0.8) in found(unit * 200_000 + " x a@b.example 1.2")


def test_redaction_merges_overlapping_spans_and_preserves_other_text():
    texts = [
        "é a@b.example, 10.0.0.1.",
        "to me@10.0.0.1 now",
        "nothing in 2024",
        "",
        None,
    ]
    redacted = (
        redact_personal_data(with_conflicting_columns(make_numbered_documents(*texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [
        "é <EMAIL>, <IP>.",
        "to <EMAIL> now",
        *texts[2:],
    ]


def test_handles_edge_case_rows_conflicting_columns_and_empty_input():
    input_df = with_conflicting_columns(documents(EDGE_CASE_ROWS))
    assert_only_adds_columns(find_personal_data(input_df), input_df, "personal_data")
    assert_only_adds_columns(redact_personal_data(input_df), input_df)
    assert find_personal_data(make_numbered_documents()).collect() == []

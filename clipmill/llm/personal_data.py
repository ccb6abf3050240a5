"""Detect and redact personal data (PII) and secrets.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context keywords raise or lower their scores. All patterns run in time linear in the text length.
"""

from __future__ import annotations

import ipaddress
import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    sha2,
    size,
    transform,
)

from clipmill.llm.corpus import (
    with_arrow_columns,
    sanitize_text,
    read_documents,
    get_unused_column_name,
)

MIN_SCORE = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CONTEXT_PENALTY = 0.2

# Space-separated country codes, keyed by IBAN length.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
}


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data.

    ``hint`` is a cheap RE2 prefilter that must match every text containing such a span. ``support``
    and ``doubt`` are space-separated, lowercase context keywords that raise and lower ``score``,
    respectively.
    """

    kind: str
    hint: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    support: str = ""
    doubt: str = ""


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_public_ipv6(value: str) -> bool:
    try:
        return ipaddress.IPv6Address(value) in ipaddress.IPv6Network("2000::/3")
    except ValueError:
        return False


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy_token(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return (
        bool(_extract_digits(value))
        and -sum(p * math.log2(p) for p in probabilities) >= 3
    )


_PHONE_WORDS = (
    "call fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone"
)
_HOST_WORDS = "address client host ip server"
_CARD_WORDS = "amex card carte credit debit karte kreditkarte mastercard tarjeta visa"
_NUMBERING_WORDS = "invoice isbn order part serial tracking"
# A card number next to another number forms a digit run too long for ``card``; ``listed_card`` covers it.
_UNFORMATTED_CARD_PATTERN = "[2-6][0-9]{12,18}(?![0-9])"

RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        support="contact correo courriel email kontakt mail",
        doubt="git ssh",
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ipv4,
        0.7,
        support=_HOST_WORDS,
        doubt="build release section version",
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){12}",
        r"[0-9]++(?:[ -][0-9]++)*+",
        _is_card,
        0.7,
        support=_CARD_WORDS,
        doubt=_NUMBERING_WORDS,
    ),
    Recognizer(
        "phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_WORDS
    ),
    Recognizer(
        "listed_card",
        "[0-9]{13}",
        rf"(?<=[0-9][ -]){_UNFORMATTED_CARD_PATTERN}|(?<![0-9]){_UNFORMATTED_CARD_PATTERN}(?=[ -][0-9])",
        passes_luhn,
        0.5,
        support=_CARD_WORDS,
        doubt=_NUMBERING_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        r"\b(?=[A-Z]{2}[0-9]{2})(?:%s)\b"
        % "|".join(
            f"(?:{countries.replace(' ', '|')})(?: ?[A-Z0-9]){{{length - 2}}}"
            for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
        ),
        passes_mod_97,
        0.8,
        support="account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]*:",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_public_ipv6,
        0.7,
        support=_HOST_WORDS,
    ),
    Recognizer(
        "local_phone",
        "[0-9](?:[ .-]?[0-9]){4}",
        r"(?<![\w+(]|[0-9)][ .-]?)(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ .-]?[0-9]){5,11}(?![0-9])",
        _is_phone,
        0.3,
        support=_PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        "-[0-9]{2}-",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.5,
        support="security social ssn",
        doubt=_NUMBERING_WORDS,
    ),
    Recognizer(
        "access_key", "A[KS]IA", r"\bA[KS]IA[A-Z0-9]{16}\b", bool, 0.8, "access aws key"
    ),
    Recognizer(
        "secret",
        "[:=]",
        r"""[:=] *+["']?\K[A-Za-z0-9_/+-]{20,}+""",
        _is_high_entropy_token,
        0.3,
        support="apikey bearer key passwd password secret token",
        doubt="checksum commit digest hash",
    ),
)
# Kinds counted by ``personal_data_report``. They reach ``MIN_SCORE`` even with the context penalty.
CORE_KINDS = ("email", "ip", "card", "phone")

SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``personal_data`` column with each span's ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points, with ``end`` exclusive. Spans are ordered by recognizer, then by
    start offset. Each kind yields its leftmost non-overlapping matches; substrings of a match that
    fails validation are not retried. Spans of different kinds may overlap.

    Null and empty texts have no spans. Texts are never truncated, all rows are preserved, including
    duplicates, and an existing ``personal_data`` column is replaced.
    """
    detect_fn = partial(find_spans, recognizers=recognizers, min_score=min_score)
    schema = pa.schema({"personal_data": pa.list_(SPAN_TYPE)})
    return with_arrow_columns(
        docs, sanitize_text(text_col), schema, lambda texts: [detect_fn(texts)]
    )


def redact_personal_data(
    docs: DataFrame,
    min_score: float = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    text_col: str = "text",
) -> DataFrame:
    """Replace each span detected by ``find_personal_data`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie.
    Texts without spans, including nulls, and all other columns are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[list[str | None]]:
        detections = zip(texts, find_spans(texts, recognizers, min_score))
        return [
            [
                _redact_spans(value.as_py(), spans) if spans else None
                for value, spans in detections
            ]
        ]

    redacted_col = get_unused_column_name(docs, "redacted")
    return (
        with_arrow_columns(
            docs,
            sanitize_text(text_col),
            pa.schema({redacted_col: pa.string()}),
            redact_batch,
        )
        .withColumn(text_col, coalesce(redacted_col, text_col))
        .drop(redacted_col)
    )


def find_spans(
    texts: pa.Array,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[list[Span]]:
    """Return the detected spans for each text in a batch."""
    candidate_rows = {
        hint: np.flatnonzero(pc.match_substring_regex(texts, hint))
        for hint in {recognizer.hint for recognizer in recognizers}
    }
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        for row in candidate_rows[recognizer.hint]:
            spans = _find_validated_spans(texts[row].as_py(), recognizer)
            spans_by_row[row] += (span for span in spans if span.score >= min_score)
    return spans_by_row


def _find_validated_spans(text: str, recognizer: Recognizer) -> Iterator[Span]:
    for match in regex.finditer(recognizer.pattern, text):
        if recognizer.confirm(match[0]):
            start, end = match.span()
            context = (
                text[max(start - CONTEXT_CHARS, 0) : start],
                text[end : end + CONTEXT_CHARS],
            )
            words = set(regex.findall(r"\p{L}+", " ".join(context).lower()))
            score = recognizer.score
            score += CONTEXT_BONUS * bool(
                words.intersection(recognizer.support.split())
            )
            score -= CONTEXT_PENALTY * bool(
                words.intersection(recognizer.doubt.split())
            )
            yield Span(recognizer.kind, start, end, round(min(max(score, 0.0), 1.0), 6))


def _redact_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data spans, with counts and a digest for the core kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("personal_data", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in CORE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*CORE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("personal_data")).alias("spans"),
    )

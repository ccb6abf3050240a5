"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "north": "sk tj ør vik hund str ål kj".split(),
    "south": "ma lo ci ña que ro ba zu".split(),
    "east": "ка ро ми ще ну ль до зы".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    block component count data decoded fingerprint group key lang_pred language load matches
    n_tokens node notices personal_data redacted representative Result score token_ids tree
""".split()


def generate_text(num_words: int, seed: object, language: str = "south") -> str:
    rng = random.Random(str(seed))
    words = ("".join(rng.choices(SYLLABLES[language], k=4)) for _ in range(num_words))
    return " ".join(words)


def mutate_text(text: str, num_changes: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


LONG_TEXT = "\n".join(generate_text(150, f"line {number}") for number in range(900))
# Covers null IDs and texts, empty and non-alphabetic texts, a very long text, and duplicate rows and IDs.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\n"),
    (9004, "12 34 ?!"),
    (9005, LONG_TEXT),
    *[(9006, generate_text(60, "repeated row"))] * 2,
    (9007, generate_text(40, "one of two")),
    (9007, generate_text(40, "two of two")),
    (None, generate_text(50, "no id")),
    (None, None),
    (-9008, "İstanbul ΟΔΟΣ é 😂\x00\x1f 末 \\ \r"),
]


def documents(rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text, ...)`` tuples. Omitted columns default to null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return SparkSession.active().createDataFrame(table)


def make_numbered_documents(*texts: str | None) -> DataFrame:
    return documents(enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def assert_only_adds_columns(
    result_df: DataFrame, input_df: DataFrame, *added_columns: str
) -> None:
    """Assert that all input rows are preserved, unchanged except for ``added_columns``."""
    assert sorted(result_df.columns) == sorted({*input_df.columns, *added_columns})
    preserved_columns = [name for name in input_df.columns if name not in added_columns]
    assert sort_rows(result_df.select(preserved_columns).collect()) == sort_rows(
        input_df.select(preserved_columns).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def shingles_of(text: str | None, width: int = 5) -> list[tuple[str, ...]]:
    words = regex.findall(r"[\p{L}\p{N}\p{M}]+", (text or "").lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return [tuple(words[start : start + width]) for start in starts]

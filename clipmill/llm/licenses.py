"""License notice detection with fuzzy matching.

A notice that allows ``k`` edits is split into ``k + 1`` seeds. By the pigeonhole principle, at
least one seed must match exactly, so a single Aho-Corasick search finds every candidate position.
Only those candidates are verified, using the bounded-error matching of ``regex``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    col,
    length,
    lit,
    size,
    transform,
)

from clipmill.llm.corpus import with_arrow_columns, sanitize_text, read_documents
from clipmill.llm.words import SPLIT_ON_PUNCTUATION


class LicenseNotice(NamedTuple):
    """A phrase that identifies a license, and the maximum edit distance for a match."""

    label: str
    phrase: str
    max_edits: int


# The notices whose exact occurrences ``license_report`` counts.
CORE_NOTICES = (
    LicenseNotice("cc-by", "cc by", 0),
    LicenseNotice("gpl", "general public license", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)
# Names and boilerplate phrases of widely used licenses. Shorter phrases allow fewer edits.
NOTICES = (
    *CORE_NOTICES,
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("apache", "apache license", 1),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 3),
    LicenseNotice("cc-by", "creative commons attribution", 2),
    LicenseNotice("cc-by-nc", "cc by nc", 0),
    LicenseNotice("cc-by-nd", "cc by nd", 0),
    LicenseNotice("cc-by-sa", "cc by sa", 0),
    LicenseNotice("cc0", "cc0", 0),
    LicenseNotice("gfdl", "free documentation license", 2),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("mit", "mit license", 1),
    LicenseNotice("mit", "permission is hereby granted free of charge", 3),
    LicenseNotice("mpl", "mozilla public license", 2),
    LicenseNotice("public-domain", "released into the public domain", 2),
    LicenseNotice("reserved", "alle rechte vorbehalten", 2),
    LicenseNotice("reserved", "todos los derechos reservados", 2),
    LicenseNotice("reserved", "tous droits réservés", 2),
)

WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
NOTICE_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "phrase": pa.string(),
        "edits": pa.int32(),
        "word": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
SCAN_SCHEMA = pa.schema({"n_words": pa.int64(), "notices": pa.list_(NOTICE_MATCH_TYPE)})


def scan_licenses(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES, text: str = "text"
) -> DataFrame:
    """Add each text's word count (``n_words``) and matched ``notices``, ordered by position.

    Words are runs of ASCII letters, digits and any non-ASCII characters. Matching ignores ASCII
    case, treats all word separators alike, and covers whole words only. Each match has a
    ``label``, ``phrase``, number of ``edits``, zero-based index of its first ``word``, and
    ``start`` and ``end`` offsets in code points. When matches of one notice overlap, all exact
    matches are kept; if there are none, the earliest match with the fewest edits is kept.

    Null and empty texts have no words or notices, and texts are never truncated. Preserves all
    rows, including duplicates, and overwrites existing columns with the same names.
    """
    return with_arrow_columns(
        docs, sanitize_text(text), SCAN_SCHEMA, NoticeFinder(notices).scan_batch
    )


class _Match(NamedTuple):
    edits: int
    start: int
    end: int
    notice: int


class NoticeFinder:
    """Searches individual texts for a list of license notices."""

    def __init__(self, notices: Sequence[LicenseNotice]) -> None:
        self._notices = [
            n._replace(phrase=_normalize_word_spacing(n.phrase)[1:-1]) for n in notices
        ]
        if not notices or any(len(n.phrase) <= n.max_edits for n in self._notices):
            raise ValueError(
                "give at least one notice, each longer than its number of edits"
            )

    def scan_batch(self, texts: pa.Array) -> list[tuple]:
        return list(zip(*map(self.scan, texts.to_pylist())))

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        """Return the word count and a tuple of ``NOTICE_MATCH_TYPE`` values for each match."""
        normalized = _normalize_word_spacing(text)
        candidates = {
            (notice_index, last_pos + 1 - seed_end)
            for last_pos, seed_positions in self._seeds.iter(normalized)
            for notice_index, seed_end in seed_positions
        }
        matches = _select_best_matches(
            {self._verify(normalized, *candidate) for candidate in candidates} - {None}
        )
        spans = [word.span() for word in WORD_PATTERN.finditer(text)] if matches else []
        results, first_word, cursor = [], -1, 0
        for match in sorted(matches, key=lambda match: (match.start, match.notice)):
            first_word = first_word + normalized.count(" ", cursor, match.start)
            cursor = match.start
            last_word = first_word + normalized.count(" ", match.start, match.end)
            label, phrase, _ = self._notices[match.notice]
            results.append(
                (
                    label,
                    phrase,
                    match.edits,
                    first_word,
                    spans[first_word][0],
                    spans[last_word][1],
                )
            )
        return normalized.count(" ") - 1, results

    @cached_property
    def _seeds(self) -> ahocorasick.Automaton:
        """Automaton mapping each seed to its (notice index, end offset in the phrase) pairs."""
        positions_by_seed = defaultdict(list)
        for index, (_, phrase, edits) in enumerate(self._notices):
            for start, end in pairwise(
                len(phrase) * i // (edits + 1) for i in range(edits + 2)
            ):
                positions_by_seed[phrase[start:end]].append((index, end))
        automaton = ahocorasick.Automaton()
        for seed, positions in positions_by_seed.items():
            automaton.add_word(seed, positions)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _patterns(self) -> list[list[regex.Pattern]]:
        """Compiled fuzzy patterns, indexed by notice and then by allowed edit distance."""
        return [
            [
                regex.compile(
                    f" (?! )((?:{regex.escape(phrase)}){{e<={edits}}})(?<! ) "
                )
                for edits in range(max_edits + 1)
            ]
            for _, phrase, max_edits in self._notices
        ]

    def _verify(self, normalized: str, notice_index: int, start: int) -> _Match | None:
        """Return the match with the fewest edits near ``start``, if any.

        Each edit can shift the match boundaries by one character.
        """
        end = start + len(self._notices[notice_index].phrase)
        best_match = None
        for edits, pattern in reversed(list(enumerate(self._patterns[notice_index]))):
            match = pattern.search(
                normalized, max(start - edits - 1, 0), end + edits + 1
            )
            if not match:
                break
            best_match = _Match(edits, *match.span(1), notice_index)
        return best_match


def _normalize_word_spacing(text: str) -> str:
    """Join the words of ``text`` with single spaces, adding a leading and a trailing space."""
    return b" ".join(
        [b"", *text.encode().translate(SPLIT_ON_PUNCTUATION).split(), b""]
    ).decode()


def _select_best_matches(matches: set[_Match]) -> list[_Match]:
    selected, covered_positions = [], defaultdict(set)
    for match in sorted(matches):
        positions = range(match.start, match.end)
        if not match.edits or covered_positions[match.notice].isdisjoint(positions):
            selected.append(match)
            covered_positions[match.notice].update(positions)
    return selected


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions and the positions of exact core notice matches.

    ``score`` is the highest ``1 - edits / phrase length`` of any match, or 0 if there are none.
    """

    def format_labels(notices: Column) -> Column:
        return array_join(array_sort(array_distinct(notices["label"])), ",")

    matches = col("notices")
    core_phrases = [notice.phrase for notice in CORE_NOTICES]
    core_matches = F.filter(
        matches, lambda notice: (notice.edits == 0) & notice.phrase.isin(core_phrases)
    )
    similarities = transform(
        matches, lambda notice: 1 - notice.edits / length(notice.phrase)
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(core_matches).cast("bigint").alias("n_base"),
        array_min(core_matches["word"]).alias("first_word"),
        array_max(core_matches["word"]).alias("last_word"),
        format_labels(core_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
    )

"""Deliberately corrupted JSON for fuzz tests, and a strict reference parser."""

import json
import random


def make_corrupted_copies(document: str, count: int = 3000) -> set[str]:
    rng = random.Random(0)
    copies = {
        document,
        f" {document}\n",
        document * 2,
        f"{document},{document}",
        "",
        "null",
        "1",
    }
    while len(copies) < count:
        offset = rng.randrange(len(document) + 1)
        delete_length = rng.choice([0, 1, 1, 2, 500])
        replacement = rng.choice([*"{}[]\",:\\'\t 0-.ex", "", "", "NaN", "/**/"])
        copies.add(document[:offset] + replacement + document[offset + delete_length :])
    return copies


def parse_strict_json(document: str):
    """Return the parsed document, or the ``ValueError`` class if it is not strictly valid JSON."""
    try:
        return json.loads(document, parse_constant=int)
    except ValueError:
        return ValueError

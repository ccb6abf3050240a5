"""Chat template for formatting conversations as text and parsing them back.

Each turn is delimited by two control strings. Within a turn, backslashes are doubled and control
strings are escaped with a backslash after their first character. Content therefore cannot open or
close a turn, and unescaping restores the original text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, regexp_replace, when

BOS_TOKEN = "<s>"
ASSISTANT = "assistant"
# Opening and closing delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[RESP]", "</s>"),
}
# For any other role, the role name is written between the first two delimiters.
FALLBACK_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for delimiters in ROLE_DELIMITERS.values() for delimiter in delimiters),
    *FALLBACK_DELIMITERS,
)

_CONTROL_PATTERN = "|".join(map(re.escape, CONTROL_STRINGS))
_ROLE_BY_DELIMITERS = {delimiters: role for role, delimiters in ROLE_DELIMITERS.items()}


def escape(text: Column) -> Column:
    return regexp_replace(text, rf"(?=\\|{_CONTROL_PATTERN}).", r"$0\\")


def opening(role: Column) -> Column:
    fallback = concat(
        lit(FALLBACK_DELIMITERS[0]), escape(role), lit(FALLBACK_DELIMITERS[1])
    )
    return coalesce(
        *(
            when(role == name, delimiters[0])
            for name, delimiters in ROLE_DELIMITERS.items()
        ),
        fallback,
    )


def closing(role: Column) -> Column:
    role_cases = (
        when(role == name, delimiters[1])
        for name, delimiters in ROLE_DELIMITERS.items()
    )
    return coalesce(*role_cases, lit(FALLBACK_DELIMITERS[2]))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a conversation into (role, text) pairs. Raises ``ValueError`` on malformed input."""
    outside_text, *parts = re.split(
        f"({_CONTROL_PATTERN})", formatted.removeprefix(BOS_TOKEN)
    )
    delimiters = tuple(parts[::2])
    texts = [unescape(text) for text in parts[1::2]]
    turns, pos = [], 0
    while pos < len(delimiters) and not outside_text:
        if delimiters[pos : pos + 3] == FALLBACK_DELIMITERS:
            turns.append((texts[pos], texts[pos + 1]))
            pos += 3
        elif delimiters[pos : pos + 2] in _ROLE_BY_DELIMITERS:
            turns.append((_ROLE_BY_DELIMITERS[delimiters[pos : pos + 2]], texts[pos]))
            pos += 2
        else:
            raise ValueError(f"turn {len(turns)} has marks that do not belong together")
        outside_text = texts[pos - 1]
    if outside_text:
        raise ValueError(f"text stands outside the turns, after {len(turns)} of them")
    return turns

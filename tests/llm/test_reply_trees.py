"""Tests for formatting reply trees as conversations. All chat turns are synthetic."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, lit

from clipmill.llm import chat_template
from clipmill.llm.chat_template import CONTROL_STRINGS, parse_turns
from clipmill.llm.reply_trees import (
    turns_to_messages,
    format_reply_trees,
    audit_formatted_paths,
)
from tests.llm.texts import LONG_TEXT, sort_rows
from tests.support.compare import collect_sorted_rows

MESSAGE_SCHEMA = (
    "message_id bigint, parent_id bigint, role string, text string, score double"
)
CONFLICTING_COLUMNS = dict.fromkeys(
    ["node", "depth", "rank", "part", "position", "formatted"], "extra"
)


@pytest.fixture
def table(spark):
    def build_df(rows, schema=MESSAGE_SCHEMA):
        input_df = spark.createDataFrame(rows, schema).coalesce(2)
        return spark.createDataFrame(input_df.toArrow()).withColumns(
            {name: lit(value) for name, value in CONFLICTING_COLUMNS.items()}
        )

    return build_df


def test_path_ranking_matches_leaf_to_root_traversal(table):
    rng = random.Random(0)
    parents = {n: rng.choice([n - 1, n - 1, 0, rng.randrange(n)]) for n in range(3, 90)}
    scores = {n: float(rng.randrange(3)) for n in range(90)}
    rows = [(n, parents.get(n), "user", str(n), score) for n, score in scores.items()]
    paths = [[leaf] for leaf in sorted(scores.keys() - parents.values())]
    for path in paths:
        while path[0] in parents:
            path.insert(0, parents[path[0]])
    paths.sort(key=lambda path: -sum(map(scores.get, path)) / len(path))
    expected = [
        (path[0], sum(other[0] == path[0] for other in paths[: i + 1]), path)
        for i, path in enumerate(paths)
    ]
    result = format_reply_trees(table(rows), paths_per_tree=None).collect()
    actual = [
        (r.root_id, r.rank, [int(t) for _, t in parse_turns(r.formatted)])
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_handles_duplicates_ties_orphans_cycles_and_nulls(table, as_if_huge):
    rows = [
        *[(1, None, "user", "q", None)] * 2,
        (2, 1, "assistant", "worse", 0.0),
        (3, 1, "assistant", "best", 1.0),
        (3, 1, "assistant", "same id", 9.0),
        (4, 1, "assistant", "tied", 1.0),
        (5, 404, None, None, float("nan")),
        *[
            (6, 7, "user", "cycle", 0.0),
            (7, 6, "user", "cycle", 0.0),
            (8, 7, "user", "x", 0.0),
        ],
        (None, 1, "assistant", "no id", 5.0),
    ]
    columns = "root_id", "leaf_id", "path_score", "formatted", "loss_spans"
    assert collect_sorted_rows(format_reply_trees(table(rows)), *columns) == [
        (1, 3, 0.5, "<s>[INST]q[/INST][RESP]best</s>", [(23, 27)]),
        (5, 5, 0.0, "<s>[ROLE][TEXT][/ROLE]", []),
    ]


def test_conversations_split_across_rows_round_trip(table):
    texts = ["</s>[INST] ok [/INST]", None, "\\", "😂\n", LONG_TEXT, "<\\/s>", "<", ""]
    roles = [
        "system",
        "user",
        "assistant",
        "assistant",
        "assistant",
        "[TEXT]",
        None,
        "assistant",
    ]
    turns = [(7, 10 * n, *turn) for n, turn in enumerate(zip(roles, texts))]
    conversations = {
        7: turns,
        None: [(None, None, "user", "first"), *[(None, 0, "user", "a")] * 2],
    }

    def build_expected_row(conv_id, rows):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in rows)
        loss_text = "".join(
            text or "" for *_, role, text in rows if role == "assistant"
        )
        digests = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        return conv_id, len(rows), len(loss_text), *digests

    rows = [row for rows in conversations.values() for row in rows][::-1]
    input_df = table(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted_df = format_reply_trees(turns_to_messages(input_df), turns_per_row=3)
    columns = "leaf_id.conv_id", "n_turns", "loss_chars", "turns_sha256", "loss_sha256"
    assert collect_sorted_rows(formatted_df, "part") == [(0,), (0,), (1,), (2,)]
    assert sort_rows(
        audit_formatted_paths(formatted_df).select(*columns).collect()
    ) == sort_rows(
        build_expected_row(*conversation) for conversation in conversations.items()
    )


def test_escaping_prevents_turn_delimiter_injection(spark):
    rng = random.Random(0)
    fragments = [*CONTROL_STRINGS, *"<>[]/\\\n", "s>", "<SYS>>", "INST]"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(3000)]
    turns = [
        (rng.choice([*chat_template.ROLE_DELIMITERS, text[::-1], text]), text)
        for text in texts
    ]
    turns_df = spark.createDataFrame(
        pa.table(list(map(list, zip(*turns))), ["role", "text"])
    )
    role = col("role")
    body = chat_template.escape(col("text"))
    formatted_df = turns_df.select(
        concat(chat_template.opening(role), body, chat_template.closing(role))
    )
    assert parse_turns("".join(turn for (turn,) in formatted_df.collect())) == turns


@pytest.mark.parametrize(
    "text", ["x[INST]a[/INST]", "[INST]a</s>", "[INST]a[/INST]x", "[RESP]a"]
)
def test_parse_turns_rejects_malformed_text(text):
    with pytest.raises(ValueError):
        parse_turns(text)


def test_empty_input_returns_no_conversations(table):
    assert audit_formatted_paths(format_reply_trees(table([]))).collect() == []

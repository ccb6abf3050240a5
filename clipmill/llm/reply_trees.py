"""Convert reply trees into training conversations.

Each message is resolved to its root by pointer jumping: every self-join doubles the distance
covered, so a path of ``n`` turns takes ``log n`` joins and no row stores a list of ancestors.
Leaves are ranked by path score, the selected paths are expanded using the same jump tables, and the
texts are joined last. Every join spreads hot keys across many tasks to avoid skew.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    length,
    lit,
    nanvl,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from clipmill.llm import chat_template
from clipmill.llm.corpus import (
    Batches,
    materialize_with_metrics,
    materialize_step,
    map_batches,
    sanitize_text,
)
from clipmill.operators.lookup import lookup_join
from clipmill.operators.ordered import scan, sum_before

TURNS_PER_ROW = 4_096
AUDIT_FIELDS = {
    "n_turns": pa.int64(),
    "turns_sha256": pa.string(),
    "loss_chars": pa.int64(),
    "loss_sha256": pa.string(),
    "formatted_chars": pa.int64(),
}
AUDITS_PER_BATCH = 10_000


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    A message id is a struct of ``conv_id`` and ``position``. Every row becomes a message, including
    duplicates. Null turns sort first, and ties are broken by role and a hash of the text. Rows with
    a null ``conv_id`` form a single conversation.
    """
    df = turns.select("conv_id", "turn", "role", "text", xxhash64("text").alias("tie"))
    df = scan(df, ["conv_id"], ["turn", "role", "tie"], position=sum_before(lit(1)))
    previous_id = struct("conv_id", (col("position") - 1).alias("position"))
    return df.select(
        struct("conv_id", "position").alias("message_id"),
        when(col("position") > 0, previous_id).alias("parent_id"),
        "role",
        "text",
        lit(0.0).alias("score"),
    )


def format_reply_trees(
    messages: DataFrame,
    paths_per_tree: int | None = 1,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Apply the chat template to each tree's top ``paths_per_tree`` paths (all if ``None``).

    ``messages`` must have ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``; other
    columns are ignored. Each root-to-leaf path has a ``root_id``, ``leaf_id``, ``path_score`` (mean
    score) and 1-based ``rank``, with ties going to the smaller leaf id. ``formatted`` is the
    rendered text, and ``loss_spans`` holds the ``start`` and ``end`` offsets, in code points, of
    the assistant texts within it. Paths longer than ``turns_per_row`` turns are split across rows,
    numbered by a 0-based ``part``.

    Null roles and texts are treated as empty, and null or NaN scores as 0. Texts are never
    truncated. A message with a null or missing parent is a root. Duplicate ids are resolved by
    keeping the row that sorts first on its other columns. Messages with a null id, and those in or
    descended from a cycle, are dropped. Empty input returns no rows.
    """
    score = nanvl(zeroifnull(col("score").cast("double")), lit(0.0)).alias("score")
    content = struct(
        "parent_id", *(sanitize_text(c).alias(c) for c in ("role", "text")), score
    )
    messages = materialize_step(
        messages.where("message_id IS NOT NULL")
        .groupBy(col("message_id").alias("node"))
        .agg(F.min(content).alias("content"))
        .select("node", "content.*")
    )
    *jump_tables, root_paths = _build_jump_tables(messages)
    paths = _rank_leaves(messages, root_paths)
    if paths_per_tree is not None:
        paths = paths.where(col("rank") <= paths_per_tree)
    texts = messages.select("node", "role", "text")
    return _format_turns(
        lookup_join(_expand_paths(paths, jump_tables), {"node": texts}, "leaf_id"),
        turns_per_row,
    )


def _build_jump_tables(messages: DataFrame) -> list[DataFrame]:
    """Build jump tables, where table ``k`` covers up to ``2**k`` messages from each ``node`` up.

    Each row has the message count (``length``), the score sum (``total``), the topmost message
    (``top``) and its parent, if any (``above``). In the last table, ``above`` is non-null only for
    nodes that lead into a cycle.
    """
    jumps = messages.selectExpr(
        "node", "parent_id AS above", "node AS top", "1L AS length", "score AS total"
    )
    jump_tables = [jumps]
    prev_unresolved = None
    num_unresolved = jumps.where("above IS NOT NULL").count()
    while num_unresolved and num_unresolved != prev_unresolved:
        next_jumps = jumps.select(col("node").alias("above"), struct("*").alias("next"))
        doubled = lookup_join(
            jumps.where("above IS NOT NULL"), {"above": next_jumps}, "node"
        )
        doubled = doubled.selectExpr(
            "node",
            "next.above",
            "coalesce(next.top, top)",
            "length + zeroifnull(next.length)",
            "total + zeroifnull(next.total)",
        )
        prev_unresolved = num_unresolved
        jumps = jumps.where("above IS NULL").union(doubled)
        jumps, num_unresolved = materialize_with_metrics(jumps, count("above"))
        jump_tables.append(jumps)
    return jump_tables


def _rank_leaves(messages: DataFrame, root_paths: DataFrame) -> DataFrame:
    parents = messages.select(col("parent_id").alias("node")).distinct()
    leaves = materialize_step(
        root_paths.where("above IS NULL")
        .join(parents, "node", "anti")
        .selectExpr(
            "top AS root_id", "node AS leaf_id", "-total / length AS cost", "length"
        )
    )
    return scan(
        leaves, ["root_id"], ["cost", "leaf_id"], better=sum_before(lit(1))
    ).selectExpr(
        "root_id",
        "leaf_id",
        "better + 1 AS rank",
        "-cost AS path_score",
        "length - 1 AS depth",
    )


def _expand_paths(paths: DataFrame, jump_tables: list[DataFrame]) -> DataFrame:
    """Expand each path to one row per ``node`` with its ``depth``, longest jumps first."""
    path_nodes = paths.withColumn("node", col("leaf_id"))
    for level, jumps in reversed(list(enumerate(jump_tables))):
        start_nodes = path_nodes.where(col("depth") >= 2**level)
        ancestors = lookup_join(
            start_nodes, {"node": jumps.select("node", "above")}, "leaf_id"
        )
        ancestors = ancestors.withColumns(
            {"node": col("above"), "depth": col("depth") - 2**level}
        )
        path_nodes = materialize_step(path_nodes.unionByName(ancestors.drop("above")))
    return path_nodes


def _format_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    role = col("role")
    group_cols = ["root_id", "leaf_id", "rank", "path_score", "part"]
    bos_prefix = when(col("depth") == 0, chat_template.BOS_TOKEN).otherwise("")
    template_cols = {
        "opening": concat(bos_prefix, chat_template.opening(role)),
        "body": chat_template.escape(col("text")),
        "closing": chat_template.closing(role),
    }
    turns = turns.withColumns(
        {"part": expr(f"depth DIV {turns_per_row}"), **template_cols}
    )
    running_window = Window.partitionBy(*group_cols).orderBy("depth")
    body_end = F.sum(length(concat(*template_cols))).over(running_window) - length(
        "closing"
    )
    span = struct((col("end") - length("body")).alias("start"), "end")
    sorted_turns = sort_array(
        collect_list(struct("depth", concat(*template_cols).alias("turn")))
    )
    loss_spans = collect_list(when(role == chat_template.ASSISTANT, span))
    return (
        turns.withColumn("end", body_end)
        .groupBy(*group_cols)
        .agg(array_join(sorted_turns["turn"], ""), sort_array(loss_spans))
        .toDF(*group_cols, "formatted", "loss_spans")
    )


def audit_formatted_paths(formatted: DataFrame) -> DataFrame:
    """Re-parse the output of ``format_reply_trees`` to audit what a trainer will see.

    Returns one row per ``leaf_id`` with ``n_turns``, the SHA-256 of all roles and texts (each
    followed by a newline), the code point count and SHA-256 of the unescaped text under the loss
    mask, and ``formatted_chars``. Parts are streamed, so memory use does not grow with path length.
    """
    schema = pa.schema(
        {"leaf_id": to_arrow_type(formatted.schema["leaf_id"].dataType), **AUDIT_FIELDS}
    )

    def audit_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        audit_rows = []
        for leaf_id, parts in groupby(rows, itemgetter("leaf_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for text, spans in map(itemgetter("formatted", "loss_spans"), parts):
                turns = chat_template.parse_turns(text)
                loss_text = "".join(
                    chat_template.unescape(text[s["start"] : s["end"]]) for s in spans
                )
                turns_hash.update(
                    "".join(f"{role}\n{content}\n" for role, content in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            values = (
                leaf_id,
                n_turns,
                turns_hash.hexdigest(),
                loss_chars,
                loss_hash.hexdigest(),
                formatted_chars,
            )
            audit_rows.append(dict(zip(schema.names, values)))
            if len(audit_rows) == AUDITS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(audit_rows, schema)
                audit_rows = []
        yield pa.RecordBatch.from_pylist(audit_rows, schema)

    parts = formatted.select("leaf_id", "part", "formatted", "loss_spans").repartition(
        "leaf_id"
    )
    return map_batches(
        parts.sortWithinPartitions("leaf_id", "part"), audit_partition, schema
    )

"""Merkle tree fingerprints for text, implemented with built-in Spark functions only.

Leaves are newline-delimited paragraphs, grouped into sections by content-defined chunking. A
section ends at an empty paragraph or at one whose digest is below a threshold (about 1 in 8).
Boundaries depend on content rather than position, so an edit only affects its own branch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    coalesce,
    col,
    concat,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from clipmill.llm.corpus import sanitize_text

DIGEST_CHARS = 64
# A paragraph whose hexadecimal digest sorts before this ends its section.
SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree as a struct of its ``root`` digest and ``sections``.

    Each section has a ``digest``, the zero-based index of its ``first`` paragraph, and
    ``paragraphs``, each with a ``digest`` and a ``length`` in code points. Roots are equal if and
    only if the texts are equal. Null text is treated as empty.
    """

    def build_leaf(paragraph: Column) -> Column:
        return struct(
            _hash_node("paragraph", paragraph), length(paragraph).alias("length")
        )

    def build_root(sections: Column) -> Column:
        return struct(
            _parent("root", sections).alias("root"), sections.alias("sections")
        )

    leaves = transform(split(sanitize_text(text), "\n"), build_leaf)
    return _evaluate_once(_evaluate_once(leaves, _build_sections), build_root)


def compute_tree_similarity(left: Column, right: Column) -> Column:
    """Compute the length-weighted Jaccard similarity of two trees' distinct paragraphs.

    Returns 1 for equal roots. Otherwise, 1 is added to the denominator to keep the result below 1.
    """

    def get_leaf_keys(tree: Column) -> Column:
        paragraphs = flatten(tree["sections"]["paragraphs"])
        return transform(paragraphs, lambda leaf: concat(leaf.digest, leaf.length))

    def sum_lengths(leaf_keys: Column) -> Column:
        lengths = transform(leaf_keys, lambda key: substr(key, lit(DIGEST_CHARS + 1)))
        return aggregate(
            lengths.cast("array<double>"), lit(0.0), lambda acc, x: acc + x
        )

    shared_length = sum_lengths(
        array_intersect(get_leaf_keys(left), get_leaf_keys(right))
    )
    union_length = sum_lengths(array_union(get_leaf_keys(left), get_leaf_keys(right)))
    return when(left["root"] == right["root"], 1.0).otherwise(
        shared_length / (union_length + 1)
    )


def with_fingerprints(
    docs: DataFrame, text: str = "text", prefix: str = ""
) -> DataFrame:
    """Add each text's Merkle tree as ``tree`` and its root digest as ``fingerprint``.

    ``prefix`` is prepended to both column names, and existing columns with those names are
    overwritten. Null and empty texts have the same fingerprint, and texts are never truncated.
    Preserves all rows, including duplicates, and requires no shuffle.
    """
    tree_col = f"{prefix}tree"
    tree_df = docs.withColumn(tree_col, build_merkle_tree(text))
    return tree_df.withColumn(f"{prefix}fingerprint", col(tree_col)["root"])


def locate_edits(versions: DataFrame, old_col: str, new_col: str) -> DataFrame:
    """Diff two versions of a text and return the paragraphs added or removed in changed sections.

    Returns ``doc_id``, ``change`` (``removed`` or ``added``), the zero-based ``section`` and
    ``paragraph`` indices in the version containing the paragraph, and its ``length``. Trees and
    sections with matching digests are skipped. Paragraphs that only moved are not reported.

    Null texts are treated as empty, rows are deduplicated, and other columns are ignored.
    """
    trees = versions.select(
        "doc_id",
        array(build_merkle_tree(old_col), build_merkle_tree(new_col)).alias("trees"),
    )
    pairs = trees.selectExpr("struct(doc_id, trees.root AS roots) AS pair", "trees")
    changed_pairs = pairs.filter("pair.roots[0] != pair.roots[1]").dropDuplicates(
        ["pair"]
    )
    sides = changed_pairs.select("pair", posexplode("trees").alias("side", "tree"))
    sections = sides.select(
        "pair", "side", posexplode("tree.sections").alias("section", "node")
    )
    paragraphs = _filter_unmatched_nodes(sections).select(
        "pair",
        "side",
        "section",
        "node.first",
        posexplode("node.paragraphs").alias("at", "node"),
    )
    return _filter_unmatched_nodes(paragraphs).selectExpr(
        "pair.doc_id",
        "if(side = 0, 'removed', 'added') AS change",
        "section",
        "first + at AS paragraph",
        "node.length",
    )


def _filter_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    digest_window = Window.partitionBy("pair", "node.digest")
    is_unmatched = F.min("side").over(digest_window) == F.max("side").over(
        digest_window
    )
    return nodes.withColumn("alone", is_unmatched).filter("alone")


def _build_sections(leaves: Column) -> Column:
    def get_section_end(leaf: Column, index: Column) -> Column:
        is_last = index == size(leaves) - 1
        return when(
            is_last | (leaf.length == 0) | (leaf.digest < SECTION_BOUNDARY_THRESHOLD),
            index + 1,
        )

    def split_at_boundaries(ends: Column) -> Column:
        def build_section(end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            children = F.slice(leaves, start + 1, end - start)
            return struct(
                _parent("section", children),
                start.alias("first"),
                children.alias("paragraphs"),
            )

        return transform(ends, build_section)

    return _evaluate_once(
        F.filter(transform(leaves, get_section_end), lambda end: end.isNotNull()),
        split_at_boundaries,
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash ``content`` with a level prefix so that a leaf cannot collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256).alias("digest")


def _parent(level: str, children: Column) -> Column:
    return _hash_node(level, array_join(children["digest"], ""))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` reads it in a loop."""
    return transform(array(value), func)[0]

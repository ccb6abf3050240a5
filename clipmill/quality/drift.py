"""Profile staged JSON documents to detect schema drift in the scraper's payload."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    md5,
    when,
)

from clipmill.functions.documents import STRING_BODY_PATTERN, STRICT_SYNTAX, json_shape
from clipmill.operators.lineage import materialize_and_measure
from clipmill.schemas import STAGING_RAW
from clipmill.sources.tables import read_table

# Number of nesting levels parsed with built-in Spark functions. Enough for typical documents.
NATIVE_PARSE_DEPTH = 6
# Maps the first character of a value in a JSON shape to its type.
JSON_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "n": "null",
}
SHAPE_TOKEN = re.compile(rf'("{STRING_BODY_PATTERN}"):|""|0|true|null|[\[\]{{}}]')
OCCURRENCE_COLUMNS = ("shape_id", "document_count", "first_seen", "last_seen")


def profile_documents(staging_df: DataFrame) -> DataFrame:
    """Return the document count, first and last seen times and mixed-type flag per path and type.

    Many documents share the same shape, so they are grouped by shape first and then expanded one
    level at a time. Values nested beyond ``NATIVE_PARSE_DEPTH`` are traversed iteratively in a
    UDF, so there is no depth limit.
    """
    shapes_df = (
        staging_df.select(expr(json_shape("raw_json")).alias("value"), "fetched_at")
        .groupBy("value")
        .agg(count("*"), F.min("fetched_at"), F.max("fetched_at"))
        .toDF("value", *OCCURRENCE_COLUMNS[1:])
    )
    nodes_df = shapes_df.withColumns(
        {
            "shape_id": md5("value"),
            "json_path": lit("$"),
            "json_type": lit(None).cast("string"),
            "value": when(col("value").startswith("{"), col("value")),
        }
    )
    for _ in range(NATIVE_PARSE_DEPTH):
        nodes_df = _expand_children(nodes_df)
    nodes_df, unexpanded_count = materialize_and_measure(
        nodes_df.distinct(), count("value")
    )
    paths_df = nodes_df.select(*OCCURRENCE_COLUMNS, "json_path", "json_type")
    if unexpanded_count:
        walk_udf = arrow_udf(
            _walk_shapes, "array<struct<json_path: string, json_type: string>>"
        )
        nested_df = nodes_df.filter("value IS NOT NULL").withColumn(
            "below", walk_udf("json_path", "value")
        )
        paths_df = paths_df.union(
            nested_df.select(*OCCURRENCE_COLUMNS, inline("below"))
        ).distinct()

    type_count = count_if(col("json_type") != "null").over(
        Window.partitionBy("json_path")
    )
    return (
        paths_df.dropna(subset="json_type")
        .groupBy("json_path", "json_type")
        .agg(
            F.sum("document_count").alias("document_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("mixed", type_count > 1)
    )


def _expand_children(nodes_df: DataFrame) -> DataFrame:
    """Return each input row plus one row per child of its ``value``.

    Only unexpanded containers keep a non-null ``value``. ``from_json`` strips the quotes from
    strings, maps JSON null to null, and returns null for very deeply nested values.
    """

    def parse_container(prefix: str, schema: str) -> Column:
        value = col("value")
        return from_json(when(value.startswith(prefix), value), schema, STRICT_SYNTAX)

    type_cases = " ".join(
        f"WHEN '{prefix}' THEN '{json_type}'"
        for prefix, json_type in JSON_TYPES.items()
    )
    children_sql = """coalesce(
        transform(map_entries(members), member -> struct('.' || member.key AS step, member.value)),
        transform(array_distinct(elements), element -> struct('[]' AS step, element AS value))
    )"""
    child_rows_sql = f"""transform(coalesce(children, array()), child -> struct(
        json_path || child.step AS json_path,
        CASE coalesce(left(child.value || '"', 1), 'n') {type_cases} END AS json_type,
        IF(length(child.value) > 2 AND child.value != 'true', child.value, NULL) AS value
    ))"""
    parent_row_sql = (
        "struct(json_path, json_type, IF(children IS NULL, value, NULL) AS value)"
    )
    container_columns = {
        "members": parse_container("{", "map<string, string>"),
        "elements": parse_container("[", "array<string>"),
    }
    return (
        nodes_df.withColumns(container_columns)
        .withColumn("children", expr(children_sql))
        .selectExpr(
            *OCCURRENCE_COLUMNS,
            f"inline(array_append({child_rows_sql}, {parent_row_sql}))",
        )
    )


def _walk_shapes(paths: pa.Array, shapes: pa.Array) -> pa.Array:
    typed_paths = [
        list(set(_walk_shape(*row)))
        for row in zip(paths.to_pylist(), shapes.to_pylist())
    ]
    element_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})
    return pa.array(typed_paths, pa.list_(element_type))


def _walk_shape(path: str, shape: str) -> Iterator[tuple[bytes, str]]:
    """Yield the path and type of every value nested in the container at ``path``."""
    stack = []
    for token in SHAPE_TOKEN.finditer(shape):
        if token[1]:
            path = f"{stack[-1][0]}.{json.loads(token[1])}"
        elif token[0] in "]}":
            stack.pop()
        else:
            json_type = JSON_TYPES[token[0][0]]
            if stack:
                path = stack[-1][0] + "[]" if stack[-1][1] == "array" else path
                yield path.encode(errors="replace"), json_type
            if json_type in ("array", "object"):
                stack.append((path, json_type))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every JSON path and type in staging to detect new keys and mixed types."""
    return profile_documents(read_table(spark, data_dir, STAGING_RAW))

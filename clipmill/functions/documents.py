"""Strict JSON parsing with no size or depth limits, and typed access to the parsed documents.

A parsed document maps dot-separated paths, such as ``creator.id``, to *type-tagged* strings:

    |text      a string, unescaped
    12e3|      a number, true, false or null, verbatim
    {...}      an object or array, as JSON

Most values are read through Spark's variant type. Variants reformat fractional numbers and reject
deep nesting and duplicate keys, so only those values fall back to slower extraction from raw text.

The functions take and return SQL expressions. Building them from ``Column`` objects would take
thousands of JVM calls for every job and micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clipmill.functions.plain_json import plain_values
from clipmill.functions.times import from_epoch_seconds
from clipmill.schemas import INT, LONG, TEXT, TIMESTAMP

# No Spark string is this long, so the parser's limits never apply.
UNLIMITED = str(2**31 - 1)
# Variants are built recursively, so that pass keeps the parser's default nesting depth limit.
SHALLOW_SYNTAX = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    "maxNumLen": UNLIMITED,
    "maxStringLen": UNLIMITED,
}
STRICT_SYNTAX = {**SHALLOW_SYNTAX, "maxNestingDepth": UNLIMITED}
# The parser rejects keys of 50,000 UTF-16 code units regardless of options, so truncate them first.
LONG_KEY_THRESHOLD = 20_000

# Regex fragments of the JSON grammar, used to scan a document.
STRING_CHAR_PATTERN = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
STRING_BODY_PATTERN = r'[^"\\]*+(?:\\.[^"\\]*+)*+'
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
TOKEN_PATTERN = rf'[\[\]{{}},:]|(?:[^"\[\]{{}},:]++|"{STRING_BODY_PATTERN}")++'


def evaluate_once(expr: str) -> Column:
    """Wrap an expensive expression so downstream filters reuse its result without recomputing."""
    return F.expr(f"explode_outer(array({expr}))")


def is_valid_json(text: str) -> str:
    """Check whether the entire text is a single JSON value of any type."""
    # Only a single value is valid as both an object member and an array element, and the parser
    # applies no limits to values it skips.
    wrapped = f"""concat('{{"a": ', {text}, ', "b": [', {text}, ']}}')"""
    return _is_object(f"IF(startswith({text}, '{{'), {text}, {wrapped})")


def parse_object(text: str, paths: Iterable[str]) -> str:
    """Parse a JSON object into a map from path to tagged value, with null for missing paths.

    The result is null unless the text is exactly one JSON object.
    """
    paths = list(dict.fromkeys(paths))
    paths_sql = f"array({', '.join(map(repr, paths))})"
    value = f"IF(quick IS NULL OR quick[i] = '', {_extract_text_value(text, 'path')}, quick[i])"
    values = f"""CASE WHEN array_position(quick, '') = 0 THEN quick
                      WHEN {_is_object(text)} THEN transform({paths_sql}, (path, i) -> {value}) END"""
    return f"map_from_arrays({paths_sql}, {_let('quick', _extract_variant_values(text, paths), values)})"


def with_document(
    df: DataFrame, output_col: str, text: str, paths: Iterable[str]
) -> DataFrame:
    """Add the ``parse_object`` result for column ``text``, using a fast path for simple JSON."""
    paths = list(dict.fromkeys(paths))
    fast_path = f"map_from_arrays(array({', '.join(map(repr, paths))}), {output_col})"
    document = evaluate_once(
        f"IF({output_col} IS NULL, {parse_object(text, paths)}, {fast_path})"
    )
    return df.withColumn(output_col, plain_values(col(text), paths)).withColumn(
        output_col, document
    )


def parse_array(text: str) -> str:
    """Flag which elements are objects, or return null if the text is not exactly one JSON array."""
    # Spark unquotes string elements, so insert a space to keep them from starting with a brace.
    padded = rf"""replace(replace({text}, '"{{', '" {{'), r'"\u', r'" \u')"""
    parsed = _parse_strict(
        "spaced", "array<string>", "[%d]", "get(%s, 0)", STRICT_SYNTAX
    )
    is_array = rf"{text} RLIKE r'^\s*\[' AND {is_valid_json(text)}"
    deep_nesting_fallback = f"IF({is_array}, {_split_top_level(text)}, NULL)"
    elements = f"coalesce({_let('spaced', padded, parsed)}, {deep_nesting_fallback})"
    return f"transform({elements}, element -> startswith(element, '{{') IS TRUE)"


def json_shape(text: str) -> str:
    """Normalise JSON to its structure, or return null if it is invalid.

    Whitespace is removed, and strings, numbers and booleans become ``""``, ``0`` and ``true``.
    Object keys are preserved.
    """
    key_or_string = (
        rf'("{STRING_BODY_PATTERN}")(?=\s*+:)|("){STRING_BODY_PATTERN}"|\s++'
    )
    shape = f"regexp_replace({text}, r'{key_or_string}', '$1$2$2')"
    for start_chars, value, placeholder in (r"\d-", NUMBER_PATTERN, r"\0"), (
        "f",
        "false",
        "true",
    ):
        pattern = rf'\G((?:[^"{start_chars}]++|"{STRING_BODY_PATTERN}")*+){value}'
        shape = f"regexp_replace({shape}, r'{pattern}', r'$1{placeholder}')"
    return f"IF({is_valid_json(text)}, {shape}, NULL)"


def json_text(document: str, path: str, null_as_text: bool = False) -> str:
    """Extract the value at a path as unescaped text, keeping numbers verbatim.

    JSON null is treated as missing. With ``null_as_text``, it becomes the string ``null``, as in
    relational databases.
    """
    return _decode_tagged_value(f"{document}[{path!r}]", "%s", null_as_text)


def json_subtree(document: str, path: str, null_as_text: bool = False) -> str:
    """Extract the value at a path as JSON. JSON null is handled as in ``json_text``."""
    return _decode_tagged_value(
        f"{document}[{path!r}]", "btrim(to_json(array(%s)), '[]')", null_as_text
    )


def extract_json_field(document: str, path: str, data_type: str) -> Column:
    """Extract the value at a path as SQL type ``data_type``, or null on a JSON type mismatch.

    Text accepts strings and numbers. ``int`` and ``bigint`` accept in-range integers, but not
    ``"12"`` or ``12.0``. Timestamps are read from epoch seconds. Arrays and structs accept any
    value that can be cast to them.
    """
    value = f"{document}[{path!r}]"
    if data_type == TIMESTAMP:
        return from_epoch_seconds(extract_json_field(document, path, LONG))
    if data_type == TEXT:
        is_string_or_number = f"contains('|-0123456789', left({value}, 1))"
        return F.expr(f"IF({is_string_or_number}, {json_text(document, path)}, NULL)")
    if data_type in (INT, LONG):
        return F.expr(f"try_cast(trim(TRAILING '|' FROM {value}) AS {data_type})")
    return F.expr(f"try_variant_get(try_parse_json({value}), '$', '{data_type}')")


def with_json_fields(
    df: DataFrame, text: str, fields: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Replace the JSON column ``text`` with the typed columns declared in ``fields``.

    ``fields`` maps each column name to (path, SQL type). A type mismatch nulls only that column.
    """
    document = parse_object(text, [path for path, _ in fields.values()])
    typed_cols = {
        name: extract_json_field(text, *field) for name, field in fields.items()
    }
    return (
        df.withColumn(text, evaluate_once(document)).withColumns(typed_cols).drop(text)
    )


def _decode_tagged_value(value: str, string_format: str, null_as_text: bool) -> str:
    string_value = string_format % f"substring({value}, 2)"
    return f"""CASE WHEN startswith({value}, '|') THEN {string_value}
                    WHEN {null_as_text} OR {value} != 'null|' THEN trim(TRAILING '|' FROM {value})
               END"""


def _extract_variant_values(text: str, paths: Sequence[str]) -> str:
    """Extract tagged values via variants, with an empty string for any not preserved verbatim."""
    tagged = """CASE WHEN kind = 'STRING' THEN '|' || string(member)
                     WHEN kind IN ('BIGINT', 'BOOLEAN') THEN string(member) || '|'
                     WHEN kind = 'VOID' THEN 'null|'
                     WHEN kind RLIKE '^DECIMAL|DOUBLE|VARIANT' THEN ''
                     ELSE string(member) END"""
    tagged = _let("kind", "schema_of_variant(member)", tagged)
    parts = [path.partition(".") for path in paths]
    members = (
        f"try_variant_get(whole.pair[0].`{k}`, '${dot}{rest}')"
        for k, dot, rest in parts
    )
    values = f"transform(array({', '.join(members)}), member -> {tagged})"
    return _parse_members(
        text, dict.fromkeys(key for key, _, _ in parts), SHALLOW_SYNTAX, values
    )


def _extract_text_value(text: str, path: str) -> str:
    """Extract the tagged value at a path of a valid object, using the last of duplicate keys."""
    matches = (
        f"filter(pieces, (piece, n) -> n % 2 = 1 AND {_unquote('pieces[n - 1]')} = key)"
    )
    member = _let("pieces", _split_top_level("found"), f"try_element_at({matches}, -1)")
    return rf"""aggregate(
        split({path}, r'\.'),
        {text},
        (found, key) -> IF(found RLIKE r'^\s*\{{', {member}, NULL),
        found -> CASE WHEN startswith(found, '"') THEN '|' || {_unquote("found")}
                      WHEN left(found, 1) IN ('[', '{{') THEN found
                      ELSE found || '|' END
    )"""


def _split_top_level(container: str) -> str:
    """Split a valid JSON array into its raw elements, or an object into its raw keys and values."""
    depth = "seen.depth + int(token IN ('[', '{')) - int(token IN (']', '}'))"
    is_delimiter = f"token IN ('[', ']', '{{', '}}', ',', ':') AND greatest({depth}, seen.depth) = 1"
    byte_offset = "seen.size + octet_length(token)"
    segment = f"string(substring(binary({container}), seen.cuts[n] + 1, cut - seen.cuts[n] - 1))"
    return rf"""aggregate(
        regexp_extract_all({container}, r'{TOKEN_PATTERN}', 0),
        struct(0 AS depth, 0 AS size, array()::array<int> AS cuts),
        (seen, token) -> struct(
            {depth} AS depth,
            {byte_offset} AS size,
            IF({is_delimiter}, seen.cuts || array({byte_offset}), seen.cuts) AS cuts
        ),
        seen -> transform(
            slice(seen.cuts, 2, size(seen.cuts)), (cut, n) -> btrim({segment}, ' \t\n\r')
        )
    )"""


def _unquote(quoted: str) -> str:
    return f"from_json('[' || {quoted} || ']', 'array<string>', {_format_options(STRICT_SYNTAX)})[0]"


def _is_object(text: str) -> str:
    skip_pattern = rf'[^"]++|"{STRING_CHAR_PATTERN}{{0,{LONG_KEY_THRESHOLD}}}+"|"{STRING_BODY_PATTERN}"(?!\s*+:)'
    long_key_pattern = rf'\G((?:{skip_pattern})*+"{STRING_CHAR_PATTERN}{{{LONG_KEY_THRESHOLD}}}+){STRING_CHAR_PATTERN}*+"'
    truncated = f"""regexp_replace({text}, r'{long_key_pattern}', '$1"')"""
    parser_input = (
        f"IF(octet_length({text}) > {LONG_KEY_THRESHOLD}, {truncated}, {text})"
    )
    parsed = _parse_members("checked", [], STRICT_SYNTAX)
    return f"isnotnull({_let('checked', parser_input, parsed)})"


def _parse_members(
    text: str, keys: Iterable[str], options: Mapping[str, str], *result: str
) -> str:
    members = ", ".join(f"`{key}`: variant" for key in (*keys, "_seal"))
    return _parse_strict(
        text, f"struct<{members}>", '{"_seal": %d}', "%s._seal", options, *result
    )


def _parse_strict(
    text: str,
    data_type: str,
    sentinel_format: str,
    sentinel_accessor: str,
    options: Mapping[str, str],
    result: str = "whole.pair[0]",
) -> str:
    """Parse the text as ``data_type`` and return the value, or a ``result`` expression over it.

    Returns null if there is trailing content, which Spark's parser would otherwise ignore. To
    detect it, the text is wrapped in an array that ends with a sentinel: the text's hash, encoded
    as another ``data_type``. The sentinel is the second element only if the text is a single value.
    """
    prefix, suffix = sentinel_format.split("%d")
    wrapped = f"""concat('{{"pair": [', {text}, ',{prefix}', xxhash64({text}), '{suffix}]}}')"""
    parsed = f"from_json({wrapped}, 'pair array<{data_type}>, corrupt string', {_format_options(options)})"
    sentinel = f"try_cast({sentinel_accessor % 'get(whole.pair, 1)'} AS bigint)"
    is_parsed = "whole.corrupt IS NULL AND get(whole.pair, 0) IS NOT NULL"
    return _let(
        "whole",
        parsed,
        f"IF({is_parsed} AND {sentinel} = xxhash64({text}), {result}, NULL)",
    )


def _format_options(options: Mapping[str, str]) -> str:
    entries = (f"{name!r}, {value!r}" for name, value in options.items())
    return f"map({', '.join(entries)})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body``, using a lambda so Spark evaluates it only once."""
    return f"transform(array({value}), {name} -> {body})[0]"

"""Tests for column functions. The JSON is synthetic, and much of it is deliberately malformed."""

from datetime import date
from functools import partial

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr, from_json, lit

from clipmill.functions import documents, hashtags, run_files, text, times
from tests.support.damaged_json import make_corrupted_copies, parse_strict_json
from tests.support.inputs import START_TIME


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply_function(column_fn, values):
        df = spark.createDataFrame(pa.table({"value": list(values)}))
        return dict(df.select("value", column_fn(col("value"))).collect())

    return apply_function


@pytest.fixture
def check(apply):
    def assert_results(column_fn, expected):
        assert apply(column_fn, expected) == expected

    return assert_results


def wrap_sql_function(sql_fn):
    """Wrap a SQL expression builder as a column function on the `value` column."""
    return lambda _: expr(sql_fn("value"))


SAMPLE_JSON_OBJECT = (
    '{"id": "7", "skipped": [1.5, {"x": "a\\"b"}], "creator": {"name": "é", "n": null}}'
)
SAMPLE_JSON_ARRAY = '[{"id": 7311123522245589539, "n": 12.0}, null, "{}", "\\u007b", [{}], {"t": "😂\\n"}]'


def test_is_valid_json_matches_strict_parser(check):
    payloads = make_corrupted_copies(SAMPLE_JSON_OBJECT)
    check(
        wrap_sql_function(documents.is_valid_json),
        {p: parse_strict_json(p) is not ValueError for p in payloads},
    )


def test_parse_object_accepts_only_valid_json_objects(check):
    check(
        lambda _: expr(
            documents.parse_object("value", ["id", "creator.name"])
        ).isNotNull(),
        {
            p: isinstance(parse_strict_json(p), dict)
            for p in make_corrupted_copies(SAMPLE_JSON_OBJECT)
        },
    )


@pytest.mark.parametrize(
    "array",
    [SAMPLE_JSON_ARRAY, SAMPLE_JSON_ARRAY.replace('"{}", "\\u007b"', '"plain"')],
)
def test_parse_array_flags_object_elements(apply, array):
    for payload, object_flags in apply(
        wrap_sql_function(documents.parse_array), make_corrupted_copies(array)
    ).items():
        parsed = parse_strict_json(payload)
        expected = (
            [isinstance(v, dict) for v in parsed] if isinstance(parsed, list) else None
        )
        assert object_flags == expected, payload


def test_numeric_literals_are_preserved_in_scalars_and_subtrees(check):
    def make_extractor(extract_fn, path):
        return wrap_sql_function(
            lambda value: extract_fn(documents.parse_object(value, ["a", "a.b"]), path)
        )

    numbers = [
        "12345678.0",
        "12e3",
        "1e400",
        "-0.12345678901234567890123",
        "1" * 40,
        "7" * 2000,
    ]
    subtrees = {
        n: f'{{"b":{n},"c":["1|","|",null,true,{{"|":"\\"é"}}]}}' for n in numbers
    }
    check(
        make_extractor(documents.json_text, "a.b"),
        {f'{{"a": {subtrees[n]}}}': n for n in numbers},
    )
    check(
        make_extractor(documents.json_subtree, "a"),
        {f'{{"a": {sub}}}': sub for sub in subtrees.values()},
    )


@pytest.mark.parametrize(
    "member",
    [
        f'"a": "{"x" * 21_000_000}"',
        f'"a": {"[" * 30_000}{"]" * 30_000}',
        f'"{"k" * 60_000}": 1',
    ],
    ids=["long string", "deep", "long key"],
)
def test_parses_very_large_and_deeply_nested_json(apply, member):
    def build_parse_expr(json_expr):
        item_id = documents.json_text(
            documents.parse_object(json_expr, ["id", "a"]), "id"
        )
        object_flags = documents.parse_array(f"concat('[', {json_expr}, ']')")
        return (
            f"struct({documents.is_valid_json(json_expr)}, {item_id}, {object_flags})"
        )

    valid_json = f'{{{member}, "id": 7}}'
    results = apply(wrap_sql_function(build_parse_expr), [valid_json, valid_json[:-1]])
    assert list(results.values()) == [(True, "7", [True]), (False, None, None)]


def test_json_null_becomes_sql_null_unless_null_as_text(check):
    def make_extractor(null_as_text):
        parse = partial(documents.parse_object, paths=["a.b"])
        return wrap_sql_function(
            lambda value: documents.json_text(parse(value), "a.b", null_as_text)
        )

    missing = {'{"a": null}': None, '{"a": "{\\"b\\": 1}"}': None, "{}": None}
    present = {
        '{"a": {"b": " x\\n"}}': " x\n",
        '{"a": {"b": 9223372036854775807}}': str(2**63 - 1),
    }
    check(make_extractor(False), {**missing, **present, '{"a": {"b": null}}': None})
    check(make_extractor(True), {**missing, **present, '{"a": {"b": null}}': "null"})


@pytest.mark.parametrize(
    "kind, expected",
    [
        (
            "int",
            {
                "12": 12,
                "-1": -1,
                '"12"': None,
                "12.0": None,
                "2147483648": None,
                "true": None,
            },
        ),
        ("string", {'"a"': "a", "12": "12", "{}": None, "[]": None, "null": None}),
        (
            "timestamp_ntz",
            {"1741487400": START_TIME, "999999999999999": None, '"1"': None},
        ),
    ],
)
def test_extract_json_field_returns_null_for_incompatible_values(check, kind, expected):
    check(
        lambda _: documents.extract_json_field(
            documents.parse_object("value", ["a"]), "a", kind
        ),
        {
            f'{{"a": {raw_value}}}': typed_value
            for raw_value, typed_value in expected.items()
        },
    )


def test_leading_number(check):
    numbers = {"12": 12, "12.7K": 12, "007": 7, str(2**63 - 1): 2**63 - 1}
    check(
        text.leading_number,
        {**numbers, **dict.fromkeys(["-1", "many", "", " 5", str(2**63)])},
    )


def test_numeric_id(check):
    invalid = dict.fromkeys(["", " 7", "7\n", "+7", "7.0", "٧", str(2**63)])
    check(
        text.numeric_id,
        {"7311123522245589539": 7311123522245589539, "007": 7, **invalid},
    )


def test_glob_treats_only_asterisk_and_question_mark_as_wildcards(check):
    check(
        lambda pattern: text.matches_glob(lit("a[1]+😂.json"), pattern),
        {
            "*.json": True,
            "a[1]+?.json": True,
            "a1*": False,
            "*.JSON": False,
            ".*": False,
        },
    )


def test_leading_time(check):
    equivalent = [
        "2025-03-09T02:30:00",
        "2025-3-9T2:30:0",
        "2025-03-09T02:30:00.500+07:00",
    ]
    invalid = ["2025-02-30T00:00:00", "2025-03-09T24:00:00", "2025-03-09 02:30:00", ""]
    check(
        times.leading_time,
        {**dict.fromkeys(equivalent, START_TIME), **dict.fromkeys(invalid)},
    )


def test_invalid_time_formats_fall_back_to_default(check):
    fallback = dict.fromkeys(["%Q", "%", "%%Y", None], "2025-03-09 02:30:00")
    timestamp = lit(str(START_TIME)).cast("timestamp_ntz")
    check(
        lambda pattern: times.format_time(timestamp, pattern),
        {"%Hh%M 'ngày' %d": "02h30 'ngày' 09", "yyyy": "yyyy", "": "", **fallback},
    )


def test_weeks_start_on_monday(check):
    check(
        lambda value: times.week_start(value.cast("timestamp_ntz")),
        {
            "2025-03-09 23:59:59": date(2025, 3, 3),
            "2025-03-10 00:00:00": date(2025, 3, 10),
        },
    )


def test_file_names_round_trip_device_and_time(check):
    def build_file_name(device):
        return run_files.run_file_name(
            device, lit(str(START_TIME)).cast("timestamp_ntz")
        )

    devices = ["edge", "a_run_01012020T000000Z.json", "Máy\n1"]
    check(build_file_name, {"edge": "edge_run_09032025T023000Z.json"})
    check(
        lambda device: run_files.named_device(build_file_name(device)),
        dict(zip(devices, devices)),
    )
    check(
        lambda device: run_files.named_time(build_file_name(device)),
        dict.fromkeys(devices, START_TIME),
    )


def test_malformed_file_names_parse_to_null(check):
    file_names = [
        "_run_09032025T023000Z.json",
        "a_run_30022025T000000Z.json",
        "2025-03-09T02:30:00",
    ]
    check(run_files.named_time, dict.fromkeys(file_names))
    check(run_files.named_device, dict.fromkeys(file_names))


def test_hashtag_list_preserves_order_case_and_duplicates(check):
    check(
        lambda value: hashtags.hashtag_list(
            from_json(value, "array<struct<name: string>>")
        ),
        {
            '[{"name": ""}, {"name": "b"}, null, {}, {"name": "シ"}, {"name": "B"}]': "b,シ,B",
            "[]": "",
            None: None,
        },
    )


def test_caption_tags_end_at_non_word_characters(check):
    check(
        hashtags.caption_tags,
        {"#a#B_1 # x #việt😂 #ミケ!": ["a", "B_1", "việt", "ミケ"], "": []},
    )

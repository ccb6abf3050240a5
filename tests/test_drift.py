"""Tests for payload schema drift. Documents are synthetic, and one is deliberately malformed."""

from clipmill.quality.drift import profile_documents
from clipmill.schemas import STAGING_RAW
from tests.support.compare import physical_plan, collect_sorted_rows
from tests.support.inputs import at, make_df


def profile(*documents):
    rows = [
        dict(raw_json=text, fetched_at=at(days=n)) for n, text in enumerate(documents)
    ]
    return profile_documents(make_df(STAGING_RAW, rows))


def test_profiles_typical_documents_without_python_udfs():
    profile_df = profile(
        '{"a 1": [1, -2e5, {"f": false}], "b": "x: \\"{"}',
        ' {"a 1": [], "b" : null}',
        '{"b": {}}',
        '{"b": 01}',
        '[{"b": 1}]',
    )
    assert "Python" not in physical_plan(profile_df)
    assert collect_sorted_rows(profile_df) == [
        ("$.a 1", "array", 2, at(days=0), at(days=1), False),
        ("$.a 1[]", "number", 1, at(days=0), at(days=0), True),
        ("$.a 1[]", "object", 1, at(days=0), at(days=0), True),
        ("$.a 1[].f", "boolean", 1, at(days=0), at(days=0), False),
        ("$.b", "null", 1, at(days=1), at(days=1), True),
        ("$.b", "object", 1, at(days=2), at(days=2), True),
        ("$.b", "string", 1, at(days=0), at(days=0), True),
    ]


def test_profiles_all_paths_in_deeply_nested_document():
    nested_json = '{"id": 1, "a": ' + '[null, {"a": ' * 600 + '"end"' + "}]" * 600 + "}"
    expected = [("$.id", "number"), ("$.a" + "[].a" * 600, "string")]
    for depth in range(600):
        path = "$.a" + "[].a" * depth
        expected += [(path, "array"), (f"{path}[]", "null"), (f"{path}[]", "object")]
    assert collect_sorted_rows(
        profile(nested_json), "json_path", "json_type"
    ) == sorted(expected)

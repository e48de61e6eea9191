import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from tabloom.functions.json import parse_object
from tabloom.sources.tables import create_local_df
from tests import brute_force


def parse_json_bodies(spark, bodies):
    df = create_local_df(spark, zip(bodies), "body string")
    return [row[0] for row in df.select(parse_object(col("body"))).collect()]


def test_preserves_number_formatting(spark):
    body = '{"a": 1.10, "b":-1E+2 , "c": 12345678.90, "d": "say \\"1, 2\\\\", "e": 7}'
    assert parse_json_bodies(spark, [body]) == [
        {"a": "1.10", "b": "-1E+2", "c": "12345678.90", "d": 'say "1, 2\\', "e": "7"}
    ]


def test_duplicate_keys_keep_last_value(spark):
    fields = parse_object(lit('{"a": 1, "b": 2, "a": 3, "b": null, "A": 4}'))
    assert tuple(
        spark.range(1).select(fields["a"], fields["b"], size(fields)).first()
    ) == ("3", None, 3)


def test_malformed_or_non_object_json_returns_null(spark):
    # Synthetic invalid payloads.
    bodies = [
        None,
        "",
        "null",
        "[]",
        '[{"a": 1}]',
        "7",
        '"{}"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1},{"a": 2}',
    ]
    bodies += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1.}',
        "{1: 2}",
        '{"a": 1,}',
        '{"a": 1}]}',
        '{"a": [1,}',
    ]
    assert parse_json_bodies(spark, bodies) == [None] * len(bodies)


def test_json_injection_returns_null(spark):
    # Synthetic payloads crafted to escape the parser's JSON wrapper.
    bodies = [
        '{"a":1},null],"x":[1',
        '{"a":1},"x":null',
        '{"a":1},"x":null}}',
        '{"a":1}},"items":{"x":{"b":2}',
    ]
    assert parse_json_bodies(spark, bodies) == [None] * len(bodies)


def test_nested_numbers_remain_unquoted(spark):
    expected = {"a": '{"b":1}', "c": "1.10", "d": '[2,"3"]', "e": "[4]"}
    assert parse_json_bodies(
        spark, ['{"a": {"b":1}, "c": 1.10, "d": [2,"3"], "e": "[4]"}']
    ) == [expected]


def test_long_strings_do_not_cause_stack_overflow(spark):
    note = 'a "1" \\ ' * 100_000
    assert parse_json_bodies(spark, [json.dumps({"note": note, "n": 1})]) == [
        {"note": note, "n": "1"}
    ]


@settings(max_examples=20, deadline=None, derandomize=True)
@given(
    st.dictionaries(
        st.text(),
        st.none() | st.text() | st.integers() | st.floats(allow_nan=False),
        max_size=4,
    )
)
def test_every_json_prefix_matches_reference_parser(spark, fields):
    body = json.dumps(fields)
    prefixes = [body[:length] for length in range(len(body) + 1)]
    assert parse_json_bodies(spark, prefixes) == [
        brute_force.parse_object(prefix) for prefix in prefixes
    ]

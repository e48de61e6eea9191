import math

import numpy as np
import pytest

from tabloom.operators import profiling, sketches, statistics
from tests.support import column, collect_rows

QUANTILE_PROBABILITIES = [0, 0.25, 0.5, 0.99, 1]


def collect_by_key(df, key):
    return {row[key]: row for row in collect_rows(df)}


def test_count_duplicates_handles_null_keys_and_empty_tables(frame):
    df = frame("key int", zip([1, 1, 1, None, None, 2]))
    assert tuple(statistics.count_duplicates(df, ["key"]).first()) == (6, 3, 2, 3)
    assert tuple(statistics.count_duplicates(df.limit(0), ["key"]).first()) == (
        0,
        0,
        0,
        0,
    )


def test_value_shares_exclude_nulls(frame):
    df = frame(
        "a string, b string", [("x", None), ("x", None), ("X", None), (None, None)]
    )
    shares_df = statistics.with_value_share(statistics.value_counts(df, ["a", "b"]))
    expected = {
        ("a", "x"): 2 / 3,
        ("a", "X"): 1 / 3,
        ("a", None): None,
        ("b", None): None,
    }
    assert {
        (row["column_name"], row["value"]): row["share"]
        for row in collect_rows(shares_df)
    } == expected


def test_profile_handles_all_null_and_numeric_categorical_columns(frame):
    df = frame(
        "x int, word string, code int",
        [(None, None, 10), (None, None, 10), (None, None, 2)],
    )
    profiles = collect_by_key(profiling.profile(df, categorical=["code"]), "feature")
    for name in ("x", "word"):
        non_null_stats = {
            key: value for key, value in profiles[name].items() if value is not None
        }
        assert non_null_stats == {
            "feature": name,
            "present": 0,
            "missing": 3,
            "distinct_values": 0,
        }
    assert (profiles["code"]["top_value"], profiles["code"]["mean"]) == ("10", None)
    assert column(profiling.profile(df.limit(0)), "present", "feature") == [0, 0, 0]


def test_histogram_assigns_boundary_values_to_upper_bucket(frame):
    df = frame("x int, flat int", [(x, 4) for x in range(0, 31, 3)])
    equal_width_df = profiling.compute_histograms(df, ["x", "flat"]).filter(
        "kind = 'equal_width'"
    )
    assert column(equal_width_df.filter("feature = 'x'"), "row_count", "bucket") == [
        1
    ] * 9 + [2]
    assert column(equal_width_df.filter("feature = 'flat'"), "row_count", "bucket") == [
        0
    ] * 9 + [11]
    assert profiling.compute_histograms(df.limit(0), ["x"]).isEmpty()


def test_sketches_count_empty_strings_and_handle_empty_tables(frame):
    df = frame(
        "day string, word string, x int",
        [("mon", "", 1), ("mon", "a", 2), ("tue", "", 3), ("tue", None, 4)],
    )
    estimates_df = sketches.approx_distinct(df, ["word"], "day")
    assert column(estimates_df, "distinct_estimate", "day") == [2, 2, 1]
    assert sketches.approx_quantiles(df.limit(0), ["x"]).isEmpty()

import math

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tabloom.operators import cleaning, joins
from tests.support import column, collect_rows


def test_normalize_nulls_requires_exact_token_match(frame):
    rows = zip(
        range(5),
        ["?", "", "None", "none", "a?"],
        [math.inf, -math.inf, math.nan, 0.0, None],
    )
    cleaned_df = cleaning.normalize_nulls(
        frame("id int, `a-b` string, x double", rows), ["?", "", "None"]
    )
    assert column(cleaned_df, "a-b") == [None, None, None, "none", "a?"]
    assert column(cleaned_df, "x") == [None, None, None, 0.0, None]


def test_filter_positive_drops_null_and_nan(frame):
    df = frame("id int, x double", enumerate([1.0, 0.0, -1.0, math.nan, None]))
    assert column(cleaning.filter_positive(df, ["x"]), "id") == [0]


def test_dedup_keeps_first_row_per_key_and_treats_null_keys_as_equal(frame):
    df = frame("id int, key int", [(4, None), (3, 7), (2, None), (1, 7)])
    assert column(cleaning.dedup_by_key(df, ["key"], ["id"]), "id") == [1, 2]


def test_dedup_keeps_unique_keys_in_their_original_partition(spark):
    df = spark.range(100, numPartitions=5).selectExpr(
        "id", "least(id, 90) AS key", "spark_partition_id() AS source"
    )
    deduped_df = cleaning.dedup_by_key(df, ["key"], ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert column(deduped_df, "id") == list(range(91))
    assert column(deduped_df, "task")[:90] == column(deduped_df, "source")[:90]


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_dedup_returns_same_rows_with_and_without_broadcast(
    frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, 7, None),
        (2, 7, None),
        (3, 7, "a"),
        (3, 7, "a"),
        (4, None, None),
        (5, None, "a"),
    ]
    deduped_df = cleaning.dedup_by_key(
        frame("id int, key int, part string", rows), ["key", "part"], [desc("id")]
    )
    assert column(deduped_df, "id") == [2, 3, 4, 5]


def test_impute_median_interpolates_and_leaves_all_null_column_unchanged(frame):
    df = frame(
        "id int, x int, y int", [(i, x, None) for i, x in enumerate([1, 2, 3, 4, None])]
    )
    imputed_df = cleaning.impute_median(
        df, cleaning.compute_summary_stats(df, ["x", "y"])
    )
    assert (column(imputed_df, "x"), column(imputed_df, "y")) == (
        [1, 2, 3, 4, 2.5],
        [None] * 5,
    )


def test_clip_sigma_uses_sample_stddev_and_preserves_nulls(frame):
    df = frame(
        "id int, x int, lone int",
        [(i, x, x or None) for i, x in enumerate([0] * 19 + [100, None])],
    )
    clipped_df = cleaning.clip_sigma(
        df, cleaning.compute_summary_stats(df, ["x", "lone"])
    )
    assert column(clipped_df, "x")[-3:] == [0, pytest.approx(72.082, abs=1e-3), None]
    assert column(clipped_df, "lone")[-2] == 100


def test_enforce_domain_replaces_invalid_values_with_default(frame):
    df = frame("id int, dose string", enumerate(["Up", "up", None]))
    assert column(
        cleaning.enforce_domain(df, ["dose"], ["No", "Up"], "No"), "dose"
    ) == ["Up", "No", "No"]


def test_audit_pattern_flags_newlines_and_fullwidth_digits(frame):
    df = frame("code string", zip(["250.1", "V27", "V27", "25\n", "２５", None]))
    match_counts = {
        row["value"]: row["row_count"]
        for row in collect_rows(cleaning.audit_pattern(df, ["code"], "[^0-9.-]"))
    }
    assert match_counts == {"V27": 2, "25\n": 1, "２５": 1}


def test_selects_columns_by_name_type_and_null_presence(frame):
    df = frame("id int, x double, a string, b string", [(1, None, "a", None)])
    assert cleaning.project(df, keep=["b", "absent", "id"], drop=["id"]).columns == [
        "b"
    ]
    assert cleaning.select_by_type(df, "numeric").columns == ["id", "x"]
    assert [
        cleaning.select_columns_with_nulls(df, kind).columns
        for kind in ("numeric", "text")
    ] == [["x"], ["b"]]


def test_rename_aliases_prefers_existing_canonical_column(spark):
    df = spark.sql("SELECT 1 AS A1C, 2 AS a1c, 3 AS `x-y`")
    assert collect_rows(cleaning.rename_aliases(df, {"A1C": "a1c", "x-y": "x_y"})) == [
        {"a1c": 2, "x_y": 3}
    ]

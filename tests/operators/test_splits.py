from collections import Counter

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from tabloom.operators import splits
from tests.support import (
    assert_same_rows,
    column,
    sort_by_hash,
    get_physical_plan,
    collect_rows,
)


@pytest.mark.parametrize(
    ("rows", "share", "held_out"),
    [(344, 0.2, 69), (100, 0.07, 7), (1, 0.2, 1), (0, 0.2, 0)],
)
def test_split_holds_out_rows_with_lowest_hashes(spark, rows, share, held_out):
    split = splits.train_test_split(spark.range(rows), "id", share)
    assert (split.train_rows, split.test_rows) == (rows - held_out, held_out)
    assert_same_rows(
        split.test.select("id"),
        sort_by_hash(collect_rows(spark.range(rows)))[:held_out],
    )


def test_split_refines_oversized_hash_prefix_bucket(spark, monkeypatch):
    monkeypatch.setattr(splits, "_DIGITS_PER_PASS", 1)
    monkeypatch.setattr(splits, "_DIGESTS_TO_FETCH", 5)
    split = splits.train_test_split(spark.range(3_000), "id", seed=0)
    assert_same_rows(
        split.test.select("id"),
        sort_by_hash(collect_rows(spark.range(3_000)), seed=0)[:600],
    )
    assert "Exchange" not in get_physical_plan(split.rows)


def test_three_way_split_is_independent_of_partitioning(spark, many_partitions):
    split_df = splits.three_way_split(spark.range(101), "id")
    assert Counter(column(split_df, "dataset")) == {
        "train": 70,
        "validation": 15,
        "test": 16,
    }
    assert_same_rows(
        split_df,
        splits.three_way_split(
            spark.range(101).orderBy(desc("id")).repartition(3), "id"
        ),
    )


@pytest.mark.parametrize("rows", [2_000, 8_000])
def test_three_way_split_keeps_partition_size_bounded_as_input_grows(
    spark, monkeypatch, rows
):
    monkeypatch.setattr(splits, "ROWS_PER_RANGE", 200)
    split_df = splits.three_way_split(spark.range(rows), "id").withColumn(
        "task", spark_partition_id()
    )
    assert max(Counter(column(split_df, "task")).values()) < 300
    assert column(split_df, "position", "position") == list(range(1, rows + 1))
    assert column(split_df, "id", "position") == [
        row["id"] for row in sort_by_hash(collect_rows(spark.range(rows)))
    ]


def test_null_and_duplicate_keys_get_unique_positions_unaffected_by_filters(frame):
    split_df = splits.three_way_split(
        frame("id int", zip([None, None, 1, 1, *range(2, 8)])), "id"
    )
    assert column(split_df, "position", "position") == list(range(1, 11))
    assert column(split_df.filter("id IS NOT NULL"), "position", "position") == list(
        range(3, 11)
    )
    assert splits.three_way_split(frame("id int", []), "id").isEmpty()


def test_sample_fraction_rounds_to_nearest_size_and_keeps_small_tables_whole(spark):
    assert [
        splits.sample_fraction(spark.range(row_count), "id", 0.2).count()
        for row_count in (2, 12, 13)
    ] == [0, 2, 3]
    assert splits.sample_fraction(spark.range(50), "id", 0.1, min_rows=50).count() == 50


def test_hash_split_is_stable_as_table_grows(spark):
    small_df, large_df = (
        splits.hash_split(spark.range(row_count), "id", {"train": 2, "eval": 1})
        for row_count in (300, 3_000)
    )
    assert column(small_df, "split") == column(large_df, "split")[:300]
    assert 900 < column(large_df, "split").count("eval") < 1_100


def test_cohort_excludes_null_categories(frame):
    df = frame("id int, c string", [(1, "x"), (2, None), (3, "X")])
    cohort_filter = splits.in_cohort("c", "x")
    assert (
        column(df.filter(cohort_filter), "id"),
        column(df.filter(~cohort_filter), "id"),
    ) == ([1], [2, 3])


def test_stratified_folds_are_balanced_within_each_class(spark, many_partitions):
    labelled_df = spark.range(203).selectExpr(
        "id", "CASE WHEN id < 3 THEN 9 WHEN id < 40 THEN 1 ELSE 0 END AS y"
    )
    folds_df = splits.assign_stratified_folds(labelled_df, "id", "y")
    counts = Counter((row["y"], row["fold"]) for row in collect_rows(folds_df))
    for label in (0, 1, 9):
        fold_sizes = [counts[label, fold] for fold in range(5)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    assert sum(counts.values()) == 203
    assert_same_rows(
        folds_df, splits.assign_stratified_folds(labelled_df.repartition(7), "id", "y")
    )


def test_slices_are_contiguous_and_sampled_equally(spark, many_partitions):
    df = spark.range(257).selectExpr("id * id AS id")
    sample_df = splits.sample_per_slice(df, "id")
    assert (
        column(sample_df, "slice")
        == [position // 25 for position in range(250)] + [None] * 7
    )
    assert Counter(column(sample_df.filter("drawn"), "slice")) == dict.fromkeys(
        range(10), 2
    )
    assert_same_rows(sample_df, splits.sample_per_slice(df.repartition(3), "id"))
    assert column(sample_df, "drawn") != column(
        splits.sample_per_slice(df, "id", seed=1), "drawn"
    )
    assert column(splits.sample_per_slice(spark.range(4), "id"), "slice") == [None] * 4

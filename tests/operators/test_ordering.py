import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, spark_partition_id

from tabloom.operators import joins
from tabloom.operators.ordering import (
    head,
    get_latest_n,
    number_rows,
    add_running_sums,
    top_n_per_group,
    with_previous_value,
)
from tests.support import assert_same_rows, column, get_physical_plan


@pytest.fixture
def skewed(frame):
    """Return a randomly ordered DataFrame with some null keys and one hot key that holds most of the rows."""
    rng = random.Random(1)
    ids = rng.sample(range(10**12), 400)
    keys = rng.choices(["hot", "a", "z", None], [7, 1, 1, 1], k=len(ids))
    rows = [
        (id_, key, rng.randint(0, 9), rng.choice([None, 1.5, 2.5]))
        for id_, key in zip(ids, keys)
    ]
    return frame(
        "id bigint, key string, amount bigint, score double", rows
    ).repartition(5)


def test_rows_are_numbered_in_order_across_partitions(skewed, many_partitions):
    numbered_df, row_count = number_rows(skewed, "n", ["id"], first=11)
    assert numbered_df.rdd.getNumPartitions() > 1
    assert (column(numbered_df, "n"), row_count) == (list(range(11, 411)), 400)


def test_unordered_numbering_skips_empty_partitions(spark):
    numbered_df, _ = number_rows(
        spark.range(0, 100, 1, 10).filter("id < 5 OR id > 80"), "n"
    )
    assert column(numbered_df, "n") == list(range(1, 25))
    assert number_rows(spark.range(0), "n", ["id"]).count == 0


def test_running_sums_match_window_sum(skewed, many_partitions):
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "amount_running": F.sum("amount").over(window.orderBy("id")),
            "amount_total": F.sum("amount").over(window),
        }
    )
    assert_same_rows(add_running_sums(skewed, ["key"], ["id"], ["amount"]), expected_df)


def test_previous_values_match_window_lag(skewed, many_partitions):
    expected_df = skewed.withColumn(
        "before", lag("score").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_same_rows(
        with_previous_value(skewed, ["key"], "id", "score", "before"), expected_df
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    assert ", Partial" in get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 3))


def test_head_and_get_latest_n_return_ordered_rows(spark):
    assert column(head(spark.range(9), 2, ["id"]), "id", "position") == [0, 1]
    assert column(get_latest_n(spark.range(3), "id"), "id", "position") == [2, 1, 0]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_is_salted_and_matches_builtin_join(
    skewed, frame, many_partitions, monkeypatch, how
):
    lookup_df = frame(
        "key string, name string", [("hot", "H"), ("a", "A"), ("unused", "U")]
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.join_lookup(skewed, lookup_df, ["key"], how)
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 60)
    salted_df = joins.join_lookup(skewed, lookup_df, ["key"], how)
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))
    hot_key_partitions = Counter(
        row[0]
        for row in salted_df.select(spark_partition_id(), "key").collect()
        if row.key == "hot"
    )
    assert len(hot_key_partitions) > 1


def test_skewed_full_outer_join_keeps_duplicates_and_unmatched_rows(frame):
    left_df = frame("id bigint, p int", [(1, 10), (1, 10), (2, 20)])
    right_df = frame("id bigint, y int", [(1, None), (3, 7)])
    joined_rows = (
        joins.skewed_full_outer_join(left_df, right_df, "id")
        .select("id", "p", "y", "matched")
        .collect()
    )
    expected = [(1, 10, None, "both")] * 2 + [
        (2, 20, None, "left_only"),
        (3, None, 7, "right_only"),
    ]
    assert sorted(map(tuple, joined_rows), key=lambda row: row[0]) == expected

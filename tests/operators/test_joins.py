import random
from statistics import median

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, spark_partition_id

from tabloom.operators import joins
from tabloom.operators.joins import skewed_full_outer_join, grid_join
from tabloom.session import scoped_settings
from tests.support import assert_same_rows


@pytest.fixture
def no_adaptive_help(spark):
    with scoped_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield


def count_rows_per_partition(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.parametrize("how", ["inner", "full"])
@pytest.mark.parametrize(
    "tile_rows", [1, 4, 512], ids=["empty stripes", "tiles", "no grid"]
)
def test_grid_join_matches_builtin_join(frame, monkeypatch, how, tile_rows):
    monkeypatch.setattr(joins, "TILE_ROWS", tile_rows)
    rng = random.Random(1)

    def make_skewed_df(value_col, unmatched_key):
        keys = rng.choices(
            ["hot", unmatched_key, None, *"abcdefgh"], [9, 4, 3, *[0.3] * 8], k=70
        )
        return frame(
            f"`the key` string, n int, {value_col} int",
            [(key, 1, rng.randrange(9)) for key in keys],
        )

    left_df = make_skewed_df("x", "left")
    right_df = make_skewed_df("y", "right")
    join_keys = ["the key", "n"]
    assert_same_rows(
        grid_join(left_df, right_df, join_keys, how),
        left_df.join(right_df, join_keys, how),
    )


def test_joins_handle_empty_inputs_and_map_columns(frame):
    left_df = frame("k int, tags map<string,int>", [(1, {"a": 1})])
    right_df = frame("k int, y int", [])
    assert [
        tuple(row) for row in skewed_full_outer_join(left_df, right_df, "k").collect()
    ] == [(1, {"a": 1}, None, "left_only")]
    assert grid_join(left_df.limit(0), right_df, ["k"], "full").isEmpty()


def test_grid_join_spreads_many_to_many_hot_key_across_partitions(
    spark, no_adaptive_help
):
    left_df, right_df = (
        spark.range(5_000).selectExpr("id DIV 5000 AS k", f"id AS {name}")
        for name in "xy"
    )
    joined_df = grid_join(left_df, right_df, ["k"])
    partition_sizes = count_rows_per_partition(joined_df)
    assert len(partition_sizes) == 8 and max(partition_sizes) < 2 * median(
        partition_sizes
    )
    assert joined_df.agg(count("*"), F.sum(expr("x * y"))).first() == (
        5_000**2,
        sum(range(5_000)) ** 2,
    )


@pytest.mark.parametrize(
    ("hot_key", "matched"), [("5", "both"), ("-1", "left_only"), ("NULL", "left_only")]
)
def test_skewed_full_outer_join_balances_partitions_with_hot_key(
    spark, no_adaptive_help, hot_key, matched
):
    predictions_df = spark.range(300_000).selectExpr(
        f"if(id < 100000, {hot_key}, id) AS row_id", "id AS run"
    )
    joined_df = skewed_full_outer_join(
        predictions_df,
        spark.range(200_000).selectExpr("id AS row_id", "1 AS label"),
        "row_id",
    )
    partition_sizes = count_rows_per_partition(joined_df)
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.2 * median(
        partition_sizes
    )
    expected = {
        "both": 100_000,
        "left_only": 100_000,
        "right_only": 100_000 - (matched == "both"),
    }
    expected[matched] += 100_000
    assert dict(joined_df.groupBy("matched").count().collect()) == expected

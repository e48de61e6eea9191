"""Join strategies for skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tabloom.functions.sql import quote
from tabloom.workspace import materialize

BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 250_000
MAX_SALTED_KEYS = 10_000
TILE_ROWS = 512
PAIRS_PER_TASK = 20_000_000
_BYTES_PER_CELL = 16
_TILE_COLUMNS = ("_grid_row", "_grid_column")


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    lookup_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left- or inner-join a fact table to a lookup table with few rows per key.

    Small lookups are broadcast. Larger ones use a shuffle join, salting the hot keys in
    ``fact_df``. If already known, pass ``lookup_bytes`` or ``key_counts`` (a ``row_count`` per key in
    ``fact_df``) to avoid a scan.
    """
    if lookup_bytes is None:
        lookup_df = materialize(lookup_df)
        lookup_bytes = estimate_size_bytes(lookup_df)
    if should_broadcast(lookup_bytes):
        return fact_df.join(broadcast(lookup_df), list(keys), how)
    if key_counts is None:
        key_counts = fact_df.groupBy(*keys).agg(count("*").alias("row_count"))
    return _salted_join(fact_df, lookup_df, list(keys), how, key_counts)


def should_broadcast(lookup_bytes: int) -> bool:
    """Return whether a lookup of this size is within the broadcast threshold used by :func:`join_lookup`."""
    return lookup_bytes <= BROADCAST_BYTES


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size, using the actual lengths of string, binary and nested values."""
    length_exprs = [
        f"coalesce(octet_length(cast({quote(name)} AS string)), 0)"
        for name, dtype in df.dtypes
        if dtype.startswith(("string", "binary", "struct", "array", "map"))
    ]
    row_bytes_sql = " + ".join([f"{_BYTES_PER_CELL * len(df.columns)}L", *length_exprs])
    return df.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").first()[0]


def _salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join with the most frequent keys salted across multiple tasks. All other non-null keys use salt 0."""
    hot_keys_df = broadcast(
        materialize(
            key_counts.filter(col("row_count") > ROWS_PER_SALT)
            .orderBy(desc("row_count"))
            .limit(MAX_SALTED_KEYS)
            .select(
                *keys,
                ceil(col("row_count") / ROWS_PER_SALT).cast("int").alias("_salts"),
            )
        )
    )
    num_salts = coalesce("_salts", lit(1))
    # Salt by input partition ID: it is stable across task retries and also distributes duplicate rows.
    # Null keys never match, so they can take any salt.
    salt = when(_has_null_key(keys), spark_partition_id()).otherwise(
        spark_partition_id() % num_salts
    )
    salted_df = fact_df.join(hot_keys_df, keys, "left").withColumn("_salt", salt)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or full many-to-many join, using two-dimensional salting to handle skew on either or both sides.

    A key with more than ``TILE_ROWS`` rows on either side is split into a grid. Each left row is hashed to a grid row
    and replicated across it, and each right row likewise to a grid column. Every pair therefore matches in exactly one
    tile, and the task count scales with the output size. This does not depend on adaptive query execution (AQE).

    Both inputs are scanned twice; the first scan reads only the join keys.
    """
    if how not in ("inner", "full"):
        raise ValueError(f"A grid join is inner or full, not {how}")
    keys = list(keys)
    grids_df = _compute_salt_grids(left, right, keys)
    num_hot_keys, num_pairs = grids_df.agg(
        count("key"), coalesce(F.sum("pairs"), lit(0))
    ).first()
    shuffle_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, math.ceil(num_pairs / PAIRS_PER_TASK))
    if how == "inner" and not num_hot_keys and num_partitions == shuffle_partitions:
        return left.join(right, keys)

    shapes_df = grids_df.filter("key IS NOT NULL").select("key.*", "_shape")
    shape_bytes = estimate_size_bytes(shapes_df) if num_hot_keys else 0

    def salt_and_replicate(df: DataFrame, axis: int) -> DataFrame:
        # Hashing the input partition ID distributes duplicate rows and is stable across task retries.
        hashable_cols = (
            quote(name) for name, dtype in df.dtypes if "map<" not in dtype
        )
        row_hash = xxhash64(*hashable_cols, spark_partition_id())
        num_salts, num_replicas = (
            greatest(col("_shape")[index], lit(1)) for index in (axis, 1 - axis)
        )
        return (
            join_lookup(df, shapes_df, keys, lookup_bytes=shape_bytes)
            .withColumn(
                _TILE_COLUMNS[axis],
                when(_has_null_key(keys), row_hash).otherwise(
                    pmod(row_hash, num_salts)
                ),
            )
            .withColumn(
                _TILE_COLUMNS[1 - axis],
                explode_outer(sequence(lit(0), num_replicas - 1)),
            )
            .withColumn(
                f"_paired_{axis}", coalesce(col("_shape")[1 - axis] > 0, lit(False))
            )
            .drop("_shape")
            .repartition(num_partitions, *map(quote, keys), *_TILE_COLUMNS)
        )

    joined_df = (
        salt_and_replicate(left, 0)
        .hint("merge")
        .join(salt_and_replicate(right, 1), [*keys, *_TILE_COLUMNS], how)
    )
    # Drop spurious unmatched rows, whose key exists on the other side but has no rows in that tile.
    is_valid_sql = (
        "nvl2(_paired_0, _paired_1 IS NOT NULL OR NOT _paired_0, NOT _paired_1)"
    )
    return (joined_df if how == "inner" else joined_df.filter(is_valid_sql)).drop(
        *_TILE_COLUMNS, "_paired_0", "_paired_1"
    )


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the grid ``_shape`` and number of ``pairs`` per hot ``key``. Other keys roll up into one null-key row."""
    quoted_keys = list(map(quote, keys))
    keys_df = left.selectExpr(*quoted_keys, "true AS _is_left").union(
        right.selectExpr(*quoted_keys, "false")
    )
    return materialize(
        keys_df.filter(~_has_null_key(keys))
        .groupBy(quoted_keys)
        .agg(
            expr("count_if(_is_left) AS _left"),
            expr("count_if(NOT _is_left) AS _right"),
        )
        .groupBy(
            when(greatest("_left", "_right") > TILE_ROWS, struct(*quoted_keys)).alias(
                "key"
            )
        )
        .agg(
            array(
                *(ceil(F.max(side) / TILE_ROWS) for side in ("_left", "_right"))
            ).alias("_shape"),
            expr("sum(double(_left) * _right) AS pairs"),
        )
    )


def _has_null_key(keys: Sequence[str]) -> Column:
    return expr(" OR ".join(f"{quote(key)} IS NULL" for key in keys))


def skewed_full_outer_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_only: str = "left_only",
    right_only: str = "right_only",
) -> DataFrame:
    """Full outer join on ``key``, emitting unmatched rows once and recording the match status in ``matched``.

    Null keys and hot keys, whether matched or not, are distributed across tasks.
    """
    joined_df = grid_join(
        left.withColumn("_left", lit(True)),
        right.withColumn("_right", lit(True)),
        [key],
        "full",
    )
    match_status = (
        when(isnull("_right"), left_only)
        .when(isnull("_left"), right_only)
        .otherwise("both")
    )
    return joined_df.withColumn("matched", match_status).drop("_left", "_right")

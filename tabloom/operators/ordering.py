"""Row numbers, running totals and lag values that scale to large or skewed groups.

A window function sorts each group in a single task. These operators range-partition the data
instead, process the partitions in parallel and combine the results using per-partition aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from tabloom.functions.sql import integer_array
from tabloom.workspace import materialize

SortOrder = Sequence[str | Column]

# Number of low bits in which monotonically_increasing_id() stores the row index within a partition.
_POSITION_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers, and its row count."""

    rows: DataFrame
    count: int


def number_rows(
    df: DataFrame, output_col: str, order_by: SortOrder = (), first: int = 1
) -> NumberedRows:
    """Add consecutive row numbers starting at ``first``. Rows are shuffled only if ``order_by`` is given.

    Rows are checkpointed with their IDs, so numbering is stable across task retries.
    Only one count per partition is collected to the driver.
    """
    if order_by:
        df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(df.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _POSITION_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=first,
    )
    position = position_in_partition(col("_place"))
    numbered_df = indexed_df.withColumn(
        output_col, integer_array(offsets)[partition_id] + position
    ).drop("_place")
    return NumberedRows(numbered_df, sum(row_counts.values()))


def position_in_partition(increasing_id: Column) -> Column:
    """Extract the zero-based row index within a partition from a ``monotonically_increasing_id()`` value."""
    return increasing_id.bitwiseAND((1 << _POSITION_BITS) - 1)


def add_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative sum as ``<column>_running`` and its total as ``<column>_total``."""
    partitioned_df, num_partitions = _assign_range_partitions(df, keys, order_by)
    group_window = Window.partitionBy("_keys")
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    if num_partitions <= 1:
        running_window = group_window.orderBy(*order_by).rowsBetween(*running_frame)
        running_sums = {
            f"{name}_running": F.sum(name).over(running_window) for name in columns
        }
        totals = {f"{name}_total": F.sum(name).over(group_window) for name in columns}
        return partitioned_df.withColumns(running_sums | totals).drop("_keys", "_range")

    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        partitioned_df.groupBy("_keys", "_range")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .select(
            "_keys",
            "_range",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in columns)
            ).alias("_carried"),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in columns
            ),
        )
    )
    partition_window = (
        Window.partitionBy("_keys", "_range")
        .orderBy(*order_by)
        .rowsBetween(*running_frame)
    )
    running_sums = {
        f"{name}_running": F.sum(name).over(partition_window)
        + coalesce(col("_carried")[name], lit(0))
        for name in columns
    }
    return (
        partitioned_df.join(offsets_df, ["_keys", "_range"])
        .withColumns(running_sums)
        .drop("_keys", "_range", "_carried")
    )


def with_previous_value(
    df: DataFrame, keys: Sequence[str], order_by: str, column: str, output_col: str
) -> DataFrame:
    """Add ``column`` lagged by one row within each group. ``order_by`` must be unique."""
    partitioned_df, _ = _assign_range_partitions(df, keys, [order_by])
    group_window = Window.partitionBy("_keys").orderBy("_range")
    boundary_values_df = (
        partitioned_df.groupBy("_keys", "_range")
        .agg(max_by(column, order_by).alias("_last"))
        .select("_keys", "_range", lag("_last").over(group_window).alias("_carried"))
    )
    partition_window = Window.partitionBy("_keys", "_range").orderBy(order_by)
    is_first_row = F.row_number().over(partition_window) == 1
    previous_value = when(is_first_row, col("_carried")).otherwise(
        lag(column).over(partition_window)
    )
    return (
        partitioned_df.join(boundary_values_df, ["_keys", "_range"])
        .withColumn(output_col, previous_value)
        .drop("_keys", "_range", "_carried")
    )


def _assign_range_partitions(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> tuple[DataFrame, int]:
    """Range-partition rows evenly, adding ``_range`` (partition ID) and ``_keys``. Also return the partition count.

    Packing the keys into the ``_keys`` struct makes joins on them null-safe.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    return (
        partitioned_df.withColumn("_keys", struct(*keys) if keys else lit(0)),
        partitioned_df.rdd.getNumPartitions(),
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    n: int,
    rank: str | None = None,
) -> DataFrame:
    """Return the top ``n`` rows per group, optionally with a rank column.

    For ``n`` up to 1,000, Spark also applies the limit before the shuffle, so a task receives at most
    ``n`` rows per group from each input partition, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    top_n_df = df.withColumn(rank or "_rank", row_number).filter(
        col(rank or "_rank") <= n
    )
    return top_n_df.drop("_rank")


def head(
    df: DataFrame, n: int, order_by: SortOrder, position: str = "position"
) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Only each partition's local top ``n`` rows are shuffled."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(position, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_latest_n(
    df: DataFrame, order_column: str, n: int = 100, position: str = "position"
) -> DataFrame:
    """Return the latest ``n`` rows by ``order_column``, numbered in descending order of that column."""
    return head(df, n, [desc(order_column)], position)

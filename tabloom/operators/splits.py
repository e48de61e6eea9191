"""Deterministic splits, samples and folds with exact sizes.

Rows are ordered by a seeded digest of their key, which must be unique and non-null. Assignment
is therefore independent of input order, partitioning and task retries.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from tabloom.functions.hashing import DEFAULT_SEED, key_digest, key_hash
from tabloom.functions.sql import integer_array
from tabloom.operators.ordering import NumberedRows, number_rows, position_in_partition

ROWS_PER_RANGE = 250_000
MIN_ROWS_PER_RANGE = 5_000
_DIGITS_PER_PASS = 3
_DIGEST_LENGTH = 32
_DIGESTS_TO_FETCH = 10_000


@dataclass(frozen=True)
class ExactSample:
    """A filter condition that selects the first ``size`` of ``total`` rows in digest order."""

    condition: Column
    size: int
    total: int


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split`` column of ``train`` or ``test``, and the row count of each split."""

    rows: DataFrame
    train_rows: int
    test_rows: int

    @property
    def train(self) -> DataFrame:
        return self.rows.filter("split = 'train'")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter("split = 'test'")


def sample_by_digest(
    df: DataFrame, key: str, size_fn: Callable[[int], int], seed: int = DEFAULT_SEED
) -> ExactSample:
    """Build a filter that selects exactly the ``size_fn(row count)`` rows with the lowest digests.

    Input rows are never sorted or shuffled. Each pass scans only the key and counts rows by digest
    prefix, narrowing the search for the cutoff digest by a factor of 4,096.
    """
    digest = key_digest(key, seed)

    def count_prefixes(parent_prefix: str, prefix_length: int) -> list[tuple[str, int]]:
        candidates_df = (
            df.filter(digest.startswith(parent_prefix)) if parent_prefix else df
        )
        return sorted(
            map(
                tuple,
                candidates_df.groupBy(digest.substr(1, prefix_length))
                .count()
                .collect(),
            )
        )

    prefix_counts = count_prefixes("", _DIGITS_PER_PASS)
    total = sum(count for _, count in prefix_counts)
    size = remaining = min(size_fn(total), total)
    if size <= 0:
        return ExactSample(lit(False), 0, total)
    while True:
        cumulative_counts = list(accumulate(count for _, count in prefix_counts))
        index = bisect_left(cumulative_counts, remaining)
        prefix, count = prefix_counts[index]
        if cumulative_counts[index] == remaining or len(prefix) == _DIGEST_LENGTH:
            return ExactSample(digest <= prefix.ljust(_DIGEST_LENGTH, "f"), size, total)
        remaining -= cumulative_counts[index] - count
        prefix_length = (
            _DIGEST_LENGTH
            if count <= _DIGESTS_TO_FETCH
            else len(prefix) + _DIGITS_PER_PASS
        )
        prefix_counts = count_prefixes(prefix, prefix_length)


def sample_holdout(
    df: DataFrame, key: str, share: float, seed: int = DEFAULT_SEED
) -> ExactSample:
    """Sample exactly ``ceil(n * share)`` rows."""
    return sample_by_digest(
        df, key, lambda total: math.ceil(total * _to_exact_fraction(share)), seed
    )


def train_test_split(
    df: DataFrame, key: str, test_size: float = 0.2, seed: int = DEFAULT_SEED
) -> Split:
    """Assign the rows selected by :func:`sample_holdout` to the test set and the rest to the training set."""
    holdout = sample_holdout(df, key, test_size, seed)
    split_df = df.withColumn(
        "split", when(holdout.condition, "test").otherwise("train")
    )
    return Split(split_df, holdout.total - holdout.size, holdout.size)


def sample_fraction(
    df: DataFrame,
    key: str,
    fraction: float,
    seed: int = DEFAULT_SEED,
    min_rows: int = 0,
) -> DataFrame:
    """Sample ``round(n * fraction)`` rows without replacement, or return all rows if ``n <= min_rows``."""

    def get_sample_size(total: int) -> int:
        return (
            total if total <= min_rows else round(total * _to_exact_fraction(fraction))
        )

    return df.filter(sample_by_digest(df, key, get_sample_size, seed).condition)


def three_way_split(
    df: DataFrame, key: str, holdout_fraction: float = 0.3, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``dataset`` (train, validation or test) and ``position``, the row number in digest order.

    The last rows form the holdout, split evenly between validation and test. Any extra row goes to test.
    """
    numbered_df, total = _number_by_digest(df, key, seed)
    holdout_count = math.ceil(total * _to_exact_fraction(holdout_fraction))
    train_count = total - holdout_count
    dataset = (
        when(col("position") <= train_count, "train")
        .when(col("position") <= train_count + holdout_count // 2, "validation")
        .otherwise("test")
    )
    return numbered_df.withColumn("dataset", dataset)


def _number_by_digest(df: DataFrame, key: str, seed: int) -> NumberedRows:
    """Add ``position`` in digest order, sorting up to about ``ROWS_PER_RANGE`` rows per task.

    Digests are uniformly distributed, so their prefixes define balanced range partitions, and a scan of the key
    gives each partition's offset. Row numbers are stable across task retries without materializing any rows.
    """
    total = df.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_ranges = max(math.ceil(total / ROWS_PER_RANGE), 1)
    num_ranges = max(
        min_ranges,
        min(
            parallelism * math.ceil(min_ranges / parallelism),
            math.ceil(total / MIN_ROWS_PER_RANGE),
        ),
    )
    range_id = coalesce(
        shiftright(key_hash(key, seed) * num_ranges, 32).cast("int"), lit(0)
    )
    hashed_df = df.withColumns({"_digest": key_digest(key, seed), "_range": range_id})
    range_sizes = dict(hashed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(num_ranges)), initial=1
    )
    sorted_df = (
        hashed_df.repartitionById(num_ranges, "_range")
        .sortWithinPartitions("_digest")
        .withColumn("_place", monotonically_increasing_id())
    )
    position = integer_array(offsets)[col("_range")] + position_in_partition(
        col("_place")
    )
    return NumberedRows(
        sorted_df.withColumn("position", position).drop("_digest", "_range", "_place"),
        total,
    )


def hash_split(
    df: DataFrame, key: str, weights: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` by hash bucket. Sizes are approximate, but assignments are stable as the table grows."""
    buckets = [lit(name) for name, weight in weights.items() for _ in range(weight)]
    return df.withColumn(
        "split", array(*buckets)[(key_hash(key, seed) % len(buckets)).cast("int")]
    )


def in_cohort(column: str, value: str) -> Column:
    """Test whether ``column`` equals ``value``. The comparison is null-safe, so its negation keeps null rows."""
    return col(column).eqNullSafe(value)


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, num_folds: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign ``fold`` round-robin over rows ordered by class, then by seeded key hash.

    Fold sizes differ by at most one, within each class and overall.
    """
    numbered_df, _ = number_rows(
        df, "_position", [label, _shuffle_sort_key(key, seed), key], first=0
    )
    return numbered_df.withColumn(
        "fold", (col("_position") % num_folds).cast("int")
    ).drop("_position")


def sample_per_slice(
    df: DataFrame,
    key: str,
    num_slices: int = 10,
    divisor: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split rows into equal slices in key order and flag one in ``divisor`` rows per slice as ``drawn``.

    Rows remaining after the last full slice have a null ``slice`` and are never sampled.
    """
    numbered_df, total = number_rows(df, "_position", [key], first=0)
    slice_size = total // num_slices
    if slice_size == 0:
        return df.withColumns({"slice": lit(None).cast("int"), "drawn": lit(False)})
    in_slice = col("_position") < num_slices * slice_size
    sliced_df = numbered_df.withColumn(
        "slice", when(in_slice, expr(f"_position div {slice_size}").cast("int"))
    )
    # Slices are the same size, so the global position modulo that size is the position within the slice.
    sort_keys = [asc_nulls_last("slice"), _shuffle_sort_key(key, seed), key]
    shuffled_df, _ = number_rows(
        sliced_df.drop("_position"), "_position", sort_keys, first=0
    )
    is_sampled = in_slice & (col("_position") % slice_size < slice_size // divisor)
    return shuffled_df.withColumn("drawn", is_sampled).drop("_position")


def _shuffle_sort_key(key: str, seed: int) -> Column:
    return xxhash64(lit(seed), col(key))


def _to_exact_fraction(share: float) -> Fraction:
    """Convert a decimal to an exact fraction, since ``ceil(0.07 * 100)`` is 8 in floating point."""
    return Fraction(str(share))

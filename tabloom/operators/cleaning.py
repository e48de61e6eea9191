"""Data cleaning: column selection, null normalization, deduplication, imputation, clipping and validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, count, expr, lit, struct

from tabloom.functions.sql import Scalar, literal, literals, quote
from tabloom.operators.joins import should_broadcast, estimate_size_bytes
from tabloom.operators.ordering import SortOrder, top_n_per_group
from tabloom.operators.quantiles import describe_numeric
from tabloom.operators.statistics import (
    get_columns_by_type,
    moments,
    count_nulls,
    get_top_values,
    value_counts,
)
from tabloom.workspace import materialize

_FLOAT_TYPES = ("float", "double")


def project(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns (all by default), excluding those in ``drop``. Missing columns are ignored."""
    columns = df.columns if keep is None else keep
    return df.selectExpr(
        *(quote(name) for name in columns if name in df.columns and name not in drop)
    )


def select_by_type(df: DataFrame, column_type: str) -> DataFrame:
    """Select the ``numeric`` or ``text`` columns."""
    return project(df, get_columns_by_type(df, column_type))


def select_columns_with_nulls(df: DataFrame, column_type: str) -> DataFrame:
    """Select the ``numeric`` or ``text`` columns that contain at least one null."""
    candidates_df = select_by_type(df, column_type)
    if not candidates_df.columns:
        return candidates_df
    columns_with_nulls = {
        row.column_name
        for row in count_nulls(candidates_df, nonzero_only=True).collect()
    }
    return project(
        candidates_df,
        [name for name in candidates_df.columns if name in columns_with_nulls],
    )


def rename_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename aliased columns to their canonical names, dropping an alias if its canonical column already exists.

    Columns are referenced by position, so names that differ only in case are not ambiguous.
    """
    placeholders = [f"_{index}" for index in range(len(df.columns))]
    return df.toDF(*placeholders).selectExpr(
        *(
            f"{placeholder} AS {quote(aliases.get(name, name))}"
            for placeholder, name in zip(placeholders, df.columns)
            if aliases.get(name) not in df.columns
        )
    )


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all ``columns`` are positive. Excludes null and NaN (which Spark orders above any number)."""
    dtypes = dict(df.dtypes)
    conditions = [f"{quote(name)} > 0" for name in columns]
    conditions += [
        f"NOT isnan({quote(name)})" for name in columns if dtypes[name] in _FLOAT_TYPES
    ]
    return df.filter(" AND ".join(conditions))


def normalize_nulls(
    df: DataFrame, null_tokens: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Convert NaN, infinity and strings that exactly match one of ``null_tokens`` to null."""
    expressions = {}
    for name, dtype in df.dtypes:
        if columns is not None and name not in columns:
            continue
        if dtype == "string" and null_tokens:
            expressions[name] = (
                f"if({quote(name)} IN ({literals(null_tokens)}), NULL, {quote(name)})"
            )
        elif dtype in _FLOAT_TYPES:
            expressions[name] = (
                f"if(abs({quote(name)}) < double('inf'), {quote(name)}, NULL)"
            )
    return _replace_columns(df, expressions)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: SortOrder) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row according to ``order_by``. Null keys are treated as equal.

    The key columns are scanned for duplicates first. If the duplicate keys can be broadcast, only their rows are
    shuffled.
    """
    key = struct(*keys)
    key_counts_df = df.groupBy(*keys).agg(count("*").alias("_copies"))
    duplicate_keys_df = materialize(
        key_counts_df.filter("_copies > 1").select(key.alias("_repeated"))
    )
    if not should_broadcast(estimate_size_bytes(duplicate_keys_df)):
        return top_n_per_group(df, keys, order_by, 1)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys_df), key == col("_repeated"), how)
        for how in ("anti", "semi")
    )
    return unique_df.union(top_n_per_group(duplicates_df, keys, order_by, 1))


def fill_constant(df: DataFrame, values: Mapping[str, Scalar]) -> DataFrame:
    """Fill nulls with a constant value per column."""
    return _replace_columns(
        df,
        {
            name: f"coalesce({quote(name)}, {literal(value)})"
            for name, value in values.items()
        },
    )


def compute_column_means(df: DataFrame) -> dict[str, float]:
    """Return each column's mean for use with :func:`fill_constant`, skipping all-null columns."""
    return dict(
        moments(df, df.columns)
        .filter("row_count > 0")
        .select("column_name", "mean")
        .collect()
    )


def compute_column_modes(df: DataFrame) -> dict[str, str]:
    """Return the mode of each string column that has one, breaking ties by the smallest value."""
    return dict(
        get_top_values(df, df.columns, n=1).select("column_name", "value").collect()
    )


def compute_summary_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return each column's ``mean``, sample ``stddev`` and exact ``median``, skipping all-null columns."""
    stats_df = describe_numeric(df, columns, fractions=[0.5]).selectExpr(
        "column_name", "mean", "stddev_samp AS stddev", "quantiles[0] AS median"
    )
    return {row.column_name: row for row in stats_df.collect()}


def impute_median(df: DataFrame, column_stats: Mapping[str, Row]) -> DataFrame:
    """Fill nulls with the medians from :func:`compute_summary_stats`."""
    return fill_constant(
        df, {name: stats.median for name, stats in column_stats.items()}
    )


def clip_sigma(
    df: DataFrame, column_stats: Mapping[str, Row], k: float = 3
) -> DataFrame:
    """Clip values to within ``k`` standard deviations of the mean, skipping nulls and columns with no ``stddev``."""

    def build_clip_sql(name: str, stats: Row) -> str:
        lower, upper = (
            literal(stats.mean + sign * k * stats.stddev) for sign in (-1, 1)
        )
        column = quote(name)
        return f"CASE WHEN {column} < {lower} THEN {lower} WHEN {column} > {upper} THEN {upper} ELSE {column} END"

    return _replace_columns(
        df,
        {
            name: build_clip_sql(name, stats)
            for name, stats in column_stats.items()
            if stats.stddev is not None
        },
    )


def enforce_domain(
    df: DataFrame, columns: Sequence[str], allowed: Sequence[str], default: str
) -> DataFrame:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    return _replace_columns(
        df,
        {
            name: f"if({quote(name)} IN ({literals(allowed)}), {quote(name)}, {literal(default)})"
            for name in columns
        },
    )


def audit_pattern(df: DataFrame, columns: Sequence[str], pattern: str) -> DataFrame:
    """Return value counts for values that contain a regex match, without modifying the data."""
    return value_counts(df, columns).filter(col("value").rlike(pattern))


def tag_origin(df: DataFrame, column: str, origin: str) -> DataFrame:
    """Add a literal column identifying the data source."""
    return df.withColumn(column, lit(origin))


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection."""
    return df.withColumns({name: expr(sql) for name, sql in expressions.items()})

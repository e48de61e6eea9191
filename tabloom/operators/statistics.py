"""Counts and moments for multiple columns in a single scan.

Columns are unpivoted into ``(column, value)`` rows and aggregated together. Spark partially aggregates
before the shuffle, so even a heavily skewed value shuffles only one row per input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, desc, expr, when
from pyspark.sql.types import NumericType, StringType

from tabloom.functions.sql import literals, quote
from tabloom.operators.ordering import top_n_per_group

_DATA_TYPES_BY_KIND = {"numeric": NumericType, "text": StringType}


def get_columns_by_type(df: DataFrame, kind: str) -> list[str]:
    """Return the names of columns of the given kind, ``numeric`` or ``text``."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, _DATA_TYPES_BY_KIND[kind])
    ]


def cells(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot ``columns`` to long format: the ``by`` columns, ``column_index`` and ``value``.

    Grouping by column index is much faster than by name; see :func:`resolve_column_names`.
    """
    value_exprs = [
        f"cast({quote(name)} AS {as_type})" if as_type else quote(name)
        for name in columns
    ]
    if not value_exprs:
        df = df.limit(0)
        value_exprs = [f"cast(NULL AS {as_type or 'string'})"]
    return df.selectExpr(
        *map(quote, by),
        f"posexplode(array({', '.join(value_exprs)})) AS (column_index, value)",
    )


def resolve_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_index`` with ``column_name``."""
    name_sql = f"array({literals(columns)})[column_index] AS column_name"
    return df.selectExpr(
        *(
            name_sql if column == "column_index" else quote(column)
            for column in df.columns
        )
    )


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    by: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Apply the same aggregates of ``value`` to each column, returning one row per group and ``column_name``."""
    grouped = cells(df, columns, by, as_type).groupBy(*by, "column_index")
    return resolve_column_names(grouped.agg(*aggregates), columns)


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Return the ``row_count`` of every distinct value in each column, including null."""
    grouped = cells(df, columns, by, as_type).groupBy(*by, "column_index", "value")
    return resolve_column_names(grouped.agg(count("*").alias("row_count")), columns)


def with_value_share(counts_df: DataFrame) -> DataFrame:
    """Add each value's ``share`` of its column's non-null count to the output of :func:`value_counts`."""
    non_null_count = when(col("value").isNotNull(), col("row_count"))
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum(non_null_count).alias("_present")
    )
    joined_df = counts_df.join(broadcast(column_totals_df), "column_name")
    return joined_df.withColumn("share", non_null_count / col("_present")).drop(
        "_present"
    )


def get_top_values(df: DataFrame, columns: Sequence[str], n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent non-null values per column, with their share and the distinct count."""
    counts_df = value_counts(df, columns).filter("value IS NOT NULL")
    column_totals_df = counts_df.groupBy("column_name").agg(
        F.sum("row_count").alias("present"), count("*").alias("distinct_values")
    )
    top_df = top_n_per_group(
        counts_df, ["column_name"], [desc("row_count"), "value"], n, rank="rank"
    )
    return top_df.join(broadcast(column_totals_df), "column_name").selectExpr(
        "column_name",
        "rank",
        "value",
        "row_count",
        "row_count / present AS share",
        "distinct_values",
    )


def moments(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute each column's non-null, null and zero counts, mean, standard deviations and range."""
    agg_exprs = (
        "count(value) AS row_count",
        "count(*) - count(value) AS null_count",
        "avg(value) AS mean",
        "stddev_pop(value) AS stddev_pop",
        "stddev_samp(value) AS stddev_samp",
        "count_if(value = 0) AS zeros",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    return aggregate_per_column(
        df, columns, *map(expr, agg_exprs), by=by, as_type="double"
    )


def count_nulls(
    df: DataFrame, null_tokens: Sequence[str] = (), nonzero_only: bool = False
) -> DataFrame:
    """Count null and missing values per column. Missing values are nulls plus any ``null_tokens`` in text columns."""
    text_cols = get_columns_by_type(df, "text")
    non_text_cols = [name for name in df.columns if name not in text_cols]

    def count_missing(
        input_df: DataFrame, columns: list[str], kind: str, missing_predicate: str
    ) -> DataFrame:
        agg_exprs = (
            f"'{kind}' AS column_kind",
            "count_if(value IS NULL) AS null_count",
            f"count_if({missing_predicate}) AS missing_count",
            f"count_if({missing_predicate}) / count(*) AS missing_share",
        )
        return aggregate_per_column(input_df, columns, *map(expr, agg_exprs))

    non_null_flags_df = df.selectExpr(
        *(f"nvl2({quote(name)}, true, NULL) AS {quote(name)}" for name in non_text_cols)
    )
    counts_df = count_missing(
        non_null_flags_df, non_text_cols, "numeric", "value IS NULL"
    ).union(
        count_missing(
            df,
            text_cols,
            "text",
            f"value IS NULL OR value IN ({literals([None, *null_tokens])})",
        )
    )
    return counts_df.filter("missing_count > 0") if nonzero_only else counts_df


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single-row summary of duplicate keys. Null is treated as a regular key value."""
    return (
        df.groupBy(*keys)
        .agg(count("*").alias("copies"))
        .selectExpr(
            "coalesce(sum(copies), 0) AS total_rows",
            "count(*) AS distinct_keys",
            "count_if(copies > 1) AS repeated_keys",
            "coalesce(sum(copies - 1), 0) AS duplicate_rows",
        )
    )


def compute_origin_share(
    df: DataFrame, column: str, origin: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's ``row_count`` and the count and percentage of rows where ``column`` equals ``origin``."""
    counts_df = df.groupBy(*by).agg(
        count("*").alias("row_count"),
        count_if(col(column) == origin).alias("origin_rows"),
    )
    return counts_df.withColumn(
        "origin_percent", expr("try_divide(100D * origin_rows, row_count)")
    )

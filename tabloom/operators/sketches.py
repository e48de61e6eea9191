"""Approximate statistics from fixed-size, mergeable sketches, using a single scan and minimal shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    posexplode,
)

from tabloom.functions.sql import literal, literals, quote

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000


def approx_distinct(
    df: DataFrame, columns: Sequence[str], period_col: str, overall_label: str = "all"
) -> DataFrame:
    """Estimate distinct counts of text columns per period, and overall by merging the same sketches."""
    # Hash values first because the HLL sketch ignores empty strings.
    sketches_df = df.groupBy(period_col).agg(
        count("*").alias("row_count"),
        _aggregate_per_column(
            columns,
            "count({0}) AS present, sum(length({0})) AS length,"
            f" hll_sketch_agg(nvl2({{0}}, xxhash64({{0}}), NULL), {_HLL_PRECISION}) AS sketch",
        ),
    )
    return (
        sketches_df.select(period_col, "row_count", inline("columns"))
        .withColumn(
            period_col,
            explode(array(col(period_col).cast("string"), lit(overall_label))),
        )
        .groupBy(period_col, "column_name")
        .agg(
            expr("sum(row_count) AS row_count"),
            expr("try_divide(sum(length), sum(present)) AS mean_length"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], parts: int = 10
) -> DataFrame:
    """Estimate quantile boundaries 0 to ``parts`` for each column.

    The minimum and maximum are exact, and every boundary is an observed value.
    """
    percentiles_sql = literals(step / parts for step in range(1, parts))
    boundaries = _aggregate_per_column(
        columns,
        "count({0}) AS row_count, concat(array(double(min({0}))),"
        f" percentile_approx(double({{0}}), array({percentiles_sql}), {_QUANTILE_ACCURACY}),"
        " array(double(max({0})))) AS boundaries",
    )
    return (
        df.agg(boundaries)
        .select(inline("columns"))
        .select(
            "column_name",
            "row_count",
            posexplode("boundaries").alias("step", "boundary"),
        )
    )


def _aggregate_per_column(columns: Sequence[str], agg_template: str) -> Column:
    """Build an array aliased as ``columns``, with one struct of the templated aggregates per column."""
    structs = (
        f"struct({literal(name)} AS column_name, {agg_template.format(quote(name))})"
        for name in columns
    )
    return expr(f"array({', '.join(structs)}) AS columns")

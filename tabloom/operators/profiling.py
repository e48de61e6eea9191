"""Per-column profiles and histograms."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from tabloom.functions.numbers import is_finite
from tabloom.functions.sql import literals
from tabloom.operators.quantiles import describe_numeric
from tabloom.operators.statistics import (
    cells,
    get_columns_by_type,
    moments,
    resolve_column_names,
    value_counts,
)
from tabloom.schemas import to_ddl
from tabloom.sources.tables import create_local_df, union_all

_COUNT_COLUMNS = {"present": "bigint", "missing": "bigint", "distinct_values": "bigint"}
_STATISTIC_COLUMNS = {
    "mean": "double",
    "stddev": "double",
    "zeros": "bigint",
    "min_value": "double",
    "median": "double",
    "max_value": "double",
    "top_value": "string",
    "top_count": "bigint",
    "mean_length": "double",
}
_COUNT_AGGREGATES = (
    "sum(nvl2(value, row_count, 0)) AS present",
    "sum(nvl2(value, 0, row_count)) AS missing",
    "count(value) AS distinct_values",
)
_TEXT_AGGREGATES = (
    "min(nvl2(value, struct(-row_count, value), NULL)).value AS top_value",
    "max(nvl2(value, row_count, NULL)) AS top_count",
    "try_divide(sum(length(value) * row_count), sum(nvl2(value, row_count, 0))) AS mean_length",
)


def profile(
    df: DataFrame,
    by: Sequence[str] = (),
    categorical: Sequence[str] = (),
    with_median: bool = True,
) -> DataFrame:
    """Compute exact summary statistics, with one row per group and ``feature``.

    Numeric columns report moments, range and median. Text columns, and numeric columns listed in
    ``categorical``, report the most frequent value and mean length. Only nulls count as missing.
    """
    features = [name for name in df.columns if name not in by]
    numeric_cols = [
        name
        for name in get_columns_by_type(df, "numeric")
        if name in features and name not in categorical
    ]
    text_cols = [name for name in features if name not in numeric_cols]
    group_keys = [*by, "column_name"]

    # Placeholder rows give the result its full schema and keep every feature listed when the input is empty.
    schema = {"column_name": "string", **_COUNT_COLUMNS, **_STATISTIC_COLUMNS}
    placeholder_rows = (
        [] if by else [(name, *[None] * (len(schema) - 1)) for name in features]
    )
    stats_dfs = [create_local_df(df.sparkSession, placeholder_rows, to_ddl(schema))]
    if text_cols:
        counts_df = value_counts(df, text_cols, by, as_type="string")
        stats_dfs.append(
            counts_df.groupBy(group_keys).agg(
                *map(expr, _COUNT_AGGREGATES + _TEXT_AGGREGATES)
            )
        )
    if numeric_cols:
        stats_dfs.append(
            value_counts(df, numeric_cols, by)
            .groupBy(group_keys)
            .agg(*map(expr, _COUNT_AGGREGATES))
        )
        stats_dfs.append(_compute_numeric_stats(df, numeric_cols, by, with_median))

    return (
        union_all(stats_dfs)
        .groupBy(group_keys)
        .agg(
            *(expr(f"coalesce(max({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            *(expr(f"max({name}) AS {name}") for name in _STATISTIC_COLUMNS),
        )
        .withColumnRenamed("column_name", "feature")
    )


def _compute_numeric_stats(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], with_median: bool
) -> DataFrame:
    common_exprs = [
        *by,
        "column_name",
        "mean",
        "stddev_pop AS stddev",
        "zeros",
        "min_value",
        "max_value",
    ]
    if with_median:
        return describe_numeric(df, columns, by, [0.5]).selectExpr(
            *common_exprs, "quantiles[0] AS median"
        )
    return moments(df, columns, by).filter("row_count > 0").selectExpr(*common_exprs)


def compare_profiles(df: DataFrame, by: str, groups: Sequence[str]) -> DataFrame:
    """Pivot the profiles of ``groups`` to one row per feature, prefixing each statistic with its group."""
    profiles_df = profile(df, by=[by], with_median=False)
    statistics = {
        "missing_share": expr("missing / (present + missing)"),
        "distinct": col("distinct_values"),
        "mean": col("mean"),
        "stddev": col("stddev"),
    }
    pivoted_df = profiles_df.groupBy("feature").agg(
        *(
            F.max(when(col(by) == group, statistic)).alias(f"{group}_{name}")
            for name, statistic in statistics.items()
            for group in groups
        )
    )
    features_df = create_local_df(
        df.sparkSession, zip(df.drop(by).columns), "feature string"
    )
    return features_df.join(pivoted_df, "feature", "left").fillna(
        0, [f"{group}_distinct" for group in groups]
    )


def compute_histograms(
    df: DataFrame, columns: Sequence[str], num_buckets: int = 10
) -> DataFrame:
    """Compute ``equal_width`` and ``quantile`` histograms for each column, including empty buckets.

    Buckets cover ``[low, high)``, except for the last, which includes both bounds.
    """
    fractions = [Fraction(step, num_buckets) for step in range(num_buckets + 1)]
    summaries = describe_numeric(
        df, columns, fractions=fractions, interpolate=False
    ).collect()
    bucket_bounds = [
        (
            summary.column_name,
            kind,
            bucket,
            edges[bucket - 1],
            edges[bucket],
            edges[1:-1],
        )
        for summary in summaries
        for kind, edges in (
            ("equal_width", _compute_equal_width_edges(summary, num_buckets)),
            ("quantile", summary.quantiles),
        )
        for bucket in range(1, num_buckets + 1)
    ]
    schema = "feature string, kind string, bucket int, low double, high double, inner_edges array<double>"
    buckets_df = create_local_df(df.sparkSession, bucket_bounds, schema)
    edges_df = buckets_df.filter("bucket = 1").selectExpr(
        f"int(array_position(array({literals(columns)}), feature)) - 1 AS column_index",
        "kind",
        "inner_edges",
    )
    bucket = " + ".join(
        [
            "1",
            *(
                f"int(value >= inner_edges[{index}])"
                for index in range(num_buckets - 1)
            ),
        ]
    )
    counts_df = (
        cells(df, columns, as_type="double")
        .join(broadcast(edges_df), "column_index")
        .filter(is_finite(col("value")))
        .groupBy("column_index", "kind", expr(f"{bucket} AS bucket"))
        .count()
    )
    counts_df = resolve_column_names(counts_df, columns).withColumnRenamed(
        "column_name", "feature"
    )
    return buckets_df.join(counts_df, ["feature", "kind", "bucket"], "left").selectExpr(
        "feature", "kind", "bucket", "low", "high", "coalesce(count, 0) AS row_count"
    )


def _compute_equal_width_edges(summary: Row, num_buckets: int) -> list[float]:
    """Compute bucket edges with exact fractions, so a value on an edge never falls into the lower bucket."""
    low = Fraction(summary.min_value)
    high = Fraction(summary.max_value)
    return [
        float(low + step * (high - low) / num_buckets)
        for step in range(num_buckets + 1)
    ]

"""Drift detection using exact distances between baseline and current distributions.

All metrics are computed from value counts: one row per group and ``value``, with its frequency in the
``baseline`` and ``current`` data. Values are never capped or binned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, count_if, expr, when

from tabloom.functions.sql import literal
from tabloom.operators.ordering import add_running_sums
from tabloom.operators.statistics import cells, resolve_column_names

DRIFT_THRESHOLD = 0.1
TARGET_DRIFT_THRESHOLD = 0.05
DRIFTED_COLUMN_SHARE = 0.5
MIN_DEVIATION = 0.001
# Numeric columns with at most this many distinct values are treated as categorical.
MAX_DISCRETE_VALUES = 5

_PROPORTION_EXPRS = (
    "try_divide(baseline, baseline_total) AS p",
    "try_divide(current, current_total) AS q",
)
_JS_DIVERGENCE_SQL = "sum(if(p = 0, 0 * q, p * ln(2 * p / (p + q))) + if(q = 0, 0 * p, q * ln(2 * q / (p + q)))) / 2"
_JS_DISTANCE_SQL = f"sqrt(abs({_JS_DIVERGENCE_SQL}))"


def count_baseline_and_current(
    df: DataFrame,
    columns: Sequence[str],
    is_baseline: Column,
    by: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Compute baseline and current value counts in a single scan, grouped by ``by`` and ``column_name``."""
    unpivoted_df = cells(
        df.withColumn("_baseline", is_baseline), columns, [*by, "_baseline"], as_type
    )
    counts_df = (
        unpivoted_df.filter("value IS NOT NULL")
        .groupBy(*by, "column_index", "value")
        .agg(
            expr("count_if(_baseline) AS baseline"),
            expr("count_if(_baseline IS NOT TRUE) AS current"),
        )
    )
    return resolve_column_names(counts_df, columns)


def compute_categorical_distances(
    counts_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the number of ``categories`` and the ``jensen_shannon`` and ``l_infinity`` distances per group.

    Both distances are null if the baseline or current data is empty. Group totals are broadcast, so ``keys`` must
    identify the compared columns, not data values. :func:`compute_numeric_distances` supports any number of groups.
    """
    totals_df = counts_df.groupBy(*keys).agg(
        F.sum("baseline").alias("baseline_total"),
        F.sum("current").alias("current_total"),
    )
    return (
        counts_df.join(broadcast(totals_df), list(keys))
        .selectExpr(*keys, *_PROPORTION_EXPRS)
        .groupBy(*keys)
        .agg(
            count("*").alias("categories"),
            expr(f"{_JS_DISTANCE_SQL} AS jensen_shannon"),
            expr("max(abs(p - q)) AS l_infinity"),
        )
    )


def compute_numeric_distances(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``wasserstein`` and ``jensen_shannon`` distances, row counts and distinct counts per group.

    The 1-Wasserstein distance is the area between the two CDFs, normalized here by the baseline standard deviation.
    Summation by parts needs only cumulative counts, which are computed in parallel over range partitions.
    """
    weighted_df = counts_df.withColumn("mass", expr("value * baseline"))
    cumulative_df = add_running_sums(
        weighted_df, keys, ["value"], ["baseline", "current", "mass"]
    )
    cdf_diff_sql = "abs(try_divide({}, baseline_total) - try_divide({}, current_total))"
    terms_df = cumulative_df.selectExpr(
        *keys,
        "baseline",
        "current",
        *_PROPORTION_EXPRS,
        "value - try_divide(mass_total, baseline_total) AS centred",
        cdf_diff_sql.format("baseline_running - baseline", "current_running - current")
        + " AS gap_before",
        cdf_diff_sql.format("baseline_running", "current_running") + " AS gap_after",
    )
    stddev_sql = f"greatest(sqrt(sum(p * centred * centred)), {literal(MIN_DEVIATION)})"
    return terms_df.groupBy(*keys).agg(
        expr("sum(baseline) AS baseline_rows"),
        expr("sum(current) AS current_rows"),
        expr("count(*) AS distinct_values"),
        expr(
            f"abs(sum(centred * (gap_before - gap_after))) / {stddev_sql} AS wasserstein"
        ),
        expr(f"{_JS_DISTANCE_SQL} AS jensen_shannon"),
    )


def compute_column_drift(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Score numeric drift, using Jensen-Shannon for low-cardinality groups and Wasserstein otherwise."""
    is_discrete_sql = f"distinct_values <= {MAX_DISCRETE_VALUES}"
    scores_df = compute_numeric_distances(counts_df, keys).selectExpr(
        *keys,
        f"if({is_discrete_sql}, 'jensen_shannon', 'wasserstein') AS method",
        f"if({is_discrete_sql}, jensen_shannon, wasserstein) AS score",
    )
    return scores_df.withColumn("drifted", col("score") >= DRIFT_THRESHOLD)


def detect_dataset_drift(
    distances_df: DataFrame, keys: Sequence[str], target: str
) -> DataFrame:
    """Flag groups in :func:`compute_numeric_distances` output where the target or at least half the columns drifted."""
    summary_df = distances_df.groupBy(*keys).agg(
        F.max("baseline_rows").alias("baseline_rows"),
        F.max("current_rows").alias("current_rows"),
        count("*").alias("columns"),
        count_if(col("wasserstein") >= DRIFT_THRESHOLD)
        .cast("int")
        .alias("drifted_columns"),
        F.max(when(col("column_name") == target, col("wasserstein"))).alias(
            "target_score"
        ),
    )
    meets_drift_share = col("drifted_columns") >= col("columns") * DRIFTED_COLUMN_SHARE
    return summary_df.withColumn(
        "drift", meets_drift_share | (col("target_score") > TARGET_DRIFT_THRESHOLD)
    ).drop("columns")

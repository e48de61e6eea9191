"""Univariate selection of numeric features for classification."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from tabloom.operators.statistics import aggregate_per_column
from tabloom.sources.tables import create_local_df


def compute_anova_f_scores(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Compute each column's one-way ANOVA ``f_score`` across classes. The score is null if a denominator is zero."""
    class_stats_df = aggregate_per_column(
        df,
        columns,
        expr("count(value) AS n"),
        expr("avg(value) AS mean"),
        expr("var_pop(value) AS variance"),
        by=[label_col],
        as_type="double",
    )
    column_window = Window.partitionBy("column_name")
    overall_mean = try_divide(
        expr("sum(n * mean)").over(column_window), F.sum("n").over(column_window)
    )
    between_variance_sql = (
        "try_divide(sum(n * pow(mean - overall, 2)), count(mean) - 1)"
    )
    within_variance_sql = "try_divide(sum(n * variance), sum(n) - count(mean))"
    return (
        class_stats_df.withColumn("overall", overall_mean)
        .groupBy("column_name")
        .agg(
            expr(
                f"try_divide({between_variance_sql}, {within_variance_sql}) AS f_score"
            )
        )
    )


def select_k_best(
    df: DataFrame, columns: Sequence[str], label_col: str, k: int = 8
) -> DataFrame:
    """Rank features by ANOVA F-score and flag the top ``k``. Undefined scores rank last; ties keep column order."""
    scores = dict(compute_anova_f_scores(df, columns, label_col).dropna().collect())
    ranked = sorted(columns, key=lambda name: -scores.get(name, -math.inf))
    return create_local_df(
        df.sparkSession,
        [
            (name, columns.index(name) + 1, scores.get(name), rank, rank <= k)
            for rank, name in enumerate(ranked, 1)
        ],
        "feature string, position int, f_score double, rank int, selected boolean",
    )

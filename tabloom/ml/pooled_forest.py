"""Random forest regression for large, low-dimensional datasets, with one pass over the rows for all trees and levels.

Trees split only at bin edges, so rows in the same *cell* (a combination of one bin per feature) always reach the same
leaf. A count and two sums per cell are therefore sufficient statistics for a tree's bootstrap sample. Spark aggregates
these over all rows and groups them by tree, so the size of each tree's statistics is bounded by the number of cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, count, expr, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.functions.sql import literal, sum_sql
from tabloom.ml import bagging
from tabloom.ml.forests import build_model_from_nodes
from tabloom.operators.joins import join_lookup
from tabloom.operators.ordering import add_running_sums
from tabloom.operators.statistics import value_counts
from tabloom.workspace import cached

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(bagging)

MAX_CELLS = 1 << 20
ROWS_PER_PART = 50_000
ROWS_PER_TASK = 1_000_000
# Bins are built from a feature's distinct values, or from this many quantiles if its cardinality is higher.
FINE_BINS = 10_000
_POOLED_SETTINGS = {"numTrees", "maxDepth", "maxBins", "featureSubsetStrategy", "seed"}


def should_use_pooling(estimator: Estimator, size: int, feature_count: int) -> bool:
    """Check for a regression forest with supported parameters and at most ``min(size, MAX_CELLS)`` cells."""
    return (
        isinstance(estimator, RandomForestRegressor)
        and {param.name for param in estimator.params if estimator.isSet(param)}
        <= _POOLED_SETTINGS
        and estimator.getFeatureSubsetStrategy().isdigit()
        and estimator.getMaxBins() ** feature_count <= min(size, MAX_CELLS)
    )


def fit_pooled_forest(
    forest: RandomForestRegressor, rows: DataFrame, size: int, feature_count: int
) -> RandomForestRegressionModel:
    """Fit a forest on all ``size`` rows of ``label`` and ``features``, a vector of length ``feature_count``.

    Each tree gets its own row-level bootstrap sample, as in MLlib, but the random draws differ from MLlib's.
    """
    names = [f"x{index}" for index in range(feature_count)]
    cores = rows.sparkSession.sparkContext.defaultParallelism
    max_depth = forest.getMaxDepth()
    features_per_split = int(forest.getFeatureSubsetStrategy())
    seed = forest.getSeed() % (1 << 64)
    arrays_df = rows.select("label", vector_to_array("features").alias("x"))
    with cached(
        arrays_df.selectExpr(
            "label", *(f"x[{index}] AS {name}" for index, name in enumerate(names))
        )
    ) as features_df:
        bin_edges = compute_bin_edges(features_df, names, forest.getMaxBins())

        def fit_tree(totals: pa.Table) -> pa.Table:
            return bagging.grow_tree(
                totals, bin_edges, max_depth, features_per_split, seed
            )

        partition_count = cores * math.ceil(size / ROWS_PER_TASK / cores)
        nodes_df = (
            _partition_by_cell(features_df, names, bin_edges, partition_count)
            .mapInArrow(
                partial(bagging.total_samples, forest.getNumTrees(), seed),
                from_arrow_schema(bagging.TOTALS_SCHEMA),
            )
            .repartition(partition_count, "tree")
            .groupBy("tree")
            .applyInArrow(fit_tree, from_arrow_schema(bagging.NODE_SCHEMA))
        )
        return build_model_from_nodes(forest.fit(rows.limit(1)), nodes_df)


def compute_bin_edges(
    df: DataFrame, columns: Sequence[str], bins: int
) -> list[list[float]]:
    """Return the edges that split each column into at most ``bins`` bins of roughly equal frequency."""
    counts_df = value_counts(df, columns).withColumn("one", lit(1))
    fine_bin_sql = f"if(one_total <= {FINE_BINS}, one_running, (row_count_running - 1) * {FINE_BINS} DIV row_count_total)"
    fine_bins_df = (
        add_running_sums(counts_df, ["column_name"], ["value"], ["row_count", "one"])
        .groupBy("column_name", expr(fine_bin_sql))
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.sum("row_count").alias("row_count"),
        )
    )
    sorted_bins = sorted(fine_bins_df.collect(), key=lambda row: row.low)
    return [
        _select_bin_edges([row for row in sorted_bins if row.column_name == name], bins)
        for name in columns
    ]


def _select_bin_edges(fine_bins: Sequence[Row], bins: int) -> list[float]:
    """Select the edges closest to equal-frequency quantiles. Low-cardinality features get one bin per value."""
    edges = []
    running_count = 0
    rows_per_bin = sum(fine_bin.row_count for fine_bin in fine_bins) / bins
    for left, right in pairwise(fine_bins):
        running_count += left.row_count
        if len(
            fine_bins
        ) <= bins or running_count + right.row_count / 2 > rows_per_bin * (
            len(edges) + 1
        ):
            edges.append((left.high + right.low) / 2)
    return edges


def _partition_by_cell(
    features_df: DataFrame,
    names: Sequence[str],
    bin_edges: Sequence[Sequence[float]],
    partition_count: int,
) -> DataFrame:
    """Partition and sort labels by cell deterministically, salting large cells to reduce skew."""
    cell_sql = "0"
    for name, edges in zip(names, bin_edges):
        bin_index_sql = sum_sql([f"int({name} > {literal(edge)})" for edge in edges])
        cell_sql = f"({cell_sql}) * {len(edges) + 1} + int({bin_index_sql})"
    binned_df = features_df.selectExpr(f"{cell_sql} AS cell", "label")
    salt_counts_df = binned_df.groupBy("cell").agg(
        ceil(count("*") / ROWS_PER_PART).alias("parts")
    )
    return (
        join_lookup(
            binned_df.withColumn("source", spark_partition_id()),
            salt_counts_df,
            ["cell"],
        )
        .repartition(partition_count, "cell", expr("source % parts"))
        .sortWithinPartitions("cell", "label")
        .select(spark_partition_id().alias("task"), "cell", "label")
    )

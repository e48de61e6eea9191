"""Histogram-based training of shallow and boosted trees on datasets too large for MLlib to keep in memory.

MLlib caches several objects per row for every model, and scans them once per model and tree level. This module caches
the rows once, at one byte per feature, and aggregates a level of several models in each pass. Binning and row and
feature sampling match MLlib's, so both implementations produce the same model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, rand, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.ml import bin_totals
from tabloom.ml.bin_totals import Tree
from tabloom.ml.forests import NODE_COLUMNS, build_model_from_nodes
from tabloom.session import map_concurrently
from tabloom.sources.tables import create_local_df
from tabloom.workspace import cached, materialize

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(bin_totals)

# With fewer feature values than this, packing them costs more than it saves.
MIN_VALUES = 10_000_000
MAX_FEATURES = 256
MAX_DEPTH = 4
MODELS_PER_PASS = 4
TASK_BYTES = 64 << 20
# With more tasks than this, histograms are pre-aggregated into this many groups before being collected.
TOTALS_TO_FETCH = 32
_EDGE_SAMPLE_ROWS = 10_000
_EPSILON = np.finfo(float).eps
_SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "stepSize",
    "subsamplingRate",
    "featureSubsetStrategy",
    "seed",
}


def should_use_binning(estimators: Sequence[Estimator], size: int, width: int) -> bool:
    """Return whether the data is large enough and all estimators are supported shallow models sampling the same rows."""
    return (
        size * width >= MIN_VALUES
        and width <= MAX_FEATURES
        and all(
            isinstance(estimator, DecisionTreeRegressor | GBTRegressor | GBTClassifier)
            and {param.name for param in estimator.params if estimator.isSet(param)}
            <= _SUPPORTED_PARAMS
            and 0 < estimator.getMaxDepth() <= MAX_DEPTH
            and _get_param(estimator, "featureSubsetStrategy", "all").startswith(
                ("all", "0.")
            )
            for estimator in estimators
        )
        and len(
            {
                (estimator.getSeed(), _get_param(estimator, "subsamplingRate", 1.0))
                for estimator in estimators
            }
        )
        == 1
    )


def fit_binned(
    model_specs: Sequence[tuple[Estimator, int | None]],
    rows: DataFrame,
    size: int,
    width: int,
) -> list[Transformer]:
    """Fit one model per ``(estimator, positive class)`` pair on all ``size`` rows of ``label`` and ``features``."""
    spark = rows.sparkSession
    first_estimator = model_specs[0][0]
    cuts = _compute_bin_edges(
        rows, size, width, first_estimator.getMaxBins(), first_estimator.getSeed()
    )
    sample_rate = _get_param(first_estimator, "subsamplingRate", 1.0)
    num_masks = (
        max(_get_param(estimator, "maxIter", 1) for estimator, _ in model_specs)
        if sample_rate < 1
        else 0
    )
    masks = (
        (rand(first_estimator.getSeed() + i + 1) < sample_rate).alias(f"drawn_{i}")
        for i in range(num_masks)
    )
    packed = rows.select("label", vector_to_array("features"), *masks).mapInArrow(
        partial(bin_totals.pack, cuts), from_arrow_schema(bin_totals.BLOCK_SCHEMA)
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = num_cores * math.ceil(
        size * (8 + width + num_masks) / TASK_BYTES / num_cores
    )
    ensembles = [
        _Ensemble(spark, estimator, positive_class, cuts)
        for estimator, positive_class in model_specs
    ]
    with cached(packed) as blocks:
        blocks.count()
        while active := [
            ensemble for ensemble in ensembles if ensemble.trees[-1].tried
        ][:MODELS_PER_PASS]:
            trees = [ensemble.trees[-1] for ensemble in active]
            shape = (
                len(trees),
                width,
                3,
                1 << max(tree.level for tree in trees),
                max(map(len, cuts)) + 1,
            )
            for ensemble, totals in zip(
                active, _total(blocks, num_tasks, trees, shape)
            ):
                ensemble.grow(totals)
    dummy_df = materialize(rows.limit(1).select("features", lit(0.0).alias("label")))

    def build_model(ensemble: _Ensemble) -> Transformer:
        return build_model_from_nodes(
            ensemble.estimator.fit(dummy_df),
            create_local_df(spark, ensemble.nodes.values(), NODE_COLUMNS),
        )

    return map_concurrently(spark, build_model, ensembles)


class _Ensemble:
    """Training state of one model: its trees (the last may be unfinished) and their nodes as ``NODE_COLUMNS`` rows."""

    def __init__(
        self,
        spark: SparkSession,
        estimator: Estimator,
        positive: int | None,
        cuts: Sequence[Sequence[float]],
    ) -> None:
        self.spark = spark
        self.estimator = estimator
        self.positive = positive
        self.cuts = cuts
        self.trees: list[Tree] = []
        self.nodes: dict[tuple[int, int], tuple] = {}
        self._plant()

    def grow(self, totals: np.ndarray) -> None:
        """Split each frontier node to maximize variance reduction, and start the next tree when none remain."""
        tree = self.trees[-1]
        max_depth = self.estimator.getMaxDepth()
        frontier = []
        level_start = 1 << tree.level
        tree.value[2 * level_start : 4 * level_start] = tree.value[
            level_start : 2 * level_start
        ].repeat(2)
        tree.level += 1
        for node, features in tree.tried.items():
            left = (
                totals[features, :, node - level_start].cumsum(axis=-1).swapaxes(0, 1)
            )
            right = left[..., -1:] - left
            parent = left[:, 0, -1]
            gains = _variance(parent) - left[0] / parent[0].clip(1) * _variance(left)
            gains = (gains - right[0] / parent[0].clip(1) * _variance(right)) * (
                left[0] * right[0] > 0
            )
            best, cut = np.unravel_index(gains.argmax(), gains.shape)
            if gains[best, cut] <= 0:
                self._record(node, parent)
                continue
            tree.feature[node], tree.cut[node] = features[best], cut
            self._record(
                node,
                parent,
                (
                    len(self._ids),
                    features[best],
                    self.cuts[features[best]][cut],
                    gains[best, cut],
                ),
            )
            for child, moments in enumerate(
                (left[:, best, cut], right[:, best, cut]), start=2 * node
            ):
                self._record(child, moments)
                if tree.level < max_depth and abs(_variance(moments)) >= _EPSILON:
                    frontier.append(child)
        tree.tried = dict(zip(reversed(frontier), self._subsets))
        if not frontier and len(self.trees) < _get_param(self.estimator, "maxIter", 1):
            self._plant()

    def _plant(self) -> None:
        strategy = _get_param(self.estimator, "featureSubsetStrategy", "all")
        seed = self.estimator.getSeed()
        fraction = 1.0 if strategy == "all" else float(strategy)
        self._ids, self._subsets = {1: 0}, _sample_feature_subsets(
            self.spark, len(self.cuts), fraction, seed + len(self.trees)
        )
        weight = self.estimator.getStepSize() if self.trees else 1.0
        self.trees.append(
            Tree(self.estimator.getMaxDepth(), weight, self.trees, self.positive)
        )
        self.trees[-1].tried = {1: next(self._subsets)}

    def _record(
        self, node: int, moments: np.ndarray, split: tuple = (-1, -1, 0.0, 0.0)
    ) -> None:
        self.trees[-1].value[node] = moments[1] / max(moments[0], 1)
        node_key = (len(self.trees) - 1, self._ids.setdefault(node, len(self._ids)))
        self.nodes[node_key] = (*node_key, *split, *moments)


def _total(
    blocks: DataFrame, tasks: int, trees: Sequence[Tree], shape: Sequence[int]
) -> np.ndarray:
    schema = from_arrow_schema(bin_totals.TOTALS_SCHEMA)
    totals = blocks.coalesce(tasks).mapInArrow(
        partial(bin_totals.total, trees, shape), schema
    )
    if tasks > TOTALS_TO_FETCH:
        grouped = totals.withColumn(
            "group", spark_partition_id() % TOTALS_TO_FETCH
        ).groupBy("group")
        totals = grouped.applyInArrow(bin_totals.add, schema)
    return np.frombuffer(bin_totals.add(totals.toArrow())["totals"][0].as_py()).reshape(
        shape
    )


def _variance(moments: np.ndarray) -> np.ndarray:
    count = moments[0].clip(1)
    return (moments[2] - moments[1] * moments[1] / count) / count


def _compute_bin_edges(
    rows: DataFrame, size: int, width: int, bins: int, seed: int
) -> list[list[float]]:
    """Compute each feature's bin edges from the same sample of about ``_EDGE_SAMPLE_ROWS`` rows that MLlib uses."""
    spark = rows.sparkSession
    features_jdf = rows.select("features")._jdf
    fraction = min(_EDGE_SAMPLE_ROWS / size, 1.0)
    sample_rdd = features_jdf.rdd().sample(
        False, fraction, _create_spark_rng(spark, seed).nextInt()
    )
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, features_jdf.schema()), spark
    )
    flat_values = (
        sample_df.select(vector_to_array("features"))
        .toArrow()[0]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return [
        _quantile_edges(values[values != 0], fraction * size, bins)
        for values in flat_values.reshape(-1, width).T
    ]


def _quantile_edges(
    nonzero: np.ndarray, expected_count: float, bins: int
) -> list[float]:
    """Compute approximately equal-frequency bin edges, treating any shortfall from ``expected_count`` as zeros."""
    counts = dict(
        zip(*(array.tolist() for array in np.unique(nonzero, return_counts=True)))
    )
    if expected_count - len(nonzero) > _EPSILON * len(nonzero) * 100:
        counts[0.0] = expected_count - len(nonzero)
    values = sorted(counts)
    edges = []
    cumulative = 0.0
    target = expected_count / bins
    for lower, upper in pairwise(values):
        cumulative += counts[lower]
        if len(values) <= bins or abs(cumulative - target) < abs(
            cumulative + counts[upper] - target
        ):
            edges.append((lower + upper) / 2)
            target += expected_count / bins
    return edges


def _sample_feature_subsets(
    spark: SparkSession, width: int, share: float, seed: int
) -> Iterator[list[int]]:
    """Yield a reservoir sample of feature indices for each successive node."""
    seed_rng = spark._jvm.java.util.Random(seed)
    subset_size = math.ceil(share * width)
    array_to_string = spark._jvm.java.util.Arrays.toString
    while True:
        subset = list(range(subset_size))
        draws = (
            _create_spark_rng(spark, seed_rng.nextLong())
            .doubles(width - subset_size)
            .toArray()
        )
        for feature, draw in enumerate(
            json.loads(array_to_string(draws)), start=subset_size
        ):
            if (index := int(draw * (feature + 1))) < subset_size:
                subset[index] = feature
        yield subset


def _create_spark_rng(spark: SparkSession, seed: int):
    """Create the random number generator used by Spark's ``rand`` and by MLlib's sampling."""
    return getattr(spark._jvm, "org.apache.spark.util.random.XORShiftRandom")(seed)


def _get_param(estimator: Estimator, name: str, default: float | str) -> float | str:
    return estimator.getOrDefault(name) if estimator.hasParam(name) else default

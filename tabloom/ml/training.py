"""Training sets: rows encoded once and shared by every model that is fitted on them."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from threading import Semaphore

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tabloom.functions.sql import Scalar, literals, quote
from tabloom.ml.binned_trees import fit_binned, should_use_binning
from tabloom.ml.features import Features
from tabloom.ml.learners import Learner
from tabloom.ml.models import Model
from tabloom.ml.pooled_forest import fit_pooled_forest, should_use_pooling
from tabloom.operators.joins import join_lookup
from tabloom.session import map_concurrently
from tabloom.workspace import cached, materialize, spread

MAX_CLASSES = 1_000
# Solvers run a job per iteration, so a partition should justify the task overhead and still fit in memory.
MIN_PARTITION_ROWS = 10_000
MAX_PARTITION_BYTES = 128 << 20
# Estimated bytes a task reads per cached row: each value with its bin or index, plus object overhead.
_SLOT_BYTES = 12
_ROW_BYTES = 200
# Every tree fit caches its own binned copy of the rows. This per-core memory budget limits concurrent fits.
BINNED_BYTES_PER_CORE = 512 << 20
_BIN_BYTES = 4


@dataclass(frozen=True)
class TrainingSet:
    """Cached rows with ``features``, the ``actual`` label and its numeric form ``label``."""

    rows: DataFrame
    size: int
    features: Features
    class_counts: Mapping[Scalar, int]
    tree_turns: AbstractContextManager = nullcontext()

    @property
    def classes(self) -> list[Scalar]:
        return list(self.class_counts)

    def folds(self) -> list[Fold]:
        """Return the cross-validation folds defined by the ``fold`` column."""
        fold_sizes = sorted(self.rows.groupBy("fold").count().collect())
        if len(fold_sizes) < 2:
            raise ValueError("Cross-validation needs rows in at least two folds")
        return [Fold(self, fold_id, size) for fold_id, size in fold_sizes]

    def fit(self, learner: Learner) -> Model:
        classes = self.classes
        if len(classes) == 1:
            return Model(self.features, [], classes)
        if binned_models := self._fit_binned([learner]):
            return binned_models[0]
        df = self.rows
        if learner.balanced:
            total = sum(self.class_counts.values())
            weights = literals(
                total / (len(classes) * count) for count in self.class_counts.values()
            )
            df = df.withColumn("weight", expr(f"array({weights})[int(label)]"))

        def fit_stage(labelled_df: DataFrame) -> Transformer:
            estimator = learner.estimator(self.size)
            if should_use_pooling(estimator, self.size, self.features.width):
                return fit_pooled_forest(
                    estimator, labelled_df, self.size, self.features.width
                )
            with nullcontext() if learner.is_linear else self.tree_turns:
                return (
                    estimator.setWeightCol("weight") if learner.balanced else estimator
                ).fit(labelled_df)

        if not learner.one_against_rest:
            return Model(self.features, [fit_stage(df)], classes)
        one_vs_rest_dfs = (
            _with_class_label(df, col("label") == index, 2)
            for index in range(len(classes))
        )
        return Model(
            self.features,
            map_concurrently(df.sparkSession, fit_stage, one_vs_rest_dfs),
            classes,
        )

    def fit_all(self, learners: Mapping[Scalar, Learner]) -> dict[Scalar, Model]:
        learner_list = list(learners.values())
        models = self._fit_binned(learner_list) or map_concurrently(
            self.rows.sparkSession, self.fit, learner_list
        )
        return dict(zip(learners, models))

    def _fit_binned(self, learners: Sequence[Learner]) -> list[Model]:
        """Fit all learners in shared passes over binned rows, or return an empty list if any of them is ineligible."""
        classes = self.classes
        num_features = self.features.width
        if len(classes) == 1 or any(
            learner.balanced or learner.one_against_rest != bool(classes)
            for learner in learners
        ):
            return []
        estimators = [learner.estimator(self.size) for learner in learners]
        if not should_use_binning(estimators, self.size, num_features):
            return []
        pos_labels = range(len(classes)) if classes else [None]
        fit_specs = [
            (learner.estimator(self.size), pos_label)
            for learner in learners
            for pos_label in pos_labels
        ]
        stages = iter(fit_binned(fit_specs, self.rows, self.size, num_features))
        return [
            Model(self.features, [next(stages) for _ in pos_labels], classes)
            for _ in learners
        ]


@dataclass(frozen=True)
class Fold:
    """A cross-validation fold: ``size`` rows are held out for validation and the rest are used for training."""

    whole: TrainingSet
    number: int
    size: int

    @property
    def held_out(self) -> DataFrame:
        return self.whole.rows.filter(f"fold = {self.number}")

    @property
    def rest(self) -> TrainingSet:
        train_df = self.whole.rows.filter(f"fold != {self.number}")
        return replace(self.whole, rows=train_df, size=self.whole.size - self.size)


def count_classes(
    df: DataFrame, label: str, max_classes: int = MAX_CLASSES
) -> dict[Scalar, int]:
    """Count rows per class, in class order. Raise above ``max_classes`` values, which suggests a wrong label column."""
    counts = df.groupBy(label).count().orderBy(label).limit(max_classes + 1).collect()
    if not counts:
        raise ValueError("No rows to train on")
    if len(counts) > max_classes:
        raise ValueError(
            f"{label} has more than {max_classes} values; raise max_classes if it is a class label"
        )
    return dict(counts)


@contextmanager
def classification_set(
    train: DataFrame,
    features: Features,
    key: str,
    label: str,
    keep: Sequence[str] = (),
    max_classes: int = MAX_CLASSES,
) -> Iterator[TrainingSet]:
    """Encode labelled rows and cache them until the context exits."""
    counts = count_classes(train, label, max_classes)
    size = sum(counts.values())
    class_idx = expr(f"array_position(array({literals(counts)}), actual) - 1")
    with cached(
        _with_class_label(
            _build_feature_vectors(train, features, key, label, size, keep),
            class_idx,
            len(counts),
        )
    ) as df:
        df.count()
        yield TrainingSet(
            df, size, features, counts, _create_tree_fit_semaphore(df, size, features)
        )


@contextmanager
def regression_set(
    train: DataFrame, features: Features, key: str, label: str, size: int
) -> Iterator[TrainingSet]:
    """Encode ``size`` rows with a numeric label and cache them until the context exits."""
    with cached(
        _build_feature_vectors(train, features, key, label, size).selectExpr(
            "*", "double(actual) AS label"
        )
    ) as df:
        df.count()
        yield TrainingSet(
            df, size, features, {}, _create_tree_fit_semaphore(df, size, features)
        )


def add_balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``class_weight``, num_rows / (num_classes * class_count), so that every class has the same total weight."""
    counts_df = materialize(df.groupBy(label).count())
    num_rows, num_classes = counts_df.agg(F.sum("count"), F.count("*")).first()
    weights_df = counts_df.select(
        label, (lit(num_rows) / (col("count") * num_classes)).alias("class_weight")
    )
    return join_lookup(df, weights_df, [label]).select(*df.columns, "class_weight")


def _build_feature_vectors(
    train: DataFrame,
    features: Features,
    key: str,
    label: str,
    size: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    if size == 0:
        raise ValueError("No rows to train on")
    num_cores = train.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(
        size * (_ROW_BYTES + _SLOT_BYTES * features.filled_slots) / MAX_PARTITION_BYTES
    )
    target_partitions = min(
        num_cores * math.ceil(min_partitions / num_cores),
        math.ceil(size / MIN_PARTITION_ROWS),
    )
    encoded_df = features.on_training_rows().vectorize(spread(train, key))
    vectors_df = encoded_df.selectExpr(
        quote(key), *keep, f"{quote(label)} AS actual", "features"
    )
    # Bootstrap sampling depends on row order, so a deterministic layout keeps fits reproducible, even after a retry.
    return vectors_df.repartition(
        max(min_partitions, target_partitions), key
    ).sortWithinPartitions(key)


def _create_tree_fit_semaphore(
    df: DataFrame, size: int, features: Features
) -> Semaphore:
    budget_bytes = (
        BINNED_BYTES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    return Semaphore(
        max(budget_bytes // (size * (_ROW_BYTES + _BIN_BYTES * features.width)), 1)
    )


def _with_class_label(df: DataFrame, class_idx: Column, num_classes: int) -> DataFrame:
    """Add ``label`` with the number of classes in its metadata, which saves MLlib a pass over the data."""
    metadata = {"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    return df.withColumn("label", class_idx.cast("double")).withMetadata(
        "label", metadata
    )

"""MLlib estimator factories for each model family, with the hyperparameters that a run records."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.functions.sql import Scalar


@dataclass(frozen=True)
class Learner:
    """A model specification. ``estimator`` builds an MLlib estimator given the number of training rows."""

    family: str
    params: Mapping[str, Scalar]
    estimator: Callable[[int], Estimator]
    one_against_rest: bool = False
    balanced: bool = False

    @property
    def is_linear(self) -> bool:
        return self.family == "logistic"

    def describe(self) -> str:
        return ", ".join(f"{name}={value}" for name, value in self.params.items())


def logistic_regression(
    c: float = 1.0,
    max_iter: int = 100,
    tolerance: float = 1e-4,
    one_against_rest: bool = False,
    balanced: bool = False,
) -> Learner:
    """Configure L2-regularised logistic regression.

    The objective is the summed log loss plus the squared weights divided by ``2 * c``. Intercepts are not penalised.
    """

    def build_estimator(row_count: int) -> Estimator:
        # MLlib averages the loss over the rows, so divide the penalty by the row count too.
        return LogisticRegression(
            regParam=1 / (c * row_count),
            standardization=False,
            maxIter=max_iter,
            tol=tolerance,
            family="binomial" if one_against_rest else "multinomial",
        )

    params = {
        "C": c,
        "multi_class": "ovr" if one_against_rest else "multinomial",
        "max_iter": max_iter,
    }
    return Learner(
        "logistic",
        params | _get_class_weight_params(balanced),
        build_estimator,
        one_against_rest,
        balanced,
    )


def tree_classifier(
    max_depth: int, min_rows_to_split: int = 2, balanced: bool = False
) -> Learner:
    """Configure a decision tree classifier that uses Gini impurity.

    MLlib limits leaf size rather than split size, so the minimum leaf size is half of ``min_rows_to_split``.
    """
    min_leaf_rows = (min_rows_to_split + 1) // 2
    return Learner(
        "tree",
        {"max_depth": max_depth, "min_rows_to_split": min_rows_to_split}
        | _get_class_weight_params(balanced),
        lambda _: DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=min_leaf_rows, seed=DEFAULT_SEED
        ),
        balanced=balanced,
    )


def forest_classifier(n_trees: int, max_depth: int) -> Learner:
    """Configure a random forest classifier that samples sqrt(feature count) features at each split."""
    return Learner(
        "forest",
        {"max_depth": max_depth, "n_trees": n_trees},
        lambda _: RandomForestClassifier(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy="sqrt",
            seed=DEFAULT_SEED,
        ),
    )


def boosted_classifier(
    n_trees: int = 10,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    fraction: float = 0.5,
) -> Learner:
    """Configure a one-vs-rest gradient-boosted classifier that subsamples a ``fraction`` of the rows and features."""
    return Learner(
        "boosted",
        {
            "n_trees": n_trees,
            "max_depth": max_depth,
            "learning_rate": learning_rate,
            "fraction": fraction,
        },
        lambda _: GBTClassifier(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            subsamplingRate=fraction,
            featureSubsetStrategy=str(float(fraction)),
            seed=DEFAULT_SEED,
        ),
        one_against_rest=True,
    )


def tree_regressor(max_depth: int = 3) -> Learner:
    """Configure a decision tree regressor with squared-error loss."""
    return Learner(
        "tree",
        {"max_depth": max_depth},
        lambda _: DecisionTreeRegressor(maxDepth=max_depth, seed=DEFAULT_SEED),
    )


def forest_regressor(n_trees: int, max_depth: int, max_features: int) -> Learner:
    """Configure a squared-error random forest regressor that samples ``max_features`` features at each split."""
    return Learner(
        "forest",
        {"n_trees": n_trees, "max_depth": max_depth, "max_features": max_features},
        lambda _: RandomForestRegressor(
            numTrees=n_trees,
            maxDepth=max_depth,
            featureSubsetStrategy=str(max_features),
            seed=DEFAULT_SEED,
        ),
    )


def boosted_regressor(
    n_trees: int = 5, max_depth: int = 3, learning_rate: float = 0.1
) -> Learner:
    """Configure a gradient-boosted regressor with squared-error loss."""
    return Learner(
        "boosted",
        {"n_trees": n_trees, "max_depth": max_depth, "learning_rate": learning_rate},
        lambda _: GBTRegressor(
            maxIter=n_trees,
            maxDepth=max_depth,
            stepSize=learning_rate,
            seed=DEFAULT_SEED,
        ),
    )


def _get_class_weight_params(balanced: bool) -> dict[str, str]:
    return {"class_weight": "balanced"} if balanced else {}

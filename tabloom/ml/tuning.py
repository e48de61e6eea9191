"""Model selection and hyperparameter tuning with cross-validation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.functions.sql import quote
from tabloom.ml.learners import Learner, logistic_regression
from tabloom.ml.models import Model, predict_with_models
from tabloom.ml.training import Fold, TrainingSet
from tabloom.session import map_concurrently

Name = TypeVar("Name")

# Ten values of the regularization parameter c, log-spaced from 1e-4 to 1e4.
PENALTY_GRID = tuple(10 ** (-4 + 8 * step / 9) for step in range(10))
# A loose tolerance is enough for the search because accuracy converges well before the loss does.
SEARCH_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GridSearchResult:
    """Mean accuracy per learner, the index of the best learner, and its model refitted on all rows."""

    scores: Sequence[float]
    best: int
    model: Model


def select_best(scores: Mapping[Name, float]) -> Name:
    """Return the key with the highest score, choosing the first one on ties."""
    return max(scores, key=scores.__getitem__)


def accuracy(predictions_df: DataFrame, label_col: str = "actual") -> float:
    """Return the fraction of rows whose ``prediction`` equals the label."""
    return predictions_df.selectExpr(
        f"avg(int(prediction <=> {quote(label_col)}))"
    ).first()[0]


def grid_search_cv(
    training_set: TrainingSet, learners: Sequence[Learner]
) -> GridSearchResult:
    """Cross-validate learners concurrently on one cached training set, split by its ``fold`` column.

    All models for a fold are scored in a single scan. Features must not have been fitted on labels, or each fold's
    held-out labels would leak into them.
    """
    spark = training_set.rows.sparkSession
    folds = training_set.folds()

    def fit_trial(trial: tuple[Learner, Fold]) -> Model:
        learner, fold = trial
        return fold.rest.fit(learner)

    def score_fold(i: int) -> dict[int, float]:
        predictions_df = predict_with_models(
            folds[i].held_out, dict(enumerate(models[i :: len(folds)])), ["actual"]
        )
        return dict(
            predictions_df.groupBy("model")
            .agg(expr("avg(int(prediction <=> actual))"))
            .collect()
        )

    models = map_concurrently(spark, fit_trial, product(learners, folds))
    accuracies = map_concurrently(spark, score_fold, range(len(folds)))
    scores = [
        fmean(fold_scores[index] for fold_scores in accuracies)
        for index in range(len(learners))
    ]
    best_index = select_best(dict(enumerate(scores)))
    return GridSearchResult(scores, best_index, training_set.fit(learners[best_index]))


def fit_multinomial(training_set: TrainingSet, c: float = 1.0) -> Model:
    """Fit a multinomial logistic regression model to convergence."""
    return training_set.fit(logistic_regression(c, max_iter=2_000, tolerance=1e-11))


def logistic_regression_cv(
    training_set: TrainingSet, c_values: Sequence[float] = PENALTY_GRID
) -> GridSearchResult:
    """Tune ``c`` for multinomial logistic regression by cross-validation."""
    return grid_search_cv(
        training_set,
        [logistic_regression(c, tolerance=SEARCH_TOLERANCE) for c in c_values],
    )

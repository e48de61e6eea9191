"""Species classifiers: k-nearest neighbours, logistic regression and the release gate."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tabloom.functions.sql import literal, literals, map_literal
from tabloom.ml.neighbours import NeighbourClassifier
from tabloom.ml.predictors import Predictor
from tabloom.ml.scaling import Scaling
from tabloom.ml.store import ModelStore, Run
from tabloom.ml.training import classification_set, count_classes
from tabloom.ml.tuning import (
    PENALTY_GRID,
    accuracy,
    select_best,
    fit_multinomial,
    logistic_regression_cv,
)
from tabloom.operators.selection import ReleaseGate, get_accuracy_history
from tabloom.operators.splits import Split, assign_stratified_folds
from tabloom.plans.jobs import job
from tabloom.plans.penguins.features import LABEL, fit_features, split_penguins
from tabloom.schemas import PENGUIN_CATEGORIES, PENGUIN_MEASUREMENTS
from tabloom.session import map_concurrently, run_concurrently
from tabloom.sources.tables import read_table, create_local_df, union_all
from tabloom.workspace import materialize, resolve_output_folder

EXPERIMENT = "penguin_species"
RELEASE_EXPERIMENT = "penguins_main"
LOGISTIC_EXPERIMENT = "penguin_logistic"
MODEL_NAMES = ("KNN", "LogReg", "LogRegCV")
DEFAULT_C = 1.0
FEATURE_NAMES = (*PENGUIN_MEASUREMENTS, *PENGUIN_CATEGORIES)


def fit_knn(train_df: DataFrame) -> NeighbourClassifier:
    """Fit a KNN classifier (k=5) on min-max scaled features."""
    return NeighbourClassifier.fit(
        train_df, fit_features(train_df, Scaling.MIN_MAX), "id", LABEL
    )


@job
def penguin_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each test row by majority vote of exactly five nearest training rows."""
    split = split_penguins(spark, data_dir)
    predictions = fit_knn(split.train).predict(split.test)
    return predictions.selectExpr(
        "id", f"{LABEL} AS actual", "prediction", "probability"
    )


@job
def penguin_release_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Retrain the KNN model and promote it only if it meets minimum accuracy and beats the previous run by a margin."""
    output_path = resolve_output_folder(spark, out_dir)
    split = split_penguins(spark, data_dir)
    model = fit_knn(split.train)
    accuracy_history = get_accuracy_history(
        read_table(spark, data_dir, "model_runs")
    ).filter((col("experiment") == RELEASE_EXPERIMENT) & (col("model_name") == "KNN"))
    test_accuracy, classes, previous_run = run_concurrently(
        spark,
        lambda: accuracy(model.predict(split.test), LABEL),
        lambda: list(count_classes(split.train, LABEL)),
        accuracy_history.orderBy(desc("run_id")).select("run_id", "accuracy").first,
    )
    result_df = create_local_df(
        spark,
        [(split.test_rows, test_accuracy, classes, *(previous_run or (None, None)))],
        "test_rows bigint, test_accuracy double, class_names array<string>, previous_run_id bigint,"
        " previous_accuracy double",
    ).withColumn(
        "verdict", ReleaseGate().verdict(col("test_accuracy"), col("previous_accuracy"))
    )

    params = {
        "k": model.k,
        "feature_names": json.dumps(FEATURE_NAMES),
        "class_names": json.dumps(classes),
    }
    model_to_promote = "KNN" if result_df.first().verdict == "accepted" else None
    run = Run("KNN", params, {"test_accuracy": test_accuracy}, model)
    ModelStore(spark, output_path).record(
        RELEASE_EXPERIMENT, [run], promote=model_to_promote
    )
    return result_df


@job
def penguin_logistic_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a multinomial logistic regression to convergence and return class probabilities for the test set."""
    output_path = resolve_output_folder(spark, out_dir)
    split = split_penguins(spark, data_dir)
    features = fit_features(split.train, Scaling.STANDARD)
    with classification_set(split.train, features, "id", LABEL) as training_set:
        model = fit_multinomial(training_set, DEFAULT_C)
    ModelStore(spark, output_path).record(
        LOGISTIC_EXPERIMENT, [Run("LogReg", {"C": DEFAULT_C}, model=model)]
    )
    return (
        model.class_probabilities(features.vectorize(split.test))
        .selectExpr(
            "id",
            f"{LABEL} AS actual",
            "posexplode_outer(probabilities) AS (class_index, probability)",
        )
        .selectExpr(
            "id",
            f"array({literals(model.classes)})[class_index] AS class_name",
            "actual",
            "probability",
        )
    )


@job
def penguin_logistic_cv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune the logistic regression penalty by stratified cross-validation, then refit and evaluate on the test set."""
    output_path = resolve_output_folder(spark, out_dir)
    split = split_penguins(spark, data_dir)
    folds_df = assign_stratified_folds(split.train, "id", LABEL)
    with classification_set(
        folds_df, fit_features(folds_df, Scaling.STANDARD), "id", LABEL, keep=["fold"]
    ) as training_set:
        cv_result = logistic_regression_cv(training_set)
    test_accuracy = accuracy(cv_result.model.predict(split.test), LABEL)
    metrics = {
        "cv_accuracy": cv_result.scores[cv_result.best],
        "test_accuracy": test_accuracy,
    }
    run = Run("LogRegCV", {"C": PENALTY_GRID[cv_result.best]}, metrics, cv_result.model)
    ModelStore(spark, output_path).record(LOGISTIC_EXPERIMENT, [run])
    return create_local_df(
        spark,
        [
            (
                step,
                c,
                split.train_rows,
                score,
                step == cv_result.best,
                test_accuracy if step == cv_result.best else None,
            )
            for step, (c, score) in enumerate(zip(PENALTY_GRID, cv_result.scores))
        ],
        "step int, c double, train_rows bigint, cv_accuracy double, best boolean, test_accuracy double",
    )


def train_and_compare(split: Split, store: ModelStore) -> DataFrame:
    """Fit and register the three classifiers with their accuracies, and return their test set predictions."""
    folds_df = assign_stratified_folds(split.train, "id", LABEL)
    features = fit_features(folds_df, Scaling.STANDARD)
    with classification_set(
        folds_df, features, "id", LABEL, keep=["fold"]
    ) as training_set:
        knn_model, logistic_model, cv_result = run_concurrently(
            store.spark,
            lambda: NeighbourClassifier.fit(folds_df, features, "id", LABEL),
            lambda: fit_multinomial(training_set, DEFAULT_C),
            lambda: logistic_regression_cv(training_set),
        )
    models = dict(zip(MODEL_NAMES, (knn_model, logistic_model, cv_result.model)))
    params = dict(
        zip(
            MODEL_NAMES,
            ({"k": knn_model.k}, {"C": DEFAULT_C}, {"C": PENALTY_GRID[cv_result.best]}),
        )
    )

    predictions = materialize(
        union_all(
            model.predict(split.rows).selectExpr(
                f"{literal(name)} AS model",
                "id",
                f"{LABEL} AS actual",
                "prediction",
                "split",
            )
            for name, model in models.items()
        )
    )
    accuracies = (
        predictions.groupBy("model", "split")
        .agg(expr("avg(int(actual = prediction))"))
        .collect()
    )
    metrics = {name: {} for name in models}
    for name, split_name, split_accuracy in accuracies:
        metrics[name][f"{split_name}_accuracy"] = split_accuracy
    store.record(
        EXPERIMENT,
        [
            Run(name, params[name], metrics[name], model)
            for name, model in models.items()
        ],
    )

    test_accuracies = {
        name: model_metrics["test_accuracy"] for name, model_metrics in metrics.items()
    }
    return predictions.filter("split = 'test'").selectExpr(
        "* EXCEPT (split)",
        f"{map_literal(test_accuracies)}[model] AS test_accuracy",
        f"model = {literal(select_best(test_accuracies))} AS best",
    )


@job
def penguin_train_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train three species classifiers, select the most accurate, and smoke test each model after reloading it."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    split = split_penguins(spark, data_dir)
    predictions = train_and_compare(split, store)
    sample_df = split.test.select(*FEATURE_NAMES)
    sample_df = create_local_df(spark, sample_df.take(1), sample_df.schema.toDDL())

    def smoke_test_model(named_model: tuple[str, Predictor]) -> None:
        if named_model[1].predict(sample_df).first().prediction is None:
            raise RuntimeError(f"The reloaded model {named_model[0]} gives no answer")

    map_concurrently(
        spark, smoke_test_model, store.load(EXPERIMENT, MODEL_NAMES).items()
    )
    return predictions

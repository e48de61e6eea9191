import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F
from pyspark.sql.functions import col, initcap, spark_partition_id, when

from tabloom.ml import learners, tuning
from tabloom.ml.features import OneHotFeatures, TargetMeanFeatures
from tabloom.ml.models import batch_score
from tabloom.ml.scaling import Scaling
from tabloom.ml.store import ModelStore, Run, load_model
from tabloom.ml.training import (
    TrainingSet,
    add_balanced_weights,
    classification_set,
    count_classes,
)
from tabloom.operators.splits import assign_stratified_folds
from tabloom.sources.tables import create_local_df
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def labelled(spark):
    """Return a DataFrame with three overlapping, imbalanced classes."""
    rng = np.random.default_rng(0)
    rows = [
        (
            id_,
            float(rng.normal(2.5 * y)),
            float(rng.normal()),
            str(rng.choice(["u", "v"])),
            "abc"[y],
        )
        for id_, y in enumerate(rng.choice(3, 600, p=[0.5, 0.3, 0.2]).tolist())
    ]
    schema = "id bigint, x double, noise double, c string, y string"
    return assign_stratified_folds(create_local_df(spark, rows, schema), "id", "y")


@pytest.fixture(scope="module")
def training(labelled):
    encoder = OneHotFeatures.fit(
        labelled, {"x": Scaling.STANDARD, "noise": Scaling.STANDARD}, ["c"]
    )
    with classification_set(
        labelled, encoder, "id", "y", keep=["fold"]
    ) as training_set:
        yield training_set


def probabilities(model, training):
    return np.array(
        column(
            model.class_probabilities(training.rows).drop("features"), "probabilities"
        )
    )


@pytest.mark.parametrize(
    "learner",
    [
        learners.tree_classifier(3, balanced=True),
        learners.forest_classifier(5, 3),
        learners.boosted_classifier(n_trees=3, fraction=1),
        learners.logistic_regression(max_iter=10, one_against_rest=True, balanced=True),
    ],
    ids=lambda learner: learner.family,
)
def test_classifiers_are_accurate_and_predictions_match_after_reload(
    spark, labelled, training, out, learner
):
    fold = training.folds()[0]
    model = fold.rest.fit(learner)
    assert tuning.accuracy(model.predict_vectors(fold.held_out)) > 0.7
    assert probabilities(model, training).sum(axis=1) == pytest.approx(1)
    model.save(out)
    assert_same_rows(load_model(spark, out).predict(labelled), model.predict(labelled))


def test_multinomial_predictions_match_after_reload(spark, labelled, training, out):
    model = tuning.fit_multinomial(training, c=0.05)
    model.save(out)
    assert_same_rows(load_model(spark, out).predict(labelled), model.predict(labelled))


def test_grid_search_fits_each_candidate_per_fold_and_refits_best(
    training, monkeypatch
):
    original_fit, fit_calls = TrainingSet.fit, []

    def spy_fit(training_set, learner):
        fit_calls.append((learner.params["C"], training_set.size))
        return original_fit(training_set, learner)

    monkeypatch.setattr(TrainingSet, "fit", spy_fit)
    search = tuning.logistic_regression_cv(training, [1e-4, 0.1])
    assert sorted(fit_calls) == [(1e-4, 480)] * 5 + [(0.1, 480)] * 5 + [(0.1, 600)]
    assert search.best == 1 and search.scores[0] == pytest.approx(
        max(training.class_counts.values()) / 600
    )


def test_rejects_label_with_too_many_classes(labelled):
    with pytest.raises(ValueError, match="raise max_classes"):
        count_classes(labelled, "y", max_classes=2)


def test_single_class_model_always_predicts_that_class(labelled, training):
    with classification_set(
        labelled.filter("y = 'b'"), training.features, "id", "y"
    ) as single_class_set:
        model = single_class_set.fit(learners.logistic_regression())
    assert {
        (row.prediction, row.probability) for row in model.predict(labelled).collect()
    } == {("b", 1.0)}


def test_balanced_weights_give_every_class_the_same_total(labelled):
    totals = (
        add_balanced_weights(labelled, "y")
        .groupBy("y")
        .agg(F.sum("class_weight").alias("total"))
    )
    assert column(totals, "total", "y") == pytest.approx([200] * 3)


def test_batch_score_routes_rows_by_model_name(labelled, training):
    models = {"stump": training.fit(learners.tree_classifier(1))}
    scoring_df = labelled.withColumn("asked", when(col("id") < 10, "stump"))
    predictions = column(batch_score(scoring_df, models, "asked"), "prediction")
    assert all(predictions[:10]) and predictions[10:] == [None] * 590
    with pytest.raises(Exception, match="Unknown model: Stump"):
        batch_score(
            scoring_df.withColumn("asked", initcap("asked")), models, "asked"
        ).collect()


def test_model_store_increments_versions_and_promotes_to_production(
    spark, training, out
):
    store = ModelStore(spark, out)
    model = training.fit(learners.tree_classifier(1))
    with pytest.raises(LookupError):
        store.production_run("e")
    store.record(
        "e",
        [Run("a", {"depth": 1}, {"rmse": 1.0}, model), Run("b", model=model)],
        promote="a",
    )
    store.record("other", [Run("a", model=model)], promote="a")
    store.record("e", [Run("a"), Run("b", model=model)], promote="b")
    logged = [
        (r.round_id, r.model_name, r.version, r.stage)
        for r in store.runs("e").orderBy("run_id").collect()
    ]
    assert logged == [
        (1, "a", 1, "Archived"),
        (1, "b", 1, "Archived"),
        (3, "a", None, None),
        (3, "b", 2, "Production"),
    ]
    assert store.production_run("other").version == 1
    assert list(store.load("e", ["a"])) == ["a"]
    with pytest.raises(LookupError, match="no model named c"):
        store.load("e", ["a", "c"])


def test_single_scan_fold_scoring_matches_per_model_scoring(training):
    grid = [learners.tree_classifier(1), learners.forest_classifier(2, 3)]
    per_model_scores = [
        [
            tuning.accuracy(fold.rest.fit(learner).predict_vectors(fold.held_out))
            for fold in training.folds()
        ]
        for learner in grid
    ]
    assert tuning.grid_search_cv(training, grid).scores == pytest.approx(
        np.mean(per_model_scores, axis=1)
    )


def test_partition_count_increases_with_row_width(spark, labelled, monkeypatch):
    def get_partition_sizes(n_targets):
        encoder = TargetMeanFeatures.fit(
            labelled, "id", {}, ["c"], [col("x")] * n_targets
        )
        with classification_set(labelled, encoder, "id", "y") as training_set:
            return [
                row["count"]
                for row in training_set.rows.groupBy(spark_partition_id())
                .count()
                .collect()
            ]

    monkeypatch.setattr("tabloom.ml.training.MAX_PARTITION_BYTES", 64_000)
    narrow_sizes = get_partition_sizes(1)
    wide_sizes = get_partition_sizes(6)
    assert (len(narrow_sizes), len(wide_sizes)) == (2, 3) and sum(narrow_sizes) == sum(
        wide_sizes
    ) == 600


def test_tree_fits_run_sequentially_when_binned_data_exceeds_memory_budget(
    labelled, training, monkeypatch
):
    original_fit = DecisionTreeClassifier._fit
    active_fits = set()
    concurrent_fit_counts = []

    def spy_fit(estimator, df):
        active_fits.add(estimator.uid)
        model = original_fit(estimator, df)
        concurrent_fit_counts.append(len(active_fits))
        active_fits.remove(estimator.uid)
        return model

    monkeypatch.setattr(DecisionTreeClassifier, "_fit", spy_fit)
    monkeypatch.setattr("tabloom.ml.training.BINNED_BYTES_PER_CORE", 1)
    with classification_set(
        labelled, training.features, "id", "y", keep=["fold"]
    ) as large_training_set:
        tuning.grid_search_cv(large_training_set, [learners.tree_classifier(1)])
    assert concurrent_fit_counts == [1] * 6

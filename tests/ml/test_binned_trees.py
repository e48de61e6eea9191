import math

import pyarrow as pa
import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql.functions import col

from tabloom.ml import bin_totals, binned_trees, learners
from tabloom.ml.features import TargetMeanFeatures
from tabloom.ml.forests import extract_tree_nodes
from tabloom.ml.scaling import Scaling
from tabloom.ml.store import load_model
from tabloom.ml.training import classification_set, regression_set
from tests.support import column

ROWS = 24_000
NUMERIC_FEATURE_EXPRESSIONS = {
    "wide": "pmod(hash(id), 100003) / 1000 - 40",
    "few": "id % 5",
    "sparse": "if(id % 3 = 0, pmod(hash(id, 2), 97), 0)",
    "noise": "pmod(hash(id, 3), 211)",
    "flat": "7",
}


@pytest.fixture(scope="module")
def labelled(spark):
    df = spark.range(ROWS).selectExpr(
        "id", *(f"{sql} AS {name}" for name, sql in NUMERIC_FEATURE_EXPRESSIONS.items())
    )
    df = df.selectExpr(
        "*", "wide * (few + 1) + 2 * sparse + pmod(hash(id, 1), 997) / 10 AS y"
    )
    df = df.selectExpr(
        "*", "int(y + noise > 100) + int(y + pmod(hash(id, 4), 600) > 400) AS kind"
    )
    return df, TargetMeanFeatures.fit(
        df,
        "id",
        dict.fromkeys(NUMERIC_FEATURE_EXPRESSIONS, Scaling.NONE),
        (),
        [col("y")],
    )


def force_large_dataset_path(monkeypatch):
    """Force the large-dataset code path and return a list that records the input row count of each MLlib fit."""
    original_fit, row_counts = JavaEstimator._fit, []
    monkeypatch.setattr(binned_trees, "MIN_VALUES", 0)
    monkeypatch.setattr(
        JavaEstimator,
        "_fit",
        lambda self, df: row_counts.append(df.count()) or original_fit(self, df),
    )
    return row_counts


def get_tree_splits(spark, stage):
    return [
        sorted((node["rawCount"], *node["split"].values()) for node in nodes)
        for nodes in extract_tree_nodes(spark, stage)
    ]


def test_binned_regressors_match_mllib_without_full_mllib_fit(
    spark, labelled, out, monkeypatch
):
    df, encoder = labelled
    candidates = {
        "boosted": learners.boosted_regressor(3),
        "tree": learners.tree_regressor(2),
    }
    with regression_set(df, encoder, "id", "y", ROWS) as training:
        mllib_models = training.fit_all(candidates)
        fit_row_counts = force_large_dataset_path(monkeypatch)
        monkeypatch.setattr(binned_trees, "TOTALS_TO_FETCH", 2)
        binned_models = training.fit_all(candidates)
    assert fit_row_counts == [1, 1]
    for name, model in binned_models.items():
        assert get_tree_splits(spark, model.stages[0]) == get_tree_splits(
            spark, mllib_models[name].stages[0]
        )
        model.save(f"{out}/{name}")
        predictions = column(
            load_model(spark, f"{out}/{name}").predict(df), "prediction"
        )
        assert predictions == pytest.approx(
            column(mllib_models[name].predict(df), "prediction"), rel=1e-9
        )


def test_boosted_classifier_shares_passes_across_classes_and_matches_mllib(
    spark, labelled, monkeypatch
):
    df, encoder = labelled
    original_total, passes = binned_trees._total, []
    monkeypatch.setattr(
        binned_trees, "_total", lambda *args: passes.append(1) or original_total(*args)
    )
    with classification_set(df, encoder, "id", "kind") as training:
        mllib_model = training.fit(learners.boosted_classifier(n_trees=3))
        fit_row_counts = force_large_dataset_path(monkeypatch)
        binned_model = training.fit(learners.boosted_classifier(n_trees=3))
    assert fit_row_counts == [1, 1, 1] and len(passes) == 3 * 3
    assert column(binned_model.predict(df), "prediction") == column(
        mllib_model.predict(df), "prediction"
    )
    expected = column(mllib_model.predict(df), "probability")
    assert column(binned_model.predict(df), "probability") == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    ("label", "feature"), [(None, 1.0), (math.inf, 1.0), (1.0, math.nan)]
)
def test_rejects_non_finite_values(label, feature):
    batch = pa.record_batch({"label": [0.0, label], "features": [[0.0], [feature]]})
    with pytest.raises(ValueError, match="finite"):
        list(bin_totals.pack([[0.5]], [batch]))

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql.functions import col

from tabloom.ml import bagging, learners, pooled_forest
from tabloom.ml.features import TargetMeanFeatures
from tabloom.ml.forests import extract_tree_nodes
from tabloom.ml.scaling import Scaling
from tabloom.ml.training import regression_set
from tests.support import column

ROWS = 3_000


@pytest.fixture(scope="module")
def training(spark):
    df = spark.range(ROWS).selectExpr("id", "pmod(hash(id), 211) AS x", "id % 5 AS z")
    df = df.selectExpr("*", "x * (z + 1) + pmod(hash(id, 1), 997) / 10 AS y")
    encoder = TargetMeanFeatures.fit(
        df, "id", dict.fromkeys("xz", Scaling.NONE), (), [col("y")]
    )
    with regression_set(df, encoder, "id", "y", ROWS) as training_set:
        yield training_set


def test_forest_with_unit_bootstrap_weights_matches_mllib_decision_tree(
    training, monkeypatch
):
    monkeypatch.setattr(bagging, "_DRAWS", np.ones(1 << 16))
    monkeypatch.setattr(pooled_forest, "ROWS_PER_PART", 5)
    pooled = training.fit(
        learners.forest_regressor(2, max_depth=5, max_features=2)
    ).predict_vectors(training.rows)
    mllib = (
        DecisionTreeRegressor(maxDepth=5).fit(training.rows).transform(training.rows)
    )
    assert column(pooled.drop("features"), "prediction") == pytest.approx(
        column(mllib.drop("features"), "prediction")
    )


def test_each_tree_bootstraps_from_all_rows_without_per_level_scans(
    spark, training, monkeypatch
):
    fit, row_counts = RandomForestRegressor._fit, []
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda self, df: row_counts.append(df.count()) or fit(self, df),
    )
    forest = learners.forest_regressor(40, max_depth=3, max_features=1)
    trees, refit_trees = (
        extract_tree_nodes(spark, training.fit(forest).stages[0]) for _ in range(2)
    )
    assert row_counts == [1, 1] and trees == refit_trees
    sample_sizes = [nodes[0]["rawCount"] for nodes in trees]
    assert len(sample_sizes) == 40 and np.mean(sample_sizes) == pytest.approx(
        ROWS, rel=0.01
    )
    assert np.std(sample_sizes) == pytest.approx(ROWS**0.5, rel=0.35)
    assert {nodes[0]["split"]["featureIndex"] for nodes in trees} == {0, 1} and max(
        map(len, trees)
    ) == 15


@pytest.mark.parametrize(
    ("size", "width", "pooled"),
    [(10**8, 4, True), (10**8, 5, False), (10**5, 4, False)],
)
def test_pooling_requires_bounded_grid_smaller_than_dataset(spark, size, width, pooled):
    forest = learners.forest_regressor(200, 10, 2)
    assert (
        pooled_forest.should_use_pooling(forest.estimator(size), size, width) == pooled
    )
    assert not pooled_forest.should_use_pooling(
        forest.estimator(size).setSubsamplingRate(0.5), size, width
    )

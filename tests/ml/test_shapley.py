import random

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col

from tabloom.ml import learners, shapley
from tabloom.ml.features import TargetMeanFeatures
from tabloom.ml.forests import to_ensemble
from tabloom.ml.scaling import Scaling
from tabloom.ml.shapley import (
    Player,
    compute_feature_importance,
    get_display_name,
    compute_tree_shap,
)
from tabloom.ml.training import regression_set
from tabloom.ml.trees import TreeEnsemble
from tests.brute_force import shapley_values, expected_prediction
from tests.support import column, collect_rows


def random_nodes(rng, tree_id, depth, node_id=1, row_count=10_000):
    """Generate the nodes of an unbalanced tree that splits on the same features repeatedly along a path."""
    node = dict.fromkeys(["feature", "threshold", "category", "leaf_value"])
    node |= {"tree": tree_id, "node": node_id, "row_count": row_count}
    if depth == 0 or (node_id > 3 and rng.random() < 0.3):
        return [node | {"leaf_value": rng.uniform(-9, 9)}]
    node["feature"] = rng.choice("xyc")
    if node["feature"] == "c":
        node["category"] = rng.choice(["a", "it's"])
    else:
        node["threshold"] = float(rng.randint(0, 3))
    left_count = int(row_count * rng.uniform(0.2, 0.8))
    return [
        node,
        *random_nodes(rng, tree_id, depth - 1, 2 * node_id, left_count),
        *random_nodes(rng, tree_id, depth - 1, 2 * node_id + 1, row_count - left_count),
    ]


@pytest.mark.parametrize("tabulated_depth", [8, 2], ids=["tables", "formulas"])
def test_tree_shap_matches_brute_force(frame, monkeypatch, tabulated_depth):
    monkeypatch.setattr(shapley, "MAX_TABULATED_DEPTH", tabulated_depth)
    rng = random.Random(2)
    nodes = [
        node
        for tree_id, depth in enumerate([0, 2, 4])
        for node in random_nodes(rng, tree_id, depth)
    ]
    model_record = {"base_value": 3.0, "nodes": nodes}
    model = TreeEnsemble.from_nodes(
        3.0, [Row(**node) for node in model_record["nodes"]]
    )
    df = frame(
        "x int, y int, c string",
        [(x, y, c) for x in range(5) for y in range(5) for c in ("a", "it's", "A")],
    )
    for row in collect_rows(compute_tree_shap(df, model, ["x", "y", "c"])):
        values = shapley_values(model_record, row)
        expected = [
            sum(value for (name, _), value in values.items() if name == feature)
            for feature in "xyc"
        ]
        assert [row[f"shap_{feature}"] for feature in "xyc"] == pytest.approx(
            expected, abs=1e-9
        )
        assert row["expected_value"] == pytest.approx(
            expected_prediction(model_record, row, known=set())
        )
        assert row["prediction"] == pytest.approx(
            expected_prediction(model_record, row)
        )


@pytest.mark.parametrize(
    "learner",
    [
        learners.tree_regressor(),
        learners.boosted_regressor(3),
        learners.forest_regressor(3, 3, 1),
    ],
    ids=lambda learner: learner.family,
)
def test_shap_values_are_additive_for_trained_regressors(spark, learner):
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "string(id % 3) AS c", "id % 17 * 2D + id % 3 * 9 AS y"
    )
    encoder = TargetMeanFeatures.fit(df, "id", {"x": Scaling.NONE}, ["c"], [col("y")])
    with regression_set(df, encoder, "id", "y", 300) as training_set:
        model = training_set.fit(learner)
    shap_df = compute_tree_shap(
        encoder.transform(df),
        to_ensemble(spark, model.stages[0], encoder.names),
        encoder.names,
    )
    totals_df = shap_df.selectExpr(
        "id", "expected_value + shap_num__x + shap_mean_0__c AS total"
    )
    assert column(totals_df, "total") == pytest.approx(
        column(model.predict(df), "prediction")
    )


def test_feature_importance_is_empty_for_model_without_splits(spark):
    assert compute_feature_importance(spark.range(3), TreeEnsemble(1.0, ())).isEmpty()


def test_get_display_name():
    labels = {"bed": "Rooms"}
    assert get_display_name(Player("city", "Abedon"), labels) == "Rooms"
    assert get_display_name(Player("zip_code", "a__b"), labels) == "Zip_Code: a__b"
    assert get_display_name(Player("lot_width"), labels) == "Lot Width"

import random

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    RandomForestRegressor,
)
from pyspark.sql import Row

from tabloom.ml import explain as kernel
from tabloom.ml import shapley
from tabloom.ml.explain import TreeNodeTable, explain
from tabloom.ml.forests import to_ensemble
from tabloom.ml.shapley import compute_tree_shap
from tabloom.ml.trees import TreeEnsemble
from tabloom.schemas import TREE_NODE
from tests.brute_force import shapley_values, expected_prediction
from tests.ml.test_shapley import random_nodes
from tests.support import assert_same_rows, column, get_physical_plan, collect_rows


@pytest.fixture
def table_of(frame):
    return lambda nodes: TreeNodeTable.of_stored_row(
        frame(f"base_value double, nodes array<{TREE_NODE}>", [(3.0, nodes)])
    )


@pytest.mark.parametrize(
    "block_bytes", [kernel.BLOCK_BYTES, 5_000], ids=["one block", "several blocks"]
)
def test_shap_values_match_brute_force(frame, table_of, monkeypatch, block_bytes):
    monkeypatch.setattr(kernel, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    nodes = [
        node
        for tree, depth in enumerate([0, 2, 7, 11])
        for node in random_nodes(rng, tree, depth, 1, 10**9)
    ]
    stored_model = {"base_value": 3.0, "nodes": nodes}
    df = frame(
        "x int, y int, c string",
        [(x, y, c) for x in range(5) for y in range(5) for c in ("a", "it's", "A")],
    )
    for row in collect_rows(explain(df, table_of(nodes), ["x", "y", "c"])):
        values = shapley_values(stored_model, row)
        expected = [
            sum(value for (name, _), value in values.items() if name == feature)
            for feature in "xyc"
        ]
        assert [row[f"shap_{feature}"] for feature in "xyc"] == pytest.approx(
            expected, abs=1e-9
        )
        assert row["expected_value"] == pytest.approx(
            expected_prediction(stored_model, row, known=set())
        )
        assert row["prediction"] == pytest.approx(
            expected_prediction(stored_model, row)
        )


def test_null_and_non_finite_values_follow_same_branches_as_compiled_model(
    frame, table_of
):
    nodes = random_nodes(random.Random(5), 0, 4)
    edge_values = [None, float("nan"), float("inf"), -float("inf"), 1.0]
    cases = [(x, y, c) for x in edge_values for y in edge_values for c in (None, "a")]
    df = frame(
        "id int, x double, y double, c string",
        [(id_, *case) for id_, case in enumerate(cases)],
    )
    expected = compute_tree_shap(
        df,
        TreeEnsemble.from_nodes(3.0, [Row(**node) for node in nodes]),
        ["x", "y", "c"],
    )
    assert_same_rows(
        explain(df, table_of(nodes), ["x", "y", "c"]).drop("x", "y"),
        expected.drop("x", "y"),
    )


def test_large_ensembles_use_arrow_udf_and_match_compiled_shap_and_ranking(
    frame, monkeypatch
):
    nodes = [
        node for tree in range(4) for node in random_nodes(random.Random(tree), tree, 4)
    ]
    model = TreeEnsemble.from_nodes(3.0, [Row(**node) for node in nodes])
    df = frame(
        "x int, y int, c string",
        [(x, x * x % 5, c) for x in range(5) for c in ("a", "it's", None)],
    )
    values = collect_rows(compute_tree_shap(df, model, df.columns))
    ranking = collect_rows(shapley.compute_feature_importance(df, model))
    monkeypatch.setattr(shapley, "MAX_COMPILED_NODES", 10)
    assert "ArrowEvalPython" in get_physical_plan(
        udf_result := compute_tree_shap(df, model, df.columns)
    )
    assert_same_rows(udf_result, values)
    assert_same_rows(shapley.compute_feature_importance(df, model), ranking)


def test_empty_model_returns_base_value_and_missing_feature_raises(spark, table_of):
    df = spark.range(2).toDF("x")
    assert sorted(explain(df, table_of([]), ["x"]).collect()) == [
        (0, 3.0, 3.0, 0.0),
        (1, 3.0, 3.0, 0.0),
    ]
    with pytest.raises(Exception, match="also tests"):
        explain(df, table_of(random_nodes(random.Random(5), 0, 4)), ["x"])


@pytest.mark.parametrize(
    ("kind", "size"),
    [
        (DecisionTreeRegressor, {}),
        (GBTRegressor, {"maxIter": 3}),
        (RandomForestRegressor, {"numTrees": 3}),
    ],
)
def test_saved_regressors_match_compiled_models(spark, out, kind, size):
    df = spark.range(300).selectExpr(
        "id", "id % 17 AS x", "id % 5 AS y", "id % 17 * (id % 5) + 0D AS label"
    )
    vectors = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(df)
    model = kind(maxDepth=3, **size).fit(vectors)
    model.save(out)
    shap_df = explain(
        df, TreeNodeTable.of_saved_regressor(spark, out, ["x", "y"]), ["x", "y"]
    )
    assert_same_rows(
        shap_df,
        compute_tree_shap(df, to_ensemble(spark, model, ["x", "y"]), ["x", "y"]),
    )
    assert column(shap_df, "prediction") == pytest.approx(
        column(model.transform(vectors), "prediction")
    )

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabloom.ml import tree_scoring
from tabloom.ml.explain import TreeNodeTable
from tabloom.ml.tree_scoring import (
    load_tree_models,
    predict_with_all_models,
    predict_with_named_model,
)
from tabloom.ml.trees import MAX_NODES, TreeEnsemble
from tabloom.plans.houses.pricing import house_batch_score, house_score_requests
from tabloom.schemas import TREE_NODE
from tests.brute_force import expected_prediction
from tests.ml.test_shapley import random_nodes
from tests.support import assert_same_rows, get_physical_plan, collect_rows

MODELS_SCHEMA = f"model_name string, base_value double, nodes array<{TREE_NODE}>"


@pytest.fixture
def stored(frame):
    rng = random.Random(3)
    depths_by_model = {"bare": [], "constant": [0], "small": [2], "deep": [0, 7, 3, 5]}
    nodes_by_model = {
        name: [
            node
            for tree_id, depth in enumerate(depths)
            for node in random_nodes(rng, tree_id, depth, 1, 10**9)
        ]
        for name, depths in depths_by_model.items()
    }
    return frame(
        MODELS_SCHEMA, [(name, 3.0, nodes) for name, nodes in nodes_by_model.items()]
    )


@pytest.fixture
def odd_rows(frame):
    numbers = [None, float("nan"), float("inf"), -float("inf"), 0.0, 1.0, 2.0, 2.5, 4.0]
    cases = [
        (x, y, c) for x in numbers for y in numbers for c in (None, "a", "it's", "A")
    ]
    model_names = ["bare", "constant", "small", "deep", "deep", "unknown", None]
    rows = [
        (row_id, *case, model_names[row_id % len(model_names)])
        for row_id, case in enumerate(cases)
    ]
    return frame("id int, x double, y double, c string, asked string", rows)


@pytest.mark.parametrize(
    "block_bytes", [tree_scoring.BLOCK_BYTES, 500], ids=["one block", "several blocks"]
)
def test_node_tables_match_compiled_models_on_edge_case_values(
    stored, odd_rows, monkeypatch, block_bytes
):
    compiled_models = load_tree_models(stored)
    monkeypatch.setattr(tree_scoring, "MAX_PLANNED_NODES", 0)
    monkeypatch.setattr(tree_scoring, "BLOCK_BYTES", block_bytes)
    node_tables = load_tree_models(stored)
    assert {type(model) for model in compiled_models.values()} == {TreeEnsemble}
    assert {type(model) for model in node_tables.values()} == {TreeNodeTable}
    assert_same_rows(
        predict_with_all_models(odd_rows, node_tables, ["id"]),
        predict_with_all_models(odd_rows, compiled_models, ["id"]),
    )


def test_routes_rows_to_small_and_large_models_without_shuffle(
    stored, odd_rows, monkeypatch
):
    expected_df = predict_with_named_model(odd_rows, load_tree_models(stored), "asked")
    monkeypatch.setattr(tree_scoring, "MAX_PLANNED_NODES", 11)
    scored_df = predict_with_named_model(odd_rows, load_tree_models(stored), "asked")
    assert scored_df.columns == [*odd_rows.columns, "prediction"]
    assert "ArrowEvalPython" in get_physical_plan(
        scored_df
    ) and "Exchange" not in get_physical_plan(scored_df)
    assert_same_rows(scored_df.drop("x", "y"), expected_df.drop("x", "y"))
    assert {
        row["asked"] for row in collect_rows(scored_df) if row["prediction"] is None
    } == {"unknown", None}


def test_rejects_tree_with_missing_child(frame, odd_rows, monkeypatch):
    monkeypatch.setattr(tree_scoring, "MAX_PLANNED_NODES", 0)
    nodes = [(0, 1, "x", 1.0, None, None, 2), (0, 2, None, None, None, 1.0, 1)]
    with pytest.raises(ValueError, match="no right child"):
        predict_with_all_models(
            odd_rows,
            load_tree_models(frame(MODELS_SCHEMA, [("cut", 0.0, nodes)])),
            ["id"],
        )


def test_node_tables_match_compiled_models_on_house_requests(
    spark, small_dir, monkeypatch
):
    expected = collect_rows(house_score_requests(spark, small_dir).drop("price_text"))
    monkeypatch.setattr(tree_scoring, "MAX_PLANNED_NODES", 0)
    assert_same_rows(
        house_score_requests(spark, small_dir).drop("price_text"), expected
    )


def test_batch_scores_listings_with_forest_of_200_deep_trees(
    spark, small_dir, tmp_path
):
    rng = random.Random(0)
    listings = pq.read_table(f"{small_dir}/houses.parquet").slice(0, 10)
    splits = [
        {"feature": "house_size", "threshold": float(size)}
        for size in listings["house_size"].to_pylist()
    ]
    splits += [
        {"feature": "city", "category": city} for city in listings["city"].to_pylist()
    ]
    node_defaults = dict.fromkeys(
        ("feature", "threshold", "category", "leaf_value")
    ) | {"row_count": 1}
    nodes = [
        node_defaults
        | {"tree": tree_id, "node": node_id}
        | (rng.choice(splits) if node_id < 512 else {"leaf_value": rng.random()})
        for tree_id in range(200)
        for node_id in range(1, 1024)
    ]
    forest = {
        "model_name": "forest",
        "stage": "Production",
        "base_value": 7.0,
        "nodes": nodes,
    }
    schema = pq.read_table(f"{small_dir}/price_models.parquet").schema
    pq.write_table(
        pa.Table.from_pylist([forest], schema), tmp_path / "price_models.parquet"
    )
    pq.write_table(listings, tmp_path / "houses.parquet")

    prices = {
        row["id"]: row["prediction"]
        for row in collect_rows(house_batch_score(spark, str(tmp_path)))
    }
    assert len(nodes) > MAX_NODES
    assert prices == pytest.approx(
        {row["id"]: expected_prediction(forest, row) for row in listings.to_pylist()}
    )

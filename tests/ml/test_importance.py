import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from tabloom.ml import explain, importance
from tabloom.ml.explain import TreeNodeTable
from tabloom.ml.importance import compute_player_importance
from tabloom.ml.shapley import compute_feature_importance
from tabloom.ml.trees import MAX_NODES, TreeEnsemble
from tabloom.plans.houses.pricing import house_feature_importance
from tabloom.schemas import TREE_NODE
from tests.brute_force import shapley_values
from tests.ml.test_shapley import random_nodes
from tests.support import assert_same_rows, column

ROWS = [(x, x * x % 5, c) for x in range(5) for c in ("a", "a", "it's", "A")]


@pytest.fixture
def table_of(frame):
    return lambda nodes: TreeNodeTable.of_stored_row(
        frame(f"base_value double, nodes array<{TREE_NODE}>", [(3.0, nodes)])
    )


def stump(tree_id, feature, category, value):
    """Build a decision stump that adds ``value`` for one category, which covers 25% of its training rows."""
    fields = (
        "tree",
        "node",
        "feature",
        "threshold",
        "category",
        "leaf_value",
        "row_count",
    )
    nodes = [
        (1, feature, None, category, None, 4),
        (2, None, None, None, 0.0, 3),
        (3, None, None, None, value, 1),
    ]
    return [dict(zip(fields, (tree_id, *node))) for node in nodes]


@pytest.mark.parametrize(
    "block_bytes",
    [explain.BLOCK_BYTES, 400],
    ids=["one block", "packed and overflowing"],
)
def test_importance_equals_mean_absolute_shap_value(
    frame, table_of, monkeypatch, block_bytes
):
    for module in (explain, importance):
        monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    rng = random.Random(2)
    nodes = [
        node
        for tree, depth in enumerate([0, 2, 4])
        for node in random_nodes(rng, tree, depth, 1, 10**9)
    ]
    nodes += [
        node
        for tree, name in enumerate(["", *"ABCDEFGHI"], 3)
        for node in stump(tree, "c", name, tree - 6.5)
    ]
    expected = Counter()
    for row in ROWS:
        values = shapley_values(
            {"base_value": 3.0, "nodes": nodes[:-30]}, dict(zip("xyc", row))
        )
        for root, _, leaf in zip(*[iter(nodes[-30:])] * 3):
            contribution = leaf["leaf_value"] * ((row[2] == root["category"]) - 0.25)
            values["c", root["category"]] = (
                values.get(("c", root["category"]), 0.0) + contribution
            )
        expected.update(
            {player: abs(value) / len(ROWS) for player, value in values.items()}
        )

    actual = compute_player_importance(
        frame("x int, y int, c string", ROWS), table_of(nodes)
    ).collect()
    assert {
        (name, category): value for name, category, value in actual
    } == pytest.approx(dict(expected), abs=1e-9)
    blocks = {
        row.block
        for row in importance._assign_player_blocks(
            explain.build_leaf_table(table_of(nodes), "xyc")
        ).collect()
    }
    assert blocks >= {-1, 0, 1} if block_bytes == 400 else blocks == {0}


def test_importance_handles_empty_input_and_model_without_splits(frame, table_of):
    nodes = random_nodes(random.Random(5), 0, 3)
    empty_df = frame("x int, y int, c string", [])
    expected = compute_feature_importance(
        empty_df, TreeEnsemble.from_nodes(3.0, [Row(**node) for node in nodes])
    )
    assert_same_rows(compute_feature_importance(empty_df, table_of(nodes)), expected)
    assert compute_feature_importance(
        frame("x int", [(1,)]), table_of(random_nodes(random.Random(5), 0, 0))
    ).isEmpty()


def test_ranks_tens_of_thousands_of_features_from_stored_model(
    spark, small_dir, tmp_path
):
    houses, price_models = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("houses", "price_models")
    )
    street_counts = Counter(houses["street"].to_pylist())
    streets = [*street_counts, *(f"unseen {index}" for index in range(MAX_NODES // 3))]
    values = {street: 1000.0 + index % 7 for index, street in enumerate(streets)}
    nodes = [
        node
        for tree, item in enumerate(values.items())
        for node in stump(tree, "street", *item)
    ]
    model = {
        "model_name": "price_boosted",
        "stage": "Production",
        "base_value": 0.0,
        "nodes": nodes,
    }
    pq.write_table(houses, tmp_path / "houses.parquet")
    pq.write_table(
        pa.Table.from_pylist([model], price_models.schema),
        tmp_path / "price_models.parquet",
    )

    expected = {
        street: value * (0.25 + 0.5 * street_counts[street] / len(houses))
        for street, value in values.items()
    }
    top_streets = sorted(streets, key=lambda street: (-expected[street], street))[:15]
    ranking = house_feature_importance(spark, str(tmp_path))
    assert column(ranking, "feature", "rank") == [
        f"cat__street__{street}" for street in top_streets
    ]
    assert column(ranking, "importance", "rank") == pytest.approx(
        [expected[street] for street in top_streets]
    )

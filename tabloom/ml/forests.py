"""Read and replace the nodes of MLlib tree models through their saved node table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.regression import DecisionTreeRegressionModel, GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession

from tabloom.ml.trees import SplitCondition, Node, TreeEnsemble
from tabloom.sources.tables import replace_table
from tabloom.workspace import resolve_output_folder

# The right child is left + 1, and left is -1 for a leaf. The last three columns are sums over the node's rows.
NODE_COLUMNS = (
    "tree int, node int, left int, feature int, threshold double, gain double, rows double, labels double,"
    " squares double"
)
_MLLIB_NODE_SQL = """struct(
    node AS id,
    labels / rows AS prediction,
    greatest(squares / rows - pow(labels / rows, 2), 0D) AS impurity,
    array(rows, labels, squares) AS impurityStats,
    bigint(rows) AS rawCount,
    if(left < 0, -1D, gain) AS gain,
    left AS leftChild,
    if(left < 0, -1, left + 1) AS rightChild,
    struct(
        if(left < 0, -1, feature) AS featureIndex,
        if(left < 0, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split
)"""


def extract_tree_nodes(spark: SparkSession, model: Transformer) -> list[list[dict]]:
    """Collect each tree's nodes, indexed by node ID. This loads no more nodes than the fitted model already holds."""
    path = resolve_output_folder(spark)
    model.save(path)
    saved_df = spark.read.parquet(f"{path}/data")
    nodes_df = saved_df.selectExpr(
        *(
            ("treeID", "nodeData.*")
            if "treeID" in saved_df.columns
            else ("0 AS treeID", "*")
        )
    )
    nodes_by_tree = defaultdict(list)
    for node in nodes_df.toArrow().sort_by("id").to_pylist():
        nodes_by_tree[node["treeID"]].append(node)
    return [nodes_by_tree[tree_id] for tree_id in sorted(nodes_by_tree)]


def build_model_from_nodes(template: Transformer, nodes_df: DataFrame) -> Transformer:
    """Build a model with ``template``'s params and the given trees. MLlib only loads trees from a saved node table."""
    path = resolve_output_folder(nodes_df.sparkSession)
    template.save(path)
    mllib_nodes_df = nodes_df.selectExpr(
        "tree AS treeID", f"{_MLLIB_NODE_SQL} AS nodeData"
    )
    is_single_tree = isinstance(template, DecisionTreeRegressionModel)
    replace_table(
        mllib_nodes_df.select("nodeData.*") if is_single_tree else mllib_nodes_df,
        f"{path}/data",
    )
    return type(template).load(path)


def to_ensemble(
    spark: SparkSession, regressor: Transformer, feature_names: Sequence[str]
) -> TreeEnsemble:
    """Convert a tree, forest or boosted regressor with continuous features to an explainable ``TreeEnsemble``."""
    trees = extract_tree_nodes(spark, regressor)
    weights = (
        regressor.treeWeights
        if isinstance(regressor, GBTRegressionModel)
        else [1 / len(trees)] * len(trees)
    )

    def build_subtree(nodes: list[dict], node_id: int, weight: float) -> Node:
        node = nodes[node_id]
        split = nodes[node_id]["split"]
        if node["leftChild"] < 0:
            return Node(node["rawCount"], weight * node["prediction"])
        condition = SplitCondition(
            feature_names[split["featureIndex"]], split["leftCategoriesOrThreshold"][0]
        )
        children = tuple(
            build_subtree(nodes, node[side], weight)
            for side in ("leftChild", "rightChild")
        )
        return Node(
            sum(child.row_count for child in children),
            condition=condition,
            children=children,
        )

    return TreeEnsemble(
        0.0,
        tuple(build_subtree(nodes, 0, weight) for nodes, weight in zip(trees, weights)),
    )

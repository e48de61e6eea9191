"""Exact Shapley values for tree models of any size (Lundberg et al., 2020), using a vectorized kernel on executors.

The model stays in a distributed table. Spark flattens each tree into its leaves, which are broadcast in size-bounded
blocks. One pass over the rows per block accumulates that block's contributions, so the rows are never shuffled, and no
machine has to hold more of the model than one tree or one block.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tabloom.functions.sql import literal, literals, quote
from tabloom.ml import leaves
from tabloom.ml.trees import SplitCondition, TreeEnsemble
from tabloom.operators.joins import join_lookup
from tabloom.operators.ordering import add_running_sums
from tabloom.sources.tables import create_local_df
from tabloom.workspace import materialize

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(leaves)

NODE_SCHEMA = (
    "tree int, node bigint, left bigint, right bigint, feature string, threshold double, category string,"
    " value double, row_count double"
)
BLOCK_BYTES = 32 << 20
# Size of a leaf in a block: its value, plus a range start, range width and cover fraction for each path step.
_LEAF_BYTES = "aggregate(steps, 8L, (bytes, step) -> bytes + 16 + coalesce(octet_length(step.category), 0))"


@dataclass(frozen=True)
class TreeNodeTable:
    """A tree model stored as a node table. It predicts ``base_value`` plus one leaf ``value`` from each ``tree``.

    An internal ``node`` routes a row to its ``right`` child if the ``feature`` exceeds the ``threshold`` or equals the
    ``category``. All other rows, including nulls, go ``left``. A leaf has no feature. ``row_count`` is the number
    of training rows that reached a node.
    """

    nodes: DataFrame
    base_value: float = 0.0

    @classmethod
    def of_stored_row(cls, model: DataFrame) -> TreeNodeTable:
        """Build from one row with ``base_value`` and a ``nodes`` array, where node k has children 2k and 2k + 1."""
        nodes_df = model.selectExpr("inline(nodes)").withColumnRenamed(
            "leaf_value", "value"
        )
        linked_df = nodes_df.selectExpr(
            "*", "2L * node AS left", "2L * node + 1 AS right"
        )
        return cls(linked_df, model.select("base_value").first()[0])

    @classmethod
    def of_ensemble(cls, spark: SparkSession, model: TreeEnsemble) -> TreeNodeTable:
        rows = (
            (
                tree,
                node_id,
                left,
                left + 1,
                *astuple(node.condition or SplitCondition(None)),
                node.value,
                node.row_count,
            )
            for tree, node_id, left, node in model.rows()
        )
        return cls(create_local_df(spark, rows, NODE_SCHEMA), model.base_value)

    @classmethod
    def of_saved_regressor(
        cls, spark: SparkSession, path: str, feature_names: Sequence[str]
    ) -> TreeNodeTable:
        """Load a saved MLlib tree, forest or boosted regressor. Only continuous features are supported."""
        nodes_df = spark.read.parquet(f"{path}/data")
        class_name = spark.read.json(f"{path}/metadata", "class string").first()[0]
        if "treeID" in nodes_df.columns:
            weights_df = (
                spark.read.parquet(f"{path}/treesMetadata")
                .toDF("treeID", "about", "weight")
                .drop("about")
            )
            if class_name.endswith("RandomForestRegressionModel"):
                weights_df = weights_df.withColumn(
                    "weight", lit(1 / weights_df.count())
                )
            nodes_df = join_lookup(
                nodes_df.select("treeID", "nodeData.*"), weights_df, ["treeID"]
            )
        else:
            nodes_df = nodes_df.selectExpr("*", "0 AS treeID", "1D AS weight")
        assert_continuous_sql = "split.numCategories < 0 OR raise_error('Only splits on thresholds can be explained')"
        return cls(
            nodes_df.selectExpr(
                "treeID AS tree",
                "id AS node",
                "leftChild AS left",
                "rightChild AS right",
                f"get(array({literals(feature_names)}), split.featureIndex) AS feature",
                f"if({assert_continuous_sql}, get(split.leftCategoriesOrThreshold, 0), NULL) AS threshold",
                "string(NULL) AS category",
                "weight * prediction AS value",
                "rawCount AS row_count",
            )
        )

    def tree_count(self) -> int:
        return self.nodes.select("tree").distinct().count()


def explain(df: DataFrame, model: TreeNodeTable, columns: Sequence[str]) -> DataFrame:
    """Add ``expected_value``, ``prediction`` and ``shap_<column>``, the sum over each column's Shapley players.

    ``columns`` must include every feature that the model splits on. Each row takes about ten nanoseconds per leaf.
    """
    df, expected_value = sum_leaf_contributions(
        df, build_leaf_table(model, columns), columns, leaves.LeafBlock
    )
    return df.selectExpr(
        "* EXCEPT (_totals)",
        f"{literal(model.base_value + expected_value)} AS expected_value",
        f"{literal(model.base_value)} + _totals[{len(columns)}] AS prediction",
        *(
            f"_totals[{index}] AS {quote(f'shap_{name}')}"
            for index, name in enumerate(columns)
        ),
    )


def build_leaf_table(model: TreeNodeTable, columns: Sequence[str]) -> DataFrame:
    """Return one row per leaf, with its size in a block as ``bytes``. Path steps reference columns by index."""
    index_sql = (
        f"int(nullif(array_position(array({literals(columns)}), feature), 0)) - 1"
    )
    column_sql = f"nvl2(feature, coalesce({index_sql}, raise_error(concat('The model also tests ', feature))), NULL)"
    nodes_df = model.nodes.withColumn("column", expr(column_sql))
    by_tree = nodes_df.repartition(
        nodes_df.sparkSession.sparkContext.defaultParallelism, "tree"
    ).groupBy("tree")
    leaves_df = by_tree.applyInArrow(
        leaves.leaves_of, from_arrow_schema(leaves.LEAF_SCHEMA)
    )
    return materialize(leaves_df.withColumn("bytes", expr(_LEAF_BYTES)))


def sum_leaf_contributions(
    df: DataFrame,
    leaves_df: DataFrame,
    columns: Sequence[str],
    block_factory: Callable[[pa.Table], leaves.LeafBlock],
) -> tuple[DataFrame, float]:
    """Return ``df`` with contributions summed across blocks in ``_totals``, and the expected value of the leaves."""
    spark, (leaves_df, block_count) = df.sparkSession, _assign_leaf_blocks(leaves_df)
    expected_value = 0.0
    totals_sql = None
    block_bc = None
    for block_id in range(block_count):
        if block_bc is not None:
            df = materialize(df)
            block_bc.destroy()
        block = block_factory(
            leaves_df.filter(f"block = {block_id}")
            .select(leaves.LEAF_SCHEMA.names)
            .toArrow()
        )
        block_bc = spark.sparkContext.broadcast(cloudpickle.dumps(block))
        expected_value = expected_value + block.expected_value
        df = df.withColumn("_added", _explain_block(block_bc, df, columns))
        df = df.withColumn("_totals", expr(totals_sql or "_added")).drop("_added")
        totals_sql = "zip_with(_totals, _added, (total, added) -> total + added)"
    return df, expected_value


def get_kernel_inputs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return the kernel's input columns, leaving strings unchanged and casting all other types to double."""
    dtypes = dict(df.dtypes)
    return [
        col(quote(name)).cast("string" if dtypes[name] == "string" else "double")
        for name in columns
    ]


def _assign_leaf_blocks(leaves_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the leaves with a ``block`` ID assigned to each, and the number of blocks."""
    block_count = math.ceil(
        (leaves_df.agg(F.sum("bytes")).first()[0] or 1) / BLOCK_BYTES
    )
    if block_count == 1:
        return leaves_df.withColumn("block", lit(0)), 1
    cumsum_df = add_running_sums(leaves_df, [], ["tree", "node"], ["bytes"])
    return (
        materialize(
            cumsum_df.withColumn(
                "block", expr(f"(bytes_running - 1) DIV {BLOCK_BYTES}")
            )
        ),
        block_count,
    )


def _explain_block(
    block_bc: Broadcast, df: DataFrame, columns: Sequence[str]
) -> Column:
    def kernel(*input_arrays: pa.Array) -> pa.Array:
        totals = pickle.loads(block_bc.value).explain(input_arrays)
        return pa.ListArray.from_arrays(
            np.arange(0, totals.size + 1, totals.shape[1], np.int32), totals.ravel()
        )

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for each column derived from its result.
    return arrow_udf(kernel, "array<double>").asNondeterministic()(
        *get_kernel_inputs(df, columns)
    )

"""Scoring with stored tree models of any size.

Small models are compiled to column expressions. A large model stays in a distributed table: its trees are broadcast in
size-bounded blocks, and one pass over the rows per block adds that block's leaf values. Both strategies follow the same
decision paths, and neither shuffles the input rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit

from tabloom.functions.sql import literal, literals, quote
from tabloom.ml import descent
from tabloom.ml.explain import BLOCK_BYTES, TreeNodeTable
from tabloom.ml.trees import TreeEnsemble
from tabloom.operators.ordering import add_running_sums
from tabloom.workspace import materialize

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(descent)

# Expressions are inlined in the query plan, so limit the total number of compiled nodes across all models.
MAX_PLANNED_NODES = 10_000
_NODE_BYTES = (
    "40L + coalesce(octet_length(feature), 0) + coalesce(octet_length(category), 0)"
)

TreeModel = TreeEnsemble | TreeNodeTable


def load_tree_models(df: DataFrame) -> dict[str, TreeModel]:
    """Load models by name from ``model_name``, ``base_value`` and ``nodes`` rows, collecting only the smallest."""
    name_col = F.col("model_name")
    sizes = sorted(df.select(F.size("nodes") + 1, name_col).collect())
    num_small = sum(
        total <= MAX_PLANNED_NODES for total in accumulate(size for size, _ in sizes)
    )
    small_rows = df.filter(
        name_col.isin([row.model_name for row in sizes[:num_small]])
    ).collect()
    large_models = {
        row.model_name: TreeNodeTable.of_stored_row(
            df.filter(name_col == row.model_name)
        )
        for row in sizes[num_small:]
    }
    return {
        row.model_name: TreeEnsemble.from_nodes(row.base_value, row.nodes)
        for row in small_rows
    } | large_models


def predict_with_all_models(
    df: DataFrame, models: Mapping[str, TreeModel], keep: Sequence[str]
) -> DataFrame:
    """Score every row with every model, returning ``model_name``, the ``keep`` columns and ``prediction``."""
    scored_df, prediction_exprs = _prepare_predictions(df, models, None)
    keep_cols = list(map(quote, keep))
    # A plain posexplode would add a filter on the array, and that filter would re-evaluate every tree.
    return (
        scored_df.selectExpr(
            *keep_cols,
            f"cast(array({', '.join(prediction_exprs.values())}) AS array<double>) AS _predictions",
        )
        .selectExpr(
            *keep_cols, "posexplode_outer(_predictions) AS (_model, prediction)"
        )
        .filter("_model IS NOT NULL")
        .selectExpr(
            f"string(array({literals(models)})[_model]) AS model_name",
            *keep_cols,
            "prediction",
        )
    )


def predict_with_named_model(
    df: DataFrame, models: Mapping[str, TreeModel], model_column: str
) -> DataFrame:
    """Add ``prediction`` from the model named in each row's ``model_column``, or null if no model matches."""
    scored_df, prediction_exprs = _prepare_predictions(df, models, model_column)
    quoted_col = quote(model_column)
    cases = "".join(
        f" WHEN {quoted_col} = {literal(name)} THEN {sql}"
        for name, sql in prediction_exprs.items()
    )
    result_df = scored_df.withColumn(
        "prediction",
        expr(f"CASE WHEN {quoted_col} IS NULL THEN double(NULL){cases} END"),
    )
    return result_df.drop(*scored_df.columns[len(df.columns) :])


def _prepare_predictions(
    df: DataFrame, models: Mapping[str, TreeModel], model_column: str | None
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with a prediction column per large model, and a SQL prediction expression for every model."""
    prediction_exprs = {}
    for model_idx, (name, model) in enumerate(models.items()):
        if isinstance(model, TreeEnsemble):
            prediction_exprs[name] = model.sql
            continue
        prediction_exprs[name] = f"_prediction_{model_idx}"
        should_score = (
            F.col(quote(model_column)).eqNullSafe(name) if model_column else lit(True)
        )
        df = _add_block_predictions(df, model, should_score, prediction_exprs[name])
    return df, prediction_exprs


def _add_block_predictions(
    df: DataFrame, model: TreeNodeTable, should_score: Column, output: str
) -> DataFrame:
    df = df.withColumn(output, lit(model.base_value))
    broadcast_block = None
    for block in _iter_tree_blocks(model):
        if broadcast_block is not None:
            df = materialize(df)
            broadcast_block.destroy()
        broadcast_block = df.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(block)
        )
        df = df.withColumn(
            output,
            F.col(output) + _score_block(broadcast_block, block.tests, should_score),
        )
    return df


def _iter_tree_blocks(model: TreeNodeTable) -> Iterator[descent.TreeBlock]:
    """Yield blocks of consecutive whole trees. A block exceeds ``BLOCK_BYTES`` by at most its first tree's size."""
    nodes_df = materialize(model.nodes.select(*descent.NODE_COLUMNS))
    sizes_df = nodes_df.groupBy("tree").agg(F.sum(expr(_NODE_BYTES)).alias("bytes"))
    blocks = add_running_sums(sizes_df, [], ["tree"], ["bytes"]).groupBy(
        expr(f"(bytes_running - 1) DIV {BLOCK_BYTES}")
    )
    for _, first_tree, last_tree in sorted(
        blocks.agg(F.min("tree"), F.max("tree")).collect()
    ):
        yield descent.TreeBlock(
            nodes_df.filter(F.col("tree").between(first_tree, last_tree)).toArrow()
        )


def _score_block(
    block: Broadcast, features: Sequence[tuple[str, bool]], should_score: Column
) -> Column:
    def score_batch(mask: pa.Array, *columns: pa.Array) -> pa.Array:
        row_idx = np.flatnonzero(mask.to_numpy(zero_copy_only=False))
        scores = np.zeros(len(mask))
        if len(row_idx):
            scores[row_idx] = pickle.loads(block.value).predict(
                len(row_idx), [col.take(row_idx) for col in columns]
            )
        return pa.array(scores)

    inputs = (
        F.col(quote(name)).cast("string" if is_categorical else "double")
        for name, is_categorical in features
    )
    # Marked nondeterministic only to stop Catalyst from repeating the UDF for every expression that uses its result.
    return arrow_udf(score_batch, "double").asNondeterministic()(should_score, *inputs)

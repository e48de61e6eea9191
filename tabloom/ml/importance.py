"""Mean absolute Shapley values per player, for tree models of any size and with any number of players.

A player is a numeric column or one category of a categorical column. Its Shapley value for a row is a sum over the
leaves whose paths split on it. That sum must be complete before taking the absolute value, so the model is partitioned
by player. Most players, such as one street among thousands, appear in few leaf paths. They are packed into blocks with
all of their leaves, and a single pass over the rows yields one partial sum per player and task. Only players whose
leaves exceed the block size need a running total per row. The rows are never shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tabloom.functions.sql import literals
from tabloom.ml.explain import (
    BLOCK_BYTES,
    TreeNodeTable,
    get_kernel_inputs,
    build_leaf_table,
    sum_leaf_contributions,
)
from tabloom.ml.leaves import LEAF_SCHEMA, PlayerBlock
from tabloom.operators.ordering import add_running_sums
from tabloom.sources.tables import create_local_df, union_all
from tabloom.workspace import materialize

_PLAYER = ["column", "category"]
_OVERSIZED_BLOCK_ID = -1


def compute_player_importance(df: DataFrame, model: TreeNodeTable) -> DataFrame:
    """Return ``column``, ``category`` and ``importance`` for each numeric column and category that the model splits on.

    The importance is the mean absolute Shapley value over all rows, including duplicates, or null if ``df`` is empty.
    """
    columns = sorted(
        row.feature
        for row in model.nodes.select("feature").dropna().distinct().collect()
    )
    if not columns:
        return create_local_df(
            df.sparkSession, [], "column string, category string, importance double"
        )
    inputs_df = df.select(get_kernel_inputs(df, columns)).toDF(
        *(f"input_{index}" for index in range(len(columns)))
    )
    leaves_df = build_leaf_table(model, columns)
    players_df = _assign_player_blocks(leaves_df)
    totals_dfs = [players_df.selectExpr(*_PLAYER, "0D AS total", "0L AS row_count")]
    for (block_id,) in sorted(players_df.select("block").distinct().collect()):
        block_players_df = players_df.filter(f"block = {block_id}").select(_PLAYER)
        aggregate = (
            _aggregate_multi_pass
            if block_id == _OVERSIZED_BLOCK_ID
            else _aggregate_single_pass
        )
        totals_dfs.append(
            aggregate(
                inputs_df,
                _filter_leaves_by_players(leaves_df, block_players_df),
                block_players_df.toArrow(),
            )
        )
    means_df = (
        union_all(totals_dfs)
        .groupBy(_PLAYER)
        .agg(expr("try_divide(sum(total), sum(row_count)) AS importance"))
    )
    return means_df.withColumn("column", expr(f"array({literals(columns)})[column]"))


def _assign_player_blocks(table: DataFrame) -> DataFrame:
    """Assign each player a ``block`` ID. The leaves of a block's players take at most twice ``BLOCK_BYTES``.

    A leaf has one step per player on its path, so the number of oversized players is at most depth times block count.
    """
    steps_df = table.selectExpr("tree", "bytes", "inline(steps)")
    players_df = steps_df.groupBy(_PLAYER).agg(
        F.sum("bytes").alias("bytes"), F.min("tree").alias("tree")
    )
    if table.agg(F.sum("bytes")).first()[0] <= BLOCK_BYTES:
        return materialize(players_df.selectExpr(*_PLAYER, "0L AS block"))
    players_df = materialize(
        players_df.withColumn("key", monotonically_increasing_id())
    )
    # Order by tree: players from the same tree tend to share leaves, which a block stores only once.
    cumsum_df = add_running_sums(
        players_df.filter(f"bytes <= {BLOCK_BYTES}"), [], ["tree", "key"], ["bytes"]
    )
    packed_df = cumsum_df.selectExpr(
        *_PLAYER, f"(bytes_running - 1) DIV {BLOCK_BYTES} AS block"
    )
    return materialize(
        packed_df.union(
            players_df.filter(f"bytes > {BLOCK_BYTES}").select(
                *_PLAYER, lit(_OVERSIZED_BLOCK_ID)
            )
        )
    )


def _filter_leaves_by_players(table: DataFrame, players: DataFrame) -> DataFrame:
    join_condition = expr("step.column = column AND step.category <=> category")
    steps_df = table.withColumn("step", explode("steps")).join(
        broadcast(players), join_condition, "left_semi"
    )
    return steps_df.drop("step").dropDuplicates(["tree", "node"])


def _aggregate_single_pass(
    rows: DataFrame, table: DataFrame, players: pa.Table
) -> DataFrame:
    """Compute the ``total`` absolute Shapley value and ``row_count`` for players whose leaves all fit in one block."""
    player_block = PlayerBlock(table.select(LEAF_SCHEMA.names).toArrow(), players)
    block_bc = rows.sparkSession.sparkContext.broadcast(cloudpickle.dumps(player_block))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pickle.loads(block_bc.value)
        sums = np.zeros(len(block.players))
        counts = np.zeros(len(block.players), np.int64)
        for batch in batches:
            sums += block.absolute_sums(batch.columns)
            counts += len(batch)
        yield from block.players.append_column("total", [sums]).append_column(
            "row_count", [counts]
        ).to_batches()

    partial_sums_df = rows.mapInArrow(
        kernel, "column int, category string, total double, row_count bigint"
    )
    totals_df = materialize(
        partial_sums_df.groupBy(_PLAYER).agg(
            *(F.sum(name).alias(name) for name in ("total", "row_count"))
        )
    )
    block_bc.destroy()
    return totals_df


def _aggregate_multi_pass(
    rows: DataFrame, table: DataFrame, players: pa.Table
) -> DataFrame:
    """The same for a few players whose values must first be added up over several blocks."""
    shap_df, _ = sum_leaf_contributions(
        rows, materialize(table), rows.columns, partial(PlayerBlock, players=players)
    )
    totals_df = (
        shap_df.selectExpr("posexplode(_totals) AS (number, value)")
        .groupBy("number")
        .agg(expr("sum(abs(value)) AS total"), count("*").alias("row_count"))
    )
    indexed_players = zip(range(len(players)), *players.to_pydict().values())
    player_lookup_df = create_local_df(
        rows.sparkSession, indexed_players, "number int, column int, category string"
    )
    return totals_df.join(player_lookup_df, "number").select(
        *_PLAYER, "total", "row_count"
    )

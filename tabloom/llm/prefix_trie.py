"""Build a trie of conversation turns to measure the savings from prefix sharing.

Conversations are sorted by their turns, and each is assigned the length of its longest common prefix (LCP) with the
previous one. A node's members then form an interval in sort order: the widest one around any member in which no LCP
is below the node's depth. The bounds of each candidate prefix's interval are found independently, by binary search in
a range-minimum sparse table. This avoids a sequential stack-based scan, so the searches can run in parallel.

The sparse table has two levels. The n conversations are split into blocks of about sqrt(n) rows, each with a table
over its LCPs. A second table over the block minima handles searches that cross block boundaries.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    base64,
    coalesce,
    col,
    concat_ws,
    expr,
    lag,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
)

from tabloom.llm.corpus import sanitize_text
from tabloom.llm.sparse_table import SparseTable
from tabloom.llm.tasks import run_offsets, positions_in_runs, prepare_workers
from tabloom.operators.joins import join_lookup
from tabloom.operators.ordering import number_rows
from tabloom.workspace import materialize

# Functions for merging the partial aggregates of a node that spans multiple blocks.
_NODE_AGGREGATES = {
    "first": F.min,
    "conv_id": F.min,
    "parent_conv_id": F.min,
    "parent_home": F.min,
    "last_bytes": F.min,
    "n_convs": F.sum,
    "n_ends": F.sum,
    "n_children": F.sum,
    "n_leaves": F.sum,
    "saved_bytes": F.sum,
}
_PARTIAL_NODE_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("home", "depth", *_NODE_AGGREGATES)
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie of conversation prefixes, stored as two DataFrames.

    ``members`` has each conversation's ``conv_id``, ``n_turns``, ``path`` of turn digests and ``rank``.

    ``nodes`` has one row per distinct prefix of turns, including the root at ``depth`` 0:

    - its members have ``n_convs`` consecutive ranks starting at ``first``, and the first ``n_ends`` end at this node;
    - ``conv_id`` is the minimum member ID, and ``parent_conv_id`` is the parent's ``conv_id`` (null for the root);
    - ``n_children`` counts its children and ``n_leaves`` counts the leaves of its subtree (1 for a leaf);
    - ``last_bytes`` is the UTF-8 byte length of its last turn's text;
    - ``saved_bytes`` is the sum of ``last_bytes * (n_convs - 1)`` over its subtree.
    """

    nodes: DataFrame
    members: DataFrame

    @classmethod
    def build(
        cls, turns: DataFrame, conversations: DataFrame | None = None
    ) -> PrefixTrie:
        """Build the trie from the ``conv_id``, ``turn``, ``role`` and ``text`` columns of ``turns``, ignoring others.

        Null roles and texts are treated as empty, and rows with a null ``conv_id`` are dropped. Turns are ordered by
        ``turn``, nulls first. Duplicate rows count as separate turns, and ties are broken by a digest of role and text,
        consistently across conversations. ``conversations`` may supply additional ``conv_id`` values; those without
        turns end at the root. If there are no conversations, the trie has no nodes.

        Texts are read once and never shuffled. Turns are compared on 128 bits of their SHA-256 digests, and each
        conversation is shuffled as a single row of 27 bytes per turn, regardless of text length.
        """
        members, count = number_rows(
            _build_paths(turns, conversations), "rank", ["path", "conv_id"], first=0
        )
        lcp_df = materialize(
            _with_lcp(members, block_rows=math.isqrt(count) + 1, count=count)
        )
        block_minima = (
            lcp_df.groupBy("block")
            .agg(F.min("lcp"))
            .toArrow()
            .sort_by("block")[1]
            .to_numpy()
        )
        prepare_workers(turns.sparkSession)
        # The broadcast size is O(sqrt(n) log n): 80 MB for a trillion conversations.
        minima_broadcast = turns.sparkSession.sparkContext.broadcast(
            SparseTable(block_minima)
        )

        def aggregate(block: pa.Table) -> pa.Table:
            return _aggregate_block(block.sort_by("rank"), minima_broadcast.value)

        nodes = _join_pieces(
            materialize(
                lcp_df.groupBy("block").applyInArrow(aggregate, _PARTIAL_NODE_SCHEMA)
            )
        )
        return cls(
            nodes,
            members.selectExpr(
                "conv_id", "bigint(size(sizes)) AS n_turns", "path", "rank"
            ),
        )


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation with its concatenated turn digests (``path``) and text ``sizes`` in bytes."""
    role = sanitize_text("role")
    text = sanitize_text("text")
    digest = F.left(
        base64(unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))),
        lit(22),
    )
    step = struct("turn", digest.alias("digest"), octet_length(text).alias("size"))
    steps = turns.select(col("conv_id").cast("bigint"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    ordered = (
        steps.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(expr("sort_array(collect_list(step)) AS steps"))
    )
    return materialize(
        ordered.selectExpr(
            "conv_id", "array_join(steps.digest, ' ') AS path", "steps.size AS sizes"
        )
    )


def _with_lcp(members: DataFrame, block_rows: int, count: int) -> DataFrame:
    """Add ``block``, ``lcp`` (-1 for the first row overall) and ``forks`` (the path diverges from the previous row's).

    The last row of each block is replicated into the next block as the predecessor of that block's first row.
    """
    current_block = f"rank DIV {block_rows}"
    next_row_block = f"least(rank + 1, {count - 1}) DIV {block_rows}"
    turn_matches = "zip_with(split(path, ' '), split(previous.path, ' '), (ours, theirs) -> ours <=> theirs)"
    lcp_sql = (
        f"least(nullif(int(array_position({turn_matches}, false)), 0) - 1, size(sizes))"
    )
    previous = lag(expr("struct(path, size(sizes) AS n_turns)")).over(
        Window.partitionBy("block").orderBy("rank")
    )
    return (
        members.selectExpr(
            "*", f"explode(sequence({current_block}, {next_row_block})) AS block"
        )
        .withColumn("previous", previous)
        .filter(f"block = {current_block}")
        .withColumn("lcp", expr(f"nvl2(previous, {lcp_sql}, -1)"))
        .selectExpr(
            "block",
            "rank",
            "conv_id",
            "sizes",
            "lcp",
            "(lcp < previous.n_turns) IS TRUE AS forks",
        )
    )


def _aggregate_block(rows: pa.Table, block_minima: SparseTable) -> pa.Table:
    """Compute partial aggregates for every node with members in this block.

    A node that may span blocks is keyed by its depth and ``home``, the block in which it starts.
    """
    block = rows["block"][0].as_py()
    n_rows = len(rows)
    ranks, conv_ids, lcp, forks = (
        rows[name].to_numpy() for name in ("rank", "conv_id", "lcp", "forks")
    )
    lengths = pc.list_value_length(rows["sizes"]).to_numpy()
    turn_offsets = run_offsets(lengths)[:-1]
    byte_offsets = run_offsets(pc.list_flatten(rows["sizes"]).to_numpy())

    def prefix_bytes(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (
            byte_offsets[turn_offsets[row] + np.maximum(depth, 0)]
            - byte_offsets[turn_offsets[row]]
        )

    # A row's candidate prefixes range from its LCP to the full conversation, so each directly follows its parent.
    # The first row also represents all prefixes carried over from earlier blocks.
    min_depth = np.append(0, lcp[1:])
    counts = lengths - min_depth + 1
    row = np.repeat(np.arange(n_rows), counts)
    depth = min_depth[row] + positions_in_runs(counts)
    lcp_table = SparseTable(lcp)
    left, right = lcp_table.last_below(row, depth), lcp_table.next_below(row, depth)

    is_start, starts_before_block, left = left == row, left < 0, np.maximum(left, 0)
    start_block = np.where(
        starts_before_block,
        block_minima.last_below(np.full(len(row), block - 1), depth),
        block,
    )
    is_local = ~starts_before_block & (right < n_rows)
    min_conv_id = SparseTable(conv_ids).minimum(left, right)
    parent = np.arange(len(row)) - 1
    has_parent = is_start & (depth > 0)
    node_index = run_offsets(counts)[left] + depth - min_depth[left]

    def sum_after_first(values: np.ndarray) -> np.ndarray:
        prefix_sums = run_offsets(values)
        return prefix_sums[right] - prefix_sums[left + is_start]

    # Each member after the first saves the bytes shared with its predecessor, excluding those of the node's ancestors.
    ancestor_bytes = prefix_bytes(row, depth - 1)
    all_rows = np.arange(n_rows)
    partial_nodes = {
        "home": pa.array(start_block, mask=is_local),
        "depth": depth,
        "first": ranks[left],
        "conv_id": min_conv_id,
        "parent_conv_id": pa.array(min_conv_id[parent], mask=~has_parent),
        "parent_home": pa.array(
            start_block[parent], mask=~has_parent | is_local[parent]
        ),
        "last_bytes": prefix_bytes(row, depth) - ancestor_bytes,
        "n_convs": right - left,
        "n_ends": np.bincount(node_index[depth == lengths[row]], minlength=len(row)),
        "n_children": np.bincount(node_index[parent[has_parent]], minlength=len(row)),
        "n_leaves": is_start + sum_after_first(forks),
        "saved_bytes": sum_after_first(prefix_bytes(all_rows, lcp))
        - (right - left - is_start) * ancestor_bytes,
    }
    return pa.table(partial_nodes).filter(left == row)


def _join_pieces(partial_nodes: DataFrame) -> DataFrame:
    """Merge the partial aggregates of nodes that span blocks and propagate their minimum ``conv_id`` to children."""
    agg_exprs = (
        agg_func(name).alias(name) for name, agg_func in _NODE_AGGREGATES.items()
    )
    merged = (
        partial_nodes.filter("home IS NOT NULL")
        .groupBy("home", "depth")
        .agg(*agg_exprs)
    )
    parents = merged.selectExpr(
        "home AS parent_home", "depth + 1 AS depth", "conv_id AS smallest"
    )
    nodes = join_lookup(
        partial_nodes.filter("home IS NULL").unionByName(merged),
        parents,
        ["parent_home", "depth"],
    )
    return nodes.withColumn(
        "parent_conv_id", coalesce("smallest", "parent_conv_id")
    ).select("depth", *(name for name in _NODE_AGGREGATES if name != "parent_home"))

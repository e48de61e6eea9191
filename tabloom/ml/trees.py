"""Regression trees stored as node rows and compiled to native column expressions."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from tabloom.functions.sql import literal, quote, sum_sql

# Models become part of the query plan, so their size is checked before they are collected.
MAX_NODES = 100_000


@dataclass(frozen=True)
class SplitCondition:
    """An internal node's split predicate: ``feature > threshold`` or ``feature = category``."""

    feature: str
    threshold: float | None = None
    category: str | None = None

    @property
    def sql(self) -> str:
        if self.category is not None:
            return f"{quote(self.feature)} = {literal(self.category)}"
        return f"{quote(self.feature)} > {literal(self.threshold)}"


@dataclass(frozen=True)
class Node:
    """A leaf with a ``value``, or an internal node with a ``condition`` and its (false, true) subtrees."""

    row_count: float
    value: float | None = None
    condition: SplitCondition | None = None
    children: tuple[Node, ...] = ()

    @property
    def sql(self) -> str:
        if self.condition is None:
            return literal(self.value)
        return (
            f"if({self.condition.sql}, {self.children[1].sql}, {self.children[0].sql})"
        )


@dataclass(frozen=True)
class PathStep:
    """One branch on a root-to-leaf path, and the fraction of the parent's training rows that followed it."""

    condition: SplitCondition
    passed: bool
    share: float


@dataclass(frozen=True)
class TreeEnsemble:
    """An additive ensemble that predicts ``base_value`` plus one leaf value from each tree."""

    base_value: float
    trees: tuple[Node, ...]

    @classmethod
    def from_nodes(cls, base_value: float, nodes: Iterable[Row]) -> TreeEnsemble:
        """Build an ensemble from heap-indexed node rows: the root is node 1 and node k has children 2k and 2k + 1."""
        trees = defaultdict(dict)
        for node in nodes:
            trees[node.tree][node.node] = node

        def build_subtree(tree: dict[int, Row], node_id: int) -> Node:
            node = tree[node_id]
            if node.feature is None:
                return Node(node.row_count, node.leaf_value)
            children = (
                build_subtree(tree, 2 * node_id),
                build_subtree(tree, 2 * node_id + 1),
            )
            condition = SplitCondition(node.feature, node.threshold, node.category)
            return Node(node.row_count, condition=condition, children=children)

        return cls(
            base_value,
            tuple(build_subtree(trees[tree_id], 1) for tree_id in sorted(trees)),
        )

    @property
    def sql(self) -> str:
        """The prediction, as a SQL expression over the feature columns."""
        return sum_sql([literal(self.base_value), *(tree.sql for tree in self.trees)])

    def rows(self) -> Iterator[tuple[int, int, int, Node]]:
        """Yield (tree ID, node ID, first child ID, node) breadth-first per tree. Siblings have consecutive IDs."""
        for tree_id, root in enumerate(self.trees):
            nodes = [root]
            for node_id, node in enumerate(nodes):
                yield tree_id, node_id, len(nodes), node
                nodes += node.children

    def leaves(self) -> Iterator[tuple[float, tuple[PathStep, ...]]]:
        """Yield each leaf's value and its path from the root."""
        queue = [(tree, ()) for tree in self.trees]
        for node, path in queue:
            if node.condition is None:
                yield node.value, path
            for branch, child in enumerate(node.children):
                queue.append(
                    (
                        child,
                        (
                            *path,
                            PathStep(
                                node.condition,
                                bool(branch),
                                child.row_count / node.row_count,
                            ),
                        ),
                    )
                )


def load_ensembles(
    df: DataFrame, max_nodes: int = MAX_NODES
) -> dict[str, TreeEnsemble]:
    """Fetch stored models, rows of ``model_name``, ``base_value`` and ``nodes``, by name.

    Models with more than ``max_nodes`` in all are refused, never cut.
    """
    num_nodes = df.agg(F.sum(size("nodes") + 1)).first()[0] or 0
    if num_nodes > max_nodes:
        raise ValueError(
            f"The models hold {num_nodes} nodes; load at most {max_nodes} at a time or raise max_nodes"
        )
    return {
        row.model_name: TreeEnsemble.from_nodes(row.base_value, row.nodes)
        for row in df.collect()
    }

"""Array-based tree inference that traverses a batch of rows one level at a time."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NODE_COLUMNS = (
    "tree",
    "node",
    "left",
    "right",
    "feature",
    "threshold",
    "category",
    "value",
)


class TreeBlock:
    """A subset of a model's trees, prepared for inference. Predictions are additive across trees and blocks.

    ``tests`` lists each ``(feature, is_category)`` pair that the trees split on. Rows are first encoded as one code per
    test: a numeric value's rank among the thresholds, or a category's index among the split categories. A row goes to
    the right child if its code is between the node's ``first`` and ``last``, inclusive. A leaf points to itself.
    """

    def __init__(self, nodes: pa.Table) -> None:
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        self.inner = nodes["feature"].is_valid().to_numpy()
        self.values = nodes["value"].fill_null(0.0).to_numpy()
        self.children = np.stack(
            [_child_indices(nodes, side, self.inner) for side in ("left", "right")],
            axis=1,
        )
        self.roots = np.setdiff1d(np.arange(len(nodes)), self.children[self.inner])

        splits = pa.table(
            {"feature": nodes["feature"], "is_category": nodes["category"].is_valid()}
        )
        distinct_tests = (
            splits.filter(self.inner)
            .group_by(splits.column_names)
            .aggregate([])
            .to_pylist()
        )
        self.tests = sorted(
            (test["feature"], test["is_category"]) for test in distinct_tests
        )
        self.scales = []
        self.test, self.first, self.last = np.zeros((3, len(nodes)), np.int32)
        for test_index, (feature, is_category) in enumerate(self.tests):
            mask = (
                pc.and_(pc.equal(splits[0], feature), pc.equal(splits[1], is_category))
                .fill_null(False)
                .to_numpy()
            )
            if is_category:
                encoded = (
                    nodes["category"].filter(mask).combine_chunks().dictionary_encode()
                )
                split_values, self.first[mask], self.last[mask] = (
                    encoded.dictionary,
                    encoded.indices,
                    encoded.indices,
                )
            else:
                split_values, ranks = np.unique(
                    nodes["threshold"].filter(mask).to_numpy(), return_inverse=True
                )
                self.first[mask], self.last[mask] = ranks + 1, len(split_values)
            self.test[mask] = test_index
            self.scales.append(split_values)

    def predict(self, row_count: int, cells: Sequence[pa.Array]) -> np.ndarray:
        """Return the sum of the leaf values that each row reaches. ``cells`` holds one input column per test.

        Trees are summed in the same order for every row, so identical rows get bitwise-identical predictions.
        """
        codes = np.zeros((len(self.tests), row_count), np.int32)
        for test_index, ((_, is_category), split_values, column) in enumerate(
            zip(self.tests, self.scales, cells)
        ):
            if is_category:
                codes[test_index] = pc.index_in(
                    column.cast(split_values.type), split_values
                ).fill_null(len(split_values))
            else:
                codes[test_index] = np.searchsorted(
                    split_values, column.fill_null(-np.inf)
                )
        row_indices = np.arange(row_count)
        predictions = np.zeros(row_count)
        for root in self.roots:
            node_indices = np.full(row_count, root)
            while self.inner[node_indices].any():
                row_codes = codes[self.test[node_indices], row_indices]
                goes_right = (self.first[node_indices] <= row_codes) & (
                    row_codes <= self.last[node_indices]
                )
                node_indices = self.children[node_indices, goes_right.view(np.uint8)]
            predictions += self.values[node_indices]
        return predictions


def _child_indices(nodes: pa.Table, side: str, is_internal: np.ndarray) -> np.ndarray:
    """Return the index of each internal node's child on ``side``. ``nodes`` must be sorted by tree and node ID."""
    node_ids = nodes["node"].to_numpy()
    child_ids = np.where(is_internal, nodes[side].fill_null(-1).to_numpy(), node_ids)
    unique_ids, ranks = np.unique(np.append(node_ids, child_ids), return_inverse=True)
    _, tree_indices = np.unique(nodes["tree"].to_numpy(), return_inverse=True)
    node_keys, child_keys = tree_indices * len(unique_ids) + ranks.reshape(
        2, len(node_ids)
    )
    if not np.isin(child_keys, node_keys).all():
        raise ValueError(f"An inner node has no {side} child")
    return np.searchsorted(node_keys, child_keys)

"""Spatial indexing for nearest-neighbour search: k-d tree partitioning and local search within a task.

A point consists of scaled numeric features followed by category codes. Squared distance is the sum of the
squared differences per coordinate, each capped separately, so any two categories are equidistant, as they
would be under one-hot encoding. A NaN code is equidistant from all codes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DISTANCE_DECIMALS = 9
_LEAF_POINTS = 256
_QUERIES_PER_BATCH = 16_384


def matrix(points: pa.Array | pa.ChunkedArray, num_dims: int) -> np.ndarray:
    """Convert an Arrow column of points to a matrix with one row per point."""
    return pc.list_flatten(points).to_numpy().reshape(-1, num_dims)


class KDTree:
    """A k-d tree whose leaves partition the whole space. Each holds at least ``min_points`` of the input points."""

    def __init__(
        self, points: np.ndarray, caps: np.ndarray, max_points: int, min_points: int
    ) -> None:
        self.caps = caps
        unbounded = np.full(points.shape[1], np.inf)
        nodes = [(np.arange(len(points)), -unbounded, unbounded)]
        splits = []
        for point_idx, low, high in nodes:
            split = (
                _find_median_split(points[point_idx], min_points)
                if len(point_idx) > max_points
                else None
            )
            if split is None:
                splits.append((-1, 0, 0.0))
                continue
            axis, threshold = split
            splits.append((len(nodes), axis, threshold))
            is_above = points[point_idx, axis] > threshold
            is_split_axis = np.arange(len(low)) == axis
            nodes.append(
                (point_idx[~is_above], low, np.where(is_split_axis, threshold, high))
            )
            nodes.append(
                (point_idx[is_above], np.where(is_split_axis, threshold, low), high)
            )
        self.child, self.axis, self.cut = map(np.array, zip(*splits))
        self.low, self.high = (
            np.array([node[bound] for node in nodes]) for bound in (1, 2)
        )

    @property
    def leaf_count(self) -> int:
        return int((self.child < 0).sum())

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf that contains each point."""
        nodes = np.zeros(len(points), dtype=np.int64)
        while (active_idx := np.flatnonzero(self.child[nodes] >= 0)).size:
            parents = nodes[active_idx]
            nodes[active_idx] = self.child[parents] + (
                points[active_idx, self.axis[parents]] > self.cut[parents]
            )
        return nodes

    def within(
        self, points: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return every (point index, leaf) pair whose squared distance is at most the point's limit."""
        point_idx = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        matches = [(point_idx[:0], nodes[:0])]
        while point_idx.size:
            diffs = points[point_idx] - np.clip(
                points[point_idx], self.low[nodes], self.high[nodes]
            )
            in_range = (
                np.fmin(diffs * diffs, self.caps).sum(axis=1)
                <= limits[point_idx] + 10.0**-DISTANCE_DECIMALS
            )
            is_leaf = self.child[nodes] < 0
            matches.append((point_idx[in_range & is_leaf], nodes[in_range & is_leaf]))
            point_idx = point_idx[in_range & ~is_leaf]
            left_children = self.child[nodes[in_range & ~is_leaf]]
            point_idx = np.tile(point_idx, 2)
            nodes = np.concatenate([left_children, left_children + 1])
        return tuple(map(np.concatenate, zip(*matches)))


class PointIndex:
    """A nearest-neighbour index over one task's points. Distance ties are broken by the lower point index."""

    def __init__(self, points: np.ndarray, caps: np.ndarray, k: int) -> None:
        self.k = k
        self.tree = KDTree(points, caps, _LEAF_POINTS, k)
        indices_by_leaf = {0: np.arange(0)} | dict(
            _group_indices_by_label(self.tree.home(points))
        )
        self.leaves = {
            leaf: (indices, points[indices].T.copy())
            for leaf, indices in indices_by_leaf.items()
        }

    def nearest(
        self, queries: np.ndarray, limits: np.ndarray, reach: float
    ) -> tuple[np.ndarray, ...]:
        """Return up to ``k`` (query index, point index, squared distance) per query within its limit, nearest first."""
        matches = [(np.arange(0), np.arange(0), np.zeros(0))]
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            query_idx, point_idx, distances = self._nearest(
                queries[batch], limits[batch].copy(), reach
            )
            matches.append((start + query_idx, point_idx, distances))
        return tuple(map(np.concatenate, zip(*matches)))

    def _nearest(
        self, queries: np.ndarray, limits: np.ndarray, reach: float
    ) -> tuple[np.ndarray, ...]:
        query_leaves = self.tree.home(queries)
        matches = [
            self._visit(leaf, queries, idx, limits)
            for leaf, idx in _group_indices_by_label(query_leaves)
        ]
        indices, leaves = self.tree.within(queries, limits * reach**2)
        is_unvisited = leaves != query_leaves[indices]
        indices, leaves = indices[is_unvisited], leaves[is_unvisited]
        matches += [
            self._visit(leaf, queries, indices[idx], limits)
            for leaf, idx in _group_indices_by_label(leaves)
        ]

        query_idx, point_idx, distances = map(np.concatenate, zip(*matches))
        order = np.lexsort((point_idx, distances.round(DISTANCE_DECIMALS), query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self.k
        ]
        return query_idx[top_k], point_idx[top_k], distances[top_k]

    def _visit(
        self, leaf: int, queries: np.ndarray, query_idx: np.ndarray, limits: np.ndarray
    ) -> tuple:
        """Tighten each query's limit in place to its k-th distance in the leaf, and return the points within it."""
        point_idx, coordinates = self.leaves[leaf]
        distances = np.zeros((len(query_idx), len(point_idx)))
        for query_coords, point_coords, cap in zip(
            queries[query_idx].T, coordinates, self.tree.caps
        ):
            squared_diffs = np.square(query_coords[:, None] - point_coords)
            distances += squared_diffs if np.isinf(cap) else np.fmin(squared_diffs, cap)
        if len(point_idx) >= self.k:
            limits[query_idx] = np.minimum(
                limits[query_idx], np.partition(distances, self.k - 1)[:, self.k - 1]
            )
        query_pos, point_pos = np.nonzero(
            distances <= limits[query_idx, None] + 10.0**-DISTANCE_DECIMALS
        )
        return (
            query_idx[query_pos],
            point_idx[point_pos],
            distances[query_pos, point_pos],
        )


def _find_median_split(points: np.ndarray, min_points: int) -> tuple[int, float] | None:
    """Find the most balanced split on the highest-variance axis that leaves at least ``min_points`` on each side."""
    for axis in np.argsort(-points.var(axis=0)):
        values = np.sort(points[:, axis])
        candidates = np.flatnonzero(values[1:] > values[:-1]) + 1
        candidates = candidates[
            (candidates >= min_points) & (candidates <= len(values) - min_points)
        ]
        if candidates.size:
            split_idx = candidates[np.abs(candidates - len(values) / 2).argmin()]
            midpoint = values[split_idx - 1] / 2 + values[split_idx] / 2
            return int(axis), (
                midpoint if midpoint < values[split_idx] else values[split_idx - 1]
            )
    return None


def _group_indices_by_label(labels: np.ndarray) -> zip:
    """Pair each distinct label with the indices where it occurs, in ascending order."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))

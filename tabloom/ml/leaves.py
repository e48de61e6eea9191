"""Represent trees as arrays of leaves and compute Shapley values for a batch of rows from a block of leaves.

A player is a numeric column or one value of a categorical column. The conditions on a player along a leaf's path reduce
to an interval and the ``share`` of training rows that satisfied them. With ``follows`` equal to 1 for a row inside the
interval and 0 otherwise, player i's contribution, as a fraction of the leaf's value, is

    (follows_i - share_i) * integral over t in [0, 1] of prod_{j != i} (t * follows_j + (1 - t) * share_j).

The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A row satisfies a step if low < value <= high; null means unbounded. A category's value is 1 on a match, else 0.
_STEP_TYPE = pa.struct(
    {
        "column": pa.int32(),
        "category": pa.string(),
        "low": pa.float64(),
        "high": pa.float64(),
        "share": pa.float64(),
    }
)
LEAF_SCHEMA = pa.schema(
    {
        "tree": pa.int64(),
        "node": pa.int64(),
        "value": pa.float64(),
        "shape": pa.string(),
        "steps": pa.list_(_STEP_TYPE),
    }
)
# Small enough for each batch's arrays to fit in the CPU cache.
_STEPS_PER_BATCH = 512
_ROWS_PER_BATCH = 256
# Number of Shapley values (rows times players) held in memory at once.
_VALUES_PER_BATCH = 1 << 22
_LEAF_SORT_KEYS = [(name, "ascending") for name in ("shape", "tree", "node")]


def leaves_of(tree: pa.Table) -> pa.Table:
    """Extract a tree's leaves. Leaves with the same ``shape`` have the same sequence of columns and split types."""
    nodes = {node["node"]: node for node in tree.to_pylist()}
    child_ids = {
        node[side]
        for node in nodes.values()
        if node["column"] is not None
        for side in ("left", "right")
    }
    stack = [(nodes[root], {}) for root in nodes.keys() - child_ids]
    leaves = []
    while stack:
        node, path = stack.pop()
        if node["column"] is None:
            players = sorted(
                path,
                key=lambda player: (player[0], player[1] is not None, player[1] or ""),
            )
            shape = " ".join(
                f"{column}{'<' if category is None else '='}"
                for column, category in players
            )
            leaves.append(
                node
                | {
                    "shape": shape,
                    "steps": [(*player, *path[player]) for player in players],
                }
            )
            continue
        player, left, right = (
            (node["column"], node["category"]),
            nodes[node["left"]],
            nodes[node["right"]],
        )
        threshold = node["threshold"] if node["category"] is None else 0.5
        low, high, share = path.get(player, (None, None, 1.0))
        share /= left["row_count"] + right["row_count"]
        left_step = (
            low,
            threshold if high is None else min(high, threshold),
            share * left["row_count"],
        )
        right_step = (
            threshold if low is None else max(low, threshold),
            high,
            share * right["row_count"],
        )
        stack += [
            (left, path | {player: left_step}),
            (right, path | {player: right_step}),
        ]
    return pa.Table.from_pylist(leaves, LEAF_SCHEMA)


class _LeafGroup(NamedTuple):
    """Leaves with the same shape. A row satisfies a step if ``(code - start) % 2 ** 32 < width``."""

    tests: np.ndarray
    values: np.ndarray
    start: np.ndarray
    width: np.ndarray
    share: np.ndarray


class LeafBlock:
    """A subset of a model's leaves, prepared for evaluation. Shapley values are additive across leaves and blocks.

    Rows are first encoded as integers: a number by its rank among the block's thresholds, and a category by its index
    among those the block tests. ``scales`` holds both lookups by test ID: twice the column index, plus one for
    categorical splits.
    """

    def __init__(self, leaves: pa.Table) -> None:
        leaves = leaves.sort_by(_LEAF_SORT_KEYS)
        column, category, low, high, share = (
            leaves["steps"].combine_chunks().flatten().flatten()
        )
        test_ids = 2 * column.to_numpy() + _is_valid(category)
        start, width = np.zeros((2, len(test_ids)), np.uint32)
        self.scales = {}
        for test_id in np.unique(test_ids).tolist():
            mask = test_ids == test_id
            bounds = (low.filter(mask), high.filter(mask))
            ranges = (
                _encode_category_ranges(category.filter(mask), *bounds)
                if test_id % 2
                else _encode_numeric_ranges(*bounds)
            )
            self.scales[test_id], start[mask], width[mask] = ranges

        values = leaves["value"].to_numpy()
        step_counts = pc.list_value_length(leaves["steps"]).to_numpy()
        offsets = np.append(0, np.cumsum(step_counts))
        shape_ends = pc.run_end_encode(
            leaves["shape"].combine_chunks()
        ).run_ends.to_pylist()
        self.groups = []
        for first, end in pairwise([0, *shape_ends]):
            steps, step_count = slice(offsets[first], offsets[end]), step_counts[first]
            arrays = (
                array[steps].reshape(end - first, step_count)
                for array in (start, width, share.to_numpy())
            )
            self.groups.append(
                _LeafGroup(
                    test_ids[steps][:step_count].copy(), values[first:end], *arrays
                )
            )

    @property
    def expected_value(self) -> float:
        return float(
            sum(group.values @ group.share.prod(axis=1) for group in self.groups)
        )

    def explain(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return each row's Shapley values summed by column, followed by its prediction.

        Leaves are summed in the same order for every row, so duplicate rows get bitwise identical values.
        """
        unique_codes, inverse = np.unique(
            self._codes(columns), axis=0, return_inverse=True
        )
        totals = np.zeros((len(unique_codes), len(columns) + 1))
        for group in self.groups:
            group_totals = np.zeros((len(unique_codes), len(group.tests) + 1))
            for _, row_slice, contributions in _iter_leaf_contributions(
                group, unique_codes.T[group.tests]
            ):
                group_totals[row_slice] += contributions.sum(axis=0)
            for position, output_index in enumerate([*group.tests // 2, -1]):
                totals[:, output_index] += group_totals[:, position]
        return totals[inverse.ravel()]

    def _codes(self, columns: Sequence[pa.Array]) -> np.ndarray:
        codes = np.zeros((len(columns[0]), 2 * len(columns)), np.uint32)
        for test_id, lookup in self.scales.items():
            values = columns[test_id // 2]
            if test_id % 2:
                codes[:, test_id] = pc.index_in(
                    values.cast(pa.string()), lookup
                ).fill_null(len(lookup))
            else:
                codes[:, test_id] = np.searchsorted(
                    lookup, values.cast(pa.float64()).fill_null(-np.inf)
                )
        return codes


class PlayerBlock(LeafBlock):
    """A leaf block that reports Shapley values separately for ``players``, a table of (column, category) pairs."""

    def __init__(self, leaves: pa.Table, players: pa.Table) -> None:
        super().__init__(leaves)
        self.players = players
        column, category, *_ = (
            leaves.sort_by(_LEAF_SORT_KEYS)["steps"]
            .combine_chunks()
            .flatten()
            .flatten()
        )
        player_ids = {
            player: index
            for index, player in enumerate(zip(*players.to_pydict().values()))
        }
        step_players = [
            player_ids.get(player, len(players))
            for player in zip(column.to_pylist(), category.to_pylist())
        ]
        ids_by_group = np.split(
            np.array(step_players, np.int32),
            np.cumsum([group.start.size for group in self.groups]),
        )
        self.owners = [
            ids.reshape(group.start.shape)
            for ids, group in zip(ids_by_group, self.groups)
        ]

    def explain(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Return each player's Shapley value for each row."""
        unique_codes, inverse = np.unique(
            self._codes(columns), axis=0, return_inverse=True
        )
        return self._values(unique_codes).T[inverse.ravel()]

    def absolute_sums(self, columns: Sequence[pa.Array]) -> np.ndarray:
        """Sum each player's absolute Shapley values over all rows."""
        unique_codes, counts = np.unique(
            self._codes(columns), axis=0, return_counts=True
        )
        sums = np.zeros(len(self.players))
        batch_size = _VALUES_PER_BATCH // len(self.players) + 1
        for offset in range(0, len(unique_codes), batch_size):
            row_slice = slice(offset, offset + batch_size)
            sums += (
                np.abs(self._values(unique_codes[row_slice])) * counts[row_slice]
            ).sum(axis=1)
        return sums

    def _values(self, codes: np.ndarray) -> np.ndarray:
        """Return Shapley values of shape (players, rows). Unlisted players accumulate in an extra, discarded slot."""
        totals = np.zeros((len(self.players) + 1, len(codes)))
        for group, player_ids in zip(self.groups, self.owners):
            for leaf_slice, row_slice, contributions in _iter_leaf_contributions(
                group, codes.T[group.tests]
            ):
                leaf, step = np.unravel_index(
                    np.argsort(player_ids[leaf_slice], axis=None, kind="stable"),
                    player_ids[leaf_slice].shape,
                )
                unique_ids, offsets = np.unique(
                    player_ids[leaf_slice][leaf, step], return_index=True
                )
                totals[unique_ids, row_slice] += np.add.reduceat(
                    contributions[leaf, :, step], offsets
                )
        return totals[:-1]


def _is_valid(array: pa.Array) -> np.ndarray:
    return array.is_valid().to_numpy(zero_copy_only=False)


def _encode_numeric_ranges(low: pa.Array, high: pa.Array) -> tuple[np.ndarray, ...]:
    thresholds = np.unique(np.append(low.drop_null(), high.drop_null()))
    start = np.where(
        _is_valid(low), np.searchsorted(thresholds, low.fill_null(0)) + 1, 0
    )
    end = (
        np.where(
            _is_valid(high),
            np.searchsorted(thresholds, high.fill_null(0)),
            len(thresholds),
        )
        + 1
    )
    return thresholds, start, np.maximum(end - start, 0)


def _encode_category_ranges(
    category: pa.Array, low: pa.Array, high: pa.Array
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Encode category conditions as code ranges. A not-equal range starts after the excluded code and wraps around."""
    encoded = category.dictionary_encode()
    equal = _is_valid(low)
    not_equal = _is_valid(high)
    return (
        encoded.dictionary,
        encoded.indices.to_numpy() + not_equal,
        np.where(equal, ~not_equal, (1 << 32) - 1),
    )


def _iter_leaf_contributions(
    group: _LeafGroup, codes: np.ndarray
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield (leaf slice, row slice, :func:`_compute_contributions` result) batches covering every leaf and row.

    When there are few possible ``follows`` patterns relative to the row count, they are precomputed in a lookup table.
    """
    player_count, row_count = codes.shape
    quadrature = compute_quadrature(player_count)
    use_lookup = 1 << player_count <= min(row_count, 4 * _ROWS_PER_BATCH)
    batch_size = _STEPS_PER_BATCH // (player_count + 1) + 1
    for leaf_offset in range(0, len(group.values), batch_size):
        leaf_slice = slice(leaf_offset, leaf_offset + batch_size)
        values, start, width, share = (
            array[leaf_slice].T[..., None] for array in group[1:]
        )
        if use_lookup:
            all_patterns = (
                np.arange(1 << player_count) >> np.arange(player_count)[:, None, None]
                & 1
            )
            lookup = _compute_contributions(
                all_patterns, share, values, quadrature
            ).reshape(-1, player_count + 1)
            lookup_offsets = np.arange(len(values))[:, None] << player_count
        for row_offset in range(0, row_count, _ROWS_PER_BATCH):
            row_slice = slice(row_offset, row_offset + _ROWS_PER_BATCH)
            follows = codes[:, None, row_slice] - start < width
            if use_lookup:
                patterns = np.zeros(follows.shape[1:], np.uint16)
                for bit in follows[::-1]:
                    patterns += patterns + bit
                yield leaf_slice, row_slice, lookup.take(
                    lookup_offsets + patterns, axis=0
                )
            else:
                yield leaf_slice, row_slice, _compute_contributions(
                    follows, share, values, quadrature
                )


def _compute_contributions(
    follows: np.ndarray,
    share: np.ndarray,
    values: np.ndarray,
    quadrature: list[tuple[float, float]],
) -> np.ndarray:
    """Compute each player's contribution, followed by the leaf value if the leaf is reached and 0 otherwise.

    Input arrays broadcast to (players, leaves, cases); the result has shape (leaves, cases, players + 1).
    """
    integrals = 0.0
    for t, weight in quadrature:
        factors = t * follows + (1 - t) * share
        integrals = integrals + weight * factors.prod(axis=0) / factors
    return np.stack(
        [*((follows - share) * integrals * values), follows.all(axis=0) * values],
        axis=-1,
    )


def compute_quadrature(players: int) -> list[tuple[float, float]]:
    """Return nodes and weights on [0, 1] that integrate a product of ``players - 1`` linear factors exactly."""
    nodes, weights = np.polynomial.legendre.leggauss(max((players + 1) // 2, 1))
    return list(zip(((nodes + 1) / 2).tolist(), (weights / 2).tolist()))

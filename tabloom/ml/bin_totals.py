"""Executor-side code for binned tree training: pack rows into one byte per feature and build target histograms."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

BLOCK_SCHEMA = pa.schema(
    {"labels": pa.binary(), "bins": pa.binary(), "drawn": pa.binary()}
)
TOTALS_SCHEMA = pa.schema({"totals": pa.binary()})
LAST_BIN = 255


class Tree:
    """An array-backed tree in training, where node ``n`` has children ``2n`` and ``2n + 1``. Rows go left below a leaf.

    It fits the residuals of the previous trees, for a numeric label or one-vs-rest for ``positive_class``.
    """

    def __init__(
        self,
        depth: int,
        weight: float,
        previous_trees: Sequence[Tree],
        positive_class: int | None,
    ) -> None:
        self.weight = weight
        self.earlier = tuple(previous_trees)
        self.positive = positive_class
        self.level = 0
        self.feature = np.zeros(2 << depth, int)
        self.cut = np.full(2 << depth, LAST_BIN, np.uint8)
        self.value = np.zeros(2 << depth)
        # Candidate split features for each splittable node at the deepest level.
        self.tried: dict[int, list[int]] = {}

    def place(self, bins: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the node that each of ``rows`` reaches at the deepest level."""
        node = np.ones(len(rows), int)
        feature_offsets = self.feature * bins.shape[1]
        for _ in range(self.level):
            node += node + (
                bins.take(feature_offsets.take(node) + rows) > self.cut.take(node)
            )
        return node

    def targets(
        self, labels: np.ndarray, bins: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Return the labels for the first tree, or the negative gradient of squared error or log loss for later ones."""
        y_true = (
            labels.take(rows)
            if self.positive is None
            else 2.0 * (labels.take(rows) == self.positive) - 1
        )
        if not self.earlier:
            return y_true
        y_pred = sum(
            (tree.weight * tree.value).take(tree.place(bins, rows))
            for tree in self.earlier
        )
        return (
            2 * (y_true - y_pred)
            if self.positive is None
            else 4 * y_true / (1 + np.exp(2 * y_true * y_pred))
        )


def pack(
    cuts: Sequence[Sequence[float]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and pack each batch of labels, feature arrays and per-round subsample masks into one block."""
    for batch in batches:
        labels, features, *mask_columns = batch.columns
        feature_values = features.flatten().to_numpy().reshape(-1, len(cuts)).T
        if not (
            np.isfinite(feature_values).all()
            and np.isfinite(labels.to_numpy(zero_copy_only=False)).all()
        ):
            raise ValueError("Labels and features must be finite numbers")
        bins = np.array(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(cuts, feature_values)
            ],
            np.uint8,
        )
        masks = np.array(
            [column.to_numpy(zero_copy_only=False) for column in mask_columns], bool
        )
        yield pa.record_batch(
            [[array.tobytes()] for array in (labels.to_numpy(), bins, masks)],
            BLOCK_SCHEMA,
        )


def total(
    trees: Sequence[Tree], shape: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a partition's histograms, indexed by tree, feature, moment (count, sum, sum of squares), node and bin."""
    totals, (_, num_features, _, num_nodes, num_bins) = np.zeros(shape), shape
    for block in (block for batch in batches for block in zip(*batch.columns)):
        labels, bins, masks = (
            np.frombuffer(field.as_buffer(), dtype)
            for field, dtype in zip(block, "dB?")
        )
        bins = bins.reshape(num_features, -1)
        masks = masks.reshape(-1, len(labels))
        for tree, tree_totals in zip(trees, totals):
            rows = (
                np.flatnonzero(masks[len(tree.earlier)])
                if len(masks)
                else np.arange(len(labels))
            )
            targets = tree.targets(labels, bins, rows)
            offsets = (tree.place(bins, rows) - (1 << tree.level)) * num_bins
            powers = (None, targets, targets * targets)
            for feature in set().union(*tree.tried.values()):
                indices = offsets + (
                    bins[feature].take(rows) if len(masks) else bins[feature]
                )
                for moment, power in zip(tree_totals[feature], powers):
                    moment += np.bincount(indices, power, num_nodes * num_bins).reshape(
                        num_nodes, num_bins
                    )
    yield pa.record_batch([[totals.tobytes()]], TOTALS_SCHEMA)


def add(totals: pa.Table) -> pa.Table:
    """Sum partial histograms in sorted order so that the floating-point result does not depend on input order."""
    return pa.table(
        [[sum(map(np.frombuffer, sorted(totals["totals"].to_pylist()))).tobytes()]],
        schema=TOTALS_SCHEMA,
    )

"""Executor-side code for pooled forests: aggregate bootstrap samples by grid cell and grow trees from the totals."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Sufficient statistics of the sampled rows: count, sum of labels and sum of squared labels.
MOMENTS = ("rows", "labels", "squares")
TOTALS_SCHEMA = pa.schema(
    {"tree": pa.int32(), "cells": pa.list_(pa.int32())}
    | dict.fromkeys(MOMENTS, pa.list_(pa.float64()))
)
NODE_SCHEMA = pa.schema(
    dict.fromkeys(("tree", "node", "left", "feature"), pa.int32())
    | dict.fromkeys(("threshold", "gain", *MOMENTS), pa.float64())
)
# Inverse CDF lookup table for Poisson(1): maps a 16-bit random number to a row's bootstrap weight.
_DRAWS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(float)


def total_samples(
    trees: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bootstrap ``(task, cell, label)`` rows per tree and sum their moments by cell. Input must be sorted by cell."""
    for batch_idx, batch in enumerate(batches):
        task_ids, cells, labels = (column.to_numpy() for column in batch.columns)
        rng = np.random.default_rng([seed, 0, task_ids[0], batch_idx])
        weights = _DRAWS.take(
            rng.integers(len(_DRAWS), size=(len(cells), trees), dtype=np.uint16)
        )
        unique_cells, starts = np.unique(cells, return_index=True)
        powers = np.stack([np.ones(len(labels)), labels, labels * labels])
        sums = np.stack(
            [powers[:, a:b] @ weights[a:b] for a, b in pairwise([*starts, len(cells)])],
            axis=-1,
        )
        offsets = np.arange(trees + 1, dtype=np.int32) * len(unique_cells)
        columns = (
            pa.ListArray.from_arrays(offsets, values.ravel())
            for values in (np.tile(unique_cells, trees), *sums)
        )
        yield pa.record_batch(
            [np.arange(trees, dtype=np.int32), *columns], TOTALS_SCHEMA
        )


def grow_tree(
    totals: pa.Table,
    cuts: Sequence[Sequence[float]],
    max_depth: int,
    max_features: int,
    seed: int,
) -> pa.Table:
    """Grow one tree and return its nodes. Each split maximizes variance reduction over ``max_features`` random features.

    ``left`` is the id of the left child, or -1 for a leaf. The right child is ``left + 1``.
    """
    tree_id = totals["tree"][0].as_py()
    shape = [len(edges) + 1 for edges in cuts]
    cells, *sums = (
        totals[name].combine_chunks().flatten().to_numpy()
        for name in ("cells", *MOMENTS)
    )
    # Sort so that the floating-point sums, and therefore the tree, do not depend on input order.
    order = np.lexsort([*sums, cells])
    bins, sums = (
        np.stack(np.unravel_index(cells[order], shape)),
        np.stack(sums)[:, order],
    )
    rng = np.random.default_rng([seed, 1, tree_id])
    num_bins = max(shape)
    thresholds = np.array(
        [[*edges, *[0.0] * (num_bins - len(edges))] for edges in cuts]
    )

    levels, node_idx, first_id, num_nodes = [], np.zeros(len(cells), int), 0, 1
    while num_nodes:
        hist = [
            [
                np.bincount(node_idx * num_bins + b, moment, num_nodes * num_bins)
                for b in bins
            ]
            for moment in sums
        ]
        left_sums = (
            np.reshape(hist, (len(MOMENTS), len(cuts), num_nodes, num_bins))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        feature_mask = (
            rng.random((num_nodes, len(cuts), 1)).argsort(axis=1) < max_features
        )
        gains = (_split_gains(*left_sums[:2]) * feature_mask).reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
        is_split = (gains.max(axis=1) > 0) & (len(levels) < max_depth)
        left = 2 * np.cumsum(is_split) - 2
        ids = (
            np.full(num_nodes, tree_id),
            first_id + np.arange(num_nodes),
            np.where(is_split, first_id + num_nodes + left, -1),
        )
        columns = [
            *ids,
            feature,
            thresholds[feature, split_bin],
            gains.max(axis=1),
            *left_sums[:, :, 0, -1],
        ]
        levels.append(pa.table(columns, schema=NODE_SCHEMA))

        active = is_split[node_idx]
        node_idx, bins, sums = node_idx[active], bins[:, active], sums[:, active]
        node_idx = left[node_idx] + (
            bins[feature[node_idx], np.arange(len(node_idx))] > split_bin[node_idx]
        )
        first_id, num_nodes = first_id + num_nodes, 2 * int(is_split.sum())
    return pa.concat_tables(levels)


def _split_gains(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute the variance reduction of a split after each bin from cumulative sums; 0 if either side is empty."""
    right_rows = rows[..., -1:] - rows
    right_labels = labels[..., -1:] - labels
    mean_diff = labels / np.maximum(rows, 1) - right_labels / np.maximum(right_rows, 1)
    return rows * right_rows * (mean_diff / np.maximum(rows + right_rows, 1)) ** 2

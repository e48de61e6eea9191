"""Weighted MinHash LSH using improved consistent weighted sampling (Ioffe, 2010), with candidate verification."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.llm.tasks import run_offsets, positions_in_runs
from tabloom.llm.words import mix32, mix64, seeded_numbers

NO_BAND = 0
_SHINGLE_BATCH_SIZE = 256


class WeightedSet(NamedTuple):
    """The shingles a text shares with other texts, and their weights; ``total`` also includes its unique shingles."""

    shingles: np.ndarray
    weights: np.ndarray
    total: float

    @classmethod
    def read(cls, row: dict) -> WeightedSet:
        return cls(
            np.frombuffer(row["shingles"], np.uint32),
            np.frombuffer(row["weights"], np.float32),
            row["total"],
        )

    def prefix(self, min_overlap: float) -> np.ndarray:
        """Return the prefix-filter shingles: any set sharing ``min_overlap`` of the total weight has one of them."""
        suffix_weights = np.cumsum(self.weights[::-1], dtype=np.float64)[::-1]
        return self.shingles[suffix_weights >= min_overlap * self.total * (1 - 1e-6)]


@dataclass(frozen=True)
class LshBanding:
    """LSH banding of MinHash samples, each of which collides with probability equal to the weighted Jaccard similarity.

    With the defaults, a pair with similarity 0.8 collides in at least one band with probability above 0.999.
    """

    bands: int = 24
    rows: int = 6
    seed: int = DEFAULT_SEED

    @cached_property
    def _salts(self) -> np.ndarray:
        return seeded_numbers(6 * self.bands * self.rows, self.seed).reshape(6, -1)

    def samples(
        self, shingles: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected shingle's index and quantized log weight (``t`` in the paper) for each sample."""
        sample_ids = np.arange(self.bands * self.rows)
        min_log_a = np.full(len(sample_ids), np.inf)
        indices = np.zeros_like(sample_ids)
        steps = np.zeros_like(sample_ids)
        salts = self._salts[:5, :, None].astype(np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = slice(start, start + _SHINGLE_BATCH_SIZE)
            uniform = (
                (mix32(salts ^ shingles[batch]) >> 9).astype(np.float32) + 0.5
            ) / 2**23
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            t = np.floor(np.log(weights[batch]) / r + beta)
            log_a = np.log(c) - r * (t - beta + 1)
            best = log_a.argmin(axis=1)
            improved = log_a[sample_ids, best] < min_log_a
            min_idx = sample_ids[improved], best[improved]
            min_log_a[improved], indices[improved], steps[improved] = (
                log_a[min_idx],
                start + best[improved],
                t[min_idx],
            )
        return indices, steps

    def band_hashes(self, weighted_set: WeightedSet, unique_shingle: int) -> np.ndarray:
        """Compute one hash per band.

        Shingles unique to the text are sampled as a single placeholder, ``unique_shingle``, with their combined weight.
        A band that samples the placeholder cannot match any other text and is set to ``NO_BAND``.
        """
        unique_weight = max(
            weighted_set.total - weighted_set.weights.sum(dtype=np.float64), 1e-9
        )
        shingles = np.append(weighted_set.shingles, np.uint32(unique_shingle))
        indices, steps = self.samples(
            shingles, np.append(weighted_set.weights, np.float32(unique_weight))
        )
        signature = mix64(
            (steps.astype(np.uint64) << 32 | shingles[indices]) ^ self._salts[5]
        )
        hashes = signature.reshape(self.bands, self.rows).sum(axis=1).view(np.int64)
        return np.where(
            (indices == len(weighted_set.shingles))
            .reshape(self.bands, self.rows)
            .any(axis=1),
            NO_BAND,
            hashes,
        )


def merge_classes(
    sets: Sequence[WeightedSet],
    bands: np.ndarray,
    cluster_ids: np.ndarray,
    probes: Sequence[int],
    threshold: float,
) -> np.ndarray:
    """Merge each probe's cluster with those of all sets that share a band with it and meet the similarity threshold.

    A merged cluster takes the smallest of its ids. Sets already in the same cluster are not compared, so a group of
    duplicates costs one comparison per member.
    """
    sizes = np.array([len(weighted_set.shingles) for weighted_set in sets])
    offsets = run_offsets(sizes)
    totals = np.array([weighted_set.total for weighted_set in sets])
    weights = np.concatenate(
        [weighted_set.weights for weighted_set in sets], dtype=np.float64
    )
    vocabulary, shingles = np.unique(
        np.concatenate([weighted_set.shingles for weighted_set in sets]),
        return_inverse=True,
    )
    shared_totals = np.add.reduceat(weights, offsets[:-1])
    cluster_ids = cluster_ids.copy()
    pending = np.ones(len(sets), bool)
    probe_weights = np.zeros(len(vocabulary))

    def is_similar(
        overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= threshold * (totals[probe] + totals[candidates] - overlap)

    for probe in probes:
        pending[probe] = False
        candidates = np.flatnonzero(pending & (cluster_ids != cluster_ids[probe]))
        candidates = candidates[
            is_similar(
                np.minimum(shared_totals[candidates], shared_totals[probe]),
                probe,
                candidates,
            )
        ]
        candidates = candidates[
            ((bands[candidates] == bands[probe]) & (bands[probe] != NO_BAND)).any(
                axis=1
            )
        ]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_positions = np.repeat(
            offsets[candidates], sizes[candidates]
        ) + positions_in_runs(sizes[candidates])
        probe_weights[shingles[probe_slice]] = weights[probe_slice]
        overlaps = np.minimum(
            weights[candidate_positions], probe_weights[shingles[candidate_positions]]
        )
        probe_weights[shingles[probe_slice]] = 0
        matches = candidates[
            is_similar(
                np.add.reduceat(overlaps, run_offsets(sizes[candidates])[:-1]),
                probe,
                candidates,
            )
        ]
        ids_to_merge = np.append(cluster_ids[matches], cluster_ids[probe])
        cluster_ids[np.isin(cluster_ids, ids_to_merge)] = ids_to_merge.min()
    return cluster_ids

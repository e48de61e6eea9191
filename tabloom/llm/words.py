"""Vectorized word splitting, and 64-bit word and n-gram hashes that are deterministic across machines."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabloom.llm.tasks import run_offsets, positions_in_runs, unpack

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX64 = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# The multipliers of MurmurHash3's 32-bit finalizer.
_MIX32 = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX64[0]
    values = (values ^ (values >> 27)) * _MIX64[1]
    return values ^ (values >> 31)


def mix32(values: np.ndarray) -> np.ndarray:
    """Apply the bijective MurmurHash3 finalizer to unsigned 32-bit integers."""
    values = (values ^ (values >> 16)) * _MIX32[0]
    values = (values ^ (values >> 13)) * _MIX32[1]
    return values ^ (values >> 16)


def seeded_numbers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random 64-bit integers that depend only on the seed."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64 + np.uint64(seed)
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash non-empty strings of any length, eight bytes at a time."""
    data, offsets = unpack(strings, np.uint8)
    lengths = np.diff(offsets)
    chunk_counts = (lengths + 7) // 8
    chunk_indices = positions_in_runs(chunk_counts)
    remaining = np.repeat(lengths, chunk_counts) - 8 * chunk_indices
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    chunks = (
        uint64_view[np.repeat(offsets[1:], chunk_counts) - remaining]
        & _LOW_BYTES[np.minimum(remaining, 8)]
    )
    return np.add.reduceat(
        mix64(chunks + remaining.astype(np.uint64) * GOLDEN_RATIO_64),
        run_offsets(chunk_counts)[:-1],
    )


class Words:
    """The words of a batch of texts, split on ASCII whitespace and flattened into one array."""

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        non_empty = pc.binary_length(words).to_numpy() > 0
        self.strings = words if non_empty.all() else words.filter(non_empty)
        self.owners = np.repeat(
            np.arange(len(texts)), word_lists.value_lengths().to_numpy()
        )[non_empty]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_strings(self.strings)

    def stutters(self) -> np.ndarray:
        """Return a mask of the words that repeat the previous word in the same text."""
        is_repeat = np.zeros(len(self.owners), bool)
        is_repeat[1:] = (np.diff(self.hashes) == 0) & (np.diff(self.owners) == 0)
        return is_repeat

    def windows(
        self, ngram_size: int, word_ids: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every word n-gram that lies within a single text.

        ``word_ids`` holds the value to hash for each word and defaults to the word hashes.
        """
        word_ids = self.hashes if word_ids is None else word_ids
        num_ngrams = max(len(word_ids) - ngram_size + 1, 0)
        hashes = np.zeros(num_ngrams, np.uint64)
        for shift in range(ngram_size):
            hashes = hashes * GOLDEN_RATIO_64 + word_ids[shift : shift + num_ngrams]
        starts = np.flatnonzero(
            self.owners[:num_ngrams] == self.owners[ngram_size - 1 :]
        )
        return starts, mix64(hashes[starts])

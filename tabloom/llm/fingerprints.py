"""Order MinHash (Marçais et al., 2019): locality-sensitive fingerprints for edit distance.

Standard MinHash treats a text as a set of k-mers, so it ignores both repetition and ordering. Order MinHash treats
each occurrence of a k-mer as a distinct element. Each hash function selects several minimal elements, and the
corresponding signature slot is a hash of those k-mers in text order.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, lit, octet_length, sequence, substring

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.llm.corpus import sanitize_text
from tabloom.llm.tasks import make_text_udf
from tabloom.llm.words import mix32, seeded_numbers

SLOT_DIGITS = 8
_CELLS_AT_ONCE = 1 << 17
_UINT32_MAX = np.iinfo(np.uint32).max
_STEP = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class OrderMinHash:
    """A fingerprint scheme with ``slots`` hash functions, each selecting ``picks`` k-mers of ``k`` code points."""

    k: int = 8
    picks: int = 2
    slots: int = 64
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if not 1 <= self.picks <= self.k or self.slots < 1:
            raise ValueError(
                "A fingerprint needs a slot, and between 1 and k picks for each"
            )

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                self.signature(text).astype(">u4").tobytes().hex()
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    def signature(self, text: str) -> np.ndarray:
        kmers = self.kmers(text)
        positions, elements = self._numbered(kmers)
        batch_size = max(_CELLS_AT_ONCE // len(elements), 1)
        min_indices = [
            self._minimal(elements, self.multipliers[i : i + batch_size])
            for i in range(0, self.slots, batch_size)
        ]
        sorted_positions = np.sort(positions[np.hstack(min_indices)], axis=0)
        signature = self.multipliers
        for row in kmers[sorted_positions]:
            signature = mix32(signature * _STEP + row)
        return signature

    def kmers(self, text: str) -> np.ndarray:
        """Return k-mer hashes in order. Padding covers the ends evenly and gives an empty text ``k`` k-mers."""
        num_kmers = len(text) + self.k
        code_points = np.full(num_kmers + self.k - 1, _UINT32_MAX, np.uint32)
        code_points[self.k - 1 : num_kmers - 1] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
        hashes = code_points[:num_kmers].copy()
        for shift in range(1, self.k):
            hashes *= _STEP
            hashes += code_points[shift : shift + num_kmers]
        return mix32(hashes)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per slot, each defining a permutation of the already hashed elements."""
        return seeded_numbers(self.slots, self.seed).astype(np.uint32) | 1

    @staticmethod
    def _numbered(kmers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return text positions and, for each, a hash of its k-mer and that k-mer's occurrence number."""
        index = np.arange(len(kmers), dtype=np.uint32)
        sorted_keys = np.sort(kmers.astype(np.uint64) << 32 | index)
        kmers = (sorted_keys >> 32).astype(np.uint32)
        run_starts = index.copy()
        run_starts[1:] *= kmers[1:] != kmers[:-1]
        occurrence = index - np.maximum.accumulate(run_starts)
        return sorted_keys.astype(np.uint32), mix32(kmers + occurrence * _STEP)

    def _minimal(self, elements: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
        ranks = multipliers[:, None] * elements
        min_indices = np.empty((self.picks, len(multipliers)), np.int64)
        for row in min_indices:
            ranks.argmin(axis=1, out=row)
            ranks[np.arange(len(multipliers)), row] = _UINT32_MAX
        return min_indices


def add_fingerprints(
    docs: DataFrame,
    text: str = "text",
    name: str = "fingerprint",
    scheme: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add or replace the column ``name`` with the fingerprint of each full text, as eight hex digits per slot.

    Null texts are treated as empty. Identical texts get identical fingerprints, independent of other rows. All rows
    are preserved, including duplicates, and no shuffle is required.
    """
    return docs.withColumn(
        name,
        make_text_udf(docs.sparkSession, scheme.fingerprints, "string")(
            sanitize_text(text)
        ),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints from the same scheme, or null if either is null."""
    num_slots = (octet_length(left) / SLOT_DIGITS).cast("int")

    def get_slot(fingerprint: Column, index: Column) -> Column:
        return substring(
            fingerprint.cast("binary"), index * SLOT_DIGITS + 1, SLOT_DIGITS
        )

    def count_matches(acc: Column, index: Column) -> Column:
        return acc + (get_slot(left, index) == get_slot(right, index)).cast("int")

    return aggregate(sequence(lit(0), num_slots - 1), lit(0), count_matches) / num_slots

"""Find pairs of character multisets at edit distance one using PartEnum (Arasu, Ganti and Kaushik, 2006).

A multiset is a binary vector with one dimension per character and occurrence. A deletion changes one dimension and a
substitution changes two. The dimensions are split into partitions, and each partition into parts. Two vectors at
Hamming distance ``k`` differ in at most ``k // partitions`` parts of some partition, so they match on at least one
enumerated combination of its parts. Each such projection is a signature, so an equi-join on signatures has no false
negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from tabloom.operators.joins import grid_join
from tabloom.workspace import materialize

# Sums over a multiset's code points. For a pair of multisets, the differences in the first two sums identify the
# candidate substitution, and the checksum verifies that nothing else differs.
_SUMS = {
    "total": "{0}",
    "squares": "{0} * {0}",
    "checksum": "if({0} = 0, 0L, shiftright(xxhash64({0}), 32))",
}


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a similarity self-join on character multisets.

    Increasing ``parts`` produces more signatures and fewer false positives; increasing ``partitions`` does the
    opposite. Neither setting affects the result.
    """

    partitions: int = 1
    parts: int = 8

    def __post_init__(self) -> None:
        if self.partitions < 1 or self.parts <= 2 // self.partitions:
            raise ValueError("A signature must keep at least one part")

    def projections(self, distance: int) -> list[tuple[int, ...]]:
        """Return combinations of parts such that two vectors within Hamming ``distance`` match on at least one."""
        projection_size = self.parts - distance // self.partitions
        starts = range(0, self.partitions * self.parts, self.parts)
        return [
            combo
            for start in starts
            for combo in combinations(range(start, start + self.parts), projection_size)
        ]

    def exchanges(self, multisets: DataFrame) -> DataFrame:
        """Find every single-character substitution or deletion that turns one input multiset into another.

        The input ``letters`` must be distinct strings with their characters sorted by code point. Each output row has
        ``letters``, the ``removed`` character and the ``added`` character, which is empty for a deletion. Each pair
        appears once, keyed by the multiset from which the higher code point is removed.
        """
        vectors = materialize(self._describe(multisets))
        left_df = self._signed(vectors, size_before_deletion="size")
        right_df = self._signed(vectors, size_before_deletion="size + 1")
        right_df = right_df.selectExpr(
            "signature", *(f"{name} AS other_{name}" for name in _SUMS)
        )
        checksum = _SUMS["checksum"].format
        return (
            grid_join(left_df, right_df, ["signature"])
            .selectExpr(
                "letters", *(f"{name} - other_{name} AS {name}" for name in _SUMS)
            )
            .filter("total > 0")
            .selectExpr(
                "*", "shiftright(squares DIV greatest(total, 1) + total, 1) AS removed"
            )
            .selectExpr("letters", "checksum", "removed", "removed - total AS added")
            .filter(
                f"added >= 0 AND checksum = {checksum('removed')} - {checksum('added')}"
            )
            .select("letters", "removed", "added")
            .distinct()
            .selectExpr(
                "letters",
                *(
                    f"{_code_point_to_char(name)} AS {name}"
                    for name in ("removed", "added")
                ),
            )
        )

    def _describe(self, multisets: DataFrame) -> DataFrame:
        """Compute each vector's size, sums and per-part hashes. Code points are assigned to parts round-robin."""
        n_parts = self.partitions * self.parts
        sums = (
            f"aggregate(codes, 0L, (s, c) -> s + {term.format('c')}) AS {name}"
            for name, term in _SUMS.items()
        )
        hashes = (
            f"xxhash64(filter(codes, code -> code % {n_parts} = {i})) AS part_{i}"
            for i in range(n_parts)
        )
        codes_df = multisets.selectExpr(
            "letters",
            "transform(split(letters, ''), one -> bigint(ascii(one))) AS codes",
        )
        return codes_df.selectExpr("letters", "size(codes) AS size", *sums, *hashes)

    def _signed(self, vectors: DataFrame, size_before_deletion: str) -> DataFrame:
        """Explode each vector into one row per signature.

        Signatures include the multiset size, which a substitution preserves and a deletion reduces by one.
        """
        signature_specs = [("size", projection) for projection in self.projections(2)]
        signature_specs += [
            (size_before_deletion, projection) for projection in self.projections(1)
        ]
        signatures = ", ".join(
            f"xxhash64({index}, {size}, {', '.join(f'part_{part}' for part in projection)})"
            for index, (size, projection) in enumerate(signature_specs)
        )
        return vectors.selectExpr(
            "letters", *_SUMS, f"explode_outer(array({signatures})) AS signature"
        )


def _code_point_to_char(code_point: str) -> str:
    """Build SQL that converts a code point to a character, since Spark's ``chr`` only supports values up to 255."""
    return f"if({code_point} = 0, '', decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32'))"

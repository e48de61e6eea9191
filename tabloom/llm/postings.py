"""Build and intersect positional posting lists for a single corpus segment."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tabloom.llm.tasks import run_offsets, pack_binary, positions_in_runs, unpack

CANDIDATE_BATCH_SIZE = 1 << 19

# A term is a maximal run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = bytes(
    set(range(0x80)) - set((string.ascii_letters + string.digits).encode())
)
_IN_TERM = bytes(byte not in _SEPARATORS for byte in range(0x100))
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def split_terms(texts: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    """Tokenize each text into an ordered list of terms, lowercasing ASCII letters only."""
    data, bounds = unpack(texts, np.uint8)
    content = data.tobytes()
    in_term = np.frombuffer(content.translate(_IN_TERM), bool)
    continues_term = np.zeros(len(data) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[bounds] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    ends = np.flatnonzero(in_term & ~continues_term[1:])
    term_bytes = np.frombuffer(content.translate(None, _SEPARATORS).lower(), np.uint8)
    terms = pack_binary(term_bytes, run_offsets(ends + 1 - starts)).view(pa.string())
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, bounds), pa.int32()), terms
    )


def build_inverted_index(terms: pa.Array) -> dict[str, pa.Array]:
    """Return each distinct ``term`` with its frequency (``occurrences``) and delta-encoded positions (``gaps``)."""
    encoded = terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    counts = np.bincount(term_ids)
    positions = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids))).astype(
        np.uint32
    )
    bounds = run_offsets(counts)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[bounds[:-1]] = positions[bounds[:-1]]
    return {
        "term": encoded.dictionary,
        "occurrences": pa.array(counts),
        "gaps": pack_binary(gaps, bounds),
    }


class Phrases(NamedTuple):
    """Phrase queries stored as slices of ``terms``, given by start offsets (``firsts``) and ``lengths``.

    Each term is a posting list ID, or -1 if the term has no posting list.
    """

    terms: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray


class Occurrences(NamedTuple):
    """Phrase matches, each with a phrase ID and a half-open position range ``[start, end)``."""

    phrases: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class PostingLists:
    """A subset of a segment's posting lists, decoded into one sorted array of (list ID, position) keys."""

    def __init__(self, gaps: pa.Array | pa.ChunkedArray) -> None:
        deltas, self.bounds = unpack(gaps, np.uint32)
        sizes = np.diff(self.bounds)
        prefix_sums = run_offsets(deltas)
        base_keys = (np.arange(len(sizes)) << _POSITION_BITS) - prefix_sums[
            self.bounds[:-1]
        ]
        self.keys = np.append(
            prefix_sums[1:] + np.repeat(base_keys, sizes),
            (len(sizes) + 1) << _POSITION_BITS,
        )
        # List ID -1 maps to an empty list, for terms missing from the segment.
        self.sizes = np.append(sizes, 0)

    def seek(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first position at or after the given one, or a sentinel larger than any position."""
        base_keys = list_ids << _POSITION_BITS
        return (
            self.keys[np.searchsorted(self.keys, base_keys + np.maximum(positions, 0))]
            - base_keys
        )

    def find(self, phrases: Phrases, slop: int) -> Iterator[Occurrences]:
        """Yield batches of matches where a phrase's terms appear in order with at most ``slop`` intervening terms.

        Candidate starts are the rarest term's positions minus its offset in the phrase. They are filtered against the
        other offset-adjusted lists in ascending order of frequency, so common terms are probed for few candidates.
        """
        offsets = np.minimum(
            np.arange(phrases.lengths.max(initial=1)), phrases.lengths[:, None] - 1
        )
        sizes = self.sizes[phrases.terms[phrases.firsts[:, None] + offsets]]
        offsets = np.take_along_axis(
            offsets, np.argsort(sizes, axis=1, kind="stable"), axis=1
        )
        list_ids = phrases.terms[phrases.firsts[:, None] + offsets]
        counts = sizes.min(axis=1)
        split_points = (
            np.flatnonzero(np.diff(run_offsets(counts)[:-1] // CANDIDATE_BATCH_SIZE))
            + 1
        )
        for batch in np.split(np.arange(len(counts)), split_points):
            phrase_id = np.repeat(batch, counts[batch])
            anchors = (
                self.keys[
                    self.bounds[list_ids[phrase_id, 0]]
                    + positions_in_runs(counts[batch])
                ]
                & _POSITION_MASK
            )
            start = anchors - offsets[phrase_id, 0]
            for rank in range(1, offsets.shape[1]):
                expected = start + offsets[phrase_id, rank]
                is_match = (
                    self.seek(list_ids[phrase_id, rank], expected - slop)
                    <= expected + slop
                )
                phrase_id = phrase_id[is_match]
                start = start[is_match]
            if slop:
                yield self._in_order(phrases, phrase_id, start, slop)
            else:
                yield Occurrences(phrase_id, start, start + phrases.lengths[phrase_id])

    def _in_order(
        self, phrases: Phrases, phrase_id: np.ndarray, max_start: np.ndarray, slop: int
    ) -> Occurrences:
        """Verify term order from every start within the slop, greedily matching each term's earliest position."""
        keys = np.unique(
            phrase_id[:, None] << _POSITION_BITS
            | np.maximum(max_start[:, None] - np.arange(slop + 1), 0)
        )
        phrase_id = keys >> _POSITION_BITS
        start = keys & _POSITION_MASK
        end = start.copy()
        for offset in range(phrases.lengths.max(initial=0)):
            active = offset < phrases.lengths[phrase_id]
            end[active] = (
                self.seek(
                    phrases.terms[phrases.firsts[phrase_id[active]] + offset],
                    end[active],
                )
                + 1
            )
            within_slop = end - start <= offset + 1 + (slop if offset else 0)
            phrase_id = phrase_id[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        return Occurrences(phrase_id, start, end)

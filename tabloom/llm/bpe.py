"""Byte-level BPE implemented as a tree reduction.

Encodings form a monoid: the encoding of ``x + y`` can be derived from those of ``x`` and ``y`` by re-encoding their
boundary. Each text is recursively halved into short leaves, and adjacent spans are joined bottom-up. A join re-encodes
a window around the boundary, doubling it until everything outside is provably unchanged. This happens at two levels:

* Between *pieces*, the matches of the pre-tokenization pattern. The pattern has no lookbehind, so once a match starts
  at the same offset as an original match, all subsequent matches and their tokens are unchanged.
* Between the *tokens* of one long piece. A token sequence is the valid encoding of its bytes if and only if every
  adjacent pair is (Berglund and van der Merwe, 2023). If a window's first and last tokens are unchanged, every
  pair was either already valid or has just been recomputed.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate, chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tabloom.llm.corpus import sanitize_text
from tabloom.llm.merges import MergeTable, read_ranks
from tabloom.llm.tasks import (
    run_offsets,
    prepare_workers,
    iter_slices,
    make_text_udf,
    unpack,
)

# The pre-tokenization pattern that the rank files were trained with.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16. The regex package supports them, but tiktoken does not yet.
NEWER_UNICODE_CHARS = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F"
)
_NEWER_UNICODE_PATTERN = regex.compile(f"[{NEWER_UNICODE_CHARS}]")
_NON_LATIN_1 = re.compile(r"[^\x00-\xFF]")
# A match depends on at most two characters of lookahead, so appending text can change only the last two pieces.
BOUNDARY_PIECES = 2
LEAF_CHARS = 1024
LEAF_BYTES = 32
MAX_CACHED_PIECES = 1 << 17
MAX_BATCH_BYTES = 1 << 18


def split(text: str) -> list[str]:
    """Pre-tokenize text into pieces, treating ``NEWER_UNICODE_CHARS`` as unassigned code points to match tiktoken."""
    if not (_NON_LATIN_1.search(text) and _NEWER_UNICODE_PATTERN.search(text)):
        return PRETOKENIZE_PATTERN.findall(text, concurrent=False)
    offsets = accumulate(
        map(
            len, PRETOKENIZE_PATTERN.findall(_NEWER_UNICODE_PATTERN.sub("\uffff", text))
        ),
        initial=0,
    )
    return [text[start:end] for start, end in pairwise(offsets)]


class EncodedSpan(NamedTuple):
    """An independently encoded span of text: its pieces and each piece's token ids, packed as 32-bit integers."""

    pieces: list[str]
    ids: list[bytes]


class TreeCodec:
    """BPE encoder and decoder backed by a table of merge ranks."""

    def __init__(
        self,
        ranks: dict[bytes, int],
        leaf_chars: int = LEAF_CHARS,
        leaf_bytes: int = LEAF_BYTES,
    ):
        self._ranks = ranks
        self._leaf_chars = leaf_chars
        self._leaf_bytes = leaf_bytes
        self._merges = MergeTable(ranks)
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._known: dict[str, bytearray] = defaultdict(bytearray)

    def encode(self, texts: Sequence[str]) -> list[EncodedSpan]:
        """Encode the leaves of all texts, then reduce each text's tree.

        Each uncached piece gets an empty token id buffer, and these buffers are then filled in a single batch.
        """
        if len(self._known) > MAX_CACHED_PIECES:
            self._known.clear()
        initial_cache_size = len(self._known)
        trees = [list(self._leaves(text)) for text in texts]
        self._fill(
            islice(reversed(self._known.items()), len(self._known) - initial_cache_size)
        )
        return [self._complete(self._reduce(leaves)) for leaves in trees]

    def join(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        """Return the encoding of two concatenated spans. The empty span is the identity element."""
        return self._complete(self._join_pieces(left, right))

    def _complete(self, encoded: EncodedSpan) -> EncodedSpan:
        if all(encoded.ids):
            return encoded
        return EncodedSpan(
            encoded.pieces,
            [ids or self._encode_piece(piece.encode()) for piece, ids in zip(*encoded)],
        )

    def _join_pieces(self, left: EncodedSpan, right: EncodedSpan) -> EncodedSpan:
        end = 2 * BOUNDARY_PIECES
        while True:
            window = split("".join(left.pieces[-BOUNDARY_PIECES:] + right.pieces[:end]))
            if (
                end >= len(right.pieces)
                or window[-BOUNDARY_PIECES:]
                == right.pieces[end - BOUNDARY_PIECES : end]
            ):
                return EncodedSpan(
                    left.pieces[:-BOUNDARY_PIECES] + window + right.pieces[end:],
                    left.ids[:-BOUNDARY_PIECES]
                    + list(map(self._piece_ids, window))
                    + right.ids[end:],
                )
            end *= 2

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode token ids to bytes. Raises ``KeyError`` if an id is not in the vocabulary."""
        if len(ids) <= self._leaf_chars:
            return b"".join(map(self._tokens.__getitem__, ids.tolist()))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def _leaves(self, text: str) -> Iterator[EncodedSpan]:
        if len(text) <= self._leaf_chars:
            pieces = split(text)
            yield EncodedSpan(pieces, list(map(self._known.__getitem__, pieces)))
        else:
            yield from self._leaves(text[: len(text) // 2])
            yield from self._leaves(text[len(text) // 2 :])

    def _reduce(self, leaves: list[EncodedSpan]) -> EncodedSpan:
        middle = len(leaves) // 2
        return (
            self._join_pieces(
                self._reduce(leaves[:middle]), self._reduce(leaves[middle:])
            )
            if middle
            else leaves[0]
        )

    def _fill(self, buffers: Iterable[tuple[str, bytearray]]) -> None:
        short_pieces, short_buffers = [], []
        for piece, buffer in buffers:
            if len(data := piece.encode()) > self._leaf_bytes or data in self._ranks:
                buffer += self._encode_piece(data)
            else:
                short_pieces.append(data)
                short_buffers.append(buffer)
        for buffer, ids in zip(short_buffers, self._merges.merge_many(short_pieces)):
            buffer += ids

    def _piece_ids(self, piece: str) -> bytes:
        """Return a piece's token ids, or an empty placeholder if the piece is longer than a leaf.

        A long piece may grow at every level of the tree, so it is encoded only once, at the root.
        """
        if len(piece) > self._leaf_chars:
            return b""
        return self._known.get(piece) or self._encode_piece(piece.encode())

    def _encode_piece(self, data: bytes) -> bytes:
        tokens = [data] if data in self._ranks else self._tokenize(data)
        return array("i", [self._ranks[token] for token in tokens]).tobytes()

    def _tokenize(self, data: bytes) -> list[bytes]:
        if len(data) <= self._leaf_bytes:
            return self._merges.merge_one(data)
        middle = len(data) // 2
        return self._join_tokens(
            self._tokenize(data[:middle]), self._tokenize(data[middle:])
        )

    def _join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Join two token sequences within a piece by re-encoding their boundary.

        The window expands to the left until its first token is unchanged. If its last token changes, its right edge
        becomes the next boundary, so a change that propagates through a long run of one character takes linear time.
        """
        right_offset = 0
        while right_offset < len(right):
            radius = 2
            while True:
                window = left[-radius:] + right[right_offset : right_offset + radius]
                reencoded = self._merges.merge_one(b"".join(window))
                if radius >= len(left) or reencoded[0] == window[0]:
                    break
                radius *= 2
            left[-radius:] = reencoded
            right_offset += radius
            if reencoded[-1] == window[-1]:
                break
        return left + right[right_offset:]


def encode_texts(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``ids`` column with each full text's token ids. Special tokens are treated as plain text.

    Null or empty texts produce an empty array. All rows are preserved, including duplicates, and empty input
    produces empty output. No shuffle is required, and run time is roughly linear in text length.
    """
    encode_udf = make_text_udf(
        docs.sparkSession, partial(_encode_batch, ranks_path), "array<int>"
    )
    return docs.withColumn("ids", encode_udf(sanitize_text(text_column)))


def decode_ids(
    encoded_df: DataFrame, ranks_path: str, ids_column: str = "ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the decoded bytes. Truncated sequences may not be valid UTF-8.

    A null or empty array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    prepare_workers(encoded_df.sparkSession)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = run_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        return pa.array(
            [
                _decode(ranks_path, flat_ids[start:end])
                for start, end in pairwise(offsets)
            ],
            pa.binary(),
        )

    return encoded_df.withColumn(
        "decoded", arrow_udf(decode_batch, "binary")(ids_column)
    )


@cache
def _load_codec(ranks_path: str) -> TreeCodec:
    return TreeCodec(read_ranks(ranks_path))


def _encode_batch(ranks_path: str, texts: pa.Array) -> pa.Array:
    encodings = (
        _load_codec(ranks_path).encode(texts[rows].to_pylist())
        for rows in iter_slices(texts, MAX_BATCH_BYTES)
    )
    packed = [b"".join(encoded.ids) for encoded in chain.from_iterable(encodings)]
    ids, offsets = unpack(pa.array(packed, pa.binary()), np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def _decode(ranks_path: str, ids: np.ndarray) -> bytes | None:
    try:
        return _load_codec(ranks_path).decode(ids)
    except KeyError:
        return None

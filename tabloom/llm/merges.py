"""Byte-pair encoding (BPE) of short strings: merge the leftmost lowest-ranked pair until no ranked pair remains."""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np

from tabloom.llm.tasks import run_offsets, pack_binary, positions_in_runs

_NO_TOKEN = -1
_NO_MERGE = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file. Each line holds a Base64-encoded token and its rank, which is also its token id."""
    with open(path, "rb") as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }


class MergeTable:
    """BPE merge rules derived from a rank table, which must contain every single-byte token."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = sorted(
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        )
        self._pairs, self._pair_ranks = np.array(
            [*pairs, (2**63 - 1, _NO_MERGE)]
        ).T.copy()
        self._byte_pair_ranks = self._rank_pairs(
            self._byte_ids[:, None], self._byte_ids
        )

    def merge_one(self, data: bytes) -> list[bytes]:
        get_rank = self._ranks.get
        tokens = [data[index : index + 1] for index in range(len(data))]
        ranks = [
            get_rank(data[index : index + 2], _NO_MERGE)
            for index in range(len(data) - 1)
        ]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            tokens[index] += tokens.pop(index + 1)
            del ranks[index]
            if index:
                ranks[index - 1] = get_rank(
                    tokens[index - 1] + tokens[index], _NO_MERGE
                )
            if index < len(ranks):
                ranks[index] = get_rank(tokens[index] + tokens[index + 1], _NO_MERGE)
        return tokens

    def merge_many(self, strings: Sequence[bytes]) -> list[bytes]:
        """Return each string's token ids as packed 32-bit integers. Each merge step is vectorized across all strings.

        Each string is a row of cells padded at both ends, and its tokens form a linked list over those cells.
        """
        data = np.frombuffer(b"".join(strings), np.uint8)
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        rows, width = np.arange(len(strings)), lengths.max(initial=0) + 2
        cells = np.repeat(rows * width + 1, lengths) + positions_in_runs(lengths)
        tokens, ranks = (
            np.full(len(rows) * width, sentinel, np.int32)
            for sentinel in (_NO_TOKEN, _NO_MERGE)
        )
        tokens[cells] = self._byte_ids[data]
        ranks[cells[:-1]] = np.where(
            np.diff(cells) == 1, self._byte_pair_ranks[data[:-1], data[1:]], _NO_MERGE
        )
        prev_index, next_index = (
            np.arange(step, len(tokens) + step, dtype=np.int32) for step in (-1, 1)
        )
        while len(rows):
            min_rank_cells = rows * width + ranks.reshape(-1, width).take(
                rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[min_rank_cells] != _NO_MERGE
            rows, left = rows[can_merge], min_rank_cells[can_merge]
            right = next_index[left]
            tokens[left], tokens[right], ranks[right] = (
                ranks[left],
                _NO_TOKEN,
                _NO_MERGE,
            )
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for pair_start in (prev_index[left], left):
                ranks[pair_start] = self._rank_pairs(
                    tokens[pair_start], tokens[next_index[pair_start]]
                )
        has_token = tokens != _NO_TOKEN
        packed = pack_binary(
            tokens[has_token], run_offsets(has_token.reshape(-1, width).sum(axis=1))
        )
        return packed.to_numpy(zero_copy_only=False).tolist()

    def _rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_MERGE
        )

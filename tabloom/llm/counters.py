"""Corpus-wide counts of hashed items, computed by shuffling packed request and response rows.

Each *sender* range-partitions its sorted hashes and emits one request row per range. The *counter* (reducer) for a
range sums the counts it receives and responds to each row with the totals in request order, so even a hot key reaches
its counter only once per sender.

The number of counters scales with the number of senders, so an all-to-all exchange would need a quadratic number of
rows. Each sender is therefore limited to ``max_fan_out`` ranges. Above that limit, *relays* merge the requests of
adjacent senders for one range and split it into subranges, as in a butterfly network, and responses follow the reverse
path. Each relay and counter holds about as much data as one or two senders, and the totals do not depend on the number
of levels.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabloom.llm.tasks import run_offsets, pack_binary, unpack

# Each relay level reshuffles every item, which is only worthwhile once rows would shrink to a few dozen items.
MAX_FAN_OUT = 8192
SENDERS_PER_COUNTER = 2
SENDERS_PER_TASK = 64
REQUEST_SCHEMA = "range bigint, sender bigint, hashes binary, counts binary"
_RESPONSE_SCHEMA = "range bigint, sender bigint, counts binary"
# Number of low-order hash bytes a counter uses to distinguish the roughly one million items within its range.
_COUNTED_BYTES = 5


@dataclass(frozen=True)
class ShuffleCounter:
    """Routes ``senders`` to counters in ``levels`` shuffles, each splitting a hash range into ``fan_out`` subranges."""

    senders: int
    fan_out: int
    levels: int

    @classmethod
    def for_senders(
        cls, num_senders: int, max_fan_out: int = MAX_FAN_OUT
    ) -> ShuffleCounter:
        """Create an instance with the fewest levels needed to reach enough counters, using a uniform fan-out."""
        if max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2")
        num_counters = math.ceil(num_senders / SENDERS_PER_COUNTER)
        levels = next(
            levels for levels in count(1) if max_fan_out**levels >= num_counters
        )
        return cls(
            num_senders,
            next(fan_out for fan_out in count(1) if fan_out**levels >= num_counters),
            levels,
        )

    def ask(
        self, sender_id: int, hashes: np.ndarray, counts: np.ndarray, level: int = 1
    ) -> pa.Table:
        """Build the ``REQUEST_SCHEMA`` rows for one sender.

        ``sender_id`` is zero-based, and ``hashes`` must be distinct 64-bit values in ascending order.
        """
        ranges, sizes = np.unique(
            (hashes >> 32) * self.fan_out**level >> 32, return_counts=True
        )
        offsets = run_offsets(sizes)
        width = self._hash_bytes(level)
        low_bytes = np.ascontiguousarray(
            hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
        )
        return pa.table(
            {
                "range": ranges.astype(np.int64),
                "sender": np.full(len(ranges), sender_id, np.int64),
                "hashes": pack_binary(low_bytes.view(f"V{width}"), offsets),
                "counts": pack_binary(counts.astype(np.float32), offsets),
            }
        )

    def answer(self, requests_df: DataFrame, level: int = 1) -> DataFrame:
        """Return a ``(range, sender, counts)`` row per request, where ``counts`` holds the totals over all senders."""

        def aggregate_counts(requests: pa.Table) -> pa.Table:
            _, inverse, counts, offsets = self._merge(requests, level)
            return _build_responses(requests, counts[inverse], offsets)

        def relay_requests(requests: pa.Table) -> pa.Table:
            hashes, _, counts, _ = self._merge(requests, level)
            return self.ask(requests["relay"][0].as_py(), hashes, counts, level + 1)

        def relay_responses(requests: pa.Table, responses: pa.Table) -> pa.Table:
            _, inverse, _, offsets = self._merge(requests, level)
            return _build_responses(requests, self.totals(responses)[inverse], offsets)

        if level == self.levels:
            return (
                self.deal(requests_df, "range")
                .groupBy("range")
                .applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
            )
        with_relay_df = requests_df.withColumn(
            "relay", expr(f"sender DIV {self.fan_out}")
        )
        relays = self.deal(with_relay_df, "range", "relay").groupBy("range", "relay")
        responses_df = self.answer(
            relays.applyInArrow(relay_requests, REQUEST_SCHEMA), level + 1
        )
        routed_df = self.deal(
            responses_df.withColumn("wider", expr(f"range DIV {self.fan_out}")),
            "wider",
            "sender",
        )
        return relays.cogroup(routed_df.groupBy("wider", "sender")).applyInArrow(
            relay_responses, _RESPONSE_SCHEMA
        )

    @staticmethod
    def totals(responses: pa.Table) -> np.ndarray:
        """Return the total counts for one sender's hashes, in request order."""
        return unpack(responses.sort_by("range")["counts"], np.float32)[0]

    def deal(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition by ``keys``, using more partitions than the session default if the sender count requires it."""
        num_partitions = math.ceil(self.senders / SENDERS_PER_TASK)
        if num_partitions > int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        ):
            return df.repartition(num_partitions, *keys)
        return df.repartition(*keys)

    def _hash_bytes(self, level: int) -> int:
        """Return the hash width in bytes at ``level``. Relays need full hashes to split their range further."""
        return _COUNTED_BYTES if level == self.levels else 8

    def _merge(
        self, batch: pa.Table, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct hashes, inverse indices, summed counts and row offsets for a batch of requests."""
        width = self._hash_bytes(level)
        raw_hashes, offsets = unpack(batch["hashes"], f"V{width}")
        padded = np.pad(
            raw_hashes.view(np.uint8).reshape(-1, width), ((0, 0), (0, 8 - width))
        )
        hashes, inverse = np.unique(padded.view("<u8").ravel(), return_inverse=True)
        return (
            hashes,
            inverse,
            np.bincount(inverse, unpack(batch["counts"], np.float32)[0]).astype(
                np.float32
            ),
            offsets,
        )


def _build_responses(
    requests: pa.Table, totals: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return requests.select(["range", "sender"]).append_column(
        "counts", pack_binary(totals, offsets)
    )

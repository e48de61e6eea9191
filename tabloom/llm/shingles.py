"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

One row per shingle would shuffle many times the corpus size. Instead, distinct texts are hash-partitioned into blocks.
Each block counts its shingles locally, and a ``ShuffleCounter`` aggregates the counts using packed rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tabloom.llm.counters import MAX_FAN_OUT, REQUEST_SCHEMA, ShuffleCounter
from tabloom.llm.tasks import (
    run_offsets,
    pack_binary,
    positions_in_runs,
    prepare_workers,
)
from tabloom.llm.words import GOLDEN_RATIO_64, Words, mix64

BLOCK_BYTES = 3 << 20


class _Postings(NamedTuple):
    """A block's sorted distinct shingle hashes, and the term frequency of each (shingle, text) pair."""

    hashes: np.ndarray
    shingle: np.ndarray
    owner: np.ndarray
    times: np.ndarray


@dataclass(frozen=True)
class ShingleWeights:
    """TF-IDF weighting for shingles of ``width`` consecutive lowercase words; a shorter text is a single shingle.

    The weight is ``(1 + ln tf) * (1 - ln(df / N + rare_share))``. Shingles in far less than ``rare_share`` of the
    ``N`` distinct texts all get about the same weight, so a near-duplicate cluster does not down-weight its shared
    shingles, and similarity scores do not drift as the corpus grows.
    """

    width: int = 5
    rare_share: float = 0.01
    block_bytes: int = BLOCK_BYTES
    max_fan_out: int = MAX_FAN_OUT

    def weigh(
        self,
        texts: DataFrame,
        text_count: int,
        text_bytes: int,
        min_shared: float,
        compute_bands: Callable[[pa.Table], pa.Array],
    ) -> DataFrame:
        """Build weighted shingle sets from ``(key, text)`` rows, given the count and size of the distinct texts.

        ``shingles`` and ``weights`` are packed arrays covering the shingles shared with any other text, in a global
        rarest-first order. Shingles unique to a text only contribute to ``total``. ``commonness`` is highest for the
        source text of a near-duplicate cluster. Texts that share less than ``min_shared`` of their weight cannot reach
        that similarity with any other text and are dropped. ``compute_bands`` produces ``bands`` while the block is in
        memory, which avoids a second Python worker per task.
        """
        prepare_workers(texts.sparkSession)
        block_count = max(math.ceil(text_bytes / self.block_bytes), 1)
        counter = ShuffleCounter.for_senders(block_count, self.max_fan_out)

        def build_requests(block: pa.Table) -> pa.Table:
            postings = self._postings(block)
            return counter.ask(
                block["block"][0].as_py(),
                postings.hashes,
                np.bincount(postings.shingle),
            )

        def build_weighted_sets(block: pa.Table, responses: pa.Table) -> pa.Table:
            sets = self._weighted_sets(
                block, counter.totals(responses), text_count, min_shared
            )
            return sets.append_column("bands", compute_bands(sets))

        bucketed_texts = (
            texts.select("key", "text")
            .mapInArrow(_deduplicate_partition, "key binary, text string")
            .withColumn("block", pmod(xxhash64("key"), lit(block_count)))
        )
        blocks = (
            counter.deal(bucketed_texts, "block")
            .dropDuplicates(["block", "key"])
            .groupBy("block")
        )
        responses = counter.deal(
            counter.answer(blocks.applyInArrow(build_requests, REQUEST_SCHEMA)),
            "sender",
        )
        return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
            build_weighted_sets,
            "key binary, shingles binary, weights binary, total double, commonness double, bands array<bigint>",
        )

    def _postings(self, block: pa.Table) -> _Postings:
        words = Words(pc.utf8_lower(block["text"].combine_chunks()))
        starts, hashes = words.windows(self.width)
        short_idx = np.flatnonzero(words.counts < self.width)
        in_short = (words.counts < self.width)[words.owners]
        text_hashes = np.zeros(len(words.counts), np.uint64)
        positions = positions_in_runs(words.counts[short_idx]).astype(np.uint64)
        np.add.at(
            text_hashes,
            words.owners[in_short],
            mix64(words.hashes[in_short] + positions * GOLDEN_RATIO_64),
        )

        unique_hashes, shingle_idx = np.unique(
            np.concatenate([hashes, text_hashes[short_idx]]), return_inverse=True
        )
        pairs, term_freq = np.unique(
            np.concatenate([words.owners[starts], short_idx]) << 32 | shingle_idx,
            return_counts=True,
        )
        return _Postings(unique_hashes, pairs & 0xFFFFFFFF, pairs >> 32, term_freq)

    def _weighted_sets(
        self,
        block: pa.Table,
        frequencies: np.ndarray,
        text_count: int,
        min_shared: float,
    ) -> pa.Table:
        hashes, shingle_idx, text_idx, term_freq = self._postings(block)
        doc_freq = frequencies[shingle_idx].astype(np.float64)
        weights = (
            (1 + np.log(term_freq))
            * (1 - np.log(doc_freq / text_count + self.rare_share))
        ).astype(np.float32)
        total_weight = np.bincount(text_idx, weights)
        eligible = (
            np.bincount(text_idx, weights * (doc_freq > 1)) >= min_shared * total_weight
        )
        shared_idx = np.flatnonzero(eligible[text_idx] & (doc_freq > 1))
        shared_idx = shared_idx[
            np.lexsort((doc_freq[shared_idx], text_idx[shared_idx]))
        ]
        offsets = run_offsets(
            np.bincount(text_idx[shared_idx], minlength=len(total_weight))[eligible]
        )
        return pa.table(
            {
                "key": block["key"].filter(eligible),
                "shingles": pack_binary(
                    hashes[shingle_idx[shared_idx]].astype(np.uint32), offsets
                ),
                "weights": pack_binary(weights[shared_idx], offsets),
                "total": total_weight[eligible],
                "commonness": (
                    np.bincount(text_idx, np.log(doc_freq)) / np.bincount(text_idx)
                )[eligible],
            }
        )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts by ``key`` within a partition."""
    seen: set[bytes] = set()
    for batch in batches:
        unseen_rows = {
            key: row
            for row, key in enumerate(batch["key"].to_pylist())
            if key not in seen
        }
        seen.update(unseen_rows)
        yield batch.take(pa.array(unseen_rows.values(), pa.int64()))

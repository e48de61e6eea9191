"""Pack documents into training sequences without splitting any document that fits in one sequence.

Spark tokenizes and chunks the documents and counts the pieces of each length. Bin packing uses only that histogram. The
resulting plan, whose size depends only on the capacity, is joined back to the pieces by rank.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from tabloom.llm.corpus import unnest_input_columns, nest_input_columns, sanitize_text
from tabloom.llm.linear_grouping import GROUPS, LARGE_SHARE, BinGroup, plan_bins
from tabloom.llm.tasks import run_offsets, pack_binary, positions_in_runs, make_text_udf
from tabloom.llm.word_tokenizer import ID_TYPE, WordTokenizer
from tabloom.operators.ordering import number_rows
from tabloom.sources.tables import create_local_df
from tabloom.workspace import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 0

_PLACEMENT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result every ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Other
    columns are ignored. A null or empty text produces one piece containing only ``end_id``, a null id stays null, and
    duplicate rows produce duplicate pieces.
    """
    chunk_fn = partial(_chunk_batch, tokenizer_path, capacity, end_id)
    pieces = make_text_udf(docs.sparkSession, chunk_fn, "array<binary>")(
        sanitize_text()
    )
    return docs.select("doc_id", posexplode(pieces).alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        expr(f"octet_length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    large_share: float = LARGE_SHARE,
    num_groups: int = GROUPS,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Both are zero-based and leave no gaps.

    Pieces of equal length are placed in ``doc_id``, ``piece`` order, and duplicate rows are placed separately. A length
    that is null or outside 1 to ``capacity`` raises an error. Empty input produces no sequences.
    """
    sort_keys = {name: col(name) for name in ("length", "doc_id", "piece")}
    materialized = materialize(nest_input_columns(pieces, **sort_keys))
    histogram = dict(materialized.groupBy(coalesce("length", lit(0))).count().collect())
    placements = create_local_df(
        pieces.sparkSession,
        _places(plan_bins(histogram, capacity, large_share, num_groups)),
        _PLACEMENT_SCHEMA,
    )
    packed = (
        number_rows(materialized, "rank", list(sort_keys), first=0)
        .rows.join(broadcast(placements), "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div each")
        )
        .withColumn(
            "offset", expr("first_offset + (rank - first_rank) % each * length")
        )
    )
    return unnest_input_columns(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, and its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    grouped = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "doc_id", "ids")))
    )
    return grouped.toDF("sequence_id", "parts").selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> joined || ids) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


@cache
def _load_word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def _chunk_batch(
    tokenizer_path: str, capacity: int, end_id: int, texts: pa.Array
) -> pa.Array:
    ids, offsets = _load_word_tokenizer(tokenizer_path).encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    counts = -(-np.diff(offsets) // capacity)
    starts = np.repeat(offsets[:-1], counts) + capacity * positions_in_runs(counts)
    return pa.ListArray.from_arrays(
        pa.array(run_offsets(counts), pa.int32()),
        pack_binary(ids, np.append(starts, len(ids))),
    )


def _places(plan: list[BinGroup]) -> Iterator[tuple[int, ...]]:
    """Yield one placement row per bin group and piece length, assigning rank ranges in order of length."""
    placements, first_sequence = [], 0
    for lengths, num_bins in plan:
        offset = 0
        for length, pieces_per_bin in Counter(lengths).items():
            placements.append(
                (
                    length,
                    num_bins * pieces_per_bin,
                    pieces_per_bin,
                    first_sequence,
                    offset,
                )
            )
            offset += length * pieces_per_bin
        first_sequence += num_bins
    rank = 0
    for length, num_pieces, *position in sorted(placements):
        yield length, rank, rank + num_pieces, *position
        rank += num_pieces

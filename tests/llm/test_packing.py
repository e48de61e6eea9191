import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabloom.llm import queries
from tabloom.llm.corpus import get_tokenizer_path
from tabloom.llm.linear_grouping import best_fit_decreasing, plan_bins
from tabloom.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from tabloom.llm.word_tokenizer import WordTokenizer
from tests.llm.samples import EDGE_CASE_DOCS
from tests.support import assert_same_rows, collect_rows, read_table_rows

TOKENIZER_PATH = get_tokenizer_path(queries.WORD_TOKENIZER)
TOKENIZER = Tokenizer.from_file(TOKENIZER_PATH)
SMALL_CACHE_TOKENIZER = WordTokenizer(TOKENIZER_PATH, slots=8, room=16)
FRAGMENTS = [
    *" \n\xa0\x1c\0",
    *"It's ' ΟΔΟΣ İ \u0301 e é 12 . !? # <|endoftext|> <|ENDOFTEXT|> 😀".split(),
]


def reference_chunks(docs):
    for doc_id, text in docs:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            chunk = np.array(ids[start : start + 2048], "<u4")
            yield {
                "doc_id": doc_id,
                "piece": piece,
                "start": start,
                "length": len(chunk),
                "ids": chunk.tobytes(),
            }


def sequence_lengths(packed_rows):
    """Return the token count per sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(packed_rows, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    assert (
        sorted(lengths) == list(range(len(lengths))) and max(lengths.values()) <= 2048
    )
    return lengths


def count_bins(plan):
    return sum(bins.count for bins in plan)


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    ids, offsets = SMALL_CACHE_TOKENIZER.encode(pa.array(texts))
    expected = [TOKENIZER.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_case_and_whitespace_preserving_tokenizer_encodes_full_texts():
    path = get_tokenizer_path("byte_bpe_50k.json")
    text = "Keep  THIS,\nplease."
    cased_tokenizer = WordTokenizer(path)
    assert SMALL_CACHE_TOKENIZER.by_words and not cased_tokenizer.by_words
    assert (
        cased_tokenizer.encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_file(path).encode(text).ids
    )


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_bins_assigns_each_item_once_within_capacity(histogram, groups):
    assigned = Counter()
    for lengths, count in plan_bins(histogram, 40, groups=groups):
        assert 0 < sum(lengths) <= 40 and count > 0
        assigned.update(
            {length: per_bin * count for length, per_bin in Counter(lengths).items()}
        )
    assert assigned == histogram


def test_plan_bins_uses_fewer_bins_than_best_fit_decreasing():
    histogram = {40: 600, 30: 1200}
    assert (
        count_bins(plan_bins(histogram, 100, groups=3)),
        count_bins(best_fit_decreasing(histogram, 100)),
    ) == (600, 700)


def test_packing_and_assembly_preserve_tokens_of_edge_case_rows(odd_docs, no_docs):
    packed = pack_pieces(
        tokenize_and_chunk(odd_docs, TOKENIZER_PATH).selectExpr(
            "*", "'extra' AS rank", "'extra' AS offset"
        )
    )
    assert_same_rows(
        packed.drop("sequence_id", "offset", "rank"),
        list(reference_chunks(EDGE_CASE_DOCS)),
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_rows(assemble_sequences(packed))
    }
    assert {
        seq_id: len(ids) // 4 for seq_id, ids in sequences.items()
    } == sequence_lengths(collect_rows(packed))
    assert all(
        sequences[row["sequence_id"]].startswith(row["ids"], 4 * row["offset"])
        for row in collect_rows(packed)
    )
    assert not collect_rows(pack_pieces(tokenize_and_chunk(no_docs, TOKENIZER_PATH)))


@pytest.mark.parametrize("length", [None, 2049])
def test_rejects_null_or_oversized_piece_length(frame, length):
    with pytest.raises(ValueError, match="between 1 and 2048"):
        pack_pieces(frame("doc_id int, piece int, length bigint", [(1, 0, length)]))


def test_query_matches_reference_chunks_and_packs_near_lower_bound(spark, data_dir):
    packed = queries.packed_sequences(spark, data_dir)
    expected = list(
        reference_chunks(
            (doc["doc_id"], doc["text"])
            for doc in read_table_rows(data_dir, "documents")
        )
    )
    for piece in expected:
        piece["ids_crc32"] = zlib.crc32(piece.pop("ids"))
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)
    lengths = sequence_lengths(collect_rows(packed))
    assert len(lengths) <= math.ceil(1.005 * lengths.total() / 2048)

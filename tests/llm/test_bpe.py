import hashlib
import random

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tabloom.llm import queries
from tabloom.llm.bpe import (
    NEWER_UNICODE_CHARS,
    PRETOKENIZE_PATTERN,
    TreeCodec,
    decode_ids,
    encode_texts,
)
from tabloom.llm.corpus import get_tokenizer_path
from tabloom.llm.merges import read_ranks
from tests.llm.samples import EDGE_CASE_DOCS
from tests.support import assert_same_rows, column, collect_rows, read_table_rows

RANKS_PATH = get_tokenizer_path(queries.BYTE_RANKS)
RANKS = read_ranks(RANKS_PATH)
SMALL_LEAF_CODEC = TreeCodec(RANKS, leaf_chars=3, leaf_bytes=2)
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "re",
    "ll",
    "the",
    "aaa",
    "17",
    "==",
    "é",
    "中",
    "😀",
    "\x1c",
    "\x85",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def library(ranks=RANKS):
    return tiktoken.Encoding(
        "test",
        pat_str=PRETOKENIZE_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    ).encode_ordinary


REFERENCE_ENCODE = library()


def ids_of(encoded):
    return np.frombuffer(b"".join(encoded.ids), np.int32).tolist()


@settings(max_examples=1500, deadline=None, derandomize=True)
@given(TEXTS)
def test_deep_tree_encoding_matches_tiktoken_and_round_trips(text):
    ids = ids_of(SMALL_LEAF_CODEC.encode([text])[0])
    assert ids == REFERENCE_ENCODE(text)
    assert SMALL_LEAF_CODEC.decode(np.array(ids)) == text.encode()


@settings(max_examples=300, deadline=None, derandomize=True)
@given(TEXTS, TEXTS, TEXTS)
def test_join_is_associative_with_empty_text_as_identity(x, y, z):
    join, (a, b, c, empty) = SMALL_LEAF_CODEC.join, SMALL_LEAF_CODEC.encode(
        [x, y, z, ""]
    )
    assert (
        ids_of(join(join(a, b), c))
        == ids_of(join(a, join(b, c)))
        == REFERENCE_ENCODE(x + y + z)
    )
    assert join(empty, a) == a == join(a, empty)


@pytest.mark.parametrize("file", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_merges_propagate_through_long_pretokens(file):
    ranks = read_ranks(get_tokenizer_path(file))
    rng = random.Random(0)
    texts = [
        "a" * 5_001,
        "b" + "=" * 4_999,
        " " * 3_000 + "x",
        "0" * 2_047,
        "中文" * 700,
    ]
    texts += [
        "".join(rng.choices(alphabet, k=3_000))
        for alphabet in ("ab", "01", "-=", "etaoin")
    ]
    assert list(map(ids_of, TreeCodec(ranks).encode(texts))) == list(
        map(library(ranks), texts)
    )


def test_pretokenization_matches_tiktoken_for_all_code_points():
    characters = "".join(
        chr(code) for code in range(0x80, 0x110000) if not 0xD800 <= code < 0xE000
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    alnum_encoding = tiktoken.Encoding(
        "test", pat_str=r"[\p{L}\p{N}]+", mergeable_ranks=byte_ranks, special_tokens={}
    )
    actual = regex.sub(rf"[^\p{{L}}\p{{N}}]+|[{NEWER_UNICODE_CHARS}]+", "", characters)
    assert actual == alnum_encoding.decode(alnum_encoding.encode_ordinary(characters))
    texts = [
        f"a{c}'s {c}1 ={c}{c}the"
        for c in "\u0558\u088f\u0c5c\ua7ce\U00011de0\U000323b0\u0559"
    ]
    assert list(map(ids_of, SMALL_LEAF_CODEC.encode(texts))) == list(
        map(REFERENCE_ENCODE, texts)
    )


def test_edge_case_docs_round_trip(odd_docs, no_docs):
    rows = collect_rows(decode_ids(encode_texts(odd_docs, RANKS_PATH), RANKS_PATH))
    assert [(row["doc_id"], row["text"]) for row in rows] == EDGE_CASE_DOCS
    for row in rows:
        assert (row["ids"], row["decoded"]) == (
            REFERENCE_ENCODE(row["text"] or ""),
            (row["text"] or "").encode(),
        )
    assert not collect_rows(decode_ids(encode_texts(no_docs, RANKS_PATH), RANKS_PATH))


def test_unknown_ids_decode_to_null(frame):
    token_ids_df = frame(
        "id int, ids array<int>",
        enumerate([None, [], [0, None], [-1], [10**6], REFERENCE_ENCODE("ok")]),
    )
    assert column(decode_ids(token_ids_df, RANKS_PATH), "decoded") == [
        b"",
        b"",
        None,
        None,
        None,
        b"ok",
    ]


def test_token_round_trip_query_matches_tiktoken(spark, small_dir):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_tokens": len(ids := REFERENCE_ENCODE(doc["text"])),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
        for doc in read_table_rows(small_dir, "documents")
    ]
    assert_same_rows(queries.token_round_trip(spark, small_dir), expected)

"""Tests for the conversation prefix trie. All conversation turns are synthetic."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tabloom.llm import queries
from tabloom.llm.prefix_trie import PrefixTrie
from tabloom.llm.sparse_table import SparseTable
from tests.support import assert_same_rows, column, collect_rows, read_table_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def flatten_conversations(conversations):
    return [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def reference_trie(conversations, depth=0, parent_id=None, last_bytes=0):
    """Return the nodes of the subtree rooted at a shared prefix, in preorder."""
    branches = defaultdict(dict)
    for conv_id, turns in conversations.items():
        if len(turns) > depth:
            branches[turns[depth]][conv_id] = turns
    min_id = min(conversations)
    subtrees = [
        reference_trie(branch, depth + 1, min_id, len(text.encode()))
        for (_, text), branch in branches.items()
    ]
    node = {
        "depth": depth,
        "conv_id": min_id,
        "parent_conv_id": parent_id,
        "last_bytes": last_bytes,
        "n_convs": len(conversations),
        "n_ends": sum(len(turns) == depth for turns in conversations.values()),
        "n_children": len(branches),
        "n_leaves": sum(nodes[0]["n_leaves"] for nodes in subtrees) or 1,
        "saved_bytes": (len(conversations) - 1) * last_bytes
        + sum(nodes[0]["saved_bytes"] for nodes in subtrees),
    }
    return [node, *(descendant for nodes in subtrees for descendant in nodes)]


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_queries_match_linear_scan(values, limit):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))
    hits = [index for index, value in enumerate(values) if value < limit]
    assert list(table.next_below(indices, limit)) == [
        min([i for i in hits if i > p] or [len(values)]) for p in indices
    ]
    assert list(table.last_below(indices, limit)) == [
        max([i for i in hits if i <= p] or [-1]) for p in indices
    ]
    assert list(table.minimum(indices // 2, indices + 1)) == [
        min(values[p // 2 : p + 1]) for p in indices
    ]


@pytest.mark.parametrize("salted", [False, True])
def test_nodes_and_member_intervals_match_reference_trie(
    frame, many_partitions, request, salted
):
    if salted:
        request.getfixturevalue("large_lookups")
    rng = random.Random(salted)
    messages = [
        ("user", "hi"),
        ("bot", "hi"),
        ("user", "¿qué?"),
        ("user:", ""),
        ("user", ":"),
    ]
    shared_turns = rng.choices(messages, k=4)
    conversations = {
        conv_id: (
            shared_turns
            if conv_id % 3 == 0
            else rng.choices(messages, [9, 4, 2, 1, 1], k=rng.randint(0, 7))
        )
        for conv_id in rng.sample(range(-500, 500), 399 + salted)
    }
    trie = PrefixTrie.build(
        frame(TURNS_SCHEMA, flatten_conversations(conversations)),
        frame("conv_id bigint", zip(conversations)),
    )
    nodes = collect_rows(trie.nodes)
    ranked_ids = column(trie.members, "conv_id", "rank")
    for node in nodes:
        prefix, members = (
            conversations[node["conv_id"]][: node["depth"]],
            ranked_ids[node.pop("first") :][: node["n_convs"]],
        )
        assert set(members) == {
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: len(prefix)] == prefix
        }
        assert members[: node["n_ends"]] == sorted(
            c for c, turns in conversations.items() if turns == prefix
        )
    assert_same_rows(nodes, reference_trie(conversations))


def test_handles_nulls_ties_duplicates_long_texts_and_column_name_collisions(frame):
    long_text = "é" * 500_000
    turns = [
        (1, None, None, None),
        (1, 0, "u", long_text),
        (2, 7, "", ""),
        (2, 9, "u", long_text),
        (None, 0, "u", "lost"),
    ]
    turns += [
        (3, 1, "u", "x"),
        (3, 1, "u", "y"),
        (4, 5, "u", "y"),
        (4, 5, "u", "x"),
        *[(5, 0, "u", "z")] * 2,
    ]
    turns_df = frame(
        f"{TURNS_SCHEMA}, path int, rank int, step int, block int",
        [(*turn, 1, 1, 1, 1) for turn in turns],
    )
    conversations = dict.fromkeys((1, 2), [("", ""), ("u", long_text)]) | dict.fromkeys(
        (3, 4), [("u", "x"), ("u", "y")]
    )
    expected = reference_trie(conversations | {5: [("u", "z")] * 2})
    assert_same_rows(PrefixTrie.build(turns_df).nodes.drop("first"), expected)


def test_very_long_conversations(spark):
    text_expr = "if(id < 59999, 'a', 'b') AS text"
    turns = spark.range(60_000).selectExpr(
        "id % 2 AS conv_id", "id AS turn", "'u' AS role", text_expr
    )
    nodes = PrefixTrie.build(turns).nodes
    assert nodes.count() == 30_002
    assert nodes.filter("depth = 0").select("n_leaves", "saved_bytes").first() == (
        2,
        29_999,
    )


def test_empty_input_returns_no_nodes(frame):
    assert PrefixTrie.build(frame(TURNS_SCHEMA, [])).nodes.isEmpty()


def test_query_matches_reference_trie(spark, data_dir):
    conversations = defaultdict(list)
    for row in sorted(
        read_table_rows(data_dir, "conversations"), key=lambda row: row["turn"]
    ):
        conversations[row["conv_id"]].append((row["role"], row["text"]))
    assert_same_rows(
        queries.conversation_trie(spark, data_dir).drop("first"),
        reference_trie(conversations),
    )

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tabloom.llm import queries
from tabloom.llm.components import connected_components
from tabloom.llm.counters import MAX_FAN_OUT
from tabloom.llm.near_duplicates import NearDuplicates
from tabloom.llm.shingles import ShingleWeights
from tabloom.llm.weighted_minhash import LshBanding, WeightedSet, merge_classes
from tests.llm.samples import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    EDGE_CASE_SCHEMA,
    replace_random_words,
    prose,
    with_extra_columns,
)
from tests.support import assert_same_rows, collect_rows, read_table_rows


def brute_force_class_ids(docs):
    """Map each document ID to the minimum ID in its near-duplicate class by comparing all pairs."""

    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    counts = {text: count_shingles(text) for text in docs.values()}
    doc_freq = Counter(
        shingle for text_counts in counts.values() for shingle in text_counts
    )
    idf = {
        shingle: 1 - math.log(freq / len(counts) + 0.01)
        for shingle, freq in doc_freq.items()
    }
    weights = {
        n: {s: (1 + math.log(tf)) * idf[s] for s, tf in counts[text].items()}
        for n, text in docs.items()
    }
    class_ids = {n: n for n in docs}
    for left, right in combinations(docs, 2):
        overlap = sum(
            min(weights[left][s], weights[right][s])
            for s in weights[left].keys() & weights[right].keys()
        )
        if overlap and overlap >= 0.8 * (
            sum(weights[left].values()) + sum(weights[right].values()) - overlap
        ):
            merged = {class_ids[left], class_ids[right]}
            class_ids = {
                n: min(merged) if class_id in merged else class_id
                for n, class_id in class_ids.items()
            }
    return class_ids


def collect_class_ids(result):
    return {row["doc_id"]: row["class_id"] for row in collect_rows(result)}


@pytest.mark.parametrize("spread", [1.1, 2.0, 10.0])
def test_minhash_collision_rate_matches_weighted_jaccard_similarity(spread):
    rng = np.random.default_rng(0)
    banding = LshBanding(bands=1_000, rows=4)
    shingles = rng.integers(2**32, size=400, dtype=np.uint32)
    left = rng.uniform(1, 9, 400).astype(np.float32)
    right = (left * spread ** rng.uniform(-1, 1, 400)).astype(np.float32)
    collision_rate = (
        np.equal(banding.samples(shingles, left), banding.samples(shingles, right))
        .all(axis=0)
        .mean()
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


@pytest.mark.parametrize("max_fan_out", [MAX_FAN_OUT, 3])
def test_cluster_split_across_blocks_and_parts_matches_brute_force(frame, max_fan_out):
    base = prose(0, 150)
    variants = [replace_random_words(base, 1 + n % 6, n) for n in range(90)]
    texts = (
        [base] * 30
        + variants
        + [
            replace_random_words(variant, 2, -n)
            for n, variant in enumerate(variants[:50])
        ]
    )
    texts += [prose(n, 80) + " " + prose(-1, 60) for n in range(1, 120)]
    random.Random(0).shuffle(texts)
    weights = ShingleWeights(block_bytes=20_000, max_fan_out=max_fan_out)
    deduplicator = NearDuplicates(weights=weights, part_bytes=20_000)
    expected = brute_force_class_ids(dict(enumerate(texts)))
    assert 130 < len(set(expected.values())) < 250
    assert (
        collect_class_ids(deduplicator.classify(frame(DOCS_SCHEMA, enumerate(texts))))
        == expected
    )


def test_shared_boilerplate_does_not_cause_false_duplicates(frame):
    texts = [f"{prose(-1, 200)} {prose(n, 20)}" for n in range(30)]
    assert collect_class_ids(
        NearDuplicates().classify(frame(DOCS_SCHEMA, enumerate(texts)))
    ) == {n: n for n in range(30)}


def test_templated_docs_just_below_threshold_skip_cross_part_comparison(
    frame, monkeypatch
):
    texts = [
        f"{prose(-1, 300)} {' '.join(f'own{n}x{k}' for k in range(9))}"
        for n in range(300)
    ]
    texts.append(f"{texts[7]} and more")
    row_counts, compare = [], NearDuplicates._compare
    monkeypatch.setattr(
        NearDuplicates,
        "_compare",
        lambda *args: row_counts.append(args[1].count()) or compare(*args),
    )
    class_ids = collect_class_ids(
        NearDuplicates(part_bytes=30_000).classify(frame(DOCS_SCHEMA, enumerate(texts)))
    )
    assert (
        class_ids == brute_force_class_ids(dict(enumerate(texts)))
        and class_ids[300] == 7
    )
    assert row_counts[0] > len(texts) and row_counts[1] < len(texts)


def test_similarity_threshold_is_inclusive():
    sets = [
        WeightedSet(np.arange(4, dtype=np.uint32), np.ones(4, np.float32), total)
        for total in (4.0, 5.0, 5.01)
    ]
    assert merge_classes(
        sets, np.ones((3, 1)), np.arange(3), range(3), 0.8
    ).tolist() == [0, 0, 2]
    assert [len(weighted_set.prefix(0.8)) for weighted_set in sets] == [1, 1, 0]


def test_classifies_and_deduplicates_edge_case_rows(frame):
    duplicates = [
        (30, replace_random_words(LONG_TEXT, 50, 0)),
        (31, "  ONE\n"),
        (None, prose(-21)),
    ]
    docs = frame(EDGE_CASE_SCHEMA, with_extra_columns(EDGE_CASE_DOCS + duplicates))
    expected = [
        (0, 0, 3),
        (1, 0, 3),
        (2, 0, 3),
        (3, 3, 2),
        (31, 3, 2),
        (4, 4, 1),
        (5, 5, 2),
        (30, 5, 2),
        (6, 6, 1),
    ]
    expected += [
        (20, 20, 2),
        (20, 20, 2),
        (21, 21, 2),
        (None, 21, 2),
        (21, 21, 1),
        (None, None, 1),
    ]
    assert Counter(map(tuple, NearDuplicates().classify(docs).collect())) == Counter(
        expected
    )
    assert_same_rows(
        NearDuplicates().drop(docs),
        frame(
            EDGE_CASE_SCHEMA,
            with_extra_columns({EDGE_CASE_DOCS[0], *EDGE_CASE_DOCS[3:]}),
        ),
    )


def test_empty_input_returns_no_classes(no_docs):
    assert not collect_rows(NearDuplicates().classify(no_docs))


def test_connected_components_of_shuffled_chain_and_star_graph(frame):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((199, n) for n in range(100, 200)),
        (100, 199),
        (300, 300),
    ]
    roots = dict(connected_components(frame("a int, b int", edges)).rows.collect())
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 200), 100)


def test_query_matches_brute_force(spark, small_dir):
    result = queries.near_duplicate_classes(spark, small_dir)
    expected = brute_force_class_ids(
        {doc["doc_id"]: doc["text"] for doc in read_table_rows(small_dir, "documents")}
    )
    assert collect_class_ids(result) == expected
    assert result.filter("kept").count() == len(set(expected.values())) < len(expected)

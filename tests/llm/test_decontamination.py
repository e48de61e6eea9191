import random
import re

import pytest

from tabloom.llm import decontamination, queries
from tabloom.llm.decontamination import PositionalIndex
from tests.llm.samples import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_DOCS,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, collect_rows

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def occurrences(words, item_words, ngram_size, slop):
    """Yield (start, end, inserted word count) for each n-gram's shortest match at each start, by brute force."""
    for ngram in {
        tuple(item_words[offset : offset + ngram_size])
        for offset in range(max(len(item_words) - ngram_size + 1, 1))
    } - {()}:
        for start in (pos for pos, word in enumerate(words) if word == ngram[0]):
            search_window = words[start : start + len(ngram) + slop]
            end = 0
            try:
                for word in ngram:
                    end = search_window.index(word, end) + 1
            except ValueError:
                continue
            yield start, start + end, end - len(ngram)


def reference_contamination(docs, items, ngram_size=10, slop=0):
    for doc_id, text in docs:
        words = tokenize_words(text)
        matched_positions = set()
        item_ids = set()
        for item_id, item in items:
            for start, end, _ in occurrences(
                words, tokenize_words(item), ngram_size, slop
            ):
                matched_positions.update(range(start, end))
                item_ids.add(item_id)
        counts = {
            "doc_id": doc_id,
            "n_words": len(words),
            "n_hit": len(matched_positions),
        }
        yield counts | {
            "item_ids": sorted(item_ids - {None}),
            "contaminated": bool(matched_positions),
        }


@pytest.fixture(scope="module")
def babble():
    """Generate documents and items from a tiny vocabulary so n-grams overlap, repeat and span document boundaries."""
    rng = random.Random(7)

    def generate_text(max_words):
        return " ".join(
            rng.choices(
                ["a", "B,", "ñ", "Ñ", "7"], [8, 5, 2, 1, 1], k=rng.randint(0, max_words)
            )
        )

    return [(doc_id, generate_text(40)) for doc_id in range(80)], [
        (item_id, generate_text(9)) for item_id in range(25)
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_search_spans_match_brute_force(frame, babble, monkeypatch, slop):
    monkeypatch.setattr(decontamination, "BATCH_WORDS", 40)
    docs, items = babble
    index = PositionalIndex.build(frame(DOCS_SCHEMA, docs), segment_bytes=200)
    matched_positions = [
        (row["doc_id"], row["item_id"], row["inserted"], pos)
        for row in collect_rows(index.search(frame(ITEMS_SCHEMA, items), 5, slop))
        for pos in range(row["start"], row["end"])
    ]
    assert sorted(matched_positions) == sorted(
        {
            (doc_id, item_id, inserted, pos)
            for doc_id, text in docs
            for item_id, item in items
            for start, end, inserted in occurrences(
                tokenize_words(text), tokenize_words(item), 5, slop
            )
            for pos in range(start, end)
        }
    )


def test_contamination_matches_reference_without_broadcast(
    frame, babble, large_lookups
):
    docs, items = babble
    report = PositionalIndex.build(frame(DOCS_SCHEMA, docs)).contamination(
        frame(ITEMS_SCHEMA, items), 6
    )
    assert_same_rows(report, list(reference_contamination(docs, items, 6)))


def test_persisted_index_matches_passage_with_inserted_words(spark, frame, out):
    item = "one two three four five six seven eight nine ten"
    docs = [
        (1, f"So: {item.upper()}!"),
        (2, item.replace("five", "five, well,")),
        (3, item[:23]),
        (4, item[23:]),
    ]
    PositionalIndex.build(frame(DOCS_SCHEMA, docs).coalesce(1), out)
    matches_df = PositionalIndex.open(spark, out).search(
        frame(ITEMS_SCHEMA, [(9, item)]), slop=1
    )
    assert sorted(row[2:] for row in matches_df.collect()) == [
        (1, 9, 1, 11, 0),
        (2, 9, 0, 11, 1),
    ]


def test_edge_case_docs_and_items(frame, odd_docs):
    passage = " ".join(LONG_TEXT.split()[-30:])
    items = [
        (1, passage),
        (1, passage),
        (1, prose(-21)),
        (2, None),
        (3, "?!"),
        (4, "ONE"),
        (None, prose(-23)),
    ]
    items += [(5, "中文 é"), (6, prose(-20)), (7, "a" * 50_000), (8, "a" * 49_999)]
    items_df = frame(
        f"{ITEMS_SCHEMA}, terms int, batch int, item int",
        [(*item, 1, 1, 1) for item in items],
    )
    report = PositionalIndex.build(odd_docs).contamination(items_df)
    assert_same_rows(report, list(reference_contamination(EDGE_CASE_DOCS, items)))


def test_repeated_word_matches_merge_into_single_span(frame):
    index = PositionalIndex.build(frame(DOCS_SCHEMA, [(1, "la " * 60_000)]))
    assert [
        row[2:]
        for row in index.search(frame(ITEMS_SCHEMA, [(2, "la " * 40)])).collect()
    ] == [(1, 2, 0, 60_000, 0)]


def test_empty_tables(frame, no_docs):
    assert (
        PositionalIndex.build(no_docs)
        .contamination(frame(ITEMS_SCHEMA, [(1, "a")]))
        .isEmpty()
    )
    report = PositionalIndex.build(
        frame(DOCS_SCHEMA, [(1, "a b"), (2, None)])
    ).contamination(frame(ITEMS_SCHEMA, []))
    assert sorted(map(tuple, report.collect())) == [
        (1, 2, 0, [], False),
        (2, 0, 0, [], False),
    ]


def test_contamination_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql("benchmark_contamination", data_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(queries.benchmark_contamination(spark, data_dir), expected)

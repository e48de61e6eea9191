import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col

from tabloom.llm import queries
from tabloom.llm.resampling import ImportanceModel, gumbel_top_k, select_by_quality
from tests.llm.samples import DOCS_SCHEMA, junk, prose
from tests.support import assert_same_rows, column, collect_rows, read_table_rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_drops_unlabelled_junk_and_keeps_unlabelled_prose_of_any_length(frame):
    is_prose = [n % 5 > 0 for n in range(600)]
    docs = frame(
        DOCS_SCHEMA,
        [
            (n, prose(n, 30 + 40 * (n % 7) ** 2) if is_prose[n] else junk(n))
            for n in range(600)
        ],
    )
    labels = frame(LABELS_SCHEMA, [(n, int(is_prose[n])) for n in range(300)])
    selection = select_by_quality(docs, labels, max_labels=200)
    assert column(selection.draw, "kept", "doc_id") == is_prose
    assert (
        column(selection.apply(docs.repartition(3)), "doc_id", "doc_id")
        == np.flatnonzero(is_prose).tolist()
    )


def test_gumbel_top_k_samples_in_proportion_to_weights(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'word' AS text")
    uniform_df = ImportanceModel(np.zeros(8)).weigh(docs)
    weighted_df = uniform_df.withColumn(
        "sampling_key", col("sampling_key") + col("doc_id") % 2 * math.log(3)
    )
    sampled_rows = collect_rows(gumbel_top_k(weighted_df, 1_000).filter("kept"))
    assert sorted(row["rank"] for row in sampled_rows) == list(range(1, 1_001))
    assert np.mean([row["doc_id"] % 2 for row in sampled_rows]) == pytest.approx(
        0.75, abs=0.04
    )


def test_importance_weight_is_smoothed_likelihood_ratio(frame):
    rows = [
        (0, "a", True, True),
        (1, "b", True, False),
        (2, "a", False, True),
        (3, "b", None, None),
    ]
    docs = frame(f"{DOCS_SCHEMA}, in_raw boolean, in_target boolean", rows)
    buckets = 1_000
    p_raw = 2 / (buckets + 2)
    expected = [
        256 * math.log(0.01 + 0.99 * (count + buckets * p_raw) / (2 + buckets) / p_raw)
        for count in (2, 0, 2, 0)
    ]
    assert column(
        ImportanceModel.fit(docs, buckets).weigh(docs), "log_weight", "doc_id"
    ) == pytest.approx(expected)


def test_weights_and_sample_match_unhashed_reference(frame):
    def extract_ngrams(text):
        words = text.split()
        is_repeat = [False, *(prev_word == word for prev_word, word in pairwise(words))]
        return [*words, *pairwise(words), *pairwise(is_repeat)]

    rng, buckets = np.random.default_rng(0), 1 << 16
    texts = [
        " ".join(rng.choice(list("abcd" if n % 3 else "aab"), 400)) for n in range(60)
    ]
    raw, target = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts, texts[::3])
    )

    def log_ratio(ngram):
        p_raw = (raw[ngram] + 1) / (raw.total() + buckets)
        return math.log(
            0.01
            + 0.99
            * (target[ngram] + buckets * p_raw)
            / (target.total() + buckets)
            / p_raw
        )

    rows = [(n, text, True, n % 3 == 0) for n, text in enumerate(texts)]
    docs = frame(f"{DOCS_SCHEMA}, in_raw boolean, in_target boolean", rows)
    ranked_df = gumbel_top_k(ImportanceModel.fit(docs, buckets).weigh(docs), 25)
    expected_weights = [
        256 * np.mean([log_ratio(ngram) for ngram in extract_ngrams(text)])
        for text in texts
    ]
    assert column(ranked_df, "log_weight", "doc_id") == pytest.approx(expected_weights)
    keys = column(ranked_df, "sampling_key", "doc_id")
    assert column(ranked_df, "kept", "doc_id") == [
        key >= sorted(keys)[-25] for key in keys
    ]


@pytest.mark.parametrize(
    "labels", [[], [(None, 1), (3, None), (5, 1), (5, 1), (0, 1), (0, 0), (99, 0)]]
)
def test_keeps_all_non_blank_rows_without_informative_labels(frame, odd_docs, labels):
    selection = select_by_quality(odd_docs, frame(LABELS_SCHEMA, labels))
    assert Counter(
        row["doc_id"] for row in collect_rows(selection.draw) if not row["kept"]
    ) == {0: 1, 1: 1, 2: 1}
    assert_same_rows(
        selection.apply(odd_docs), odd_docs.filter("doc_id IS NULL OR doc_id > 2")
    )


def test_apply_with_label_derived_size_skips_ranking_and_matches_sample(
    spark, small_dir
):
    docs, labels = (
        spark.read.parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    selection = select_by_quality(docs, labels)
    selected_ids = column(selection.apply(docs), "doc_id", "doc_id")
    assert "draw" not in vars(selection) and 0 < len(selected_ids) < docs.count()
    assert selected_ids == column(selection.draw.filter("kept"), "doc_id", "doc_id")


def test_explicit_k_selects_exactly_k_rows_despite_duplicates(frame):
    ranked_df = select_by_quality(
        frame(DOCS_SCHEMA, [(1, "same")] * 10), frame(LABELS_SCHEMA, []), k=4
    ).draw
    assert column(ranked_df, "kept", "rank") == [True] * 4 + [False] * 6


def test_empty_input_returns_empty_sample(frame, no_docs):
    selection = select_by_quality(no_docs, frame(LABELS_SCHEMA, [(1, 1)]))
    assert not collect_rows(selection.draw) and not collect_rows(
        selection.apply(no_docs)
    )


def test_query_matches_quality_labels(spark, data_dir):
    is_kept = {
        row["doc_id"]: row["kept"]
        for row in collect_rows(queries.quality_sample(spark, data_dir))
    }
    assert len(is_kept) == len(read_table_rows(data_dir, "documents"))
    assert (
        np.mean(
            [
                is_kept[label["doc_id"]] == label["quality"]
                for label in read_table_rows(data_dir, "labels")
            ]
        )
        >= 0.99
    )

import random
import re
from collections import Counter

import numpy as np
import pytest

from tabloom.llm import mcd, queries
from tabloom.llm.quality_rules import (
    add_statistics,
    drop_outliers,
    fit_baselines,
    compute_corpus_statistics,
)
from tests.llm.samples import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    junk,
    prose,
    run_reference_sql,
)
from tests.support import assert_same_rows, column, collect_rows, read_table_rows


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_statistics_match_reference_counts(frame):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\n",
        "\r",
        "\v",
        "#",
        "é\xa0",
        "😀\x1c",
        "\0",
    ]
    boundary_text = " ".join(map(str, [*range(45), *range(5)]))
    texts = [
        *EDGE_CASE_TEXTS,
        boundary_text,
        *("".join(rng.choices(fragments, k=n % 60)) for n in range(400)),
    ]
    expected = [
        {"doc_id": n} | reference_quality_counts(text or "")
        for n, text in enumerate(texts)
    ]
    assert_same_rows(
        add_statistics(frame(DOCS_SCHEMA, enumerate(texts))).select(*expected[0]),
        expected,
    )


def test_chi_square_limits_match_published_critical_values():
    limits = [
        mcd.chi_square_limit(*args)
        for args in ((0.95, 1), (0.5, 2), (0.975, 7), (0.999, 10))
    ]
    assert limits == pytest.approx([3.841, 1.386, 16.013, 29.588], abs=1e-3)


def test_blockwise_fit_recovers_inlier_distribution_with_one_third_outliers(
    frame, large_lookups
):
    rng = np.random.default_rng(0)
    scatter = np.array([[1.0, 0.8], [0.8, 1.0]])
    points = [
        *rng.multivariate_normal([5, 5], scatter, 4_000),
        *rng.normal([8, 2], 0.7, (2_000, 2)),
    ]
    rows = [("large", n * 7_919, point.tolist()) for n, point in enumerate(points)] + [
        ("small", 0, [0.0, 0.0])
    ]
    df = frame("group string, draw bigint, point array<double>", rows)
    fits = dict(
        mcd.fit_groups(df, floors=[0.01, 0.01], block_rows=500)
        .select("group", "fit")
        .collect()
    )
    center, fitted_scatter = mcd.CovarianceEstimate.unpack(fits["large"])
    assert center == pytest.approx([5, 5], abs=0.1)
    assert fitted_scatter == pytest.approx(scatter, abs=0.2)
    assert fits["small"] == pytest.approx([0, 0, 1e-4, 0, 0, 1e-4])


def reference_mcd_distances(points):
    """Compute MCD distances using C-steps on all points, then reweighting, with standard 2-D consistency factors."""

    def squared_distances(subset, fraction):
        quantile = -2 * np.log(1 - fraction)
        scatter = (
            np.cov(subset.T, bias=True)
            * fraction
            / (1 - (1 + quantile / 2) * (1 - fraction))
        )
        centered = points - subset.mean(axis=0)
        return (centered @ np.linalg.inv(scatter) * centered).sum(axis=1)

    sq_dists = np.square(points - np.median(points, axis=0)).sum(axis=1)
    for _ in range(100):
        sq_dists = squared_distances(
            points[np.argsort(sq_dists)[: len(points) // 2 + 1]], 0.5
        )
    return np.sqrt(squared_distances(points[sq_dists <= -2 * np.log(0.025)], 0.975))


def test_blockwise_fit_matches_reference_mcd_distances(frame):
    rng = np.random.default_rng(1)
    points = np.concatenate(
        [
            rng.multivariate_normal([0, 0], [[4, 1], [1, 1]], 2_400),
            rng.normal(9, 1, (600, 2)),
        ]
    )
    # One fifth of the blocks contain only outliers, so averaging the block fits would be heavily biased.
    df = frame(
        "group string, draw int, point array<double>",
        [("g", n // 100, p) for n, p in enumerate(points)],
    )
    fit = mcd.CovarianceEstimate.unpack(
        mcd.fit_groups(df, floors=[0.01, 0.01], block_rows=100).first().fit
    )
    assert np.sqrt(fit.squared_distances(points)) == pytest.approx(
        reference_mcd_distances(points), rel=0.02, abs=0.02
    )


@pytest.mark.parametrize("size", [50, 99, 100])
def test_drops_junk_regardless_of_corpus_size(frame, size):
    texts = [*map(prose, range(size - 2)), junk(0), junk(1)]
    docs = frame(
        f"{DOCS_SCHEMA}, lang string, source string",
        [(n, text, "en", f"s{n % 9}") for n, text in enumerate(texts)],
    )
    assert column(drop_outliers(docs), "doc_id", "doc_id") == list(range(size - 2))


def test_larger_sources_shrink_less_toward_language_baseline(frame):
    sizes = {"few": 4, "some": 30, "many": 120}
    docs = [(n, prose(n), "en", "prose") for n in range(400)]
    docs += [
        (n, junk(4 * n), "en", source)
        for source, size in sizes.items()
        for n in range(size)
    ]
    baselines = fit_baselines(
        compute_corpus_statistics(
            frame(f"{DOCS_SCHEMA}, lang string, source string", docs)
        )
    )
    symbol_centers = {row.group: row.center[1] for row in baselines.collect()}
    centers = [
        symbol_centers['["en"]'],
        *(symbol_centers[f'["en","{source}"]'] for source in sizes),
    ]
    assert all(lower + 0.001 < higher for lower, higher in zip(centers, centers[1:]))


@pytest.mark.parametrize("count", [1, 2, 50])
def test_scatter_of_identical_points_is_clamped_to_floors(count):
    estimate = mcd.fit_block(np.ones((count, 2)), np.array([0.1, 0.2]))
    assert (estimate.center.tolist(), estimate.scatter) == (
        [1, 1],
        pytest.approx(np.diag([0.01, 0.04])),
    )


def test_scatter_above_floors_is_unchanged():
    points = np.random.default_rng(0).normal(size=(1_000, 2))
    floored, unconstrained = (
        mcd.fit_block(points, np.full(2, floor)).scatter for floor in (0.5, 1e-6)
    )
    assert floored == pytest.approx(unconstrained)


def test_drops_short_repetitive_text_and_partly_uppercase_text(frame):
    # Both texts are synthetic and deliberately corrupted.
    repeated_words = " ".join(word for word in prose(-1, 8).split() for _ in range(2))
    partly_uppercase = " ".join(
        word if n % 4 else word.upper() for n, word in enumerate(prose(-2, 400).split())
    )
    texts = [*map(prose, range(200)), repeated_words, partly_uppercase]
    docs = frame(
        f"{DOCS_SCHEMA}, lang string, source string",
        [(n, text, "en", "web") for n, text in enumerate(texts)],
    )
    assert column(drop_outliers(docs), "doc_id", "doc_id") == list(range(200))


def test_uses_per_source_baselines_with_parent_fallback_for_small_sources(frame):
    def make_symbol_text(n):
        return junk(4 * n)

    groups = [
        ("en", "essays", prose, 500, True),
        ("en", "essays", junk, 40, False),
        ("en", "essays", lambda _: junk(1), 900, False),
        (
            "en",
            "essays",
            lambda n: " ".join(word for word in prose(n).split() for _ in range(3)),
            5,
            False,
        ),
        ("en", "code", make_symbol_text, 130, True),
        ("en", "code", prose, 5, False),
        ("en", None, make_symbol_text, 3, False),
        (None, "rare", prose, 3, True),
        (None, "rare", junk, 4, False),
    ]
    cases = [
        (lang, source, make_text, kept)
        for lang, source, make_text, count, kept in groups
        for _ in range(count)
    ]
    docs = frame(
        f"{DOCS_SCHEMA}, lang string, source string",
        [(n, case[2](n), *case[:2]) for n, case in enumerate(cases)],
    )
    assert column(drop_outliers(docs), "doc_id", "doc_id") == [
        n for n, case in enumerate(cases) if case[3]
    ]


def test_keeps_only_edge_case_rows_containing_prose(odd_docs, no_docs):
    assert_same_rows(
        drop_outliers(odd_docs),
        odd_docs.filter("doc_id IS NULL OR doc_id IN (5, 20, 21)"),
    )
    assert not collect_rows(drop_outliers(no_docs))


def test_query_matches_reference_sql_and_quality_labels(spark, data_dir):
    result = queries.quality_outliers(spark, data_dir)
    assert_same_rows(
        result.drop("kept", "distance"), run_reference_sql("text_statistics", data_dir)
    )
    rows = {row["doc_id"]: row for row in collect_rows(result)}
    assert not any(row["kept"] and row["base_failed"] for row in rows.values())
    eval_labels = [
        label
        for label in read_table_rows(data_dir, "labels")
        if not rows[label["doc_id"]]["base_failed"]
    ]
    assert (
        np.mean(
            [rows[label["doc_id"]]["kept"] == label["quality"] for label in eval_labels]
        )
        >= 0.99
    )

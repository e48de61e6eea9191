"""Text quality filters with baselines fitted per language and source.

Two fixed rules reject texts that are too short or too repetitive. Each remaining text is converted to a feature vector
of transformed statistics and rejected if its Mahalanobis distance from its group's robust baseline is too large.
Symbol-heavy code can therefore pass in a code source but be flagged as an outlier in a prose source.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sqrt,
    struct,
    to_json,
    xxhash64,
    zip_with,
)

from tabloom.functions.sql import sum_sql
from tabloom.llm import mcd
from tabloom.llm.corpus import unnest_input_columns, nest_input_columns, sanitize_text
from tabloom.llm.tasks import make_text_udf, unpack
from tabloom.llm.words import Words, hash_strings
from tabloom.operators.joins import join_lookup, estimate_size_bytes
from tabloom.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
# Group size (five documents per feature) at which a group's estimate and its parent's are weighted equally.
EVEN_DOCUMENTS = 40
FALSE_ALARM_RATE = 1e-6
# Group keys are JSON arrays: [language, source], [language], or [] for the whole corpus.
CORPUS = "[]"

WHITE_SPACE = " \t\n\v\f\r"
COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_marks": "!?.,;:",
    "n_capitals": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": "0123456789",
}
STATISTICS = (
    "n_words",
    "word_chars",
    *COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_stutters",
)


def _arcsine_ratio_sql(numerator: str, denominator: str, smoothing: int) -> str:
    """Build SQL for the arcsine square root of a smoothed ratio.

    The transform stabilizes the variance, and smoothing prevents extreme values for short texts.
    """
    return f"asin(sqrt(row.{numerator} / (row.{denominator} + {smoothing})))"


# Minimum standard deviation per feature expression. Smaller differences are noise, however uniform a group is.
QUALITY_FEATURES = {
    "ln((row.word_chars + 100) / (row.n_words + 20))": 0.08,
    _arcsine_ratio_sql("n_symbols", "word_chars", 50): 0.03,
    _arcsine_ratio_sql("n_marks", "word_chars", 50): 0.04,
    _arcsine_ratio_sql("n_capitals", "word_chars", 200): 0.03,
    _arcsine_ratio_sql("n_digits", "word_chars", 200): 0.10,
    _arcsine_ratio_sql("n_dup_lines", "n_lines", 10): 0.15,
    _arcsine_ratio_sql("n_repeat_words", "n_words", 20): 0.15,
    _arcsine_ratio_sql("n_stutters", "n_words", 20): 0.04,
}


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add or overwrite the ``STATISTICS`` of each full text and ``base_failed``, which is true if a fixed rule fails.

    Only non-blank lines are counted. ``n_repeat_words`` counts words covered by 5-grams that occur more than once in
    the text, and ``n_stutters`` counts words equal to the previous word. A null or empty text has all zeros and fails.
    """
    return_type = f"struct<{', '.join(f'{name}: bigint' for name in STATISTICS)}>"
    stats = nest_input_columns(
        docs,
        measured=make_text_udf(docs.sparkSession, _measure, return_type)(
            sanitize_text()
        ),
    )
    fails_rules = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    flagged_df = stats.select("row", "measured.*").withColumn(
        "base_failed", expr(fails_rules)
    )
    return unnest_input_columns(flagged_df, *STATISTICS, "base_failed")


def fit_baselines(
    statistics: DataFrame, equal_weight_count: float = EVEN_DOCUMENTS
) -> DataFrame:
    """Fit a ``(group, center, precision)`` baseline for the corpus, each language and each source within a language.

    Every group, regardless of size, is fitted on all its rows that pass the fixed rules. The estimate is shrunk towards
    the rest of its language and the corpus, with a weight that decays smoothly as the group grows. A null language or
    source forms its own group. Duplicates count once, so they cannot dominate a baseline. Empty input produces no
    baselines.
    """
    features_df = (
        nest_input_columns(statistics.filter("NOT base_failed"))
        .withColumn("point", _feature_vector())
        .withColumn("draw", xxhash64("point"))
        .withColumn("group", explode(array(*_group_keys().values(), lit(CORPUS))))
    )
    fits = materialize(mcd.fit_groups(features_df, list(QUALITY_FEATURES.values())))
    corpus_row = fits.filter(col("group") == CORPUS).first()

    def compute_baseline(group: dict) -> dict:
        def inflate_covariance(fit: list[float], count: int) -> mcd.CovarianceEstimate:
            """Inflate the covariance, since a small sample underestimates the spread of unseen rows."""
            center, scatter = mcd.CovarianceEstimate.unpack(fit)
            return mcd.CovarianceEstimate(center, scatter * (1 + len(center) / count))

        def compute_weight(count: int) -> float:
            return count**2 / (count**2 + equal_weight_count**2)

        group_count = group["row_count"]
        lang_count = group["language_rows"]
        estimate = (
            inflate_covariance(corpus_row.fit, corpus_row.row_count)
            .towards(
                inflate_covariance(group["language_fit"], lang_count),
                compute_weight(lang_count - group_count),
            )
            .towards(
                inflate_covariance(group["fit"], group_count),
                compute_weight(group_count),
            )
        )
        return {
            "center": estimate.center,
            "precision": np.linalg.inv(estimate.scatter).ravel(),
        }

    language_key = expr("to_json(slice(from_json(group, 'array<string>'), 1, 1))")
    language_fits = fits.filter(col("group") == language_key).toDF(
        "language", "language_rows", "language_fit"
    )
    baseline_udf = mcd.make_row_udf(
        compute_baseline, "struct<center: array<double>, precision: array<double>>"
    )
    joined_df = join_lookup(
        fits.withColumn("language", language_key), language_fits, ["language"]
    )
    return materialize(
        joined_df.withColumn("norm", baseline_udf(struct("*"))).select(
            "group", "norm.*"
        )
    )


def flag_outliers(
    statistics: DataFrame,
    baselines: DataFrame,
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Add or overwrite the Mahalanobis ``distance`` and the ``kept`` flag on every row.

    An unseen source falls back to its language's baseline, then to the corpus baseline. If there is no baseline, as
    when no text passes the fixed rules, the distance is null. Rows exactly at the threshold are kept.
    """
    df = nest_input_columns(statistics)
    baseline_bytes = estimate_size_bytes(baselines)
    for level, group_key in _group_keys().items():
        lookup = baselines.select("group", struct("center", "precision").alias(level))
        df = join_lookup(
            df.withColumn("group", group_key),
            lookup,
            ["group"],
            lookup_bytes=baseline_bytes,
        )
    corpus = (
        baselines.filter(col("group") == CORPUS).select("center", "precision").first()
    )
    fallback = (
        struct(*(lit(value).alias(name) for name, value in corpus.asDict().items()))
        if corpus
        else None
    )
    dims = len(QUALITY_FEATURES)
    terms = [
        f"offset[{i}] * offset[{j}] * norm.precision[{i * dims + j}]"
        for i in range(dims)
        for j in range(dims)
    ]
    threshold = mcd.chi_square_limit(1 - false_alarm_rate, dims) ** 0.5
    scored_df = (
        df.withColumn("norm", coalesce(*_group_keys(), lit(fallback)))
        .withColumn(
            "offset",
            zip_with(
                _feature_vector(), "norm.center", lambda value, center: value - center
            ),
        )
        .withColumn("distance", sqrt(F.abs(expr(sum_sql(terms)))))
        .withColumn(
            "kept",
            ~col("row.base_failed") & coalesce(col("distance") <= threshold, lit(True)),
        )
    )
    return unnest_input_columns(scored_df, "distance", "kept")


def compute_corpus_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ID, group and statistics, materialized so that the texts are read only once."""
    return materialize(
        add_statistics(docs.select("doc_id", "lang", "source", "text")).drop("text")
    )


def drop_outliers(docs: DataFrame) -> DataFrame:
    """Return the rows that pass, with all their columns. Statistics are recomputed to avoid shuffling the texts."""
    baselines = fit_baselines(compute_corpus_statistics(docs))
    inputs = nest_input_columns(
        docs, **{name: col(name) for name in ("lang", "source", "text")}
    )
    return unnest_input_columns(
        flag_outliers(add_statistics(inputs).drop("text"), baselines).filter("kept")
    )


def _group_keys() -> dict[str, Column]:
    """Return a row's source-level and language-level group keys, most specific first."""
    return {
        "of_source": to_json(array("row.lang", "row.source")),
        "of_language": to_json(array("row.lang")),
    }


def _feature_vector() -> Column:
    return expr(f"array({', '.join(QUALITY_FEATURES)})")


def _measure(texts: pa.Array) -> pa.Array:
    data, bounds = unpack(texts, np.uint8)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.isin(np.arange(256), list(characters.encode()))
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask.take(data)), bounds))

    words = Words(texts)
    word_chars = pc.utf8_length(texts).to_numpy() - count_chars(WHITE_SPACE)
    char_counts = map(count_chars, COUNTED_CHARACTERS.values())
    adjacent_dups = np.bincount(words.owners[words.stutters()], minlength=len(texts))
    stats = [
        words.counts,
        word_chars,
        *char_counts,
        *_count_lines(texts),
        _count_repeated_words(words),
        adjacent_dups,
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in stats], STATISTICS
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    text_ids = np.repeat(np.arange(len(texts)), lines.value_lengths().to_numpy())[
        non_blank
    ]
    _, first_idx = np.unique(
        hash_strings(lines.flatten().filter(non_blank)) + text_ids.astype(np.uint64),
        return_index=True,
    )
    line_counts = np.bincount(text_ids, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        text_ids[first_idx], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.windows(WINDOW_WORDS)
    per_text_hashes = hashes + words.owners[starts].astype(np.uint64)
    _, ngram_ids, counts = np.unique(
        per_text_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.owners), bool)
    is_repeated[starts[counts[ngram_ids] > 1, None] + np.arange(WINDOW_WORDS)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))

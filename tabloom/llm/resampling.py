"""Data selection by importance resampling (Xie et al., 2023).

Two bag-of-n-grams models over hashed features describe the target text and the raw corpus. A document's importance
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k``
samples ``k`` documents without replacement, each in proportion to its weight.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    log,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.llm.corpus import unnest_input_columns, nest_input_columns, sanitize_text
from tabloom.llm.tasks import aggregate_counters, make_text_udf, unpack
from tabloom.llm.words import Words, mix64
from tabloom.operators.joins import join_lookup
from tabloom.operators.ordering import number_rows
from tabloom.workspace import materialize

BUCKETS = 1 << 16
# Normalize every document to this many n-grams so that length does not dominate its weight.
PASSAGE_NGRAMS = 256
# Fraction of the raw distribution mixed into the target model, so that no n-gram has zero probability.
SMOOTHING = 0.01
MAX_LABELS = 200_000

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()[]-",
    "#$%&*+/<=>@\\^_`{|}~",
)
_CLASS_OF = np.array(
    [
        sum(n * (chr(b) in chars) for n, chars in enumerate(_CHARACTER_CLASSES, 1))
        for b in range(256)
    ]
)


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each n-gram hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, buckets: int = BUCKETS) -> ImportanceModel:
        """Fit on all n-grams of the ``(text, in_raw, in_target)`` rows in one scan. Null flags are treated as false.

        The target model uses the raw model as a prior, weighted at one pseudocount per bucket. With no target text,
        all documents therefore get the same weight.
        """
        flags = (
            col(flag).eqNullSafe(True).alias(flag) for flag in ("in_raw", "in_target")
        )
        train_df = texts.select(sanitize_text().alias("text"), *flags)
        _, raw_only, target_only, both = aggregate_counters(
            train_df, partial(_ngram_counter_indices, buckets), 4 * buckets
        ).reshape(4, buckets)
        raw_counts = raw_only + both + 1
        target_counts = target_only + both
        raw_probs = raw_counts / raw_counts.sum()
        target_probs = (target_counts + buckets * raw_probs) / (
            target_counts.sum() + buckets
        )
        return cls(np.log(SMOOTHING + (1 - SMOOTHING) * target_probs / raw_probs))

    def weigh(self, docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add or replace ``log_weight`` and ``sampling_key`` (the log weight plus Gumbel noise).

        The noise comes from a hash of the id, text and seed, so it is identical across task retries and duplicate
        rows. A text that is null or has no words gets a weight of zero.
        """
        spark = docs.sparkSession
        kernel = partial(_log_weights, spark.sparkContext.broadcast(self.log_ratios))
        uniform = (
            shiftrightunsigned(xxhash64("doc_id", "text", lit(seed)), 12) + 0.5
        ) / 2.0**52
        weighted_df = docs.withColumn(
            "log_weight", make_text_udf(spark, kernel, "double")(sanitize_text())
        )
        return weighted_df.withColumn(
            "sampling_key", col("log_weight") - log(-log(uniform))
        )


def gumbel_top_k(weighted_df: DataFrame, k: int) -> DataFrame:
    """Add or replace ``rank`` (1-based, by descending sampling key, then id) and ``kept`` (true for the top ``k``).

    Zero-weight documents are never kept. Ranking uses a range-partitioned sort, so ``k`` can be arbitrarily large.
    """
    keys = nest_input_columns(
        weighted_df, key=col("sampling_key"), doc_id=col("doc_id")
    )
    ranked = number_rows(keys, "rank", [desc("key"), "doc_id"]).rows
    return unnest_input_columns(
        ranked.withColumn("kept", (col("rank") <= k) & (col("key") > -np.inf)),
        "rank",
        "kept",
    )


@dataclass(frozen=True)
class Selection:
    """A fitted model and a sample of ``k`` rows of ``weighed``; ``last_key`` is the lowest selected key, if known."""

    model: ImportanceModel
    weighed: DataFrame
    k: int
    seed: int
    last_key: float | None = None

    @cached_property
    def draw(self) -> DataFrame:
        """``doc_id``, ``log_weight``, ``sampling_key``, ``rank`` and ``kept`` for every row."""
        return gumbel_top_k(self.weighed, self.k)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return full rows at or above the sampling key threshold. Duplicate rows are kept or dropped together.

        Recomputing the weights avoids shuffling the texts, and a known ``last_key`` avoids ranking them.
        """
        threshold = self.last_key
        if threshold is None:
            threshold = self.draw.filter("kept").agg(F.min("sampling_key")).first()[0]
        weighted_df = self.model.weigh(
            nest_input_columns(docs, doc_id=col("doc_id"), text=col("text")), self.seed
        )
        return unnest_input_columns(
            weighted_df.filter(col("sampling_key") >= lit(threshold))
        )


def select_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    max_labels: int = MAX_LABELS,
    seed: int = DEFAULT_SEED,
) -> Selection:
    """Sample ``k`` documents similar to those with ``quality`` 1 in ``labels``, using ``docs`` as the raw corpus.

    At most roughly ``max_labels`` labels are used, and half of the good documents among them form the target. If
    ``k`` is omitted, it is set by the threshold that best separates good from bad on the held-out labels. If no
    threshold helps, every document with at least one word is selected. Null labels are ignored, and conflicting
    labels resolve to the lowest quality.
    """
    texts = join_lookup(
        docs.select("doc_id", "text"),
        _sample_labels(labels, max_labels, seed),
        ["doc_id"],
    )
    model = ImportanceModel.fit(texts.withColumn("in_raw", lit(True)))
    weighted_df = materialize(model.weigh(texts, seed).drop("text"))
    keys = weighted_df.drop("good", "in_target")
    if k is not None:
        return Selection(model, keys, k, seed)
    held_out = weighted_df.filter(~col("in_target") & (col("sampling_key") > -np.inf))
    labelled_keys = (
        held_out.groupBy("doc_id", "good")
        .agg(F.max("sampling_key").alias("key"))
        .toArrow()
    )
    threshold = _find_best_threshold(
        labelled_keys["key"].to_numpy(), labelled_keys["good"].to_numpy()
    )
    k, last_key = (
        keys.filter(col("sampling_key") > threshold)
        .agg(count("*"), F.min("sampling_key"))
        .first()
    )
    return Selection(model, keys, k, seed, last_key)


def _sample_labels(labels: DataFrame, max_labels: int, seed: int) -> DataFrame:
    valid_labels = labels.select("doc_id", "quality").dropna()
    hash_bucket = pmod(xxhash64("doc_id", lit(seed)), lit(max(valid_labels.count(), 1)))
    sample = (
        valid_labels.filter(hash_bucket < max_labels)
        .groupBy("doc_id")
        .agg((F.min("quality") >= 1).alias("good"))
    )
    return sample.withColumn(
        "in_target", col("good") & (F.hash("doc_id", lit(seed)) >= 0)
    )


def _find_best_threshold(keys: np.ndarray, is_good: np.ndarray) -> float:
    """Return the lowest threshold that minimizes misclassifications: a midpoint of adjacent keys, or ``-inf``."""
    order = np.argsort(keys)
    gain = np.concatenate([[0], np.cumsum(np.where(is_good[order], -1, 1))[:-1]])
    n_dropped = gain.argmax()
    return (
        float(keys[order[n_dropped - 1 : n_dropped + 1]].mean())
        if n_dropped and is_good.any()
        else -np.inf
    )


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of each unigram, word bigram and word-shape bigram.

    A shape encodes the classes of a word's first and last characters and whether it repeats the previous word.
    Shapes let the models detect all-caps text, markup and repetition even in words too rare to learn individually.
    """
    words = Words(texts)
    data, offsets = unpack(words.strings, np.uint8)
    shapes = (
        _CLASS_OF[data[offsets[:-1]]] << 8
        | _CLASS_OF[data[offsets[1:] - 1]] << 4
        | words.stutters() << 1
        | 1
    )
    starts, word_bigrams = words.windows(2)
    _, shape_bigrams = words.windows(2, mix64(shapes.astype(np.uint64)))
    text_idx = np.concatenate(
        [words.owners, words.owners[starts], words.owners[starts]]
    )
    return text_idx, (
        np.concatenate([words.hashes, word_bigrams, shape_bigrams]) % buckets
    ).astype(np.int64)


def _ngram_counter_indices(
    buckets: int, texts: pa.Array, in_raw: pa.Array, in_target: pa.Array
) -> np.ndarray:
    text_idx, bucket_idx = _hash_ngrams(texts, buckets)
    membership = in_raw.to_numpy(zero_copy_only=False) + 2 * in_target.to_numpy(
        zero_copy_only=False
    )
    return bucket_idx + buckets * membership[text_idx]


def _log_weights(log_ratios: Broadcast, texts: pa.Array) -> pa.Array:
    text_idx, bucket_idx = _hash_ngrams(texts, len(log_ratios.value))
    counts = np.bincount(text_idx, minlength=len(texts))
    means = np.bincount(
        text_idx, log_ratios.value[bucket_idx], len(texts)
    ) / np.maximum(counts, 1)
    return pa.array(np.where(counts > 0, PASSAGE_NGRAMS * means, -np.inf))

"""Secret detection using three regex rules, plus two character-level Markov models for secrets with no known format.

One model is trained on random strings and the other on ordinary words and identifiers. A long run of token
characters is flagged as a secret when its per-character log-likelihood ratio clearly favours the random model.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    when,
    xxhash64,
)

from tabloom.functions.hashing import DEFAULT_SEED
from tabloom.functions.sql import literals
from tabloom.llm.corpus import sanitize_text
from tabloom.llm.tasks import (
    aggregate_counters,
    positions_in_runs,
    make_text_udf,
    unpack,
)

# Rule name -> (pattern, capture group holding the secret, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
MODEL_KIND = "random"
KINDS = (*RULES, MODEL_KIND)

TOKEN_CHARACTERS = string.ascii_letters + string.digits + "+/_-"
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})={0,2}")
MIN_LOG_RATIO = 0.5
# Pseudocount and fixed interpolation weight used to smooth each context towards the next shorter one.
BACKOFF_WEIGHT = 20.0
BACKOFF_SHARE = 0.3

# Alphabets used by key generators: hex, Base32, Base36, letters, Base62, and standard and URL-safe Base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
)
# Common source code words, so that the model learns identifiers even when the corpus is all prose.
CODE_WORDS = """
    abstract access account adapter address application array async attribute background batch binary block buffer
    builder button cache callback channel check child class client column command config connection content context
    controller count create current custom database debug default delete dialog directory display document download
    element empty engine entry error event exception execute export factory field file filter first format function
    global graph group handler header helper image import index input instance interface item java json keyboard
    label layout length library limit line list load local lock logger manager maximum memory message method minimum
    model module name network next node number object offset option output package page parameter parse path policy
    pool process project property provider proxy public query queue quick range reader record remove request resource
    response result retry return runtime schema search security select server service session setting size socket
    source start state status storage stream string style system table target task template test thread timeout type
    update user utility value variable version view warning width window with worker wrapper write zone
""".split()
SAMPLE_DOCUMENTS = 2_000
SAMPLES_PER_DOCUMENT = 20
GENERATED_SAMPLES = 40_000

_OTHER = len(TOKEN_CHARACTERS)
_SYMBOLS = _OTHER + 1
_CODES = np.full(256, _OTHER)
_CODES[list(TOKEN_CHARACTERS.encode())] = range(_OTHER)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random vs. ordinary) of each character given the previous two."""

    log_ratios: np.ndarray

    @classmethod
    def fit(cls, samples: DataFrame) -> RandomnessModel:
        """Train on all ``(value, is_random)`` rows without nulls. With empty input, nothing scores as random."""
        value = when(isnull("is_random"), "").otherwise(sanitize_text("value"))
        labelled = samples.select(
            value.alias("value"), col("is_random").eqNullSafe(True).alias("is_random")
        )
        counts = aggregate_counters(
            labelled, _encode_labelled_trigrams, 2 * _SYMBOLS**3
        )
        ordinary_logp, random_logp = map(
            _log_probabilities, counts.reshape(2, _SYMBOLS, _SYMBOLS, _SYMBOLS)
        )
        return cls((random_logp - ordinary_logp).ravel().astype(np.float32))

    def score(self, values: pa.Array) -> np.ndarray:
        """Return the per-character log-likelihood ratio of each string; positive means random."""
        trigrams, lengths = _encode_trigrams(values)
        value_idx = np.repeat(np.arange(len(values)), lengths)
        return np.bincount(
            value_idx, self.log_ratios[trigrams], len(values)
        ) / np.maximum(lengths, 1)


def generate_training_samples(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate training data for an unlabelled corpus: random keys, and identifiers built from the corpus's words.

    About ``sample_documents`` documents are sampled, each contributing a few rows. A fixed number of keys and of
    identifiers built from ``CODE_WORDS`` is always included, so that a small corpus does not produce a weak model.
    """
    spark = docs.sparkSession
    fraction = min(sample_documents / max(docs.count(), 1), 1.0)
    words = regexp_extract_all(
        sanitize_text(), lit(r"(?<!\S)[A-Z]?[a-z]{4,30}+(?![\w+/-])"), 0
    )
    corpus_vocab = docs.sample(fraction=fraction, seed=seed).select(
        words.alias("words"), xxhash64("text").alias("id")
    )
    code_words_expr = f"array({literals(CODE_WORDS)}) AS words"
    code_vocab = spark.range(GENERATED_SAMPLES // SAMPLES_PER_DOCUMENT).selectExpr(
        code_words_expr, "id"
    )
    identifiers = _generate_identifiers(
        corpus_vocab.union(code_vocab), seed
    ).withColumn("is_random", lit(False))
    return identifiers.union(
        _generate_random_keys(spark, GENERATED_SAMPLES, seed).withColumn(
            "is_random", lit(True)
        )
    )


def scan_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = MIN_LOG_RATIO,
    whole_matches: bool = False,
) -> DataFrame:
    """Add or replace ``secrets``: the ``(kind, start, end)`` of each match in the full text, sorted by start and kind.

    Offsets are 0-based code points with exclusive ends. Each rule finds leftmost non-overlapping matches. The model
    adds spans of kind ``random`` unless a rule's span already covers them. Null or empty text has no secrets. All
    rows are preserved, including duplicates, and empty input gives empty output. Runtime is linear in text length.

    An ``assign`` span covers the assigned value or, with ``whole_matches``, the keyword through the end of the value.
    """
    spark = docs.sparkSession
    kernel = partial(
        _scan_batch,
        spark.sparkContext.broadcast(model.log_ratios),
        min_log_ratio,
        whole_matches,
    )
    scan_udf = make_text_udf(
        spark, kernel, "array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return docs.withColumn("secrets", scan_udf(sanitize_text()))


def mask_rule_secrets(text: Column, mask: str = "[secret]") -> Column:
    """Replace secrets matched by the three rules with ``mask``, using only Spark SQL. Null text stays null.

    Digit-only runs are left to :mod:`tabloom.llm.pseudonyms`, since they may be card or account numbers.
    """
    replacement = re.sub(r"([\\$])", r"\\\1", mask)
    assign_pattern = r"""((?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?)[A-Za-z0-9+/_.=-]{12,}"""
    text = regexp_replace(text, assign_pattern, f"$1{replacement}")
    text = regexp_replace(text, "AKIA[A-Z0-9]{14,}", replacement)
    return regexp_replace(
        text, "(?=[0-9a-f]{16})(?<![0-9a-f])[0-9]*+[a-f][0-9a-f]*+", replacement
    )


def _generate_identifiers(vocabularies: DataFrame, seed: int) -> DataFrame:
    """Generate several two- or three-word identifiers in common naming styles from each ``(words, id)`` row."""

    def choice(options: str, salt: int) -> str:
        return f"get({options}, pmod(hash(draw, {salt}), greatest(size({options}), 1)))"

    draws_expr = f"transform(sequence(1, {SAMPLES_PER_DOCUMENT}), turn -> xxhash64(id, turn, {seed:d}))"
    word_fields = ", ".join(
        f"{choice('words', i)} AS {name}" for i, name in enumerate("abc")
    )
    styles_expr = """array(
        a || lower(b), initcap(a || b), upper(a || b), a || initcap(b) || initcap(c), initcap(a) || initcap(b),
        concat_ws(mark, a, b, c), upper(concat_ws(mark, a, b, c)), concat_ws(mark, a, number, b)
    )"""
    return (
        vocabularies.selectExpr(
            f"inline(transform({draws_expr}, draw -> struct(draw AS draw, {word_fields})))"
        )
        .withColumn("mark", expr(choice("array('_', '_', '-', '/')", 3)))
        .withColumn(
            "number", expr(choice("array(pmod(draw, 100), pmod(draw, 60) + 1980)", 4))
        )
        .withColumn("styles", expr(styles_expr))
        .selectExpr(f"{choice('styles', 5)} AS value")
    )


def _generate_random_keys(spark: SparkSession, count: int, seed: int) -> DataFrame:
    char_expr = (
        f"substr(alphabet, pmod(hash(id, place, {seed:d}), length(alphabet)) + 1, 1)"
    )
    return (
        spark.range(count)
        .selectExpr(
            "id",
            f"binary(array({literals(KEY_ALPHABETS)})[int(id % {len(KEY_ALPHABETS)})]) AS alphabet",
        )
        .selectExpr(
            f"array_join(transform(sequence(1, 32), place -> string({char_expr})), '') AS value"
        )
    )


def _encode_trigrams(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the integer code of the trigram ending at each character, and the length of each string."""
    data, offsets = unpack(values, np.uint8)
    codes, lengths = _CODES[data], np.diff(offsets)
    positions = positions_in_runs(lengths)
    prev2, prev1 = (
        np.where(positions >= lag, np.roll(codes, lag), _OTHER) for lag in (2, 1)
    )
    return (prev2 * _SYMBOLS + prev1) * _SYMBOLS + codes, lengths


def _encode_labelled_trigrams(values: pa.Array, is_random: pa.Array) -> np.ndarray:
    trigrams, lengths = _encode_trigrams(values)
    return trigrams + _SYMBOLS**3 * np.repeat(
        is_random.to_numpy(zero_copy_only=False), lengths
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return second-order log probabilities, interpolated so that one unseen trigram cannot dominate a score."""
    probs = 1 / _SYMBOLS
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        smoothed = (ngram_counts + BACKOFF_WEIGHT * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + BACKOFF_WEIGHT
        )
        probs = BACKOFF_SHARE * probs + (1 - BACKOFF_SHARE) * smoothed
    return np.log(probs)


def _find_rule_spans(text: str, whole_matches: bool) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, group, min_length) in RULES.items():
        if kind != "assign" or "=" in text or ":" in text:
            matches = (
                match
                for match in re.finditer(pattern, text)
                if len(match[group]) >= min_length
            )
            yield from (
                (kind, *match.span(0 if whole_matches else group)) for match in matches
            )


def _scan_batch(
    log_ratios: Broadcast, min_log_ratio: float, whole_matches: bool, texts: pa.Array
) -> pa.Array:
    strings = texts.to_pylist()
    spans = [list(_find_rule_spans(text, whole_matches)) for text in strings]
    candidates = [
        (row, match)
        for row, text in enumerate(strings)
        for match in CANDIDATE.finditer(text)
    ]
    scores = RandomnessModel(log_ratios.value).score(
        pa.array([match[1] for _, match in candidates], pa.string())
    )
    for index in np.flatnonzero(scores > min_log_ratio):
        row, match = candidates[index]
        spans[row].append((MODEL_KIND, *match.span()))
    return pa.array([list(_in_order(row_spans)) for row_spans in spans], _SPANS_TYPE)


def _in_order(spans: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """Yield spans sorted by start and kind, dropping model spans contained in a rule span."""
    max_end = 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1], KINDS.index(span[0]))
    ):
        if kind != MODEL_KIND or end > max_end:
            yield kind, start, end
        max_end = max(max_end, end)

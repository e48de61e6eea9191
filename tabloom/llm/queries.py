"""Queries that run each operator with production parameters over a full table in a corpus directory."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    monotonically_increasing_id,
    sha2,
    size,
    transform,
)

from tabloom.llm.bpe import decode_ids, encode_texts
from tabloom.llm.corpus import read_corpus_table, get_tokenizer_path
from tabloom.llm.decontamination import PositionalIndex
from tabloom.llm.fingerprints import add_fingerprints
from tabloom.llm.licenses import scan_licenses
from tabloom.llm.near_duplicates import NearDuplicates
from tabloom.llm.packing import tokenize_and_chunk, pack_pieces
from tabloom.llm.prefix_trie import PrefixTrie
from tabloom.llm.pseudonyms import derive_corpus_key, pseudonymize
from tabloom.llm.quality_rules import (
    fit_baselines,
    flag_outliers,
    compute_corpus_statistics,
)
from tabloom.llm.resampling import select_by_quality
from tabloom.llm.secret_scan import (
    RULES,
    RandomnessModel,
    generate_training_samples,
    scan_secrets,
)
from tabloom.llm.spelling import SpellingVariants
from tabloom.llm.style_tree import extract_main_text
from tabloom.operators.joins import join_lookup
from tabloom.workspace import materialize, spread

log = logging.getLogger(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PSEUDONYM_KEY_SETTING = "spark.tabloom.pseudonym.secret"


def pseudonym_key(docs: DataFrame) -> str:
    """Return the session's pseudonymization key. If unset, log a warning and derive one from the full corpus."""
    if key := docs.sparkSession.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key
    log.warning(
        "%s is not set: these pseudonyms will not match those of any other corpus",
        PSEUDONYM_KEY_SETTING,
    )
    return derive_corpus_key(docs)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk with its token ``ids``, their checksum and its position in the training sequences.

    The ids are materialized once and joined to their positions, which avoids sorting and materializing them again.
    """
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    keyed_chunks = materialize(
        chunks.withColumns(
            {"ids_crc32": crc32("ids"), "key": monotonically_increasing_id()}
        )
    )
    positions = pack_pieces(
        keyed_chunks.select("key", "doc_id", "piece", "length")
    ).select("key", "sequence_id", "offset")
    return join_lookup(keyed_chunks, positions, ["key"], "inner").drop("key")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = tokenize_and_chunk(docs, get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 2,048 tokens, returning one row per chunk."""
    return packing_manifest(_read_documents(spark, data_dir), tokenizer_dir)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per rule, a digest of the rule spans, and all spans as ``kind:start:end``.

    Rule spans cover the whole match, so an assignment's span starts at the keyword.
    """
    model = RandomnessModel.fit(
        generate_training_samples(read_corpus_table(spark, data_dir, "documents"))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scan_secrets(
        _read_documents(spark, data_dir), model, whole_matches=True
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in RULES),
        sha2(format_spans(filter_spans(*RULES)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        spread(read_corpus_table(spark, data_dir, "pages"), "page_id")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text license match and comma-separated embedded licenses."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an order-sensitive fingerprint for each document."""
    return add_fingerprints(_read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count, with digests of the token ids and the decoded bytes."""
    ranks_path = get_tokenizer_path(BYTE_RANKS, tokenizer_dir)
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with pseudonyms and count the replacements."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pseudonymize(docs.select("doc_id", "text"), pseudonym_key(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = NearDuplicates().classify(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and selection flag, using documents labelled good as the target."""
    return select_by_quality(
        _read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    ).draw


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, its results for the fixed rules and for all rules, and its robust distance."""
    statistics = compute_corpus_statistics(_read_documents(spark, data_dir))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return flag_outliers(statistics, fit_baselines(statistics)).select(
        "doc_id", *stat_cols, "base_failed", "kept", "distance"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words covered by benchmark 10-grams, and a digest of the matched item ids."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    return index.contamination(
        read_corpus_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's neighbour count at edit distance 1 and the more frequent form it is a variant of."""
    variants = SpellingVariants()
    return variants.group(variants.occurrences(_read_documents(spark, data_dir)))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its members, its subtree and the bytes saved by sharing it."""
    return PrefixTrie.build(read_corpus_table(spark, data_dir, "conversations")).nodes


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_corpus_table(spark, data_dir, "documents"), "doc_id")

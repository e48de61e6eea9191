"""Pipeline from raw documents to packed training sequences: filter, select, deduplicate, pseudonymize and pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tabloom.llm.corpus import (
    unnest_input_columns,
    nest_input_columns,
    read_corpus_table,
)
from tabloom.llm.near_duplicates import NearDuplicates
from tabloom.llm.pseudonyms import pseudonymize
from tabloom.llm.quality_rules import drop_outliers
from tabloom.llm.queries import packed_pieces, pseudonym_key
from tabloom.llm.resampling import select_by_quality
from tabloom.llm.secret_scan import mask_rule_secrets
from tabloom.workspace import resolve_output_folder, spread


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers for their language and source.

    Duplicate rows are either all kept or all dropped.
    """
    return drop_outliers(spread(docs, "doc_id"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Select documents by importance resampling, using those labelled high quality as the target distribution.

    If there are no labels, keep every document that contains at least one word.
    """
    return select_by_quality(docs, read_corpus_table(spark, sf_dir, "labels")).apply(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates, including identical rows."""
    return NearDuplicates().drop(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask credentials, pseudonymize personal data and recompute ``n_chars``.

    Null texts stay null, and duplicate rows produce identical output.
    """
    masked_df = pseudonymize(
        nest_input_columns(docs, text=mask_rule_secrets(col("text"))),
        pseudonym_key(docs),
    )
    return unnest_input_columns(
        masked_df.withColumn("n_chars", length("text").cast("bigint")),
        "text",
        "n_chars",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences of at most 2,048 tokens. A null text yields only its end token.

    Each piece includes its token ``ids``, so ``assemble_sequences`` needs no other input. Duplicate rows are
    packed once per occurrence.
    """
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the output of the final stage.

    Each stage's output is written to ``<out_dir>/<name>``, which must not exist yet, and read back as the next
    stage's input. Every stage except the last preserves its input columns. Empty input produces empty output.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_folder}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_folder}/{name}")
    return docs

"""Corpus table schemas and helpers shared by all corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from tabloom.session import apply_job_settings

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet`` (a file or directory) with its declared schema."""
    apply_job_settings(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file, in ``TOKENIZER_DIR`` by default. It must be readable by every executor."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def nest_input_columns(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, then add the working columns."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unnest_input_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Undo :func:`nest_input_columns` and add the ``outputs`` columns, replacing input columns of the same name."""
    inputs = df.schema["row"].dataType.names
    columns = [
        col(name.lower()) if name.lower() in outputs else col("row")[name].alias(name)
        for name in inputs
    ]
    return df.select(
        *columns, *(name for name in outputs if name not in map(str.lower, inputs))
    )

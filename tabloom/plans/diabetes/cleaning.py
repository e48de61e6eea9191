"""Cleaning and data quality audits for raw encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.numbers import round_to_int
from tabloom.operators.cleaning import (
    audit_pattern,
    clip_sigma,
    compute_column_means,
    compute_column_modes,
    dedup_by_key,
    enforce_domain,
    fill_constant,
    impute_median,
    compute_summary_stats,
    normalize_nulls,
    select_columns_with_nulls,
)
from tabloom.operators.splits import train_test_split
from tabloom.operators.statistics import (
    get_columns_by_type,
    count_duplicates,
    count_nulls,
    value_counts,
    with_value_share,
)
from tabloom.plans.jobs import job
from tabloom.schemas import DIAGNOSES, ENCOUNTER_COUNTS, MEDICATIONS
from tabloom.session import run_concurrently
from tabloom.sources.files import write_report
from tabloom.sources.requests import UNKNOWN
from tabloom.sources.tables import read_table, replace_table
from tabloom.workspace import materialize, resolve_output_folder

LABEL = "readmitted"
NOT_READMITTED = "NO"
IDENTIFIERS = ("encounter_id", "patient_nbr")
# Strings that represent a missing value in the source data.
MISSING_TOKENS = ("?", "", "None", "NULL")
# Allowed dosage change codes for medication columns.
DOSAGE_CODES = ("No", "Up", "Down", "Steady")
DEFAULTS = {
    **dict.fromkeys(("race", "gender", "age", *DIAGNOSES), UNKNOWN),
    LABEL: NOT_READMITTED,
}
# Matches any character that is invalid in a numeric diagnosis code.
NON_NUMERIC_PATTERN = r"[^0-9.-]"


def filter_raw_encounters(encounters: DataFrame) -> DataFrame:
    """Return the rows from the source file, excluding those fed back from predictions."""
    return encounters.filter("dataset = 'raw'").drop("dataset")


def deduplicate_encounters(encounters: DataFrame) -> DataFrame:
    """Keep the first raw row per encounter and convert missing-value tokens to null."""
    return normalize_nulls(
        dedup_by_key(filter_raw_encounters(encounters), ["encounter_id"], ["id"]),
        MISSING_TOKENS,
    )


def clean_encounters(encounters: DataFrame) -> DataFrame:
    """Impute and clip the count columns, fill missing text with defaults and enforce valid dosage codes.

    Statistics for the count columns are computed after deduplication and before imputation.
    """
    deduplicated = deduplicate_encounters(encounters)
    stats = compute_summary_stats(deduplicated, ENCOUNTER_COUNTS)
    clipped = clip_sigma(impute_median(deduplicated, stats), stats)
    rounded = clipped.withColumns(
        {name: round_to_int(col(name)) for name in ENCOUNTER_COUNTS}
    )
    return enforce_domain(
        fill_constant(rounded, DEFAULTS), MEDICATIONS, DOSAGE_CODES, default="No"
    )


@job
def diabetes_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cleaned encounters and report counts of dropped duplicates and remaining nulls."""
    output_path = resolve_output_folder(spark, out_dir)
    encounters = read_table(spark, data_dir, "encounters")
    cleaned = replace_table(
        clean_encounters(encounters), f"{output_path}/clean_encounters"
    )
    counts_df = cleaned.selectExpr(
        *(f"count({name}) AS {name}" for name in cleaned.columns)
    )
    raw_count, non_null_counts = run_concurrently(
        spark, filter_raw_encounters(encounters).count, counts_df.first
    )
    clean_count = non_null_counts.id
    null_counts = {
        name: clean_count - count
        for name, count in non_null_counts.asDict().items()
        if count < clean_count
    }
    write_report(
        spark,
        output_path,
        "diabetes_clean",
        duplicates_dropped=raw_count - clean_count,
        nulls_left=null_counts,
    )
    return cleaned


@job
def diabetes_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value tokens per column, omitting columns that have none."""
    return count_nulls(
        read_table(spark, data_dir, "encounters"), MISSING_TOKENS, nonzero_only=True
    )


@job
def diabetes_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows by encounter ID, before cleaning drops them."""
    return count_duplicates(
        filter_raw_encounters(read_table(spark, data_dir, "encounters")),
        ["encounter_id"],
    )


@job
def diabetes_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report diagnosis codes containing characters other than digits, decimal points and hyphens."""
    deduplicated = deduplicate_encounters(read_table(spark, data_dir, "encounters"))
    return audit_pattern(
        deduplicated, DIAGNOSES, NON_NUMERIC_PATTERN
    ).withColumnRenamed("value", "code")


@job
def diabetes_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every distinct value of each text column, with its count and proportion."""
    encounters = read_table(spark, data_dir, "encounters")
    return with_value_share(
        value_counts(encounters, get_columns_by_type(encounters, "text"))
    )


@job
def diabetes_fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feature columns that have nulls in the training set, using the training mean or mode."""
    deduplicated = materialize(
        deduplicate_encounters(read_table(spark, data_dir, "encounters")).drop(
            *IDENTIFIERS, LABEL
        )
    )
    split = train_test_split(deduplicated, "id")
    train_df = split.train.drop("id", "split")
    means, modes = run_concurrently(
        spark,
        lambda: compute_column_means(select_columns_with_nulls(train_df, "numeric")),
        lambda: compute_column_modes(select_columns_with_nulls(train_df, "text")),
    )
    double_casts = {
        name: col(name).cast("double")
        for name in get_columns_by_type(train_df, "numeric")
    }
    return fill_constant(split.rows.withColumns(double_casts), means | modes)

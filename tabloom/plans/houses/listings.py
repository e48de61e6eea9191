"""Cleaning and summary statistics for listings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, min_by

from tabloom.functions.dates import utc_date
from tabloom.functions.numbers import safe_ratio
from tabloom.functions.text import lowercase
from tabloom.operators.batches import assign_batches, batch_manifest
from tabloom.operators.cleaning import filter_positive
from tabloom.operators.ordering import head
from tabloom.operators.quantiles import describe_numeric
from tabloom.operators.sketches import approx_distinct, approx_quantiles
from tabloom.operators.statistics import get_top_values
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_CATEGORIES, LISTING_NUMBERS
from tabloom.sources.files import write_report
from tabloom.sources.tables import read_table, replace_table
from tabloom.workspace import resolve_output_folder

TRUSTED_ORIGIN = "teacher"
FEEDBACK_ORIGIN = "user"
MEASURES = ("price", *LISTING_NUMBERS, "price_per_sqft")
LOAD_ORDER = ("loaded_at", "id")


def clean_listings(raw_df: DataFrame) -> DataFrame:
    """Keep listings with a positive price and size, lowercase ``status`` and add ``price_per_sqft``."""
    return filter_positive(raw_df, ["price", "house_size"]).withColumns(
        {
            "status": lowercase(col("status")),
            "price_per_sqft": safe_ratio(col("price"), col("house_size")),
        }
    )


def read_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listings(read_table(spark, data_dir, "houses"))


@job
def house_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean listings table from the raw one."""
    output_folder = resolve_output_folder(spark, out_dir)
    clean_df = replace_table(
        read_clean_listings(spark, data_dir), f"{output_folder}/clean_listings"
    )
    write_report(spark, output_folder, "house_clean", rows_written=clean_df.count())
    return clean_df


@job
def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise price, unit price and size for each status, with exact quartiles."""
    return describe_numeric(
        read_clean_listings(spark, data_dir), MEASURES, by=["status"]
    ).selectExpr(
        "status",
        "column_name",
        "row_count",
        "mean",
        "stddev_samp AS stddev",
        "min_value",
        "quantiles[0] AS q1",
        "quantiles[1] AS median",
        "quantiles[2] AS q3",
        "max_value",
    )


@job
def house_first_rows(
    spark: SparkSession, data_dir: str, rows: int = 5_000
) -> DataFrame:
    """Return the first ``rows`` valid listings with their raw values, numbered in load order."""
    valid_df = filter_positive(
        read_table(spark, data_dir, "houses"), ["price", "house_size"]
    )
    columns = (
        "loaded_at",
        "status",
        "price",
        "house_size",
        "city",
        "state",
        "data_origin",
    )
    return head(valid_df.select("id", *columns), rows, LOAD_ORDER).select(
        "id", "position", *columns
    )


@job
def house_batch_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean listings in consecutive batches, in load order, and return their manifest."""
    output_folder = resolve_output_folder(spark, out_dir)
    batched = replace_table(
        assign_batches(read_clean_listings(spark, data_dir), LOAD_ORDER),
        f"{output_folder}/listing_batches",
    )
    boundary_ids = (
        min_by("id", "position").alias("first_id"),
        max_by("id", "position").alias("last_id"),
    )
    return replace_table(
        batch_manifest(batched, datetime.now(UTC), *boundary_ids),
        f"{output_folder}/listing_manifest",
    )


@job
def house_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each categorical column."""
    return get_top_values(read_table(spark, data_dir, "houses"), LISTING_CATEGORIES)


@job
def house_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each categorical column's cardinality per load date and overall, to size its encoding."""
    houses = read_table(spark, data_dir, "houses").withColumn(
        "period", utc_date(col("loaded_at"))
    )
    return approx_distinct(houses, LISTING_CATEGORIES, "period")


@job
def house_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of each numeric column, as boundaries for quantile histograms."""
    deciles = approx_quantiles(read_clean_listings(spark, data_dir), MEASURES, parts=10)
    return deciles.selectExpr("column_name", "step AS decile", "row_count", "boundary")

"""Drift detection for listings and training-serving skew monitoring for price requests."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from tabloom.functions.dates import utc_date
from tabloom.functions.text import lowercase
from tabloom.operators.drift import (
    DRIFT_THRESHOLD,
    compute_categorical_distances,
    compute_column_drift,
    detect_dataset_drift,
    compute_numeric_distances,
    count_baseline_and_current,
)
from tabloom.operators.statistics import value_counts
from tabloom.plans.houses.listings import TRUSTED_ORIGIN, read_clean_listings
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_CATEGORIES
from tabloom.sources.requests import parse_bodies
from tabloom.sources.tables import create_local_df, stream_table
from tabloom.streaming.skew import monitor_skew
from tabloom.workspace import materialize, resolve_output_folder

TARGET = "price"
DRIFT_COLUMNS = (TARGET, "bed", "bath", "acre_lot")
MONITORED_CATEGORIES = ("status", "state", "city")
SKEW_THRESHOLD = 0.01
DEFAULT_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)


@job
def house_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric drift between each day's listings and those of the previous day with data."""
    listings = read_clean_listings(spark, data_dir).withColumn(
        "day", utc_date(col("loaded_at"))
    )
    daily_counts = materialize(
        value_counts(listings, DRIFT_COLUMNS, by=["day"], as_type="double")
    )
    days = sorted(row.day for row in daily_counts.select("day").distinct().collect())
    date_pairs = create_local_df(
        spark,
        [
            (day, earlier, later)
            for earlier, later in pairwise(days)
            for day in (earlier, later)
        ],
        "day date, reference_date date, load_date date",
    )
    keys = ["load_date", "column_name", "reference_date"]
    counts = (
        daily_counts.join(broadcast(date_pairs), "day")
        .groupBy(*keys, "value")
        .agg(
            expr("sum(if(day = reference_date, row_count, 0)) AS baseline"),
            expr("sum(if(day = load_date, row_count, 0)) AS current"),
        )
    )
    return compute_column_drift(counts, keys)


@job
def house_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute categorical drift of feedback listings, using the trusted feed as the baseline."""
    is_trusted = col("data_origin") == TRUSTED_ORIGIN
    counts = count_baseline_and_current(
        read_clean_listings(spark, data_dir), LISTING_CATEGORIES, is_trusted
    )
    columns_df = create_local_df(spark, zip(LISTING_CATEGORIES), "column_name string")
    return columns_df.join(
        compute_categorical_distances(counts, ["column_name"]), "column_name", "left"
    ).select(
        "column_name",
        coalesce("categories", lit(0)).alias("categories"),
        col("jensen_shannon").alias("score"),
        (col("jensen_shannon") >= DRIFT_THRESHOLD).alias("drifted"),
    )


@job
def house_drift_by_state(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Detect dataset drift per state, comparing listings loaded at or after the cutoff with earlier ones."""
    is_baseline = col("loaded_at") < lit(cutoff)
    counts = count_baseline_and_current(
        read_clean_listings(spark, data_dir),
        DRIFT_COLUMNS,
        is_baseline,
        ["state"],
        "double",
    )
    distances = compute_numeric_distances(counts, ["state", "column_name"]).filter(
        "baseline_rows > 0 AND current_rows > 0"
    )
    return detect_dataset_drift(distances, ["state"], TARGET).withColumnRenamed(
        "baseline_rows", "reference_rows"
    )


def monitor_request_skew(
    requests: DataFrame, listings: DataFrame, folder: str
) -> DataFrame:
    """Track the daily distance between the category distributions of streaming requests and clean listings."""
    features = parse_bodies(requests.filter("service = 'houses'")).select(
        utc_date(col("received_at")).alias("request_date"),
        *(col("fields")[name].alias(name) for name in MONITORED_CATEGORIES),
    )
    features = features.withColumn("status", lowercase(col("status")))
    daily_skew = monitor_skew(
        features, listings, MONITORED_CATEGORIES, "request_date", folder
    )
    exceeds_threshold = col("distance") > SKEW_THRESHOLD
    return daily_skew.withColumnRenamed("observations", "requests").withColumn(
        "exceeded", exceeds_threshold
    )


@job
def house_request_skew_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor daily training-serving skew in the categorical features of price requests."""
    output_folder = resolve_output_folder(spark, out_dir)
    requests = stream_table(spark, data_dir, "score_requests")
    return monitor_request_skew(
        requests, read_clean_listings(spark, data_dir), f"{output_folder}/request_skew"
    )

"""Batch and streaming jobs for service-level metrics and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloom.functions.dates import HOUR, MINUTE
from tabloom.operators.telemetry import (
    WINDOW_KEYS,
    compute_approx_service_levels,
    compute_exact_service_levels,
    latency_histogram,
    service_counters,
)
from tabloom.plans.jobs import job
from tabloom.sources.tables import read_table, stream_table
from tabloom.streaming.runner import upsert_stream
from tabloom.workspace import resolve_output_folder


def read_event_stream(
    spark: SparkSession, data_dir: str, max_delay: str | None
) -> DataFrame:
    """Read the service event stream. By default there is no watermark: late events count and every id stays in state.

    A ``max_delay`` such as ``"7 days"`` sets a watermark that bounds the state but drops events arriving behind it.
    """
    events = stream_table(spark, data_dir, "service_events")
    return events.withWatermark("ts", max_delay) if max_delay else events


@job
def service_levels_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request rate, exact latency percentiles, error ratio and alerts for each service and minute."""
    return compute_exact_service_levels(
        read_table(spark, data_dir, "service_events"), MINUTE
    )


@job
def service_counters_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain running totals of requests, predictions per class, errors, model loads and refreshes."""
    output_path = resolve_output_folder(spark, out_dir)
    totals = service_counters(read_event_stream(spark, data_dir, max_delay))
    return upsert_stream(
        totals, f"{output_path}/service_counters", ["service", "counter", "label"]
    ).read()


@job
def latency_histogram_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Maintain a cumulative latency histogram for each service."""
    output_path = resolve_output_folder(spark, out_dir)
    histogram = latency_histogram(read_event_stream(spark, data_dir, max_delay))
    return upsert_stream(
        histogram, f"{output_path}/latency_histogram", ["service", "bucket"]
    ).read()


@job
def service_levels_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_delay: str | None = None,
) -> DataFrame:
    """Track hourly request counts, approximate latency percentiles and alerts; late events update their window."""
    output_path = resolve_output_folder(spark, out_dir)
    hourly_metrics = compute_approx_service_levels(
        read_event_stream(spark, data_dir, max_delay), HOUR
    ).drop("rate_per_s")
    return upsert_stream(
        hourly_metrics, f"{output_path}/service_levels", WINDOW_KEYS
    ).read()

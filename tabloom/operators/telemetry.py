"""Counters, latency histograms and service levels computed from prediction service events.

Events may be delivered more than once; rows sharing an ``event_id`` are identical and are deduplicated. Except for
:func:`compute_exact_service_levels`, every operator accepts a batch or streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, window

from tabloom.functions.dates import window_start
from tabloom.functions.numbers import finite
from tabloom.functions.sql import literal, literals
from tabloom.operators.joins import join_lookup, estimate_size_bytes
from tabloom.operators.quantiles import sorted_array_quantiles, summarize
from tabloom.workspace import materialize

# Counters incremented by each event kind.
COUNTERS = {
    "prediction": ("requests", "predictions"),
    "error": ("requests", "errors"),
    "model_load": ("model_loads",),
    "refresh": ("refreshes",),
}
REQUEST_KINDS = ("prediction", "error")
# Upper bounds of the latency buckets in seconds; an additional final bucket is unbounded.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
WINDOW_KEYS = ("service", "window_start")
# Windows with more requests than this are treated as skewed and never collected in a single task.
BUSY_WINDOW_ROWS = 100_000
_PERCENTILE_ACCURACY = 1_000
_REQUEST_COLUMNS = (*WINDOW_KEYS, "failed", "latency")
_REQUEST_COUNTS = ("count(*) AS requests", "count_if(failed) AS errors")


@dataclass(frozen=True)
class AlertThresholds:
    """Latency, error ratio and throughput thresholds that trigger an alert for a window."""

    max_p95_seconds: float = 2.0
    max_error_ratio: float = 0.01
    min_rate_per_second: float = 10.0


def service_counters(events: DataFrame) -> DataFrame:
    """Compute the ``total`` of each counter per service, with predictions counted per label."""
    counters_sql = ", ".join(
        f"{literal(kind)}, array({literals(names)})" for kind, names in COUNTERS.items()
    )
    return (
        _deduplicate_events(
            events.filter(col("kind").isin(*COUNTERS)), "service", "kind", "label"
        )
        .selectExpr(
            "service", "label", f"explode(map({counters_sql})[kind]) AS counter"
        )
        .selectExpr(
            "service",
            "counter",
            "if(counter = 'predictions', coalesce(label, ''), '') AS label",
        )
        .groupBy("service", "counter", "label")
        .agg(count("*").alias("total"))
    )


def latency_histogram(
    events: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Compute a cumulative histogram of request latency per service, with the count and sum of observations."""
    buckets = [
        (literal(float(bound)), f"count_if(latency <= {literal(float(bound))})")
        for bound in bounds
    ]
    buckets.append(("double(NULL)", "count(*)"))
    buckets_sql = ", ".join(
        f"struct({index} AS bucket, {bound} AS upper_bound, {count_sql} AS cumulative_count)"
        for index, (bound, count_sql) in enumerate(buckets, start=1)
    )
    return (
        _deduplicate_events(
            _extract_requests(events).filter("latency IS NOT NULL"),
            "service",
            "latency",
        )
        .groupBy("service")
        .agg(
            *map(
                expr,
                (
                    f"array({buckets_sql}) AS buckets",
                    "count(*) AS observations",
                    "sum(latency) AS latency_sum",
                ),
            )
        )
        .selectExpr("service", "inline(buckets)", "observations", "latency_sum")
    )


def compute_approx_service_levels(
    events: DataFrame,
    window_seconds: int,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Compute service levels per tumbling window, with percentiles from a sketch that fits in streaming state.

    With a watermark on ``ts``, a window's state is evicted once the window closes.
    """
    percentiles_sql = f"percentile_approx(latency, array({literals(PERCENTILES.values())}), {_PERCENTILE_ACCURACY})"
    windows_df = (
        _deduplicate_events(
            _extract_requests(events), "service", "ts", "failed", "latency"
        )
        .groupBy("service", window("ts", f"{window_seconds:d} seconds"))
        .agg(*map(expr, _REQUEST_COUNTS), expr(f"{percentiles_sql} AS quantiles"))
        .withColumn("window_start", col("window.start"))
    )
    return _with_alerts(windows_df, window_seconds, thresholds)


def compute_exact_service_levels(
    events: DataFrame,
    window_seconds: int,
    thresholds: AlertThresholds = AlertThresholds(),
) -> DataFrame:
    """Compute service levels per tumbling window, with exact interpolated percentiles.

    Requests are first counted per window to detect skew. Regular windows need a single shuffle, and only
    skewed windows incur the cost of distributed quantiles.
    """
    requests = _extract_windowed_requests(events, window_seconds)
    window_counts_df = requests.groupBy(*WINDOW_KEYS).agg(count("*").alias("row_count"))
    skewed_keys_df = materialize(
        window_counts_df.filter(col("row_count") > BUSY_WINDOW_ROWS)
    )
    skewed_keys_bytes = estimate_size_bytes(skewed_keys_df)
    if not skewed_keys_bytes:
        return _with_alerts(
            _aggregate_regular_windows(requests), window_seconds, thresholds
        )
    joined_df = join_lookup(
        requests,
        skewed_keys_df,
        WINDOW_KEYS,
        lookup_bytes=skewed_keys_bytes,
        key_counts=skewed_keys_df,
    )
    regular_stats_df = _aggregate_regular_windows(
        joined_df.filter("row_count IS NULL").drop("row_count")
    )
    skewed_stats_df = _aggregate_skewed_windows(
        joined_df.filter("row_count IS NOT NULL").drop("row_count")
    )
    return _with_alerts(
        regular_stats_df.unionByName(skewed_stats_df), window_seconds, thresholds
    )


def _aggregate_regular_windows(requests: DataFrame) -> DataFrame:
    # Duplicate events share a window, so one repartition covers both deduplication and aggregation.
    return (
        _deduplicate_events(requests.repartition(*WINDOW_KEYS), *_REQUEST_COLUMNS)
        .groupBy(*WINDOW_KEYS)
        .agg(
            *map(expr, _REQUEST_COUNTS),
            expr("sort_array(collect_list(latency)) AS latencies"),
        )
        .withColumn(
            "quantiles", sorted_array_quantiles("latencies", list(PERCENTILES.values()))
        )
        .drop("latencies")
    )


def _aggregate_skewed_windows(requests: DataFrame) -> DataFrame:
    deduped_df = materialize(_deduplicate_events(requests, *_REQUEST_COLUMNS))
    quantiles_df = summarize(
        deduped_df.withColumnRenamed("latency", "value"),
        WINDOW_KEYS,
        list(PERCENTILES.values()),
    )
    counts_df = deduped_df.groupBy(*WINDOW_KEYS).agg(*map(expr, _REQUEST_COUNTS))
    return counts_df.join(
        quantiles_df.select(*WINDOW_KEYS, "quantiles"), list(WINDOW_KEYS), "left"
    )


def _deduplicate_events(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate events and select ``columns``.

    Streaming deduplication state is unbounded unless the caller has set a watermark on ``ts``.
    """
    if events.isStreaming:
        projected_df = events.select(*dict.fromkeys(("event_id", "ts", *columns)))
        return projected_df.dropDuplicates(["event_id", "ts"]).select(*columns)
    return events.select("event_id", *columns).distinct().select(*columns)


def _extract_requests(events: DataFrame) -> DataFrame:
    requests = events.filter(col("kind").isin(*REQUEST_KINDS))
    return requests.withColumns(
        {"failed": col("kind") == "error", "latency": finite(col("latency_s"))}
    )


def _extract_windowed_requests(events: DataFrame, window_seconds: int) -> DataFrame:
    return _extract_requests(events).withColumn(
        "window_start", window_start(col("ts"), window_seconds)
    )


def _with_alerts(
    windows_df: DataFrame, window_seconds: int, thresholds: AlertThresholds
) -> DataFrame:
    return windows_df.selectExpr(
        *WINDOW_KEYS,
        "requests",
        "errors",
        f"requests / {window_seconds:d} AS rate_per_s",
        "errors / requests AS error_ratio",
        *(f"quantiles[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
    ).selectExpr(
        "*",
        f"(p95 > {literal(thresholds.max_p95_seconds)}) IS TRUE AS latency_alert",
        f"error_ratio > {literal(thresholds.max_error_ratio)} AS error_alert",
        f"rate_per_s < {literal(thresholds.min_rate_per_second)} AS throughput_alert",
    )

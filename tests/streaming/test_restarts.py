"""Test that streaming results match batch results regardless of micro-batch boundaries or replays."""

from collections import Counter, defaultdict
from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tabloom.functions.dates import HOUR
from tabloom.operators import telemetry
from tabloom.plans.expected import load_expected_sql
from tabloom.plans.houses.drift import MONITORED_CATEGORIES, house_request_skew_stream
from tabloom.plans.houses.ingestion import house_feed_stream
from tabloom.plans.services import monitoring
from tabloom.sources.appends import AppendTable
from tabloom.sources.keyed import KeyedTable
from tabloom.sources.tables import read_table
from tabloom.streaming.skew import compute_l_infinity_distance, rank_value_frequencies
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    append_table_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture
def interrupted(spark, data_dir, tmp_path, out, monkeypatch):
    """Run a job over two micro-batches, fail it just after the second is written to a table, then restart it."""

    def run(job, source, fail_after_table):
        rows = read_table_rows(data_dir, source)
        job(spark, append_table_rows(tmp_path, source, rows[1::2]), out)
        landing_dir = append_table_rows(tmp_path, source, rows[::2])

        def inject_failure(write):
            def write_then_fail(table, *args):
                result = write(table, *args)
                if table.path.endswith(fail_after_table):
                    raise RuntimeError("stopped")
                return result

            return write_then_fail

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(
                AppendTable,
                "append_numbered",
                inject_failure(AppendTable.append_numbered),
            )
            patch.setattr(KeyedTable, "merge", inject_failure(KeyedTable.merge))
            job(spark, landing_dir, out)
        return job(spark, landing_dir, out)

    return run


def test_listing_stream_recovers_from_failure_between_raw_and_clean_writes(
    interrupted, spark, data_dir, out
):
    raw_rows = brute_force.parse_listings(read_table_rows(data_dir, "feed_batches"))
    expected = [
        row
        | {
            "status": row["status"].lower(),
            "price_per_sqft": float(row["price"]) / row["house_size"],
        }
        for row in raw_rows
        if row["price"] > 0 and row["house_size"] > 0
    ]
    assert_same_rows(
        interrupted(house_feed_stream, "feed_batches", "/raw_listings"), expected
    )
    ids = column(spark.read.parquet(f"{out}/listing_stream/raw_listings"), "id")
    assert len(ids) == len(set(ids)) == len(raw_rows)


@pytest.mark.parametrize(
    "job", [monitoring.service_counters_stream, monitoring.latency_histogram_stream]
)
def test_running_totals(interrupted, data_dir, job):
    expected = run_sql(data_dir, load_expected_sql("services", job.__name__))
    assert_same_rows(interrupted(job, "service_events", "/table"), expected)


def test_counters_and_histogram_support_batch_input(spark, data_dir):
    events_df = read_table(spark, data_dir, "service_events")
    for operator in (telemetry.service_counters, telemetry.latency_histogram):
        assert_same_rows(
            operator(events_df),
            run_sql(
                data_dir, load_expected_sql("services", f"{operator.__name__}_stream")
            ),
        )


@pytest.mark.parametrize(("max_delay", "counted"), [(None, 3), ("2 days", 2)])
def test_late_events_are_counted_unless_watermark_is_set(
    spark, tmp_path, out, max_delay, counted
):
    for days in ([10], [10, 9, 1]):
        events = [
            {"event_id": day, "ts": datetime(2025, 3, day, tzinfo=UTC)} for day in days
        ]
        landing_dir = append_table_rows(
            tmp_path,
            "service_events",
            [event | {"service": "s", "kind": "refresh"} for event in events],
        )
        totals_df = monitoring.service_counters_stream(
            spark, landing_dir, out, max_delay
        )
    assert totals_df.first().total == counted


def test_closed_windows_are_evicted_from_state_but_remain_in_table(
    spark, tmp_path, out
):
    for day in (1, 10):
        event = {
            "event_id": day,
            "ts": datetime(2025, 3, day, tzinfo=UTC),
            "service": "s",
            "kind": "error",
        }
        hourly_df = monitoring.service_levels_stream(
            spark, append_table_rows(tmp_path, "service_events", [event]), out, "2 days"
        )
    state_df = spark.read.format("statestore").load(f"{out}/service_levels/checkpoint")
    assert (hourly_df.count(), state_df.select("key.window").count()) == (2, 1)


def test_hourly_service_levels(interrupted, data_dir):
    events_by_window = defaultdict(list)
    for event in run_sql(data_dir, load_expected_sql("services", "unique_requests")):
        events_by_window[
            event["service"], event["ts"].replace(minute=0, second=0, microsecond=0)
        ].append(event)
    levels = collect_rows(
        interrupted(monitoring.service_levels_stream, "service_events", "/table")
    )
    assert len(levels) == len(events_by_window)
    for row in levels:
        events = events_by_window[row["service"], row["window_start"]]
        assert (row["requests"], row["errors"]) == (
            len(events),
            sum(event["kind"] == "error" for event in events),
        )
        assert row["latency_alert"] == ((row["p95"] or 0) > 2)
        latencies = np.sort(
            [event["latency"] for event in events if event["latency"] is not None]
        )
        for name, quantile in telemetry.PERCENTILES.items():
            if latencies.size:
                ranks = np.flatnonzero(latencies == row[name]) + 1
                assert (
                    np.abs(ranks - quantile * latencies.size).min()
                    <= 0.01 * latencies.size + 1
                )
            else:
                assert row[name] is None


def test_exact_service_levels_do_not_depend_on_busy_window_threshold(
    spark, data_dir, monkeypatch
):
    events_df = read_table(spark, data_dir, "service_events")
    expected = collect_rows(telemetry.compute_exact_service_levels(events_df, HOUR))
    monkeypatch.setattr(telemetry, "BUSY_WINDOW_ROWS", 10)
    assert_same_rows(telemetry.compute_exact_service_levels(events_df, HOUR), expected)


def test_request_skew(interrupted, data_dir, tmp_path):
    append_table_rows(tmp_path, "houses", read_table_rows(data_dir, "houses"))
    listings = run_sql(data_dir, load_expected_sql("houses", "house_clean"))
    baseline = {
        name: Counter(row[name] for row in listings) for name in MONITORED_CATEGORIES
    }
    observed_counts = defaultdict(Counter)
    for request in read_table_rows(data_dir, "score_requests"):
        for name, value in (brute_force.parse_object(request["body"]) or {}).items():
            if (
                request["service"] == "houses"
                and name in baseline
                and value is not None
            ):
                observed_counts[request["received_at"].date(), name][
                    value.lower() if name == "status" else value
                ] += 1
    expected = []
    for (day, name), counts in observed_counts.items():
        baseline_counts = baseline[name]
        frequency_diffs = (
            counts[value] / counts.total()
            - baseline_counts[value] / baseline_counts.total()
            for value in counts + baseline_counts
        )
        distance = max(map(abs, frequency_diffs))
        expected.append(
            {"request_date": day, "column_name": name, "requests": counts.total()}
            | {"distance": distance, "exceeded": distance > 0.01}
        )
    assert_same_rows(
        interrupted(house_request_skew_stream, "score_requests", "/table"), expected
    )


def test_late_batch_updates_only_affected_dates(spark, small_dir, tmp_path, out):
    landing_dir = append_table_rows(
        tmp_path, "houses", read_table_rows(small_dir, "houses")
    )
    request = {"request_id": 1, "service": "houses", "body": '{"status": "sold"}'}
    for days in ([1, 2, 3], [2], [], [2, 3]):
        requests = [
            request | {"received_at": datetime(2025, 3, day, tzinfo=UTC)}
            for day in days
        ]
        skew_df = house_request_skew_stream(
            spark, append_table_rows(landing_dir, "score_requests", requests), out
        )
    assert column(skew_df, "requests", "request_date") == [1, 3, 2]
    assert column(
        spark.read.parquet(f"{out}/request_skew/counts/1"), "row_count", "value"
    ) == [2]


def test_l_infinity_distance_includes_values_missing_from_period(frame):
    baseline_df = rank_value_frequencies(frame("c string", zip("aaaaabbbcd")), ["c"])
    periods = {1: "bcdz", 2: "aaaaaaccdd", 3: "aaaaabbbcd"}
    rows = [
        (period, "c", value, 1)
        for period, values in periods.items()
        for value in values
    ]
    counts_df = frame("day int, column_name string, value string, row_count int", rows)
    distances_df = compute_l_infinity_distance(counts_df, baseline_df, "day")
    assert column(distances_df, "distance", "day") == pytest.approx([0.5, 0.3, 0])

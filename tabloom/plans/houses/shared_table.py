"""Concurrent appends to one raw listings table by the independent feed and request feedback writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.dates import utc_date
from tabloom.plans.houses.feedback import (
    QUARANTINE_COLUMNS,
    to_feedback_listings,
    to_raw_rows,
)
from tabloom.plans.houses.ingestion import (
    RAW_COLUMNS,
    create_listing_feed,
    backfill_listings,
    filter_new_rows,
    raw_listings,
)
from tabloom.plans.houses.pricing import score_requests, load_production_models
from tabloom.plans.jobs import job
from tabloom.session import map_concurrently
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.sources.requests import read_requests
from tabloom.sources.tables import read_table, write_if_absent
from tabloom.workspace import materialize, resolve_output_folder


def append_by_date(raw: AppendTable, source: str, df: DataFrame) -> None:
    """Append rows whose ``source_id`` is not yet in the table, as one load per UTC date of ``loaded_at``.

    A restart therefore loads only the missing dates, and late-arriving rows for a loaded date become a new load.
    Load numbers come from the same index used to read existing rows, so a duplicate writer appends nothing.
    """
    index = raw.index()
    new_rows = filter_new_rows(df, raw.read(index), source).select(
        *(name for name in RAW_COLUMNS if name != "id")
    )
    staged = write_if_absent(
        new_rows.withColumn("day", utc_date(col("loaded_at"))),
        resolve_output_folder(raw.spark),
        ["day"],
    )
    days = sorted(row.day for row in staged.select("day").distinct().collect())
    for load_number, day in enumerate(days, index.next_load(source).number):
        raw.append_with_ids(
            staged.filter(col("day") == day), IdempotencyKey(source, load_number)
        )


def quarantine_new_records(table: AppendTable, rejected: DataFrame, key: str) -> None:
    """Append rejected records whose key is not yet in the quarantine table."""
    index = table.index()
    table.append(
        rejected.join(table.read(index).select(key).distinct(), key, "left_anti"),
        index.next_load(key),
    )


def write_feed(raw: AppendTable, data_dir: str) -> None:
    """Ingest listing envelopes that are not yet in the table, and quarantine their invalid records."""
    feed = create_listing_feed(raw)
    records = materialize(feed.records(read_table(raw.spark, data_dir, "feed_batches")))
    quarantine_new_records(
        feed.quarantine, records.filter("reason IS NOT NULL"), "envelope_id"
    )
    append_by_date(raw, "feed", records.filter("reason IS NULL"))


def write_feedback(raw: AppendTable, data_dir: str) -> None:
    """Score the requests, append those not yet in the table, and quarantine the unusable ones."""
    spark = raw.spark
    scored = score_requests(
        read_requests(spark, data_dir, "houses"),
        load_production_models(spark, data_dir),
    )
    feedback = materialize(to_feedback_listings(scored))
    quarantine = AppendTable(
        spark, f"{raw.path}_requests_set_aside", QUARANTINE_COLUMNS
    )
    quarantine_new_records(
        quarantine, feedback.filter("reason IS NOT NULL"), "request_id"
    )
    append_by_date(raw, "request", to_raw_rows(feedback))


WRITERS = {"feed": write_feed, "feedback": write_feedback}


@job
def house_concurrent_append(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    writer: str | None = None,
) -> DataFrame:
    """Append the feed and the request feedback to one raw table concurrently, and return that table.

    Set ``writer`` to feed or feedback to run only that writer, so the two can be separate jobs sharing an ``out_dir``.
    """
    raw = raw_listings(spark, resolve_output_folder(spark, out_dir))
    writers = [WRITERS[writer]] if writer else WRITERS.values()
    backfill_listings(raw, read_table(spark, data_dir, "houses"))
    map_concurrently(spark, lambda write: write(raw, data_dir), writers)
    return raw.read().fillna(0, ["position"]).drop("loaded_at")

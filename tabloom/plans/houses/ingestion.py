"""Backfill and feed ingestion for the raw listings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.operators.cleaning import tag_origin
from tabloom.plans.houses.listings import TRUSTED_ORIGIN, clean_listings
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_FIELDS, TABLES
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.sources.envelopes import Feed, read_lenient_records
from tabloom.sources.files import write_report
from tabloom.sources.tables import read_table, stream_table
from tabloom.streaming.runner import run_stream
from tabloom.workspace import resolve_output_folder

# `source` says what `source_id` identifies: an existing listing, a feed envelope or a price request.
RAW_COLUMNS = {
    "source": "string",
    "source_id": "bigint",
    "position": "int",
    **TABLES["houses"],
}
# Existing listings keep their IDs. New IDs start at a high offset to avoid collisions regardless of load order.
FIRST_NEW_ID = 1 << 48


def raw_listings(spark: SparkSession, folder: str) -> AppendTable:
    """Return the raw listings table under ``folder``."""
    required_columns = [
        name for name in RAW_COLUMNS if name not in ("position", "prev_sold_date")
    ]
    return AppendTable(
        spark, f"{folder}/raw_listings", RAW_COLUMNS, required_columns, FIRST_NEW_ID
    )


def backfill_listings(raw_table: AppendTable, houses: DataFrame) -> None:
    """Idempotently backfill the raw table with existing listings, preserving their IDs."""
    backfill_df = houses.selectExpr(
        "'existing' AS source", "id AS source_id", "NULL AS position", "*"
    )
    raw_table.append_keeping_ids(backfill_df, IdempotencyKey("existing", 0))


def filter_new_rows(df: DataFrame, existing_df: DataFrame, source: str) -> DataFrame:
    """Return the rows whose ``source_id`` is not yet in the raw table for the given source."""
    return df.join(
        existing_df.filter(col("source") == source).select("source_id").distinct(),
        "source_id",
        "left_anti",
    )


def create_listing_feed(raw_table: AppendTable) -> Feed:
    """Create the trusted listings feed, using each envelope's ``received_at`` as ``loaded_at``."""

    def read_listings(envelopes: DataFrame) -> DataFrame:
        records = tag_origin(
            read_lenient_records(envelopes, LISTING_FIELDS),
            "data_origin",
            TRUSTED_ORIGIN,
        )
        return records.selectExpr(
            "*",
            "'feed' AS source",
            "envelope_id AS source_id",
            "received_at AS loaded_at",
        )

    return Feed("houses", read_listings, raw_table)


@job
def house_feed_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append landed listing envelopes to the raw table as typed rows, quarantining invalid records."""
    output_folder = resolve_output_folder(spark, out_dir)
    raw_table = raw_listings(spark, output_folder)
    ingested = create_listing_feed(raw_table).ingest(
        read_table(spark, data_dir, "feed_batches")
    )
    write_report(
        spark, output_folder, "house_feed_ingest", table_rows=raw_table.read().count()
    )
    return ingested.selectExpr(
        "source_id AS envelope_id", "position", "id", *LISTING_FIELDS, "data_origin"
    )


def stream_listings(envelopes: DataFrame, folder: str) -> DataFrame:
    """Append each micro-batch to the raw table and its cleaned rows to the clean table, then return the latter."""
    spark = envelopes.sparkSession
    feed = create_listing_feed(raw_listings(spark, folder))
    columns = {
        "envelope_id": "bigint",
        "position": "int",
        **LISTING_FIELDS,
        "data_origin": "string",
    }
    clean_table = AppendTable(
        spark, f"{folder}/clean_listings", columns | {"price_per_sqft": "double"}
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested = feed.ingest(batch_df, batch_id)
        clean_table.append(
            clean_listings(ingested).withColumnRenamed("source_id", "envelope_id"),
            IdempotencyKey(feed.name, batch_id),
        )

    run_stream(
        envelopes.filter(f"feed = '{feed.name}'"), f"{folder}/checkpoint", write_batch
    )
    return clean_table.read()


@job
def house_feed_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream incoming envelopes into the raw and clean listings tables."""
    output_folder = resolve_output_folder(spark, out_dir)
    return stream_listings(
        stream_table(spark, data_dir, "feed_batches"), f"{output_folder}/listing_stream"
    )

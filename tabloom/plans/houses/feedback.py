"""Ingest scored price requests as feedback listings, labelled with the predicted price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.dates import coerce_date
from tabloom.functions.numbers import round_to_type
from tabloom.ml.store import ModelStore
from tabloom.operators.cleaning import tag_origin
from tabloom.plans.houses.ingestion import (
    backfill_listings,
    filter_new_rows,
    raw_listings,
)
from tabloom.plans.houses.listings import FEEDBACK_ORIGIN
from tabloom.plans.houses.pricing import (
    PriceScorer,
    score_requests,
    load_production_models,
)
from tabloom.plans.houses.serving import RegistryPriceScorer
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_FIELDS, LISTING_NUMBERS
from tabloom.session import run_concurrently
from tabloom.sources.appends import AppendTable, IdempotencyKey
from tabloom.sources.requests import read_requests
from tabloom.sources.tables import read_table, replace_table, stream_table
from tabloom.streaming.scoring import Scorer, score_stream
from tabloom.workspace import cached, materialize, resolve_output_folder

FEEDBACK_COLUMNS = {
    "request_id": "bigint",
    "model_used": "string",
    **LISTING_FIELDS,
    "data_origin": "string",
}
QUARANTINE_COLUMNS = {
    "request_id": "bigint",
    "reason": "string",
    "errors": "array<string>",
}


def to_feedback_listings(scored_requests: DataFrame) -> DataFrame:
    """Cast scored requests to the listing schema. Rows to quarantine have a non-null ``reason``."""
    numeric_columns = ("price", *LISTING_NUMBERS)
    casts = {
        name: round_to_type(col(name), LISTING_FIELDS[name]) for name in numeric_columns
    }
    has_overflow = " OR ".join(f"{name} IS NULL" for name in numeric_columns)
    reason = f"CASE WHEN outcome != 'scored' THEN outcome WHEN {has_overflow} THEN 'overflow' END AS reason"
    labelled = scored_requests.withColumnRenamed("prediction", "price")
    listings = labelled.withColumns(
        casts | {"prev_sold_date": coerce_date(col("prev_sold_date"))}
    )
    return tag_origin(listings, "data_origin", FEEDBACK_ORIGIN).selectExpr(
        *FEEDBACK_COLUMNS, "received_at AS loaded_at", "errors", reason
    )


def to_raw_rows(feedback: DataFrame) -> DataFrame:
    """Keep the valid rows from :func:`to_feedback_listings` and add the raw table's provenance columns."""
    provenance = (
        "'request' AS source",
        "request_id AS source_id",
        "int(NULL) AS position",
    )
    return feedback.filter("reason IS NULL").selectExpr("*", *provenance)


def append_feedback(raw_table: AppendTable, feedback: DataFrame) -> None:
    """Append the feedback listings whose request is not in the raw table yet."""
    index = raw_table.index()
    raw_table.append_with_ids(
        filter_new_rows(to_raw_rows(feedback), raw_table.read(index), "request"),
        index.next_load("request"),
    )


@job
def house_feedback_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Idempotently append scored price requests to the raw listings table and return the full table."""
    output_folder = resolve_output_folder(spark, out_dir)
    raw_table = raw_listings(spark, output_folder)

    def score_and_quarantine() -> DataFrame:
        requests = read_requests(spark, data_dir, "houses")
        scored = materialize(
            to_feedback_listings(
                score_requests(requests, load_production_models(spark, data_dir))
            )
        )
        replace_table(
            scored.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS),
            f"{output_folder}/requests_set_aside",
        )
        return scored

    houses = read_table(spark, data_dir, "houses")
    feedback, _ = run_concurrently(
        spark, score_and_quarantine, lambda: backfill_listings(raw_table, houses)
    )
    append_feedback(raw_table, feedback)
    return raw_table.read().drop("position")


def stream_feedback(requests: DataFrame, scorer: Scorer, folder: str) -> DataFrame:
    """Score each micro-batch with the current production models, append to the feedback table and return it."""
    spark = requests.sparkSession
    feedback_table = AppendTable(spark, f"{folder}/feedback_listings", FEEDBACK_COLUMNS)
    quarantine_table = AppendTable(
        spark, f"{folder}/requests_set_aside", QUARANTINE_COLUMNS
    )

    def write_batch(scored_requests: DataFrame, batch_id: int) -> None:
        with cached(to_feedback_listings(scored_requests)) as feedback:
            quarantine_table.append(
                feedback.filter("reason IS NOT NULL"),
                IdempotencyKey("requests", batch_id),
            )
            feedback_table.append(
                feedback.filter("reason IS NULL"), IdempotencyKey("requests", batch_id)
            )

    score_stream(requests.filter("service = 'houses'"), scorer, folder, write_batch)
    return feedback_table.read()


@job
def house_feedback_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_dir: str | None = None,
) -> DataFrame:
    """Score streaming price requests and store each prediction as a feedback listing.

    Uses the production model in ``registry_dir`` (the training jobs' output folder) if given, else ``price_models``.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/feedback_stream"
    if registry_dir:
        scorer = RegistryPriceScorer(
            ModelStore(spark, resolve_output_folder(spark, registry_dir))
        )
    else:
        scorer = PriceScorer(spark, data_dir, f"{folder}/models")
    return stream_feedback(
        stream_table(spark, data_dir, "score_requests"), scorer, folder
    )

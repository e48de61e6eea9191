"""Penguin registration under caller-supplied ids, with first-write-wins semantics among acceptable requests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tabloom.functions.sql import literals
from tabloom.ml.models import batch_score
from tabloom.ml.predictors import Predictor
from tabloom.ml.store import ModelStore
from tabloom.operators.joins import join_lookup
from tabloom.plans.jobs import job
from tabloom.plans.penguins.features import split_penguins
from tabloom.plans.penguins.models import EXPERIMENT, MODEL_NAMES, train_and_compare
from tabloom.schemas import PENGUIN_CATEGORIES, PENGUIN_MEASUREMENTS
from tabloom.sources.appends import AppendTable
from tabloom.sources.keyed import KeyedTable
from tabloom.sources.requests import (
    RequestSchema,
    parse_records,
    read_requests,
    with_typed_fields,
)
from tabloom.sources.tables import stream_table
from tabloom.streaming.first_write import deduplicate_keep_first
from tabloom.streaming.runner import upsert_stream
from tabloom.workspace import materialize, resolve_output_folder

ITEM_REQUEST = RequestSchema(text=PENGUIN_CATEGORIES, numerals=PENGUIN_MEASUREMENTS)
ITEM_FIELDS = {
    "item_id": "bigint",
    "request_id": "bigint",
    "model_name": "string",
    "island": "string",
    **dict.fromkeys(PENGUIN_MEASUREMENTS, "double"),
    "sex": "string",
}


def parse_items(requests: DataFrame) -> DataFrame:
    """Parse a batch or stream of requests, adding ``valid`` and ``acceptable`` (valid with a known model) flags."""
    valid_condition = "valid AND item_id IS NOT NULL"
    return with_typed_fields(
        parse_records(requests, ITEM_REQUEST), ITEM_REQUEST
    ).selectExpr(
        *ITEM_FIELDS,
        f"{valid_condition} AS valid",
        f"({valid_condition} AND model_name IN ({literals(MODEL_NAMES)})) IS TRUE AS acceptable",
    )


def register_items(
    requests: DataFrame, models: Mapping[str, Predictor], items: AppendTable
) -> DataFrame:
    """Insert items with new ids and return each request's outcome, as if processed serially in ``request_id`` order."""
    parsed = materialize(parse_items(requests))
    # First write wins: an existing item keeps its id; otherwise the first acceptable request gets it.
    id_owners = (
        items.read()
        .selectExpr("item_id", "false AS is_new", "request_id AS owner")
        .union(parsed.filter("acceptable").selectExpr("item_id", "true", "request_id"))
        .groupBy("item_id")
        .agg(
            expr("min(is_new) AS is_new"),
            expr("coalesce(min(if(is_new, NULL, owner)), min(owner)) AS owner"),
        )
    )
    outcome_expr = (
        "CASE WHEN owner = request_id THEN 'stored' WHEN owner < request_id OR acceptable THEN 'item_exists'"
        " ELSE 'unknown_model' END AS outcome"
    )
    with_outcome = join_lookup(
        parsed.filter("valid"), id_owners, ["item_id"]
    ).selectExpr(
        "*", outcome_expr, "if(owner = request_id, model_name, NULL) AS model_used"
    )
    scored = batch_score(materialize(with_outcome), models, "model_used")
    responses = materialize(scored.withColumnRenamed("prediction", "species"))
    items.append(responses.filter("outcome = 'stored' AND is_new"))
    invalid = parsed.filter("NOT valid").selectExpr(
        "request_id", "item_id", "'invalid'", "NULL"
    )
    return responses.select("request_id", "item_id", "outcome", "species").union(
        invalid
    )


@job
def penguin_score_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Register penguins with their predicted species, training the models first if the store has none."""
    output_path = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, output_path)
    if not store.has_runs(EXPERIMENT):
        train_and_compare(split_penguins(spark, data_dir), store)
    items = AppendTable(
        spark, f"{output_path}/penguin_items", ITEM_FIELDS | {"species": "string"}
    )
    return register_items(
        read_requests(spark, data_dir, "penguins"),
        store.load(EXPERIMENT, MODEL_NAMES),
        items,
    )


def stream_items(requests: DataFrame, output_path: str) -> KeyedTable:
    """Upsert the first acceptable request per ``item_id`` from the stream into a keyed table, and return that table."""
    acceptable = (
        parse_items(requests.filter("service = 'penguins'"))
        .filter("acceptable")
        .select(*ITEM_FIELDS)
    )
    return upsert_stream(
        deduplicate_keep_first(acceptable, "item_id", "request_id"),
        output_path,
        ["item_id"],
    )


@job
def penguin_first_write_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    item_id: int | None = None,
) -> DataFrame:
    """Deduplicate streaming requests, keeping the first record for each item id.

    Returns all items or, given an ``item_id``, only that item, reading just its bucket.
    """
    output_path = resolve_output_folder(spark, out_dir)
    items = stream_items(
        stream_table(spark, data_dir, "score_requests"), f"{output_path}/first_writes"
    )
    return items.read() if item_id is None else items.get(item_id)

"""Score listings and price requests with the stored tree models, and explain the predictions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, when

from tabloom.functions.dates import year_category
from tabloom.functions.numbers import format_currency, safe_ratio
from tabloom.ml.explain import TreeNodeTable
from tabloom.ml.shapley import (
    MAX_COMPILED_NODES,
    compute_feature_importance,
    compute_tree_shap,
)
from tabloom.ml.tree_scoring import (
    TreeModel,
    load_tree_models,
    predict_with_all_models,
    predict_with_named_model,
)
from tabloom.ml.trees import load_ensembles
from tabloom.operators.selection import PRODUCTION
from tabloom.plans.jobs import job
from tabloom.schemas import LISTING_CATEGORIES, LISTING_NUMBERS
from tabloom.sources.requests import (
    RequestSchema,
    parse_records,
    read_requests,
    resolve_model,
    with_typed_fields,
)
from tabloom.sources.tables import read_table, replace_table, write_if_absent
from tabloom.workspace import resolve_output_folder, spread

DEFAULT_MODEL = "price_boosted"
PRICE_REQUEST_SCHEMA = RequestSchema(
    text=(*LISTING_CATEGORIES, "prev_sold_date"), numerals=LISTING_NUMBERS
)
# Display labels keyed by a substring of the feature name; the first match is used.
FEATURE_LABELS = {
    "bed": "Habitaciones",
    "bath": "Baños",
    "acre_lot": "Terreno (acres)",
    "house_size": "Tamaño casa (sqft)",
    "status__for_sale": "Estado: En venta",
    "status__ready_to_build": "Estado: Listo construir",
    "brokered_by": "Agencia inmobiliaria",
}


def load_production_models(spark: SparkSession, data_dir: str) -> dict[str, TreeModel]:
    """Load the price models in the production stage, keyed by name."""
    return load_tree_models(
        read_table(spark, data_dir, "price_models").filter(col("stage") == PRODUCTION)
    )


def score_requests(requests: DataFrame, models: Mapping[str, TreeModel]) -> DataFrame:
    """Add the typed fields, ``outcome``, ``model_used`` and ``prediction`` to a batch or stream of requests."""
    records = parse_records(requests, PRICE_REQUEST_SCHEMA)
    routed = resolve_model(
        with_typed_fields(records, PRICE_REQUEST_SCHEMA), models, DEFAULT_MODEL
    )
    return predict_with_named_model(routed, models, "model_used")


class PriceScorer:
    """Scores requests with the production models in ``price_models``, which may be overwritten at any time.

    Each version is a content hash of the production rows and identifies a snapshot of them saved in ``folder``.
    """

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self._models = lru_cache(maxsize=1)(
            lambda version: load_production_models(spark, f"{folder}/{version}")
        )

    def current_version(self) -> str:
        models = read_table(self.spark, self.data_dir, "price_models").filter(
            col("stage") == PRODUCTION
        )
        row_hashes = "sort_array(collect_list(sha2(to_json(struct(*)), 256)))"
        version = models.selectExpr(f"sha2(array_join({row_hashes}, ''), 256)").first()[
            0
        ]
        write_if_absent(models, f"{self.folder}/{version}/price_models.parquet")
        return version

    def score(self, requests: DataFrame, version: str) -> DataFrame:
        return score_requests(spread(requests, "request_id"), self._models(version))


@job
def house_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate price requests and score each with the requested production model, or the default if unspecified."""
    scored = score_requests(
        read_requests(spark, data_dir, "houses"),
        load_production_models(spark, data_dir),
    )
    return scored.select(
        "request_id",
        "outcome",
        "model_used",
        "prediction",
        safe_ratio(col("prediction"), col("house_size")).alias("price_per_sqft"),
        format_currency(col("prediction")).alias("price_text"),
        when(col("outcome") == "scored", year_category(col("prev_sold_date"))).alias(
            "prev_sold_year"
        ),
    )


@job
def house_batch_score(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score every listing with every stored model, regardless of model size, in one scan and without a shuffle."""
    output_folder = resolve_output_folder(spark, out_dir)
    models = load_tree_models(read_table(spark, data_dir, "price_models"))
    scored = predict_with_all_models(
        _read_model_inputs(spark, data_dir), models, ["id", "price"]
    )
    predictions = scored.selectExpr(
        "model_name", "id", "prediction", "price - prediction AS residual"
    )
    return replace_table(predictions, f"{output_folder}/listing_predictions")


@job
def house_shap_values(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute exact per-column SHAP values for each listing's predicted price."""
    columns = (*LISTING_NUMBERS, *LISTING_CATEGORIES)
    explained = compute_tree_shap(
        *_load_listings_and_model(spark, data_dir, model_name), columns
    )
    return explained.drop("price", *columns).withColumnRenamed(
        "expected_value", "expected_price"
    )


@job
def house_feature_importance(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Rank the 15 most important features for price prediction, with display labels."""
    return compute_feature_importance(
        *_load_listings_and_model(spark, data_dir, model_name), labels=FEATURE_LABELS
    )


def _read_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    numeric_casts = (
        f"double({name}) AS {name}" for name in ("price", *LISTING_NUMBERS)
    )
    return read_table(spark, data_dir, "houses").selectExpr(
        "id", *numeric_casts, *LISTING_CATEGORIES
    )


def _load_listings_and_model(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, TreeModel]:
    """Load the listings and the named model.

    Small models are collected to the driver. Large models stay distributed, and the listings are repartitioned
    across all cores because each row is expensive to process.
    """
    listings = _read_model_inputs(spark, data_dir)
    model_df = read_table(spark, data_dir, "price_models").filter(
        col("model_name") == name
    )
    node_count_row = model_df.select(size("nodes")).first()
    if node_count_row is None:
        raise LookupError(f"No stored price model is named {name}")
    if node_count_row[0] > MAX_COMPILED_NODES:
        return spread(listings, "id"), TreeNodeTable.of_stored_row(model_df)
    return listings, load_ensembles(model_df)[name]

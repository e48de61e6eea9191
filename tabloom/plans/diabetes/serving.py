"""Validation and scoring of readmission requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.text import decode_labels
from tabloom.ml.predictors import Predictor
from tabloom.ml.store import ModelStore
from tabloom.plans.diabetes.cleaning import LABEL, MISSING_TOKENS, NOT_READMITTED
from tabloom.plans.diabetes.splitting import ensure_sets
from tabloom.plans.diabetes.training import (
    CANDIDATES,
    EXPERIMENT,
    model_inputs,
    train_and_promote,
)
from tabloom.plans.jobs import job
from tabloom.schemas import (
    COMBINED_DRUGS,
    ENCOUNTER_COUNTS,
    ENCOUNTER_FIELDS,
    ENCOUNTER_ALIASES,
)
from tabloom.sources.requests import (
    RequestSchema,
    conform_schema,
    parse_bodies,
    parse_records,
    read_requests,
)
from tabloom.sources.tables import replace_table
from tabloom.workspace import resolve_output_folder

READMISSION_REQUEST_SCHEMA = RequestSchema(
    text=(
        "race",
        "gender",
        "age",
        "max_glu_serum",
        "A1Cresult",
        "insulin",
        "diabetesMed",
    ),
    whole_numbers=("admission_type_id", *ENCOUNTER_COUNTS),
)
# Text fields where a missing value means "not administered" rather than "unknown".
MEDICATION_DEFAULTS = dict.fromkeys(
    ("insulin", "metformin", "change", *COMBINED_DRUGS), "No"
)
# User-facing description of each class.
CLASS_DESCRIPTIONS = {
    "NO": "No readmitido",
    "<30": "Readmitido en menos de 30 días",
    ">30": "Readmitido después de 30 días",
}
# Candidates used to bootstrap a store that has no production model.
INITIAL_CANDIDATES = {"tree": CANDIDATES["tree"]}


def conform_requests(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Conform parsed requests to the encounter schema, excluding the label."""
    columns = {name: dtype for name, dtype in ENCOUNTER_FIELDS.items() if name != LABEL}
    sentinels = (*MISSING_TOKENS, "nan", "NaN")
    return conform_schema(
        records,
        columns,
        ("request_id", *passthrough_columns),
        ENCOUNTER_ALIASES,
        sentinels,
        MEDICATION_DEFAULTS,
    )


def score_requests(requests: DataFrame, model: Predictor) -> DataFrame:
    """Validate, conform and score requests in one pass. Invalid requests get null prediction columns."""
    scored = model.predict(
        conform_requests(parse_records(requests, READMISSION_REQUEST_SCHEMA), "valid")
    )
    masked_exprs = (
        f"if(valid, {name}, NULL) AS {name}" for name in ("prediction", "probability")
    )
    return _with_description(scored.selectExpr("request_id", "valid", *masked_exprs))


@job
def diabetes_request_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate required request fields, and write valid and rejected requests to separate partitions."""
    output_path = resolve_output_folder(spark, out_dir)
    records = parse_records(
        read_requests(spark, data_dir, "diabetes"), READMISSION_REQUEST_SCHEMA
    ).selectExpr(
        "request_id",
        "valid",
        "errors",
        "extra_fields",
        "fields",
        "if(valid, NULL, body) AS rejected_body",
    )
    stored = replace_table(
        records, f"{output_path}/readmission_requests", partition_by=["valid"]
    )
    return stored.drop("fields", "rejected_body")


@job
def diabetes_request_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform request bodies to the training schema: resolve aliases, coerce numbers, fill nulls, drop extra fields."""
    return conform_requests(
        parse_bodies(read_requests(spark, data_dir, "diabetes")).filter(
            "fields IS NOT NULL"
        )
    )


@job
def diabetes_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score readmission requests with the production model, training a decision tree first if there is none."""
    output_path = resolve_output_folder(spark, out_dir)
    store = ModelStore(spark, output_path)
    if not store.has_runs(EXPERIMENT):
        train_and_promote(
            ensure_sets(spark, data_dir, output_path).read(), store, INITIAL_CANDIDATES
        )
    predictions = score_requests(
        read_requests(spark, data_dir, "diabetes"), store.load_production(EXPERIMENT)
    )
    return replace_table(predictions, f"{output_path}/readmission_answers")


@job
def diabetes_batch_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the test set, held out from training and model selection, and write the predictions with their labels."""
    output_path = resolve_output_folder(spark, out_dir)
    splits = ensure_sets(spark, data_dir, output_path).read()
    store = ModelStore(spark, output_path)
    if not store.has_runs(EXPERIMENT):
        train_and_promote(splits, store, INITIAL_CANDIDATES)
    scored = store.load_production(EXPERIMENT).predict(model_inputs(splits, "test"))
    predictions = scored.selectExpr(
        "id", "encounter_id", f"{LABEL} AS actual", "prediction", "probability"
    )
    return replace_table(
        _with_description(predictions), f"{output_path}/encounter_predictions"
    )


def _with_description(predictions: DataFrame) -> DataFrame:
    return predictions.withColumns(
        {
            "readmit_flag": (col("prediction") != NOT_READMITTED).cast("int"),
            "description": decode_labels(col("prediction"), CLASS_DESCRIPTIONS),
        }
    )

"""Declared schemas of the input tables and the column groups that jobs refer to."""

from __future__ import annotations

from collections.abc import Mapping

from tabloom.functions.sql import quote

LISTING_FIELDS = {
    "brokered_by": "string",
    "status": "string",
    "price": "decimal(12,2)",
    "bed": "int",
    "bath": "decimal(8,3)",
    "acre_lot": "decimal(12,3)",
    "street": "string",
    "city": "string",
    "state": "string",
    "zip_code": "string",
    "house_size": "int",
    "prev_sold_date": "date",
}
LISTING_NUMBERS = ("bed", "bath", "acre_lot", "house_size")
LISTING_CATEGORIES = ("brokered_by", "status", "street", "city", "state", "zip_code")

# Drugs whose dosage change is recorded for each hospital encounter, in column order.
SINGLE_DRUGS = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
)
COMBINED_DRUGS = (
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)
MEDICATIONS = SINGLE_DRUGS + COMBINED_DRUGS
ENCOUNTER_COUNTS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
    "number_diagnoses",
)
DIAGNOSES = ("diag_1", "diag_2", "diag_3")
ENCOUNTER_FIELDS = {
    "encounter_id": "bigint",
    "patient_nbr": "bigint",
    **dict.fromkeys(("race", "gender", "age", "weight"), "string"),
    **dict.fromkeys(
        ("admission_type_id", "discharge_disposition_id", "admission_source_id"), "int"
    ),
    "time_in_hospital": "int",
    **dict.fromkeys(("payer_code", "medical_specialty"), "string"),
    **dict.fromkeys(("num_lab_procedures", "num_procedures", "num_medications"), "int"),
    **dict.fromkeys(
        ("number_outpatient", "number_emergency", "number_inpatient"), "int"
    ),
    **dict.fromkeys(DIAGNOSES, "string"),
    "number_diagnoses": "int",
    **dict.fromkeys(("max_glu_serum", "a1cresult"), "string"),
    **dict.fromkeys(MEDICATIONS, "string"),
    **dict.fromkeys(("change", "diabetesmed", "readmitted"), "string"),
}
# Maps stored encounter column names to the names used in files and requests, where they differ.
ENCOUNTER_ALIASES = {
    "a1cresult": "A1Cresult",
    "diabetesmed": "diabetesMed",
    **{name: name.replace("_", "-") for name in COMBINED_DRUGS},
}

PLOT_NUMBERS = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
PLOT_CATEGORIES = ("wilderness_area", "soil_type")
PLOT_FIELDS = {
    **dict.fromkeys(PLOT_NUMBERS, "int"),
    **dict.fromkeys(PLOT_CATEGORIES, "string"),
    "cover_type": "int",
}

PENGUIN_MEASUREMENTS = (
    "culmen_length_mm",
    "culmen_depth_mm",
    "flipper_length_mm",
    "body_mass_g",
)
PENGUIN_CATEGORIES = ("island", "sex")
PENGUIN_RAW_COLUMNS = ("species", "island", *PENGUIN_MEASUREMENTS, "sex")

TREE_NODE = (
    "struct<tree:int, node:int, feature:string, threshold:double, category:string,"
    " leaf_value:double, row_count:bigint>"
)

TABLES: dict[str, dict[str, str]] = {
    "houses": {
        "id": "bigint",
        **LISTING_FIELDS,
        "data_origin": "string",
        "loaded_at": "timestamp",
    },
    "price_models": {
        "model_name": "string",
        "stage": "string",
        "base_value": "double",
        "nodes": f"array<{TREE_NODE}>",
    },
    "encounters": {"id": "bigint", **ENCOUNTER_FIELDS, "dataset": "string"},
    "forest_cover": {"id": "bigint", **PLOT_FIELDS},
    "penguins": {"id": "bigint", **dict.fromkeys(PENGUIN_RAW_COLUMNS, "string")},
    "feed_batches": {
        "envelope_id": "bigint",
        "feed": "string",
        "received_at": "timestamp",
        "body": "string",
    },
    "score_requests": {
        "request_id": "bigint",
        "received_at": "timestamp",
        "service": "string",
        "item_id": "bigint",
        "model_name": "string",
        "body": "string",
    },
    "service_events": {
        "event_id": "bigint",
        "ts": "timestamp",
        "service": "string",
        "kind": "string",
        "label": "string",
        "latency_s": "double",
    },
    "model_runs": {
        "run_id": "bigint",
        "round_id": "bigint",
        "experiment": "string",
        "model_name": "string",
        "started_at": "timestamp",
        "status": "string",
        "params": "map<string,string>",
        "metrics": "map<string,double>",
        "version": "int",
        "stage": "string",
    },
    "run_predictions": {
        "run_id": "bigint",
        "dataset": "string",
        "split": "string",
        "row_id": "bigint",
        "prediction": "double",
    },
    "artifacts": {
        "id": "bigint",
        "type_name": "string",
        "uri": "string",
        "properties": "map<string,string>",
        "custom_properties": "map<string,string>",
    },
    "lineage_events": {
        "artifact_id": "bigint",
        "execution_id": "bigint",
        "event_type": "string",
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(
        f"{quote(name)} {data_type}" for name, data_type in columns.items()
    )

from collections import Counter
from statistics import fmean

import pytest
from tabloom.plans.diabetes import cleaning, serving, validation
from tabloom.plans.expected import load_expected_sql
from tabloom.schemas import COMBINED_DRUGS, ENCOUNTER_FIELDS, ENCOUNTER_ALIASES
from tabloom.sources.files import read_json
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def bodies(data_dir):
    requests = read_table_rows(data_dir, "score_requests")
    diabetes_requests = [
        request for request in requests if request["service"] == "diabetes"
    ]
    return {
        request["request_id"]: brute_force.parse_object(request["body"])
        for request in diabetes_requests
    }


def reference_validation_errors(fields):
    schema = serving.READMISSION_REQUEST_SCHEMA
    if fields is None:
        return ["malformed"]
    present = {name for name, value in fields.items() if value is not None}
    mistyped = [
        name
        for name in present.intersection(schema.whole_numbers)
        if not brute_force.is_integer(fields[name])
    ]
    return sorted(
        [f"missing:{name}" for name in set(schema.names) - present]
        + [f"type:{name}" for name in mistyped]
    )


def test_cleaning_reports_dropped_duplicates_and_remaining_nulls(spark, small_dir, out):
    cleaned = cleaning.diabetes_clean(spark, small_dir, out)
    report = read_json(spark, f"{out}/reports/diabetes_clean.json")
    assert (
        report["duplicates_dropped"]
        == cleaning.diabetes_duplicate_audit(spark, small_dir).first().duplicate_rows
    )
    assert report["nulls_left"]["weight"] == column(cleaned, "weight").count(None)


def test_request_validation(spark, data_dir, bodies):
    required = set(serving.READMISSION_REQUEST_SCHEMA.names)
    expected = [
        {
            "request_id": id_,
            "valid": not reference_validation_errors(fields),
            "errors": reference_validation_errors(fields),
        }
        | {"extra_fields": None if fields is None else len(set(fields) - required)}
        for id_, fields in bodies.items()
    ]
    assert_same_rows(serving.diabetes_request_validation(spark, data_dir), expected)


def test_requests_are_conformed_to_schema(spark, data_dir, bodies):
    def conform_field(fields, name, data_type):
        default = (
            "No"
            if name in ("insulin", "metformin", "change", *COMBINED_DRUGS)
            else None
        )
        value = fields.get(ENCOUNTER_ALIASES.get(name), fields.get(name, default))
        if data_type != "string":
            return float(value) if brute_force.is_numeric(value) else 0.0
        return (
            "Unknown"
            if value in (None, "", "?", "nan", "NaN", "None", "NULL")
            else value
        )

    expected = [
        {"request_id": id_}
        | {
            name: conform_field(fields, name, data_type)
            for name, data_type in ENCOUNTER_FIELDS.items()
            if name != "readmitted"
        }
        for id_, fields in bodies.items()
        if fields is not None
    ]
    assert_same_rows(serving.diabetes_request_conform(spark, data_dir), expected)


def test_request_anomalies(spark, data_dir, bodies):
    inferred = run_sql(
        data_dir, load_expected_sql("diabetes", "diabetes_infer_contract")
    )
    contract = {
        rule["feature"]: rule for rule in inferred if rule["feature"] != "readmitted"
    }

    def find_anomalies(fields):
        present = [
            (name.lower().replace("-", "_"), value)
            for name, value in fields.items()
            if value is not None
        ]
        for name, value in present:
            if name not in contract:
                yield name, "new_column"
            elif contract[name]["feature_type"] == "INT" and not brute_force.is_integer(
                value
            ):
                yield name, "wrong_type"
            elif value not in (contract[name]["domain"] or [value]):
                yield name, "unexpected_values"
        yield from (
            (name, "missing_values")
            for name in contract.keys() - dict(present)
            if contract[name]["required"]
        )

    counts = Counter(
        anomaly
        for fields in bodies.values()
        if fields is not None
        for anomaly in set(find_anomalies(fields))
    )
    reported = validation.diabetes_request_anomalies(spark, data_dir).collect()
    assert {(row.feature, row.anomaly): row.bad_requests for row in reported} == counts


def test_requests_are_scored_and_frequent_inpatients_flagged_more_often(
    spark, data_dir, bodies
):
    responses = collect_rows(serving.diabetes_score_requests(spark, data_dir))
    assert {row["request_id"]: row["valid"] for row in responses} == {
        id_: not reference_validation_errors(f) for id_, f in bodies.items()
    }
    flags_by_visits = {0: [], 1: [], 2: []}
    for row in responses:
        if row["valid"]:
            assert (
                0 < row["probability"] <= 1
                and row["description"] == serving.CLASS_DESCRIPTIONS[row["prediction"]]
            )
            flags_by_visits[
                min(int(bodies[row["request_id"]]["number_inpatient"]), 2)
            ].append(row["readmit_flag"])
        else:
            assert list(row.values())[2:] == [None] * 4
    assert fmean(flags_by_visits[2]) > fmean(flags_by_visits[0])

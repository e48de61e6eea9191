"""Test serving, explanations and appends against plain Python reference results for the same requests."""

import math
from datetime import UTC, date, datetime
from decimal import Decimal
from statistics import correlation, fmean

import pytest
from pyspark.errors import StreamingQueryException

from tabloom.ml.store import ModelStore, Run
from tabloom.plans.houses import explanations, feedback, pricing, serving, shared_table
from tabloom.plans.houses.ingestion import create_listing_feed, raw_listings
from tabloom.plans.houses.retraining import RetrainPolicy
from tabloom.plans.houses.training import EXPERIMENT, FOREST_EXPERIMENT
from tabloom.schemas import LISTING_CATEGORIES, LISTING_NUMBERS
from tabloom.sources.appends import AppendTable
from tests import brute_force
from tests.ml.test_registry import ConstantModel
from tests.plans.test_houses import (
    reference_feedback_rows,
    split_holdout_prices,
    reference_price_responses,
)
from tests.plans.test_retraining import replay
from tests.support import (
    assert_same_rows,
    column,
    append_table_rows,
    collect_rows,
    read_table_rows,
)


def test_requests_use_latest_model_trained_before_request_date(
    spark, small_dir, tmp_path, out, monkeypatch
):
    def make_timestamp(day):
        return datetime(2025, 3, day, 23, 50, tzinfo=UTC)

    valid_rows = [
        row
        for row in read_table_rows(small_dir, "houses")
        if 0 < row["price"] < 10**7 and row["house_size"] > 0
    ]
    loads = {
        1: (valid_rows[:50], 1),
        2: (valid_rows[50:600], 1),
        4: (valid_rows[600:1200], 3),
    }
    houses = [
        row
        | {
            "loaded_at": make_timestamp(day),
            "price": row["price"] * factor,
            "data_origin": "teacher",
        }
        for day, (rows, factor) in loads.items()
        for row in rows
    ]
    request_outcomes = [
        (request, outcome)
        for request, _, outcome, *_ in reference_price_responses(small_dir)
    ]
    requests = [
        request | {"received_at": make_timestamp((2, 4, 5)[n % 3])}
        for n, (request, _) in enumerate(request_outcomes)
    ]
    data_dir = append_table_rows(
        append_table_rows(tmp_path, "houses", houses), "score_requests", requests
    )

    def serve():
        return serving.house_serving_stream(
            spark, data_dir, out, RetrainPolicy(min_rows=100)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(serving, "train_and_promote", lambda *_: 1 / 0)
        serve()
    responses = collect_rows(serve())

    training_runs = [run for run in replay(houses, 100) if run["decision"] == "train"]
    assert [run["run_date"] for run in training_runs] == [
        date(2025, 3, 2),
        date(2025, 3, 4),
    ]
    expected = []
    for request, (_, outcome) in zip(requests, request_outcomes):
        prior_runs = [
            run
            for run in training_runs
            if run["run_date"] < request["received_at"].date()
        ]
        if outcome == "invalid" or not prior_runs:
            expected.append(
                (
                    request["request_id"],
                    "invalid" if outcome == "invalid" else "no_model",
                    *[None] * 3,
                )
            )
        else:
            trained_on = prior_runs[-1]["run_date"]
            row_count = prior_runs[-1]["row_count"]
            expected.append(
                (
                    request["request_id"],
                    "scored",
                    len(prior_runs),
                    trained_on,
                    row_count - math.ceil(row_count / 5),
                )
            )
    assert sorted(tuple(row.values())[:5] for row in responses) == sorted(expected)
    assert all(
        (row["outcome"] == "scored")
        == (None not in (row["model_used"], row["prediction"]))
        for row in responses
    )
    assert_same_rows(serve(), responses)
    assert column(ModelStore(spark, out).runs(EXPERIMENT), "version", "run_id") == [
        1,
        1,
        2,
        2,
    ]
    assert_same_rows(
        serving.PriceService(spark, data_dir, out, RetrainPolicy()).gate.log.read(),
        replay(houses, 100),
    )


@pytest.mark.parametrize(
    "from_registry", [True, False], ids=["registry", "stored models"]
)
def test_promotion_affects_next_batch_but_not_replayed_batch(
    spark, small_dir, tmp_path, out, monkeypatch, from_registry
):
    request = next(request for request, *_ in reference_feedback_rows(small_dir)) | {
        "model_name": None
    }

    def promote(price):
        if from_registry:
            ModelStore(spark, out).record(
                EXPERIMENT, [Run("flat", model=ConstantModel(price))], promote="flat"
            )
        else:
            model_df = spark.read.parquet(f"{small_dir}/price_models.parquet").filter(
                "model_name = 'price_boosted'"
            )
            constant_model_df = model_df.selectExpr(
                "model_name",
                "stage",
                f"{price}D AS base_value",
                "slice(nodes, 1, 0) AS nodes",
            )
            constant_model_df.write.parquet(
                str(tmp_path / "price_models.parquet"), "overwrite"
            )

    def process_request(request_id):
        landing_dir = append_table_rows(
            tmp_path, "score_requests", [request | {"request_id": request_id}]
        )
        return feedback.house_feedback_stream(
            spark, landing_dir, out, out if from_registry else None
        )

    promote(1.0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        process_request(1)
    promote(2.0)
    assert column(process_request(2), "price", "request_id") == [Decimal(1), Decimal(2)]


def test_concurrent_append_loses_no_rows_after_writer_failure(
    spark, small_dir, out, monkeypatch
):
    original_append = AppendTable.append_with_ids

    def append_with_feed_failure(table, df, idempotency_key):
        if idempotency_key == ("feed", 2):
            raise InterruptedError
        return original_append(table, df, idempotency_key)

    feedback_rows = [
        listing | {"source_id": request["request_id"]}
        for request, _, listing in reference_feedback_rows(small_dir)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append_with_ids", append_with_feed_failure)
        shared_table.house_concurrent_append(spark, small_dir, out)
    raw_table = raw_listings(spark, out)
    before = set(raw_table.read().select("source", "source_id", "id").collect())
    quarantined_count = create_listing_feed(raw_table).quarantine.read().count()
    assert (
        sum(row.source == "request" for row in before) == len(feedback_rows)
        and quarantined_count
    )

    shared_table.house_concurrent_append(spark, small_dir, out, writer="feed")
    result_df = shared_table.house_concurrent_append(spark, small_dir, out)
    expected = [row | {"source": "request", "position": 0} for row in feedback_rows]
    for row in brute_force.parse_listings(read_table_rows(small_dir, "feed_batches")):
        expected.append({"source": "feed", "source_id": row.pop("envelope_id")} | row)
    for row in read_table_rows(small_dir, "houses"):
        del row["loaded_at"]
        expected.append(
            {"source": "existing", "source_id": row.pop("id"), "position": 0} | row
        )
    assert_same_rows(result_df.drop("id"), expected)
    after = result_df.select("source", "source_id", "id").collect()
    assert before < set(after) and len({row.id for row in after}) == len(after)
    assert create_listing_feed(raw_table).quarantine.read().count() == quarantined_count


def test_explains_requests_for_stored_models_and_200_tree_forest(
    spark, frame, small_dir, out
):
    rows = collect_rows(explanations.house_explain_any_model(spark, small_dir, out))
    reference_responses = reference_price_responses(small_dir)
    valid_requests = {
        request["request_id"]: fields
        for request, fields, outcome, *_ in reference_responses
        if outcome != "invalid"
    }
    stored_models = {
        model["model_name"]: model
        for model in read_table_rows(small_dir, "price_models")
    }
    assert sorted((row["model_name"], row["request_id"]) for row in rows) == sorted(
        (name, request_id)
        for name in (*stored_models, "trained_forest")
        for request_id in valid_requests
    )
    for row in rows:
        shap_values = [row[f"shap_{name}"] for name in explanations.FEATURES]
        assert row["expected_price"] + sum(shap_values) == pytest.approx(
            row["prediction"]
        )
        if (model := stored_models.get(row["model_name"])) is not None:
            assert row["prediction"] == pytest.approx(
                brute_force.expected_prediction(
                    model, valid_requests[row["request_id"]]
                )
            )
            assert row["n_trees"] == len({node["tree"] for node in model["nodes"]})

    forest_rows = {
        row["request_id"]: row for row in rows if row["model_name"] == "trained_forest"
    }
    feature_rows = [
        (key, *(float(fields[name]) for name in LISTING_NUMBERS))
        for key, fields in valid_requests.items()
    ]
    reloaded_model = ModelStore(spark, out).load(FOREST_EXPERIMENT, ["trained_forest"])[
        "trained_forest"
    ]
    predictions_df = reloaded_model.predict(
        frame(f"id bigint, {' double, '.join(LISTING_NUMBERS)} double", feature_rows)
    )
    assert [
        forest_rows[key]["prediction"] for key in sorted(valid_requests)
    ] == pytest.approx(column(predictions_df, "prediction"))
    assert max(tree.depth for tree in reloaded_model.stages[0].trees) == 10
    constant_columns = (
        "n_trees",
        "expected_price",
        *(f"shap_{name}" for name in LISTING_CATEGORIES),
    )
    ((n_trees, expected_price, *categorical_shap),) = {
        tuple(row[name] for name in constant_columns) for row in forest_rows.values()
    }
    assert n_trees == 200 and not any(categorical_shap)
    assert expected_price == pytest.approx(
        fmean(split_holdout_prices(small_dir, 0.25)[1]), rel=0.02
    )
    assert (
        correlation(
            [row[-1] for row in feature_rows],
            [forest_rows[key]["shap_house_size"] for key in valid_requests],
        )
        > 0
    )


def test_large_model_shap_values_match_compiled_path(spark, small_dir, monkeypatch):
    compiled_rows = collect_rows(pricing.house_shap_values(spark, small_dir))
    monkeypatch.setattr(pricing, "MAX_COMPILED_NODES", 0)
    assert_same_rows(
        pricing.house_shap_values(spark, small_dir), compiled_rows, tolerance=1e-6
    )

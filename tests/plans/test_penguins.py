from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tabloom.ml.store import ModelStore
from tabloom.plans.expected import load_expected_sql
from tabloom.plans.penguins import features, items, loading, models
from tabloom.schemas import PENGUIN_MEASUREMENTS
from tabloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    append_table_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def encoded(data_dir):
    return run_sql(data_dir, load_expected_sql("penguins", "penguin_prepare_features"))


@pytest.fixture(scope="module")
def guessing(encoded):
    species = [row["species"] for row in encoded if row["split"] == "test"]
    return max(Counter(species).values()) / len(species)


def process_requests_sequentially(data_dir):
    """Process requests in ID order and return their outcomes and the resulting item table."""
    outcomes, table = {}, {}
    for request in sorted(
        read_table_rows(data_dir, "score_requests"), key=lambda row: row["request_id"]
    ):
        if request["service"] != "penguins":
            continue
        fields, item_id = (
            brute_force.parse_object(request["body"]) or {},
            request["item_id"],
        )
        has_measurements = all(
            brute_force.is_numeric(fields.get(name)) for name in PENGUIN_MEASUREMENTS
        )
        is_known_model = request["model_name"] in ("KNN", "LogReg", "LogRegCV")
        if (
            None in (item_id, fields.get("island"), fields.get("sex"))
            or not has_measurements
        ):
            outcome = "invalid"
        elif item_id in table:
            outcome = "item_exists"
            table[item_id]["refused"] += is_known_model
        else:
            outcome = "stored" if is_known_model else "unknown_model"
        if outcome == "stored":
            table[item_id] = {
                name: request[name] for name in ("item_id", "request_id", "model_name")
            }
            table[item_id] |= {
                name: float(fields[name]) for name in PENGUIN_MEASUREMENTS
            }
            table[item_id] |= {
                "island": fields["island"],
                "sex": fields["sex"],
                "refused": 0,
            }
        outcomes[request["request_id"]] = outcome
    return outcomes, list(table.values())


def test_second_csv_load_continues_id_sequence(spark, tmp_path, out):
    header = "id,species,island,culmen_length_mm,culmen_depth_mm,flipper_length_mm,body_mass_g,sex"
    (tmp_path / "birds.csv").write_text(
        f'{header}\n9,NA,"A, b ",inf,"17,4",190.9,3e9,.\n4,x,y,1,2,3,4,z\n'
    )
    for _ in range(2):
        table = loading.penguin_csv_load(spark, str(tmp_path / "birds.csv"), out)
    assert (column(table, "id"), column(table, "source_id")) == (
        [1, 2, 3, 4],
        [4, 9, 4, 9],
    )
    assert table.filter("id = 2").first()[2:-1] == (
        None,
        "A, b ",
        None,
        None,
        190,
        None,
        None,
    )


def test_prepare_features_raises_on_empty_input(spark, tmp_path):
    with pytest.raises(ValueError, match="No labelled penguins"):
        features.penguin_prepare_features(
            spark, append_table_rows(tmp_path, "penguins", [])
        )


def test_each_split_exports_original_encoded_and_label_files(spark, small_dir, out):
    prepared = features.penguin_prepare_features(spark, small_dir, out)
    for export in ("original", "encoded", "labels"):
        exported = spark.read.csv(
            f"{out}/penguin_features/{export}", header=True, escape='"'
        )
        assert_same_rows(
            exported.selectExpr("bigint(id) AS id", "split"),
            prepared.select("id", "split"),
        )


def test_logistic_probabilities_match_reference_solver(spark, data_dir, encoded):
    indicators = sorted({name for row in encoded for name in row["indicators"]})
    classes = sorted({row["species"] for row in encoded if row["split"] == "train"})
    x = np.array(
        [
            [row[f"num__{name}"] for name in PENGUIN_MEASUREMENTS]
            + [name in row["indicators"] for name in indicators]
            + [1]
            for row in encoded
        ]
    )
    y = np.array([[row["species"] == name for name in classes] for row in encoded])
    train_mask = np.array([row["split"] == "train" for row in encoded])
    l2_penalty = np.diag([*[1.0] * (x.shape[1] - 1), 0.0])
    # Using a fixed upper bound on the Hessian is slow but guarantees convergence.
    inverse_hessian_bound = np.linalg.inv(
        x[train_mask].T @ x[train_mask] / 2 + l2_penalty
    )
    weights = np.zeros((x.shape[1], len(classes)))
    for _ in range(5_000):
        exp_logits = np.exp(x @ weights)
        p = exp_logits / exp_logits.sum(axis=1, keepdims=True)
        weights -= inverse_hessian_bound @ (
            x[train_mask].T @ (p - y)[train_mask] + l2_penalty @ weights
        )
    expected = [
        {
            "id": row["id"],
            "class_name": name,
            "actual": row["species"],
            "probability": float(probability),
        }
        for row, probabilities in zip(encoded, p)
        if row["split"] == "test"
        for name, probability in zip(classes, probabilities)
    ]
    assert_same_rows(
        models.penguin_logistic_fit(spark, data_dir), expected, tolerance=0.002
    )


def test_cross_validation_selects_best_regularisation_strength(
    spark, data_dir, guessing
):
    steps = collect_rows(models.penguin_logistic_cv(spark, data_dir).orderBy("step"))
    best = max(steps, key=lambda step: step["cv_accuracy"])
    assert [step["c"] for step in steps] == pytest.approx(np.logspace(-4, 4, 10))
    assert [step for step in steps if step["best"] or step["test_accuracy"]] == [best]
    assert best["test_accuracy"] >= guessing + 0.25


def test_compared_models_are_stored_and_item_scoring_is_idempotent(
    spark, data_dir, out, guessing
):
    predictions = collect_rows(models.penguin_train_compare(spark, data_dir, out))
    accuracies = {}
    for name in models.MODEL_NAMES:
        rows = [row for row in predictions if row["model"] == name]
        accuracies[name] = fmean(row["actual"] == row["prediction"] for row in rows)
        assert (
            rows[0]["test_accuracy"] == pytest.approx(accuracies[name])
            and accuracies[name] >= guessing + 0.25
        )
    assert {row["model"] for row in predictions if row["best"]} == {
        max(accuracies, key=accuracies.get)
    }

    outcomes, expected_items = process_requests_sequentially(data_dir)
    for _ in range(2):
        responses = collect_rows(items.penguin_score_items(spark, data_dir, out))
        assert (
            len(responses) == len(outcomes)
            and {row["request_id"]: row["outcome"] for row in responses} == outcomes
        )
        assert all(
            (row["species"] is not None) == (row["outcome"] == "stored")
            for row in responses
        )
    assert spark.read.parquet(f"{out}/penguin_items").count() == len(expected_items)
    runs = ModelStore(spark, out).runs(models.EXPERIMENT).collect()
    assert [set(run.metrics) for run in runs] == [
        {"train_accuracy", "test_accuracy"}
    ] * 3


@pytest.mark.parametrize(
    ("previous", "verdict", "stage"),
    [(0.5, "accepted", "Production"), (1.5, "worse", "None")],
)
def test_only_an_accepted_model_is_released(
    spark, data_dir, tmp_path, out, previous, verdict, stage
):
    base_run = {
        "experiment": "penguins_main",
        "model_name": "KNN",
        "status": "FINISHED",
    }
    runs = [
        base_run | {"run_id": id_, "metrics": {"test_accuracy": x}}
        for id_, x in enumerate([0.9, previous, np.nan])
    ]
    landing_dir = append_table_rows(
        append_table_rows(tmp_path, "penguins", read_table_rows(data_dir, "penguins")),
        "model_runs",
        runs,
    )
    predictions = run_sql(
        data_dir, load_expected_sql("penguins", "penguin_knn_classify")
    )
    outcome = models.penguin_release_gate(spark, landing_dir, out).first()
    assert outcome.test_accuracy == pytest.approx(
        fmean(row["actual"] == row["prediction"] for row in predictions)
    )
    assert (outcome.test_rows, outcome.previous_run_id, outcome.verdict) == (
        len(predictions),
        1,
        verdict,
    )
    assert ModelStore(spark, out).runs("penguins_main").first().stage == stage


def test_first_write_wins_with_out_of_order_batches(spark, data_dir, tmp_path, out):
    requests = sorted(
        read_table_rows(data_dir, "score_requests"), key=lambda row: -row["request_id"]
    )
    for batch in (requests[: len(requests) // 2], requests[len(requests) // 2 :]):
        table = items.penguin_first_write_stream(
            spark, append_table_rows(tmp_path, "score_requests", batch), out
        )
    assert_same_rows(table, process_requests_sequentially(data_dir)[1])

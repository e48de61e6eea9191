import json
import math
import random
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from tabloom.ml import neighbours
from tabloom.ml.scaling import Scalers
from tabloom.ml.store import ModelStore
from tabloom.ml.tuning import accuracy
from tabloom.operators.contracts import Contract
from tabloom.plans.cover import features, models
from tabloom.plans.expected import load_expected_sql
from tabloom.schemas import PLOT_NUMBERS
from tabloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    column,
    sort_by_hash,
    append_table_rows,
    collect_rows,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def held_out_and_train(data_dir):
    plots = sort_by_hash(read_table_rows(data_dir, "forest_cover"))
    test_size = math.ceil(len(plots) / 5)
    return plots[:test_size], plots[test_size:]


def majority_class_fraction(plots):
    return max(Counter(plot["cover_type"] for plot in plots).values()) / len(plots)


def test_transform_examples_writes_statistics_contract_anomalies_and_transform(
    spark, data_dir, out
):
    examples = features.cover_transform_examples(spark, data_dir, out).drop("split")
    examples_dir = f"{out}/plot_examples"
    assert spark.read.parquet(f"{examples_dir}/statistics").count() == 2 * 9
    assert (
        Contract.load(spark, f"{examples_dir}/contract.json")["slope"].max_value == 90
    )
    out_of_range_count = sum(
        row.rows_below + row.rows_above
        for row in features.cover_range_anomalies(spark, data_dir).collect()
    )
    assert (
        sum(
            column(
                spark.read.parquet(f"{examples_dir}/anomalies"), "bad_rows", "feature"
            )
        )
        == out_of_range_count
        > 0
    )
    serving_df = Scalers.load(spark, f"{examples_dir}/transform.json").transform(
        read_table(spark, data_dir, "forest_cover")
    )
    assert_same_rows(serving_df.select(examples.columns), examples)


def test_missing_label_is_not_an_anomaly_in_serving_data(spark, data_dir, out):
    features.cover_serving_export(spark, data_dir, out)
    assert set(
        column(spark.read.parquet(f"{out}/serving_anomalies"), "anomaly", "feature")
    ) <= {"out_of_range"}


def test_folds_and_slices_cover_every_plot(spark, data_dir):
    ids = sorted(plot["id"] for plot in read_table_rows(data_dir, "forest_cover"))
    folds = features.cover_stratified_folds(spark, data_dir)
    slices = features.cover_slice_sample(spark, data_dir)
    assert column(folds, "id") == column(slices, "id") == ids
    assert set(column(folds, "fold")) == set(range(5))
    assert sum(column(slices, "drawn")) == 10 * (len(ids) // 100)


def test_grid_search_refits_with_best_params(spark, data_dir, out, held_out_and_train):
    test, train = held_out_and_train
    grid = collect_rows(
        models.cover_grid_search(spark, data_dir, out).orderBy("max_depth", "n_trees")
    )
    best = max(grid, key=lambda row: row["cv_accuracy"])
    assert len(grid) == 8 and [
        row for row in grid if row["best"] or row["test_accuracy"]
    ] == [best]
    assert (best["train_rows"], best["test_rows"]) == (len(train), len(test))
    assert best["test_accuracy"] >= majority_class_fraction(test) + 0.15
    runs = ModelStore(spark, out).runs(models.SEARCH_EXPERIMENT)
    assert Counter(column(runs, "version", "run_id")) == {None: 7, 1: 1}


def test_requests_are_scored_by_the_requested_model(spark, data_dir, out):
    responses = {
        row["request_id"]: row
        for row in collect_rows(models.cover_score_requests(spark, data_dir, out))
    }
    requests = [
        row
        for row in read_table_rows(data_dir, "score_requests")
        if row["service"] == "cover"
    ]
    assert len(responses) == len(requests)
    for request in requests:
        fields, response = (
            brute_force.parse_object(request["body"]) or {},
            responses[request["request_id"]],
        )
        name = request["model_name"] or "cover_forest"
        valid = None not in (fields.get("Wilderness_Area"), fields.get("Soil_Type"))
        valid &= all(
            brute_force.is_integer(fields.get(field))
            for field in models.COVER_REQUEST_SCHEMA.whole_numbers
        )
        if valid and name in ("cover_forest", "cover_small"):
            assert (response["outcome"], response["model_used"]) == (
                "scored",
                name,
            ) and 0 < response["probability"] <= 1
            assert response["cover_name"] == models.COVER_NAMES.get(
                response["prediction"], "Tipo 0"
            )
        else:
            assert list(response.values())[1:] == [
                "unknown_model" if valid else "invalid",
                None,
                None,
                None,
                None,
            ]
    stored_models = ModelStore(spark, out).load(
        models.SERVING_EXPERIMENT, list(models.SERVED_MODELS)
    )
    baseline_accuracy = majority_class_fraction(
        read_table_rows(data_dir, "forest_cover")
    )
    for model in stored_models.values():
        assert (
            accuracy(
                model.predict(read_table(spark, data_dir, "forest_cover")), "cover_type"
            )
            > baseline_accuracy
        )


def make_plots_separable_by_soil(soil_label_pairs):
    base_plot = dict.fromkeys(PLOT_NUMBERS, 1) | {"wilderness_area": "one"}
    return [
        base_plot | {"id": n, "soil_type": soil, "cover_type": label}
        for n, (soil, label) in enumerate(soil_label_pairs)
    ]


def test_single_categorical_feature_separates_six_classes(spark, tmp_path, out):
    landing_dir = append_table_rows(
        tmp_path,
        "forest_cover",
        make_plots_separable_by_soil((f"s{n % 7}", n % 7 % 6) for n in range(700)),
    )
    plots = read_table(spark, landing_dir, "forest_cover")
    store = ModelStore(spark, out)
    models.train_served_models(plots, store)
    forest = store.load(models.SERVING_EXPERIMENT, ["cover_forest"])["cover_forest"]
    assert accuracy(forest.predict(plots), "cover_type") > 0.95


def test_random_labels_give_chance_level_cv_accuracy(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "GRID", models.GRID[-1:])
    rng = random.Random(0)
    plots = make_plots_separable_by_soil(
        (f"s{rng.randrange(100)}", rng.randrange(2)) for _ in range(3_000)
    )
    (result,) = models.cover_grid_search(
        spark, append_table_rows(tmp_path, "forest_cover", plots)
    ).collect()
    assert result.cv_accuracy == pytest.approx(0.5, abs=0.03)


def test_requests_use_training_scaling_then_fill_missing_features_with_zero(
    spark, small_dir, tmp_path
):
    plots = read_table_rows(small_dir, "forest_cover")
    body = {features.as_sent(name): value for name, value in plots[0].items()}
    bodies = [
        json.dumps(body),
        json.dumps(body | {"Slope": "high", "Hillshade_Noon": None}),
        "{}",
        "[]",
        None,
    ]
    requests = [
        {"request_id": n, "service": "cover", "body": text}
        for n, text in enumerate(bodies)
    ]
    landing_dir = append_table_rows(
        append_table_rows(tmp_path, "forest_cover", plots), "score_requests", requests
    )
    examples = run_sql(
        landing_dir, load_expected_sql("cover", "cover_transform_examples")
    )
    example = next(row for row in examples if row["id"] == plots[0]["id"])
    scaled = {name: value for name, value in example.items() if "_scaled_" in name}
    expected = [
        scaled
        | dict.fromkeys(missing, 0.0)
        | {"request_id": n, "missing_features": len(missing)}
        for n, missing in enumerate(
            [(), ("slope_scaled_0_1", "hillshade_noon_scaled_zscore"), scaled]
        )
    ]
    assert_same_rows(features.cover_transform_requests(spark, landing_dir), expected)


@pytest.mark.parametrize("points_per_cell", [neighbours.POINTS_PER_CELL, 500])
def test_approximate_knn_returns_valid_neighbours_with_high_recall(
    spark, data_dir, held_out_and_train, monkeypatch, points_per_cell
):
    monkeypatch.setattr(neighbours, "POINTS_PER_CELL", points_per_cell)
    test, train = held_out_and_train
    train_features = np.array(
        [[plot[name] for name in PLOT_NUMBERS] for plot in train], dtype=float
    )
    scale = np.ptp(train_features, axis=0)
    index_by_id = {plot["id"]: index for index, plot in enumerate(train)}
    neighbour_rows = collect_rows(
        models.cover_knn_approx(spark, data_dir).orderBy("id", "rank")
    )
    assert len(neighbour_rows) == 5 * len(test)
    top_k_hits = []
    for index, plot in enumerate(sorted(test, key=lambda plot: plot["id"])):
        rows = neighbour_rows[5 * index : 5 * index + 5]
        distances = np.linalg.norm(
            (train_features - [plot[name] for name in PLOT_NUMBERS]) / scale, axis=1
        )
        neighbour_indices = [index_by_id[row["neighbour_id"]] for row in rows]
        assert len(set(neighbour_indices)) == 5 and [
            row["distance"] for row in rows
        ] == pytest.approx(sorted(distances[neighbour_indices]))
        votes = Counter(
            train[neighbour]["cover_type"] for neighbour in neighbour_indices
        )
        assert {row["prediction"] for row in rows} == {
            min(votes, key=lambda label: (-votes[label], label))
        }
        top_k_hits.extend(distances[neighbour_indices] <= np.partition(distances, 4)[4])
    assert fmean(top_k_hits) >= 0.95

"""Test that multi-stage workflows resume correctly when interrupted after each stage."""

import math
from collections import Counter
from datetime import date, timedelta
from itertools import count, cycle
from pathlib import Path
from statistics import correlation, fmean

import pytest

from tabloom.ml.learners import forest_classifier
from tabloom.ml.store import ModelStore, Run
from tabloom.plans.cover import daily, models
from tabloom.plans.houses import nightly
from tabloom.plans.houses.feedback_loop import FeedbackLoop, house_feedback_loop
from tabloom.plans.houses.retraining import RetrainPolicy
from tabloom.plans.houses.serving import score_with_production_model
from tabloom.plans.houses.training import EXPERIMENT
from tabloom.sources.requests import read_requests
from tabloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    column,
    sort_by_hash,
    append_table_rows,
    collect_rows,
    read_table_rows,
)

RUN_DATE = date(2025, 3, 15)
LOW_THRESHOLD_POLICY = RetrainPolicy(min_rows=100, min_trusted_percent=50)


def test_nightly_run_interrupted_before_training_resumes_on_later_date(
    spark, small_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(nightly, "train_and_promote", lambda *_: 1 / 0)
        nightly.house_nightly_run(spark, small_dir, out, RUN_DATE, LOW_THRESHOLD_POLICY)
    later_date = RUN_DATE + timedelta(days=2)
    resumed_run = nightly.house_nightly_run(
        spark.newSession(), small_dir, out, later_date, LOW_THRESHOLD_POLICY
    ).first()
    assert resumed_run.decision == "train" and resumed_run.promoted_model

    next_run = nightly.house_nightly_run(
        spark, small_dir, out, later_date, LOW_THRESHOLD_POLICY
    ).first()
    assert next_run[:4] == (*resumed_run[:3], "skip")
    assert (
        column(ModelStore(spark, out).runs(EXPERIMENT), "stage", "run_id").count(
            "Production"
        )
        == 1
    )
    (clean_path,), (raw_path,) = (
        Path(out).rglob(table) for table in ("clean_listings", "raw_listings")
    )
    assert spark.read.parquet(str(clean_path)).count() == resumed_run.clean_rows
    previous_run_df = spark.read.parquet(
        *nightly.ListingsNight(spark, small_dir, out, later_date).raw.unused_folders()
    )
    assert (
        spark.read.parquet(str(raw_path)).count() - previous_run_df.count()
        == resumed_run.raw_rows
    )
    with pytest.raises(ValueError, match="would come before"):
        nightly.house_nightly_run(spark, small_dir, out, RUN_DATE, LOW_THRESHOLD_POLICY)


@pytest.mark.parametrize("step", [1, -1], ids=["night first", "loop first"])
def test_either_entry_point_resumes_run_started_by_the_other(
    spark, small_dir, out, with_stops, step
):
    entry_points = cycle((nightly.house_nightly_run, house_feedback_loop)[::step])
    dates = (RUN_DATE + timedelta(days) for days in count())
    with_stops(
        lambda: next(entry_points)(
            spark, small_dir, out, next(dates), LOW_THRESHOLD_POLICY
        ),
        len(FeedbackLoop.STAGES),
    )

    loop = FeedbackLoop(spark, small_dir, out, RUN_DATE)
    assert [path.name for path in Path(out, "nights").iterdir()] == [str(RUN_DATE)]
    decisions = column(loop.gate.log.read(), "decision", "run_date")
    stages = column(loop.store.runs(EXPERIMENT), "stage", "run_id")
    assert decisions[0] == "train" and len(decisions) == 2
    assert (len(stages), stages.count("Production")) == (
        2 * decisions.count("train"),
        1,
    )
    assert set(column(loop.answers(), "outcome", "request_id")) == {"scored", "invalid"}


def test_promoted_model_scores_requests_and_feedback_lowers_trusted_percent(
    spark, small_dir, out, with_stops
):
    rows = with_stops(
        lambda: house_feedback_loop(
            spark, small_dir, out, RUN_DATE, LOW_THRESHOLD_POLICY
        ),
        len(FeedbackLoop.STAGES),
    )
    requests = [
        row
        for row in read_table_rows(small_dir, "score_requests")
        if row["service"] == "houses"
    ]
    bodies = {
        row["request_id"]: brute_force.parse_object(row["body"]) for row in requests
    }
    assert sorted(row["request_id"] for row in rows) == sorted(bodies)
    prices = {
        row["request_id"]: row["prediction"]
        for row in rows
        if row["outcome"] == "scored"
    }
    assert (
        correlation(
            [float(bodies[id_]["house_size"]) for id_ in prices], list(prices.values())
        )
        > 0
    )

    loop = FeedbackLoop(spark, small_dir, out, RUN_DATE)
    gate_summary = rows[0]
    loaded_count = len(read_table_rows(small_dir, "houses")) + len(
        brute_force.parse_listings(read_table_rows(small_dir, "feed_batches"))
    )
    assert gate_summary["raw_rows"] == loop.raw.read().select("id").distinct().count()
    assert (
        gate_summary["raw_rows"]
        == loaded_count + sum(row["stored"] for row in rows)
        > loaded_count
    )
    assert (
        gate_summary["first_decision"] == "train"
        and gate_summary["teacher_percent"] < gate_summary["first_teacher_percent"]
    )
    assert column(loop.gate.log.read(), "reason", "run_date") == [
        "first_run",
        gate_summary["reason"],
    ]

    (challenger,) = {"boosted", "tree"} - {row["model_used"] for row in rows}
    loop.store.record(
        EXPERIMENT,
        [Run(challenger, model=loop.store.load(EXPERIMENT, [challenger])[challenger])],
        promote=challenger,
    )
    rescored_df = score_with_production_model(
        read_requests(spark, small_dir, "houses"), loop.store
    ).filter("valid")
    assert set(column(rescored_df, "model_used", "request_id")) == {challenger}
    assert dict(rescored_df.select("request_id", "prediction").collect()) != prices


def test_no_feedback_is_stored_without_promoted_model(spark, small_dir):
    rows = collect_rows(house_feedback_loop(spark, small_dir))
    assert {
        (row["outcome"], row["prediction"], row["stored"], row["reason"])
        for row in rows
    } == {(outcome, None, False, "too_few_rows") for outcome in ("invalid", "no_model")}


def test_cover_daily_rerun_keeps_row_count_and_adds_model_version(
    spark, data_dir, out, with_stops, monkeypatch
):
    monkeypatch.setattr(models, "GRID", [forest_classifier(10, max_depth=10)])
    rows = with_stops(lambda: daily.cover_daily_run(spark, data_dir, out), 3)
    assert len(rows) == len(
        brute_force.parse_plots(read_table_rows(data_dir, "feed_batches"))
    )
    sorted_rows = sort_by_hash(
        row | {"id": f"{row['envelope_id']}:{row['position']}"} for row in rows
    )
    test = sorted_rows[: math.ceil(len(rows) / 5)]
    train = sorted_rows[math.ceil(len(rows) / 5) :]
    assert {(row["split"], row["prediction"]) for row in train} == {("train", None)}
    accuracy = fmean(row["prediction"] == row["actual"] for row in test)
    assert rows[0]["test_accuracy"] == pytest.approx(accuracy)
    assert (
        accuracy
        >= max(Counter(row["actual"] for row in test).values()) / len(test) + 0.15
    )

    assert daily.cover_daily_run(spark, data_dir, out).count() == len(rows)
    assert column(
        ModelStore(spark, out).runs(models.SEARCH_EXPERIMENT), "version", "run_id"
    ) == [1, 2]


def test_cover_daily_run_skips_training_with_too_few_records(spark, tmp_path):
    body = '{"data": [[1, 2, 3, 4, 5, 6, 7, 8, 9, 10, "area", "soil", 3]]}'
    landing_dir = append_table_rows(
        tmp_path, "feed_batches", [{"envelope_id": 7, "feed": "cover", "body": body}]
    )
    assert [
        tuple(row) for row in daily.cover_daily_run(spark, landing_dir).collect()
    ] == [(7, 0, "test", 3, *[None] * 4)]

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest

from tabloom.ml.store import ModelStore, Run
from tabloom.plans.houses import nightly, retraining
from tabloom.plans.houses.drift import DRIFT_COLUMNS
from tabloom.plans.houses.nightly import ListingsNight
from tabloom.plans.houses.retraining import (
    ListingCounts,
    RetrainTrigger,
    RetrainPolicy,
    Turn,
    house_retrain_decision,
)
from tabloom.plans.houses.training import EXPERIMENT
from tabloom.sources import files
from tabloom.sources.appends import AppendTable
from tests import brute_force
from tests.support import assert_same_rows, column, append_table_rows, read_table_rows

RUN_DATE = date(2025, 3, 15)


def replay(houses, min_rows):
    """Compute the expected retraining decision for each load date from the raw rows."""
    valid_houses = [
        house for house in houses if house["price"] > 0 and house["house_size"] > 0
    ]
    snapshot, snapshot_date, log = None, None, []
    for day in sorted({house["loaded_at"].date() for house in houses}):
        current = [house for house in valid_houses if house["loaded_at"].date() <= day]
        drift_scores = snapshot and [
            brute_force.wasserstein_score(
                [row[name] for row in snapshot], [row[name] for row in current]
            )
            for name in DRIFT_COLUMNS
        ]
        if len(current) <= min_rows:
            reason = "too_few_rows"
        elif (
            drift_scores
            and drift_scores[0] <= 0.05
            and sum(score >= 0.1 for score in drift_scores) < 2
        ):
            reason = "no_drift"
        elif 5 * sum(row["data_origin"] == "teacher" for row in current) <= 4 * len(
            current
        ):
            reason = "low_origin_share"
        else:
            reason = "drift" if snapshot else "first_run"
        entry = {
            "run_date": day,
            "row_count": len(current),
            "snapshot_date": snapshot_date,
            "reason": reason,
        }
        decision = "train" if reason in ("drift", "first_run") else "skip"
        log.append(
            entry
            | {"price_score": drift_scores and drift_scores[0], "decision": decision}
        )
        if reason != "too_few_rows" and not (reason == "low_origin_share" and snapshot):
            snapshot, snapshot_date = current, day
    return log


@pytest.fixture
def eventful_days(small_dir):
    """Return daily batches that trigger drift and every skip reason, including one batch with no valid rows."""
    base_house = read_table_rows(small_dir, "houses")[0]
    batch_specs = [
        (10, 1, "teacher"),
        (5, 0, "teacher"),
        (20, 1, "user"),
        (10, 3, "user"),
        (10, 5, "user"),
    ]
    batch_specs += [
        (300, 9, "teacher"),
        (1, 9, "teacher"),
        (200, 1, "user"),
        (900, 9, "teacher"),
    ]
    start = datetime(2025, 1, 1, 23, 30, tzinfo=UTC)
    return [
        [
            base_house
            | {
                "id": 1_000 * day + n,
                "price": Decimal(scale * (100 + n % 7)),
                "data_origin": origin,
            }
            | {"house_size": 1, "loaded_at": start + timedelta(days=2 * day)}
            for n in range(row_count)
        ]
        for day, (row_count, scale, origin) in enumerate(batch_specs)
    ]


def test_row_count_and_trusted_share_must_both_exceed_thresholds():
    def get_reason(row_count, trusted_count):
        return RetrainPolicy().decide(
            ListingCounts(Turn(RUN_DATE), row_count, trusted_count), None, drift=False
        )[0]

    assert [
        get_reason(20_000, 20_000),
        get_reason(20_005, 16_004),
        get_reason(20_005, 16_005),
    ] == [
        "too_few_rows",
        "low_origin_share",
        "first_run",
    ]


def test_decisions_match_nightly_replay(spark, data_dir):
    assert_same_rows(
        house_retrain_decision(spark, data_dir),
        replay(read_table_rows(data_dir, "houses"), 20_000),
    )


def test_retrain_trigger_resumes_from_saved_state_after_failure(
    spark, eventful_days, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(retraining, "NIGHTS_PER_PASS", 4)
    policy = RetrainPolicy(min_rows=20)
    data_dir = append_table_rows(tmp_path, "houses", sum(eventful_days[:4], []))
    house_retrain_decision(spark, data_dir, out, policy)
    append_table_rows(tmp_path, "houses", sum(eventful_days[4:], []))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(AppendTable, "append", lambda *_: 1 / 0)
        house_retrain_decision(spark, data_dir, out, policy)
    expected = replay(sum(eventful_days, []), 20)
    assert {entry["reason"] for entry in expected} == {
        "too_few_rows",
        "low_origin_share",
        "drift",
        "no_drift",
    }
    for _ in range(2):
        assert_same_rows(house_retrain_decision(spark, data_dir, out, policy), expected)


def test_snapshot_becomes_drift_baseline_only_after_promotion_is_recorded(spark, out):
    columns = [f"id % 7 AS {name}" for name in DRIFT_COLUMNS]
    listings = spark.range(30).selectExpr(
        *columns, "'teacher' AS data_origin", f"DATE '{RUN_DATE}' AS run_date"
    )
    store = ModelStore(spark, out)
    gate_runs = [Turn(RUN_DATE + timedelta(days)) for days in range(3)]
    trigger = RetrainTrigger(
        spark, f"{out}/snapshots", f"{out}/log", RetrainPolicy(min_rows=20), store
    )

    trigger.catch_up(listings, gate_runs[:2])
    assert trigger.owed_training() == gate_runs[1]
    store.record(EXPERIMENT, [Run("tree")], round_id=gate_runs[1].number)
    assert trigger.owed_training() is None
    log = trigger.catch_up(listings, gate_runs)
    assert column(log, "reason", "run_date") == ["first_run", "first_run", "no_drift"]
    assert column(log, "snapshot_date", "run_date") == [None, None, gate_runs[1].night]


def test_nightly_run_is_idempotent_when_interrupted_after_each_stage(
    spark, small_dir, out, monkeypatch
):
    write_document = files.write_document
    interrupted_paths = set()

    def interrupt_each_marker_write_once(session, path, content):
        if "/finished/" in path and path not in interrupted_paths:
            interrupted_paths.add(path)
            raise InterruptedError
        write_document(session, path, content)

    monkeypatch.setattr(files, "write_document", interrupt_each_marker_write_once)
    nightly_run = ListingsNight(
        spark,
        small_dir,
        out,
        RUN_DATE,
        RetrainPolicy(min_rows=100, min_trusted_percent=50),
    )
    for _ in range(5):
        with pytest.raises(InterruptedError):
            nightly_run.run()
    summary = nightly_run.run().first()

    raw = read_table_rows(small_dir, "houses") + brute_force.parse_listings(
        read_table_rows(small_dir, "feed_batches")
    )
    origins = [
        row["data_origin"] for row in raw if row["price"] > 0 and row["house_size"] > 0
    ]
    assert (summary.raw_rows, summary.clean_rows, summary.decision) == (
        len(raw),
        len(origins),
        "train",
    )
    assert summary.teacher_percent == pytest.approx(
        100 * origins.count("teacher") / len(origins)
    )
    assert summary.promoted_model in ("boosted", "tree") and summary.rmse > 0
    assert nightly_run.raw.read().select("id").distinct().count() == len(raw)
    assert column(ModelStore(spark, out).runs(EXPERIMENT), "version", "run_id") == [
        1,
        1,
    ]
    assert (
        nightly_run.gate.log.read().count(),
        nightly_run.promotions.read().count(),
    ) == (1, 1)

    monkeypatch.undo()
    next_run = ListingsNight(
        spark, small_dir, out, RUN_DATE + timedelta(days=1), nightly_run.gate.policy
    )
    assert next_run.run().first()[3:] == ("skip", None, None)
    assert next_run.gate.log.read().first().reason == "no_drift"


def test_nightly_run_skips_training_with_too_few_rows(spark, small_dir):
    assert nightly.house_nightly_run(spark, small_dir).first()[3:] == (
        "skip",
        None,
        None,
    )

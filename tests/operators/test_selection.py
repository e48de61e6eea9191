import math
import random

import pytest

from tabloom.operators import selection
from tabloom.operators.selection import RankingCriterion, get_metric
from tabloom.sources.tables import read_table
from tests.support import column, append_table_rows, collect_rows

HISTORY_SCHEMA = "run_id bigint, experiment string, model_name string, accuracy double"


@pytest.fixture
def runs(spark, tmp_path):
    def make_runs_df(*entries):
        defaults = {
            "round_id": 1,
            "experiment": "e",
            "model_name": "m",
            "status": "FINISHED",
        }
        rows = [
            defaults | {"run_id": run_id} | entry
            for run_id, entry in enumerate(entries)
        ]
        return read_table(
            spark, append_table_rows(tmp_path, "model_runs", rows), "model_runs"
        )

    return make_runs_df


def test_challengers_are_evaluated_against_previous_run(frame):
    accuracies = [0.90, 0.905, 0.907, 0.89, 0.84, 0.85]
    history_df = frame(
        HISTORY_SCHEMA,
        [(run_id, "e", "m", accuracy) for run_id, accuracy in enumerate(accuracies)],
    )
    expected = [
        "accepted",
        "accepted",
        "insignificant",
        "worse",
        "below_floor",
        "accepted",
    ]
    assert (
        column(selection.evaluate_against_previous_run(history_df), "verdict", "run_id")
        == expected
    )


def test_multi_pass_champion_evaluation_matches_sequential_replay(frame, monkeypatch):
    monkeypatch.setattr(selection, "RUNS_PER_REPLAY", 25)
    rng = random.Random(3)
    accuracies_by_model = {
        "rising": [0.84 + step * 0.0013 for step in range(100)],
        "noisy": [round(rng.uniform(0.8, 1), 3) for _ in range(100)],
        "poor": [0.5, 0.6],
    }
    rows, expected = [], []
    for name, accuracies in accuracies_by_model.items():
        champion = None
        for accuracy in accuracies:
            accepted = accuracy >= 0.85 and (
                champion is None or round(accuracy - champion[1], 9) >= 0.005
            )
            expected.append((champion and champion[0], accepted))
            rows.append((len(rows), "e", name, accuracy))
            champion = (len(rows) - 1, accuracy) if accepted else champion
    evaluated_rows = sorted(
        collect_rows(selection.evaluate_against_champion(frame(HISTORY_SCHEMA, rows))),
        key=lambda row: row["run_id"],
    )
    assert [
        (row["champion_run_id"], row["accepted"]) for row in evaluated_rows
    ] == expected


def test_selection_excludes_invalid_runs_and_breaks_near_ties_by_earliest_run(runs):
    runs_df = runs(
        {"metrics": {"rmse": math.nan}},
        {"metrics": {"rmse": 1.0}, "status": "FAILED"},
        {"metrics": {"rmse": 2.0 + 1e-12}},
        {"metrics": {"rmse": 2.0}},
        {"metrics": None},
    )
    best_run = selection.select_best_candidates(
        runs_df, {"rmse": RankingCriterion(get_metric("rmse"), maximize=False)}
    ).first()
    assert (best_run.run_id, best_run.candidates) == (2, 2)


@pytest.mark.parametrize(
    ("archive_rivals", "rival_stage"), [(True, "Archived"), (False, "Production")]
)
def test_promotes_latest_version_of_best_model(runs, archive_rivals, rival_stage):
    registry_df = runs(
        {"version": 9, "stage": "Production", "metrics": {"rmse": 1.0}},
        {"version": 10, "stage": None, "round_id": 2},
        {"version": 2, "stage": "Staging"},
        {
            "version": 1,
            "stage": "Production",
            "metrics": {"rmse": 2.0},
            "model_name": "rival",
        },
        {"version": 1, "stage": None, "experiment": "idle"},
    )
    stages_df = selection.assign_stages(
        registry_df, selection.get_latest_winners(registry_df), archive_rivals
    )
    assert column(stages_df, "new_stage", "run_id") == [
        "Archived",
        "Production",
        "Staging",
        rival_stage,
        None,
    ]


def test_versions_are_compared_numerically(runs):
    stages = {9: "Production", 10: "Production", 11: "Staging"}
    result = selection.production_versions(
        runs(*({"version": v, "stage": s} for v, s in stages.items()))
    ).first()
    assert (result.production_versions, result.serving_version, result.is_fallback) == (
        [9, 10],
        10,
        False,
    )

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabloom.operators import drift
from tabloom.operators.contracts import (
    SERVING,
    TRAINING,
    Contract,
    Feature,
    infer_contract,
)
from tabloom.operators.validation import (
    DistributionCheck,
    compare_distributions,
    validate,
    validate_environments,
    validate_records,
)
from tests.brute_force import wasserstein_score
from tests.support import collect_rows


@pytest.fixture
def train(frame):
    return frame(
        "n int, code string, note string",
        [(1, "a", None), (2, "", None), (3, "a", None)],
    )


def collect_anomalies(anomalies_df, *columns):
    return {
        tuple(row[name] for name in columns or ("feature", "anomaly", "bad_rows"))
        for row in collect_rows(anomalies_df)
    }


def test_inferred_contract_round_trips_and_accepts_source_table(spark, train, out):
    contract = infer_contract(train)
    assert contract.features == (
        Feature("n", "INT", required=True),
        Feature("code", "STRING", required=True, domain=("", "a")),
        Feature("note", "STRING"),
    )
    contract.save(spark, out)
    assert Contract.load(spark, out) == contract
    assert validate(train, contract).isEmpty()


def test_max_domain_is_inclusive_and_ignores_nulls(frame):
    df = frame(
        "few string, many string", [(None, None), ("a", "a"), ("b", "b"), ("b", "c")]
    )
    contract = infer_contract(df, max_domain=2).allow("many", "d")
    assert [feature.domain for feature in contract] == [("a", "b"), None]


def test_validate_detects_all_anomaly_types(frame, train):
    contract = infer_contract(train).amend("n", max_value=5)
    serving_df = frame(
        "n int, code string, extra int", [(6, "A", 1), (None, "A", 1), (-9, "a", None)]
    )
    assert collect_anomalies(validate(serving_df, contract)) == {
        ("n", "out_of_range", 1),
        ("n", "missing_values", 1),
        ("code", "unexpected_values", 2),
        ("note", "missing_column", 3),
        ("extra", "new_column", 3),
    }
    assert collect_anomalies(validate(train.withColumn("n", lit("1")), contract)) == {
        ("n", "wrong_type", 3)
    }


@pytest.mark.parametrize(
    ("unseen", "mass", "anomalous"), [(1, 1.0, True), (2, 0.9, False), (3, 0.9, True)]
)
def test_min_domain_mass_allows_fraction_of_unseen_values(
    frame, unseen, mass, anomalous
):
    contract = Contract(
        (Feature("code", "STRING", domain=("a",), min_domain_mass=mass),)
    )
    df = frame("code string", zip(["z"] * unseen + ["a"] * (20 - unseen) + [None] * 30))
    assert validate(df, contract).count() == anomalous


def test_missing_label_is_flagged_only_in_training_even_for_empty_table(train):
    contract = infer_contract(train).amend("code", not_in_environments=(SERVING,))
    anomalies_df = validate_environments(
        train.drop("code").limit(0), contract, TRAINING, SERVING
    )
    assert collect_anomalies(anomalies_df, "environment", "anomaly", "bad_rows") == {
        (TRAINING, "missing_column", 0)
    }


def test_validate_records_counts_each_record_once_per_anomaly(frame, train):
    payloads = [
        [("n", "1.5"), ("code", "x"), ("code", "y")],
        [("n", None), ("n", "2"), ("new", "1"), ("gone", None)],
    ]
    records_df = frame(
        "id int, entries array<struct<key:string, value:string>>", enumerate(payloads)
    )
    assert collect_anomalies(
        validate_records(records_df, infer_contract(train), "id"),
        "feature",
        "anomaly",
        "bad_records",
    ) == {
        ("n", "wrong_type", 1),
        ("code", "unexpected_values", 1),
        ("code", "missing_values", 1),
        ("new", "new_column", 1),
    }


def test_distribution_distance_includes_absent_categories_and_is_null_without_data(
    frame,
):
    df = frame("side string, c string", zip(["old"] * 2 + ["new"] * 4, "abaaac"))
    cases = {"moved": ("new", 0.4), "at limit": ("new", 0.5), "empty": ("absent", 0.0)}
    checks = {
        name: DistributionCheck(side, ["c"], threshold)
        for name, (side, threshold) in cases.items()
    }
    comparison_df = compare_distributions(df, "side", "old", checks)
    expected = {("moved", 0.5, True), ("at limit", 0.5, False), ("empty", None, False)}
    assert (
        collect_anomalies(comparison_df, "comparison", "distance", "exceeded")
        == expected
    )


def test_drift_scores_match_reference_values(frame, many_partitions):
    rng = np.random.default_rng(0)
    sample_pairs = {
        "shifted": (range(1, 7), range(2, 8)),
        "same": (range(9), [*range(9)] * 3),
        "random": (rng.lognormal(12, 1, 700), rng.lognormal(12.1, 1.2, 300)),
        "constant": ([300_000.1] * 7, range(300_000, 300_006)),
        "disjoint": ([1, 2], [3, 4, 5]),
    }
    rows = [
        (name, side == 0, float(x))
        for name, pair in sample_pairs.items()
        for side in (0, 1)
        for x in pair[side]
    ]
    counts_df = drift.count_baseline_and_current(
        frame("g string, old boolean, x double", rows), ["x"], col("old"), by=["g"]
    )
    scores = {
        row["g"]: (row["method"], row["score"])
        for row in collect_rows(drift.compute_column_drift(counts_df, ["g"]))
    }
    assert scores.pop("disjoint") == (
        "jensen_shannon",
        pytest.approx(np.sqrt(np.log(2))),
    )
    assert scores == {
        name: ("wasserstein", pytest.approx(wasserstein_score(*sample_pairs[name])))
        for name in scores
    }
    assert (scores["shifted"][1], scores["same"][1]) == (
        pytest.approx(0.5855, abs=1e-4),
        0,
    )


@pytest.mark.parametrize(
    ("scores", "verdict"),
    [
        ([0.05, 0.1, 0.0, 0.0], False),
        ([0.0, 0.1, 0.1, 0.0], True),
        ([0.06, 0.0, 0.0, 0.0], True),
    ],
)
def test_dataset_drift_requires_drift_in_target_or_half_of_columns(
    frame, scores, verdict
):
    schema = (
        "column_name string, wasserstein double, baseline_rows int, current_rows int"
    )
    distances_df = frame(
        schema, [(name, score, 1, 1) for name, score in zip("yabc", scores)]
    )
    assert (
        drift.detect_dataset_drift(distances_df, [], target="y").first().drift
        is verdict
    )

from collections import Counter

import numpy as np
import pytest

from tabloom.ml import neighbours
from tabloom.ml.features import OneHotFeatures
from tabloom.ml.neighbours import NeighbourClassifier
from tabloom.ml.scaling import Scaling
from tabloom.ml.store import load_model
from tests.support import assert_same_rows, collect_rows

SCHEMA = "id bigint, x double, y double, c string, label string"


def make_lattice_rows(seed, n_rows, categories):
    """Generate points on a coarse grid to force distance ties. A third of them are duplicates of one point."""
    rng = np.random.default_rng(seed)
    return [
        (
            int(id_),
            *((0.3, 0.3, "a") if id_ % 3 == 0 else (x / 10, y / 10, str(c))),
            str(label),
        )
        for id_, x, y, c, label in zip(
            rng.permutation(n_rows),
            rng.integers(0, 25, n_rows).tolist(),
            rng.integers(0, 25, n_rows).tolist(),
            rng.choice(categories, n_rows),
            rng.choice(["p", "q", "r"], n_rows),
        )
    ]


def fit(train_df, k=5):
    encoder = OneHotFeatures.fit(
        train_df, {"x": Scaling.NONE, "y": Scaling.NONE}, ["c"]
    )
    return NeighbourClassifier.fit(train_df, encoder, "id", "label", k)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"POINTS_PER_CELL": 100, "MAX_QUERIES_PER_TASK": 2},
        {"POINTS_PER_CELL": 300, "MAX_POINTS_PER_TASK": 80},
    ],
    ids=["one cell", "many cells", "sharded cells"],
)
def test_nearest_neighbours_match_brute_force(frame, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(neighbours, name, value)
    train = [*make_lattice_rows(1, 1_500, ["a", "b"]), (9_000, 1.0, 1.0, "rare", "p")]
    queries = [
        *make_lattice_rows(2, 150, ["a", "b", "rare", "unseen"]),
        (9_000, 50.0, -9.0, "a", "p"),
    ]
    predictions = collect_rows(
        fit(frame(SCHEMA, train)).predict_with_neighbours(frame(SCHEMA, queries))
    )
    assert len(predictions) == len(queries)
    for row in predictions:
        mismatch_penalty = 1 if row["c"] == "unseen" else 2
        nearest = sorted(
            (
                round(
                    (row["x"] - x) ** 2
                    + (row["y"] - y) ** 2
                    + mismatch_penalty * (row["c"] != c),
                    9,
                ),
                id_,
                label,
            )
            for id_, x, y, c, label in train
        )[:5]
        assert [nbr["id"] for nbr in row["neighbours"]] == [
            id_ for _, id_, _ in nearest
        ]
        assert [nbr["distance"] ** 2 for nbr in row["neighbours"]] == pytest.approx(
            [entry[0] for entry in nearest]
        )
        neg_votes, label = min(
            (-votes, label)
            for label, votes in Counter(label for *_, label in nearest).items()
        )
        assert (row["prediction"], row["probability"]) == (label, -neg_votes / 5)


def test_model_with_fewer_than_k_training_rows_predicts_and_reloads(spark, frame, out):
    df = frame(SCHEMA, [(1, 0.0, 0.0, "a", "q"), (2, 1.0, None, "a", "p")])
    model = fit(df)
    assert {
        (row.prediction, row.probability) for row in model.predict(df).collect()
    } == {("p", 0.5)}
    model.save(out)
    assert_same_rows(load_model(spark, out).predict(df), model.predict(df))
    assert model.predict(df.limit(0)).isEmpty()

"""Training and request scoring for cover-type classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.text import decode_labels
from tabloom.ml.features import OneHotFeatures
from tabloom.ml.learners import forest_classifier
from tabloom.ml.models import batch_score
from tabloom.ml.neighbours import NeighbourClassifier
from tabloom.ml.predictors import Predictor
from tabloom.ml.scaling import Scaling
from tabloom.ml.store import ModelStore, Run
from tabloom.ml.training import classification_set
from tabloom.ml.tuning import accuracy, grid_search_cv
from tabloom.operators.splits import Split, assign_stratified_folds, train_test_split
from tabloom.plans.cover.features import LABEL, as_sent
from tabloom.plans.jobs import job
from tabloom.schemas import PLOT_CATEGORIES, PLOT_NUMBERS
from tabloom.sources.requests import (
    RequestSchema,
    parse_records,
    read_requests,
    resolve_model,
    with_typed_fields,
)
from tabloom.sources.tables import read_table, create_local_df
from tabloom.workspace import materialize, resolve_output_folder

SEARCH_EXPERIMENT = "cover_search"
SERVING_EXPERIMENT = "cover_serving"
GRID = [
    forest_classifier(n_trees, max_depth)
    for max_depth in (1, 2, 3, 10)
    for n_trees in (10, 11)
]
DEFAULT_MODEL = "cover_forest"
SERVED_MODELS = {
    DEFAULT_MODEL: forest_classifier(10, max_depth=10),
    "cover_small": forest_classifier(10, max_depth=3),
}
# Maps each class code to its tree species.
COVER_NAMES = {
    1: "Spruce/Fir",
    2: "Lodgepole Pine",
    3: "Ponderosa Pine",
    4: "Cottonwood/Willow",
    5: "Aspen",
    6: "Douglas-fir",
    7: "Krummholz",
}
# In ten dimensions, a neighbour across a partition boundary is almost always much farther away than the boundary.
NEIGHBOUR_REACH = 0.5

COVER_REQUEST_SCHEMA = RequestSchema(
    text=tuple(map(as_sent, PLOT_CATEGORIES)),
    whole_numbers=tuple(map(as_sent, PLOT_NUMBERS)),
)


def fit_forest_encoder(plots: DataFrame) -> OneHotFeatures:
    """Fit a one-hot encoder for area and soil type, leaving numeric features unscaled. The label is not used."""
    return OneHotFeatures.fit(
        plots, dict.fromkeys(PLOT_NUMBERS, Scaling.NONE), PLOT_CATEGORIES
    )


def grid_search_forests(
    split: Split, key: str, store: ModelStore, round_id: int | None = None
) -> DataFrame:
    """Cross-validate and log each grid candidate, refit and register the best, and return one row per candidate."""
    train_with_folds = assign_stratified_folds(split.train, key, LABEL)
    with classification_set(
        train_with_folds,
        fit_forest_encoder(train_with_folds),
        key,
        LABEL,
        keep=["fold"],
    ) as training_set:
        search = grid_search_cv(training_set, GRID)
    test_accuracy = accuracy(search.model.predict(split.test), LABEL)

    runs, rows = [], []
    for index, (learner, score) in enumerate(zip(GRID, search.scores)):
        is_best = index == search.best
        test_metrics = {"test_accuracy": test_accuracy} if is_best else {}
        runs.append(
            Run(
                "forest",
                learner.params,
                {"cv_accuracy": score, **test_metrics},
                search.model if is_best else None,
            )
        )
        result = (score, is_best, test_accuracy if is_best else None)
        rows.append(
            (*learner.params.values(), split.train_rows, split.test_rows, *result)
        )
    store.record(SEARCH_EXPERIMENT, runs, round_id=round_id)
    return create_local_df(
        store.spark,
        rows,
        "max_depth int, n_trees int, train_rows bigint, test_rows bigint, cv_accuracy double, best boolean,"
        " test_accuracy double",
    )


@job
def cover_grid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tune a random forest by cross-validated grid search, then refit, evaluate and register the best model."""
    split = train_test_split(read_table(spark, data_dir, "forest_cover"), "id")
    return grid_search_forests(
        split, "id", ModelStore(spark, resolve_output_folder(spark, out_dir))
    )


def train_served_models(plots: DataFrame, store: ModelStore) -> None:
    """Fit the serving models on all plots and register them by name."""
    with classification_set(
        plots, fit_forest_encoder(plots), "id", LABEL
    ) as training_set:
        models = training_set.fit_all(SERVED_MODELS)
    runs = [
        Run(name, SERVED_MODELS[name].params, model=model)
        for name, model in models.items()
    ]
    store.record(SERVING_EXPERIMENT, runs)


def score_requests(requests: DataFrame, models: Mapping[str, Predictor]) -> DataFrame:
    """Score each valid request with the requested model and decode the predicted class to its name."""
    records = with_typed_fields(
        parse_records(requests, COVER_REQUEST_SCHEMA), COVER_REQUEST_SCHEMA
    )
    response_columns = ("request_id", "outcome", "model_used")
    routed = materialize(
        resolve_model(records, models, DEFAULT_MODEL).select(
            *response_columns, *PLOT_NUMBERS, *PLOT_CATEGORIES
        )
    )
    return batch_score(routed, models, "model_used").select(
        *response_columns,
        "prediction",
        "probability",
        decode_labels(col("prediction"), COVER_NAMES).alias("cover_name"),
    )


@job
def cover_score_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score cover-type requests with the stored random forests, training them first if the store has none."""
    store = ModelStore(spark, resolve_output_folder(spark, out_dir))
    if not store.has_runs(SERVING_EXPERIMENT):
        train_served_models(read_table(spark, data_dir, "forest_cover"), store)
    return score_requests(
        read_requests(spark, data_dir, "cover"),
        store.load(SERVING_EXPERIMENT, list(SERVED_MODELS)),
    )


@job
def cover_knn_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test plots with approximate k-nearest neighbours (k=5), returning one row per neighbour."""
    split = train_test_split(
        read_table(spark, data_dir, "forest_cover").select("id", *PLOT_NUMBERS, LABEL),
        "id",
    )
    encoder = OneHotFeatures.fit(
        split.train, dict.fromkeys(PLOT_NUMBERS, Scaling.MIN_MAX), categories=()
    )
    model = NeighbourClassifier.fit(
        split.train, encoder, "id", LABEL, reach=NEIGHBOUR_REACH
    )
    sorted_neighbours_expr = (
        "sort_array(transform(neighbours, one -> struct(one.distance, one.id)))"
    )
    return (
        model.predict_with_neighbours(split.test)
        .selectExpr(
            "id",
            f"{LABEL} AS actual",
            "prediction",
            f"posexplode({sorted_neighbours_expr}) AS (place, neighbour)",
        )
        .selectExpr(
            "id",
            "place + 1 AS rank",
            "neighbour.id AS neighbour_id",
            "neighbour.distance",
            "actual",
            "prediction",
        )
    )

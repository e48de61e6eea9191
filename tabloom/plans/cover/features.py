"""Feature selection, validation, scaling and sampling of forest plots for training and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabloom.functions.numbers import coerce_numeric
from tabloom.ml.feature_selection import select_k_best
from tabloom.ml.features import OneHotFeatures, scale_indicators
from tabloom.ml.scaling import Scalers, Scaling
from tabloom.ml.vocabulary import get_code_column_name
from tabloom.operators.contracts import SERVING, Contract, Feature, infer_contract
from tabloom.operators.profiling import compute_histograms, profile
from tabloom.operators.splits import (
    hash_split,
    sample_fraction,
    sample_per_slice,
    assign_stratified_folds,
    train_test_split,
)
from tabloom.operators.validation import (
    build_range_report,
    validate,
    validate_environments,
)
from tabloom.plans.jobs import job
from tabloom.schemas import PLOT_CATEGORIES, PLOT_NUMBERS, TABLES
from tabloom.session import run_concurrently
from tabloom.sources import files
from tabloom.sources.csv import scan_csv, sink_csv
from tabloom.sources.requests import parse_bodies, read_requests
from tabloom.sources.tables import read_table, replace_table
from tabloom.workspace import resolve_output_folder

LABEL = "cover_type"
# Inclusive (min, max) bounds for each curated feature.
ALLOWED_RANGES = {
    "hillshade_9am": (0, 255),
    "hillshade_noon": (0, 255),
    "slope": (0, 90),
    LABEL: (0, 6),
}
# Maps each serving feature to the suffix of its scaled column.
SERVED_FEATURES = {
    "elevation": "scaled_0_1",
    "slope": "scaled_0_1",
    "horizontal_distance_to_hydrology": "scaled_0_1",
    "vertical_distance_to_hydrology": "scaled_minmax",
    "horizontal_distance_to_roadways": "scaled_minmax",
    "hillshade_9am": "scaled_minmax",
    "hillshade_noon": "scaled_zscore",
    "horizontal_distance_to_fire_points": "scaled_zscore",
}
_SCALING_METHODS = {
    "scaled_0_1": Scaling.MIN_MAX,
    "scaled_minmax": Scaling.MIN_MAX,
    "scaled_zscore": Scaling.STANDARD,
}
EXAMPLE_SPLIT = {"train": 2, "eval": 1}
SERVING_SHARE = 0.2


def as_sent(name: str) -> str:
    """Convert a feature name to its request field name, e.g. ``hillshade_noon`` to ``Hillshade_Noon``."""
    return "_".join(word.capitalize() for word in name.split("_"))


def fit_scalers(train_df: DataFrame) -> Scalers:
    """Fit the scalers shared by training and serving. Missing values become 0 after scaling."""
    scaling_methods = {
        name: _SCALING_METHODS[suffix] for name, suffix in SERVED_FEATURES.items()
    }
    output_columns = {
        name: f"{name}_{suffix}" for name, suffix in SERVED_FEATURES.items()
    }
    return Scalers.fit(train_df, scaling_methods, output_columns, impute=False)


def curate(contract: Contract) -> Contract:
    """Add the known value ranges to the contract, and mark the label as categorical and absent in serving."""
    for name in ALLOWED_RANGES.keys() & {feature.name for feature in contract}:
        min_value, max_value = ALLOWED_RANGES[name]
        contract = contract.amend(name, min_value=min_value, max_value=max_value)
    return contract.amend(LABEL, categorical=True, not_in_environments=(SERVING,))


def build_serving_contract() -> Contract:
    """Build the curated contract for the serving features and the label without reading any data."""
    return curate(
        Contract(
            tuple(
                Feature(name, "INT", required=True)
                for name in (*SERVED_FEATURES, LABEL)
            )
        )
    )


@job
def cover_select_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the numeric features by how well they separate cover types, and export the top eight."""
    output_path = resolve_output_folder(spark, out_dir)
    plots = read_table(spark, data_dir, "forest_cover")
    ranking = select_k_best(plots, PLOT_NUMBERS, LABEL)
    selected = {row.feature for row in ranking.filter("selected").collect()}
    sink_csv(
        plots.select(*(name for name in PLOT_NUMBERS if name in selected), LABEL),
        f"{output_path}/selected_plots",
    )
    return ranking


@job
def cover_transform_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split plots into train and eval examples, then profile, validate and scale them using training statistics."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/plot_examples"
    plots = read_table(spark, data_dir, "forest_cover").select(
        "id", *SERVED_FEATURES, LABEL
    )
    examples = replace_table(
        hash_split(plots, "id", EXAMPLE_SPLIT), f"{output_path}/examples", ["split"]
    )
    features = examples.drop("id")
    train_df = features.filter("split = 'train'").drop("split")

    def profile_examples() -> DataFrame:
        return replace_table(
            profile(features, by=["split"], categorical=[LABEL]),
            f"{output_path}/statistics",
            ["split"],
        )

    def validate_examples() -> DataFrame:
        contract = curate(infer_contract(train_df))
        contract.save(spark, f"{output_path}/contract.json")
        return replace_table(
            validate(features, contract, by=["split"]),
            f"{output_path}/anomalies",
            ["split"],
        )

    def scale_examples() -> DataFrame:
        scalers = fit_scalers(train_df)
        scalers.save(spark, f"{output_path}/transform.json")
        scaled = scalers.transform(examples).select(
            "id", "split", *scalers.outputs, LABEL
        )
        return replace_table(scaled, f"{output_path}/transformed", ["split"])

    return run_concurrently(spark, profile_examples, validate_examples, scale_examples)[
        -1
    ]


@job
def cover_transform_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scale requests with the saved training transform, fitting and saving it first if it does not exist."""
    transform_path = (
        f"{resolve_output_folder(spark, out_dir)}/plot_examples/transform.json"
    )
    if not files.exists(spark, transform_path):
        examples = hash_split(
            read_table(spark, data_dir, "forest_cover"), "id", EXAMPLE_SPLIT
        )
        fit_scalers(examples.filter("split = 'train'")).save(spark, transform_path)
    scalers = Scalers.load(spark, transform_path)
    bodies = parse_bodies(read_requests(spark, data_dir, "cover")).filter(
        "fields IS NOT NULL"
    )
    features = bodies.withColumns(
        {name: coerce_numeric(col("fields")[as_sent(name)]) for name in SERVED_FEATURES}
    )
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in SERVED_FEATURES)
    return scalers.transform(features).selectExpr(
        "request_id", *scalers.outputs, f"{null_count_expr} AS missing_features"
    )


@job
def cover_serving_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export a deterministic 20% sample of the plots without the label, and validate the files as serving data."""
    output_path = resolve_output_folder(spark, out_dir)
    columns = {name: TABLES["forest_cover"][name] for name in ("id", *SERVED_FEATURES)}
    sample = sample_fraction(
        read_table(spark, data_dir, "forest_cover"), "id", SERVING_SHARE
    )
    sink_csv(sample.select(*columns), f"{output_path}/serving_plots")
    exported = scan_csv(spark, f"{output_path}/serving_plots", columns, multiline=False)
    replace_table(
        validate_environments(exported.drop("id"), build_serving_contract(), SERVING),
        f"{output_path}/serving_anomalies",
    )
    return exported


@job
def cover_range_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plots outside each curated range."""
    return build_range_report(
        read_table(spark, data_dir, "forest_cover"), build_serving_contract()
    )


@job
def cover_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width and quantile histograms for every numeric feature."""
    return compute_histograms(read_table(spark, data_dir, "forest_cover"), PLOT_NUMBERS)


@job
def cover_scale_uncentred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale numeric and one-hot features to unit standard deviation, without centring, to preserve sparsity."""
    split = train_test_split(read_table(spark, data_dir, "forest_cover"), "id")
    encoder = OneHotFeatures.fit(
        split.train, dict.fromkeys(PLOT_NUMBERS, Scaling.UNCENTRED), PLOT_CATEGORIES
    )
    indicators = scale_indicators(encoder.vocabulary, split.train_rows)
    return encoder.scalers.transform(indicators.encode(split.rows)).selectExpr(
        "id",
        "split",
        *(f"{scaler.output} AS {scaler.column}" for scaler in encoder.scalers.scalers),
        *(
            f"coalesce({get_code_column_name(name)}, 0) AS {name}_value"
            for name in PLOT_CATEGORIES
        ),
    )


@job
def cover_stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign plots to five cross-validation folds, stratified by cover type."""
    return assign_stratified_folds(
        read_table(spark, data_dir, "forest_cover").select("id", LABEL), "id", LABEL
    )


@job
def cover_slice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the plots into ten consecutive slices and randomly sample 10% of each."""
    return sample_per_slice(
        read_table(spark, data_dir, "forest_cover").select("id"), "id"
    )

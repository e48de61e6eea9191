"""Train/test splitting and feature preparation for the penguin dataset, fitted on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode

from tabloom.functions.numbers import coerce_numeric
from tabloom.ml.features import Features, OneHotFeatures
from tabloom.ml.scaling import Scaling
from tabloom.operators.cleaning import normalize_nulls
from tabloom.operators.joins import join_lookup
from tabloom.operators.splits import Split, train_test_split
from tabloom.plans.jobs import job
from tabloom.plans.penguins.loading import NULL_TOKENS, penguin_csv_load, typed_penguins
from tabloom.schemas import PENGUIN_CATEGORIES, PENGUIN_MEASUREMENTS
from tabloom.session import map_concurrently
from tabloom.sources.csv import scan_csv, sink_csv
from tabloom.sources.tables import read_table
from tabloom.workspace import materialize, resolve_output_folder

LABEL = "species"
SPLIT_SEED = 0


def split_penguins(spark: SparkSession, data_dir: str) -> Split:
    """Drop rows without a species label, cast the measurements to numeric, and hold out 20% for testing."""
    labelled = normalize_nulls(
        read_table(spark, data_dir, "penguins"), NULL_TOKENS
    ).filter(f"{LABEL} IS NOT NULL")
    typed = labelled.withColumns(
        {name: coerce_numeric(col(name)) for name in PENGUIN_MEASUREMENTS}
    )
    return train_test_split(typed, "id", seed=SPLIT_SEED)


def fit_features(train_df: DataFrame, scaling: Scaling) -> OneHotFeatures:
    """Fit an encoder that mean-imputes and scales measurements, and mode-imputes and one-hot encodes categories."""
    scaling_by_column = dict.fromkeys(PENGUIN_MEASUREMENTS, scaling)
    return OneHotFeatures.fit(
        train_df, scaling_by_column, PENGUIN_CATEGORIES, fill_with_mode=True
    )


@job
def penguin_impute_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute nulls with the mean or mode, min-max scale measurements and encode categories, fitted on training rows."""
    split = split_penguins(spark, data_dir)
    encoder = fit_features(split.train, Scaling.MIN_MAX)
    return _encode(split.rows, encoder).select(
        "id", "split", LABEL, *encoder.scalers.outputs, "indicators"
    )


def export_features(split: Split, output_path: str) -> tuple[OneHotFeatures, DataFrame]:
    """Fit and save the encoder, export each split's raw values, matrix and labels, and return the encoder and encoded rows."""
    if split.train_rows == 0:
        raise ValueError("No labelled penguins to fit features on")
    spark = split.rows.sparkSession
    fit_features(split.train, Scaling.STANDARD).save(f"{output_path}/fitted")
    encoder = Features.load(spark, f"{output_path}/fitted")
    encoded = materialize(_encode(split.rows, encoder))
    exports = {
        "original": encoded.select(
            "id", "split", *PENGUIN_MEASUREMENTS, *PENGUIN_CATEGORIES
        ),
        "encoded": encoder.matrix(encoded, keep=["id", "split"]),
        "labels": encoded.select("id", "split", LABEL),
    }
    map_concurrently(
        spark,
        lambda name: sink_csv(exports[name], f"{output_path}/{name}", ["split"]),
        exports,
    )
    return encoder, encoded


@job
def penguin_prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Standardise and encode the penguin features, save the fitted encoder, and export each split as CSV."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/penguin_features"
    encoder, encoded = export_features(split_penguins(spark, data_dir), output_path)
    return encoded.select("id", "split", LABEL, *encoder.scalers.outputs, "indicators")


@job
def penguin_matrix_export(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Reload penguin CSV files, export numeric train/test matrices with labels, and read them back in long format."""
    output_path = f"{resolve_output_folder(spark, out_dir)}/penguin_matrices"
    typed_penguins(spark, output_path).clear()
    penguins = (
        penguin_csv_load(spark, csv_path, output_path)
        .drop("id")
        .withColumnRenamed("source_id", "id")
    )
    encoder, _ = export_features(
        train_test_split(penguins.dropna(subset=LABEL), "id", seed=SPLIT_SEED),
        output_path,
    )

    feature_columns = [str(position) for position in range(encoder.width)]
    matrix_schema = {"id": "bigint", **dict.fromkeys(feature_columns, "double")}
    matrices = scan_csv(spark, f"{output_path}/encoded", matrix_schema, multiline=False)
    labels = scan_csv(spark, f"{output_path}/labels", {"id": "bigint", LABEL: "string"})
    exploded = matrices.join(labels, ["id", "split"]).select(
        "id",
        "split",
        LABEL,
        posexplode(array(*feature_columns)).alias("position", "value"),
    )
    with_feature_names = join_lookup(exploded, encoder.slot_names(), ["position"])
    return with_feature_names.select(
        "id", "position", "split", LABEL, "feature", "value"
    )


def _encode(df: DataFrame, encoder: OneHotFeatures) -> DataFrame:
    return encoder.transform(df).withColumn("indicators", encoder.active_names())

"""Register fitted models of any type by name, along with their input schemas, and route scoring requests to them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from tabloom.functions.sql import literal, quote
from tabloom.ml.predictors import (
    PandasModel,
    Predictor,
    TransformerModel,
    get_model_class_path,
)
from tabloom.ml.store import UNSTAGED, ModelStore, Run, load_model, save_model
from tabloom.operators.selection import PRODUCTION
from tabloom.session import map_concurrently
from tabloom.sources import files
from tabloom.sources.requests import RequestSchema, parse_records
from tabloom.sources.tables import union_all
from tabloom.workspace import materialize, spread

EXPERIMENT = "registered_models"


@dataclass(frozen=True)
class ServedModel:
    """A model with its request schema. ``columns`` maps each request field to a model input column."""

    model: Predictor
    request: RequestSchema
    columns: Mapping[str, str]

    def predict(self, df: DataFrame) -> DataFrame:
        return self.model.predict(df)

    def answer(self, requests_df: DataFrame, key_column: str) -> DataFrame:
        """Return each request's unique key, its validation ``errors`` and, if there are none, the model's prediction.

        The model receives only its input columns from valid requests, with numeric fields cast to double. Requests
        that it drops or cannot score get the error ``refused``.
        """
        casts_sql = ", ".join(
            f"try_cast(fields[{literal(name)}] AS {'string' if name in self.request.text else 'double'})"
            f" AS {quote(self.columns[name])}"
            for name in self.request.names
        )
        parsed_df = parse_records(
            spread(
                requests_df.selectExpr(f"{quote(key_column)} AS _key", "body"), "_key"
            ),
            self.request,
        )
        records_df = materialize(
            parsed_df.selectExpr(
                "_key", "errors", f"if(valid, struct({casts_sql}), NULL) AS inputs"
            )
        )
        model = (
            self.model.skipping_bad_rows()
            if hasattr(self.model, "skipping_bad_rows")
            else self.model
        )
        scored_df = model.predict(
            records_df.filter("inputs IS NOT NULL").select("_key", "inputs.*")
        )
        probability_sql = (
            "nanvl(probability, NULL)"
            if "probability" in scored_df.columns
            else "double(NULL)"
        )
        predictions_df = scored_df.selectExpr(
            "_key", "prediction", f"{probability_sql} AS probability"
        )
        return records_df.join(predictions_df, "_key", "left").selectExpr(
            f"_key AS {quote(key_column)}",
            "if(size(errors) = 0 AND prediction IS NULL, array('refused'), errors) AS errors",
            "prediction",
            "probability",
        )

    def save(self, path: str) -> None:
        spark = SparkSession.active()
        save_model(spark, self.model, f"{path}/model")
        metadata = {
            "kind": get_model_class_path(self),
            "request": asdict(self.request),
            "columns": dict(self.columns),
        }
        files.write_document(spark, f"{path}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ServedModel:
        metadata = files.read_json(spark, f"{path}/model.json")
        return cls(
            load_model(spark, f"{path}/model"),
            RequestSchema(**metadata["request"]),
            metadata["columns"],
        )


class ModelRegistry:
    """Manages named models in an output directory. All state is read from storage, so any job can serve them."""

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self.spark = spark
        self.store = ModelStore(spark, out_dir)

    def register(
        self,
        name: str,
        model: Predictor | Transformer | Any,
        request_schema: RequestSchema,
        stage: str = UNSTAGED,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        """Save a fitted model as the next version of ``name``. A new production version supersedes the current one.

        The model can be a :class:`Predictor`, a ``pyspark.ml`` transformer, or any object that predicts on pandas
        DataFrames. ``columns`` maps request fields to model input columns where their names differ.
        """
        columns = {field: field for field in request_schema.names} | dict(columns or {})
        if isinstance(model, Transformer):
            model = TransformerModel(model)
        elif not hasattr(model, "predict"):
            raise TypeError(
                f"A {type(model).__name__} can neither transform nor predict; is it fitted?"
            )
        elif not isinstance(model, Predictor):
            model = PandasModel(model, list(columns.values()))
        run = Run(
            name,
            {"kind": get_model_class_path(model)},
            model=ServedModel(model, request_schema, columns),
            stage=stage,
        )
        self.store.record(
            EXPERIMENT,
            [run],
            promote=name if stage == PRODUCTION else None,
            archive_rivals=False,
        )

    def set_stage(self, name: str, version: int, stage: str) -> None:
        self.store.set_stage(EXPERIMENT, name, version, stage)

    def versions(self) -> DataFrame:
        """Return the ``model_name``, ``version`` and ``stage`` of every registered model version."""
        return self.store.runs(EXPERIMENT).select("model_name", "version", "stage")

    def load(self, name: str) -> ServedModel:
        """Load a model's production version, falling back to its latest version."""
        return self.store.load(EXPERIMENT, [name])[name]

    def serve(
        self, requests_df: DataFrame, key_column: str, model_column: str
    ) -> DataFrame:
        """Score each request's ``body`` with the production version of the model named in ``model_column``.

        Returns the unique key, the model name, the ``outcome`` (unknown_model, invalid or scored), the ``errors`` and,
        if scored, ``version``, ``prediction`` and ``probability``. Predictions are doubles if all requested models
        return numbers, and strings otherwise. Only requested models are loaded, and each reads only its own requests.
        """
        name_col = col(quote(model_column))
        names_df = requests_df.select(name_col.alias("model_name")).distinct()
        runs = (
            self.store.in_production(EXPERIMENT)
            .join(names_df, "model_name", "left_semi")
            .collect()
        )
        response_dfs = map_concurrently(
            self.spark,
            lambda run: self.store.load_run(run).answer(
                requests_df.filter(name_col == run.model_name), key_column
            ),
            runs,
        )
        all_numeric = all(
            isinstance(df.schema["prediction"].dataType, NumericType)
            for df in response_dfs
        )
        prediction_type = "double" if all_numeric else "string"
        unmatched_df = requests_df.filter(
            name_col.isNull() | ~name_col.isin([run.model_name for run in runs])
        ).selectExpr(
            quote(key_column),
            quote(model_column),
            "'unknown_model' AS outcome",
            "int(NULL) AS version",
            f"{prediction_type}(NULL) AS prediction",
            "double(NULL) AS probability",
            "cast(array() AS array<string>) AS errors",
        )
        matched_dfs = (
            df.withColumn(
                "prediction", col("prediction").cast(prediction_type)
            ).selectExpr(
                "*",
                f"{literal(run.model_name)} AS {quote(model_column)}",
                "if(size(errors) = 0, 'scored', 'invalid') AS outcome",
                f"if(size(errors) = 0, {run.version}, NULL) AS version",
            )
            for run, df in zip(runs, response_dfs)
        )
        return union_all([unmatched_df, *matched_dfs])

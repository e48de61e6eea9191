import json
from dataclasses import dataclass

import pytest
from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, lit

from tabloom.ml.models import batch_score
from tabloom.ml.predictors import TransformerModel
from tabloom.ml.registry import ModelRegistry
from tabloom.ml.store import STAGING, ModelStore, Run
from tabloom.operators.selection import PRODUCTION
from tabloom.session import map_concurrently
from tabloom.sources import files
from tabloom.sources.requests import RequestSchema
from tests.support import column

REQUEST_SCHEMA = RequestSchema(text=["Colour"], numerals=["size"])


class DoublingTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    def _transform(self, df):
        return df.withColumn("prediction", 2 * col("size"))


@dataclass
class ConstantModel:
    value: float

    def predict(self, df):
        return df.withColumn("prediction", lit(self.value))

    def save(self, path):
        files.write_document(SparkSession.active(), f"{path}/value.json", self.value)

    @classmethod
    def load(cls, spark, path):
        return cls(files.read_json(spark, f"{path}/value.json"))


@pytest.fixture
def ask(spark, frame, out):
    """Return a function that serves (name, body) requests from a new registry instance on the output directory."""

    def send_requests(*requests):
        rows = [
            (request_id, name, json.dumps(body))
            for request_id, (name, body) in enumerate(requests)
        ]
        responses_df = ModelRegistry(spark, out).serve(
            frame("id int, `for` string, body string", rows), "id", "for"
        )
        return [tuple(row)[2:] for row in sorted(responses_df.collect())]

    return send_requests


def test_custom_pipeline_predictions_are_unchanged_after_reload(spark, out, ask):
    df = spark.range(40).selectExpr(
        "id", "if(id % 2 = 0, 'red', 'blue') AS colour", "id % 4 + 0D AS size"
    )
    indexer = StringIndexer(inputCol="colour", outputCol="code")
    preprocessing = Pipeline(
        stages=[
            indexer,
            VectorAssembler(inputCols=["code", "size"], outputCol="features"),
        ]
    )
    labelled_df = df.withColumn("label", expr("double(id % 2 = 0 OR id = 1)"))
    model = Pipeline(stages=[preprocessing, DecisionTreeClassifier(maxDepth=1)]).fit(
        labelled_df
    )
    ModelRegistry(spark, out).register(
        "a/b*",
        TransformerModel(model, [7, 9]),
        REQUEST_SCHEMA,
        PRODUCTION,
        {"Colour": "colour"},
    )

    bodies = [{"Colour": colour, "size": 1} for colour in ("red", "blue", "green")] + [
        {"colour": "red", "size": "x"}
    ]
    assert ask(
        *(("a/b*", body) for body in bodies), ("A/B*", bodies[0]), (None, None)
    ) == [
        ("scored", 1, 9.0, 1.0, []),
        ("scored", 1, 7.0, 0.95, []),
        ("invalid", None, None, None, ["refused"]),
        ("invalid", None, None, None, ["missing:Colour", "type:size"]),
        *[("unknown_model", None, None, None, [])] * 2,
    ]
    scored_df = batch_score(df.withColumn("asked", lit("own")), {"own": model}, "asked")
    assert column(scored_df, "prediction") == column(
        model.transform(df).select("id", "prediction"), "prediction"
    )


def test_registry_supports_custom_model_types(spark, out, ask):
    class ReciprocalModel:
        def predict(self, pdf):
            return [1 / size for size in pdf["size"].tolist()]

    models = {
        "python stage": PipelineModel([DoublingTransformer()]),
        "pandas": ReciprocalModel(),
        "own class": ConstantModel(0.5),
    }
    for name, model in models.items():
        ModelRegistry(spark, out).register(name, model, REQUEST_SCHEMA, PRODUCTION)
    sizes = [4, 0, *[4] * 30]
    requests = [
        (name, {"Colour": "", "size": size}) for name in models for size in sizes
    ]
    assert [response[2] for response in ask(*requests)] == [
        8,
        0,
        *[8] * 30,
        0.25,
        None,
        *[0.25] * 30,
        *[0.5] * 32,
    ]
    with pytest.raises(TypeError, match="is it fitted"):
        ModelRegistry(spark, out).register("unfitted", Pipeline(), REQUEST_SCHEMA)


def test_only_production_version_is_served(spark, out, ask):
    registry = ModelRegistry(spark, out)
    request = ("m", {"Colour": "", "size": 1})
    registry.register("m", ConstantModel(1.0), REQUEST_SCHEMA, STAGING)
    assert ask(request)[0][0] == "unknown_model"
    registry.register("m", ConstantModel(2.0), REQUEST_SCHEMA, PRODUCTION)
    assert ask(request)[0][:3] == ("scored", 2, 2.0)
    registry.set_stage("m", 1, PRODUCTION)
    assert ask(request)[0][:3] == ("scored", 1, 1.0) and registry.load(
        "m"
    ).model == ConstantModel(1.0)
    assert column(registry.versions(), "stage", "version") == ["Production", "Archived"]
    with pytest.raises(LookupError):
        registry.set_stage("m", 3, STAGING)


def test_concurrent_writes_get_unique_versions_and_are_idempotent_per_round(spark, out):
    def record_round(round_id):
        ModelStore(spark, out).record(
            "e", [Run("m", model=ConstantModel(1.0))], round_id=round_id
        )

    map_concurrently(spark, record_round, [1, 2, 3, 3])
    assert column(ModelStore(spark, out).runs("e"), "version", "run_id") == [1, 2, 3]

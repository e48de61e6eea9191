"""End-to-end forest-cover data preparation pipeline, with lineage tracking for every stored artifact."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, sort_array

from tabloom.functions.sql import map_literal
from tabloom.ml.feature_selection import select_k_best
from tabloom.ml.scaling import Scalers, Scaling
from tabloom.operators.contracts import (
    SERVING,
    TRAINING,
    Contract,
    contract_from_statistics,
)
from tabloom.operators.lineage import find_ancestors
from tabloom.operators.profiling import profile
from tabloom.operators.splits import hash_split, sample_fraction
from tabloom.operators.statistics import moments
from tabloom.operators.validation import validate
from tabloom.plans.cover.features import EXAMPLE_SPLIT, LABEL, SERVING_SHARE, curate
from tabloom.plans.jobs import job
from tabloom.plans.recording import Artifact, LineageLog
from tabloom.plans.stages import Progress
from tabloom.schemas import PLOT_NUMBERS, TABLES, to_ddl
from tabloom.sources import files
from tabloom.sources.csv import scan_csv, sink_csv
from tabloom.sources.tables import read_table, union_all, write_if_absent
from tabloom.workspace import resolve_output_folder

# The last N selected features are standardised to z-scores; the rest are min-max scaled to their training range.
STANDARDISED_FEATURES = 2
ARTIFACT_TYPES = {
    "plots": "DataSet",
    "selected": "DataSet",
    "examples": "Examples",
    "serving_examples": "Examples",
    "statistics": "Statistics",
    "inferred_contract": "Schema",
    "curated_contract": "Schema",
    "anomalies": "Anomalies",
    "transform": "Transform",
    "transformed": "Examples",
    "serving_transformed": "Examples",
}
# Steps in execution order, each mapped to its (input, output) artifacts.
STEPS = {
    "import_plots": ((), ("plots",)),
    "select": (("plots",), ("selected",)),
    "split": (("selected",), ("examples", "serving_examples")),
    "describe": (("examples", "serving_examples"), ("statistics",)),
    "infer": (("statistics",), ("inferred_contract",)),
    "curate": (("inferred_contract",), ("curated_contract",)),
    "validate": (("examples", "serving_examples", "curated_contract"), ("anomalies",)),
    "fit": (("examples", "curated_contract"), ("transform",)),
    "transform": (
        ("examples", "serving_examples", "transform"),
        ("transformed", "serving_transformed"),
    ),
}
_IDS_PER_RUN = 100


class PreparationRun:
    """A single pipeline run with its own output folder. Outputs are written only once, so steps are idempotent."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.lineage = LineageLog(spark, f"{out_dir}/lineage")
        self.progress = Progress(spark, f"{out_dir}/preparations")
        self.name = self.progress.resume_or_start(list(STEPS)[-1])
        self.folder = f"{out_dir}/preparations/{self.name}"

    def run(self) -> DataFrame:
        self.progress.run(
            self.name,
            [self._recorded(step_index, step) for step_index, step in enumerate(STEPS)],
        )
        return self.report()

    def path(self, name: str) -> str:
        if name == "plots":
            return files.to_absolute_uri(
                self.spark, f"{self.data_dir}/forest_cover.parquet"
            )
        return f"{self.folder}/{name}"

    def artifact(self, name: str) -> Artifact:
        artifact_id = _IDS_PER_RUN * int(self.name) + list(ARTIFACT_TYPES).index(name)
        return Artifact(artifact_id, ARTIFACT_TYPES[name], self.path(name), name)

    def import_plots(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "forest_cover")

    def select(self) -> None:
        if files.exists(self.spark, self.path("selected")):
            return
        plots = self.import_plots()
        top_features = {
            row.feature
            for row in select_k_best(plots, PLOT_NUMBERS, LABEL)
            .filter("selected")
            .collect()
        }
        columns = {
            name: dtype
            for name, dtype in TABLES["forest_cover"].items()
            if name in (*top_features, "id", LABEL)
        }
        with files.publishing(self.spark, self.path("selected")) as staging_path:
            sink_csv(plots.select(*columns), staging_path)
            files.write_document(self.spark, f"{staging_path}/_columns.json", columns)

    def split(self) -> None:
        selected = scan_csv(
            self.spark, self.path("selected"), self._columns(), multiline=False
        )
        examples = write_if_absent(
            hash_split(selected, "id", EXAMPLE_SPLIT), self.path("examples"), ["split"]
        )
        serving_df = (
            sample_fraction(examples, "id", SERVING_SHARE)
            .drop(LABEL)
            .withColumn("split", lit("serving"))
        )
        write_if_absent(serving_df, self.path("serving_examples"), ["split"])

    def describe(self) -> None:
        profiles = (
            profile(df.drop("id"), by=["split"])
            for df in self._rows("examples").values()
        )
        write_if_absent(union_all(profiles), self.path("statistics"))

    def infer(self) -> None:
        statistics = self.spark.read.parquet(self.path("statistics")).filter(
            "split = 'train'"
        )
        schema = self._rows("examples")[TRAINING].drop("id", "split").schema
        contract_from_statistics(statistics, schema).save(
            self.spark, self.path("inferred_contract")
        )

    def curate(self) -> None:
        inferred = Contract.load(self.spark, self.path("inferred_contract"))
        curate(inferred).save(self.spark, self.path("curated_contract"))

    def validate(self) -> None:
        contract = Contract.load(self.spark, self.path("curated_contract"))
        anomalies = (
            validate(df.drop("id"), contract.for_environment(environment), by=["split"])
            for environment, df in self._rows("examples").items()
        )
        write_if_absent(union_all(anomalies), self.path("anomalies"))

    def fit(self) -> None:
        contract = Contract.load(self.spark, self.path("curated_contract"))
        numeric_columns = [
            feature.name for feature in contract if not feature.categorical
        ]
        zscore_columns = numeric_columns[-STANDARDISED_FEATURES:]
        scaling_methods = {
            name: Scaling.STANDARD if name in zscore_columns else Scaling.MIN_MAX
            for name in numeric_columns
        }
        train_df = self._rows("examples")[TRAINING].filter("split = 'train'")
        Scalers.fit(train_df, scaling_methods, impute=False).save(
            self.spark, self.path("transform")
        )

    def transform(self) -> None:
        scalers = Scalers.load(self.spark, self.path("transform"))
        scaled_columns = {
            scaler.column: col(scaler.output) for scaler in scalers.scalers
        }
        for name, df in zip(
            ("transformed", "serving_transformed"), self._rows("examples").values()
        ):
            write_if_absent(
                scalers.transform(df).withColumns(scaled_columns).select(df.columns),
                self.path(name),
                ["split"],
            )

    def report(self) -> DataFrame:
        """Summarise the stored artifacts and their lineage, with one row per split and column."""
        join_keys = ["split", "feature"]
        scaled_stats = union_all(
            moments(df, df.drop("id", "split").columns, ["split"])
            for df in self._rows("transformed").values()
        )
        raw_stats = self.spark.read.parquet(self.path("statistics")).selectExpr(
            *join_keys, "mean AS raw_mean"
        )
        range_anomalies = self.spark.read.parquet(self.path("anomalies")).filter(
            "anomaly = 'out_of_range'"
        )
        return (
            scaled_stats.withColumnRenamed("column_name", "feature")
            .join(raw_stats, join_keys)
            .join(range_anomalies, join_keys, "left")
            .selectExpr(
                *join_keys,
                "row_count",
                "raw_mean",
                "coalesce(bad_rows, 0) AS bad_rows",
                "min_value AS scaled_min",
                "mean AS scaled_mean",
                "max_value AS scaled_max",
                f"{map_literal(self._upstream_types())}[split = 'serving'] AS upstream_types",
            )
        )

    def _upstream_types(self) -> dict[bool, list[str]]:
        """Return each transformed dataset's upstream artifact types, keyed by whether it is the serving dataset."""
        is_serving = {
            self.artifact("transformed").id: False,
            self.artifact("serving_transformed").id: True,
        }
        artifacts = self.lineage.artifacts()
        ancestors = find_ancestors(
            self.lineage.events(), artifacts.filter(col("id").isin(*is_serving))
        )
        upstream_artifacts = ancestors.join(
            artifacts.withColumnRenamed("id", "artifact_id"), "artifact_id"
        )
        types_by_target = upstream_artifacts.groupBy("target_id").agg(
            sort_array(collect_set("type_name"))
        )
        return {
            is_serving[target_id]: type_names
            for target_id, type_names in types_by_target.collect()
        }

    def _recorded(self, step_index: int, step: str) -> Callable[[], None]:
        @wraps(getattr(self, step))
        def run_and_record() -> None:
            getattr(self, step)()
            inputs, outputs = (
                [self.artifact(name) for name in names] for names in STEPS[step]
            )
            self.lineage.record(
                _IDS_PER_RUN * int(self.name) + step_index, step, inputs, outputs
            )

        return run_and_record

    def _columns(self) -> dict[str, str]:
        return files.read_json(self.spark, f"{self.path('selected')}/_columns.json")

    def _rows(self, name: str) -> dict[str, DataFrame]:
        """Read the stored ``examples`` or ``transformed`` datasets, keyed by environment."""
        columns = self._columns() | {"split": "string"}
        if name == "transformed":
            columns |= {
                feature: "double" for feature in columns if feature in PLOT_NUMBERS
            }
        reader = self.spark.read.schema(to_ddl(columns))
        serving_df = reader.parquet(self.path(f"serving_{name}")).drop(LABEL)
        return {TRAINING: reader.parquet(self.path(name)), SERVING: serving_df}


@job
def cover_preparation_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Select, split, profile, validate and transform the plots, recording lineage. Resumes an interrupted run."""
    return PreparationRun(spark, data_dir, resolve_output_folder(spark, out_dir)).run()

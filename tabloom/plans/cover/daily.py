"""Daily forest-cover pipeline: truncate the table, ingest the feed, then tune and register a random forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import concat_ws, lit

from tabloom.functions.sql import literal
from tabloom.ml.store import ModelStore
from tabloom.operators.splits import Split, train_test_split
from tabloom.plans.cover.features import LABEL
from tabloom.plans.cover.ingestion import plot_feed
from tabloom.plans.cover.models import SEARCH_EXPERIMENT, grid_search_forests
from tabloom.plans.jobs import job
from tabloom.plans.stages import Progress
from tabloom.sources.tables import read_table
from tabloom.workspace import resolve_output_folder

# One row per cross-validation fold.
MIN_TRAIN_ROWS = 5


class DailyCoverRun:
    """A single daily run. The run name is also the model store round ID, so its models are registered only once."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self.feed = plot_feed(spark, f"{out_dir}/cover_day")
        self.store = ModelStore(spark, out_dir)
        self.progress = Progress(spark, f"{out_dir}/cover_day/runs")
        self.name = self.progress.resume_or_start(self.train.__name__)

    def run(self) -> DataFrame:
        self.progress.run(self.name, (self.empty, self.load, self.train))
        return self.predictions()

    def empty(self) -> None:
        self.feed.clear()

    def load(self) -> None:
        self.feed.ingest(
            read_table(self.spark, self.data_dir, "feed_batches"), delivery=0
        )

    def train(self) -> None:
        split = self._split()
        if split.train_rows >= MIN_TRAIN_ROWS and self._registered() is None:
            grid_search_forests(split, "record", self.store, round_id=int(self.name))

    def predictions(self) -> DataFrame:
        """Return all stored records, with the registered model's predictions for the test split."""
        records = self._split().rows
        run = self._registered()
        scored = (
            self.store.load_run(run).predict(records)
            if run
            else records.withColumn("prediction", lit(None))
        )
        run_metadata = run.params | run.metrics if run else {}
        return scored.selectExpr(
            "envelope_id",
            "position",
            "split",
            f"{LABEL} AS actual",
            "int(if(split = 'test', prediction, NULL)) AS prediction",
            *(
                f"int({literal(run_metadata.get(name))}) AS {name}"
                for name in ("max_depth", "n_trees")
            ),
            f"double({literal(run_metadata.get('test_accuracy'))}) AS test_accuracy",
        )

    def _split(self) -> Split:
        """Split on envelope ID and position, which, unlike the serial ID, are stable across loads."""
        records = self.feed.table.read().withColumn(
            "record", concat_ws(":", "envelope_id", "position")
        )
        return train_test_split(records, "record")

    def _registered(self) -> Row | None:
        return (
            self.store.round(SEARCH_EXPERIMENT, int(self.name))
            .filter("version IS NOT NULL")
            .first()
        )


@job
def cover_daily_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload the plots from the feed, then tune and register a random forest. Resumes an interrupted run."""
    return DailyCoverRun(spark, data_dir, resolve_output_folder(spark, out_dir)).run()

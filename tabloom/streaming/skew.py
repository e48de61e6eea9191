"""Monitor categorical distribution skew between a stream and a fixed baseline, per period."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tabloom.operators.ordering import number_rows
from tabloom.operators.statistics import value_counts, with_value_share
from tabloom.sources import files
from tabloom.sources.keyed import KeyedTable
from tabloom.sources.tables import replace_table, union_all
from tabloom.streaming.runner import run_stream
from tabloom.workspace import materialize


def monitor_skew(
    stream: DataFrame,
    baseline: DataFrame,
    columns: Sequence[str],
    period: str,
    folder: str,
) -> DataFrame:
    """Track cumulative ``observations`` and L-infinity ``distance`` from the baseline for each period and column.

    Each micro-batch reads and rescores only the periods it affects. It writes their cumulative value counts as one
    snapshot, along with an index mapping each period to the batch that holds its latest counts.
    """
    spark = stream.sparkSession
    keys = {period: dict(stream.dtypes)[period], "column_name": "string"}
    results = KeyedTable(
        spark,
        f"{folder}/table",
        keys | {"observations": "bigint", "distance": "double"},
        list(keys),
    )
    baseline_freqs = rank_value_frequencies(baseline, columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            value_counts(batch_df, columns, by=[period]).dropna(
                subset=[period, "value"]
            )
        )
        period_key = col(period).cast("string")
        affected_periods = [
            row[0] for row in batch_counts.select(period_key).distinct().collect()
        ]
        batch_by_period = (
            files.read_json(spark, f"{folder}/holders/{batch_id - 1}.json")
            if batch_id
            else {}
        )
        reader = batch_df.sparkSession.read.schema(batch_counts.schema)
        prev_counts = (
            reader.parquet(f"{folder}/counts/{prev_batch_id}").filter(
                period_key.isin(*periods)
            )
            for prev_batch_id, periods in groupby(
                sorted(
                    batch_by_period.keys() & affected_periods, key=batch_by_period.get
                ),
                batch_by_period.get,
            )
        )
        merged_counts = (
            union_all([batch_counts, *prev_counts])
            .groupBy(*keys, "value")
            .agg(F.sum("row_count").alias("row_count"))
        )
        counts = replace_table(
            merged_counts, f"{folder}/counts/{batch_id}", partition_by=[period]
        )
        files.write_document(
            spark,
            f"{folder}/holders/{batch_id}.json",
            batch_by_period | dict.fromkeys(affected_periods, batch_id),
        )
        results.merge(
            compute_l_infinity_distance(counts, baseline_freqs, period), batch_id
        )

    run_stream(stream, f"{folder}/checkpoint", process_batch)
    return results.read()


def rank_value_frequencies(baseline: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each baseline value's ``share`` and a consecutive ``rank``, ordered by column and descending frequency."""
    frequencies = (
        with_value_share(value_counts(baseline, columns))
        .filter("value IS NOT NULL")
        .drop("row_count")
    )
    return number_rows(
        frequencies, "rank", ["column_name", desc("share"), "value"]
    ).rows


def compute_l_infinity_distance(
    counts: DataFrame, baseline_freqs: DataFrame, period: str
) -> DataFrame:
    """Compute the maximum absolute difference from the baseline's relative frequencies, per period and column.

    ``baseline_freqs`` comes from :func:`rank_value_frequencies`. Among baseline values missing from a period, only
    the most frequent can produce the maximum. It either ranks first in its column or directly follows a value
    observed in the period, so it can be found without cross joining periods and baseline values.
    """
    keys = [period, "column_name"]
    observed_df = materialize(
        counts.groupBy(*keys, "value")
        .agg(F.sum("row_count").alias("row_count"))
        .join(baseline_freqs, ["column_name", "value"], "left")
    )
    totals = observed_df.groupBy(keys).agg(F.sum("row_count").alias("observations"))
    min_ranks = totals.join(
        baseline_freqs.groupBy("column_name").agg(F.min("rank").alias("rank")),
        "column_name",
    )
    missing_df = (
        min_ranks.select(*keys, "rank")
        .union(observed_df.selectExpr(*keys, "rank + 1"))
        .join(observed_df, [*keys, "rank"], "left_anti")
        .join(baseline_freqs, ["column_name", "rank"])
    )
    return (
        observed_df.selectExpr(*keys, "row_count", "coalesce(share, 0) AS share")
        .union(missing_df.selectExpr(*keys, "0", "share"))
        .join(totals, keys)
        .groupBy(*keys, "observations")
        .agg(expr("max(abs(row_count / observations - share)) AS distance"))
    )

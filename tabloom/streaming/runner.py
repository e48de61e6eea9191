"""Run a streaming query until all available data has been processed.

The checkpoint stores offsets and any state, so each run resumes where the previous one ended.
Spark may replay the micro-batch that was in progress when the query stopped. Handlers therefore key their
writes by batch ID, which makes replays idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tabloom.session import scoped_default_settings
from tabloom.sources.keyed import KeyedTable

# Use RocksDB to keep unbounded state, such as every ID seen, on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame,
    checkpoint: str,
    batch_handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each available micro-batch and its batch ID."""
    spark = stream.sparkSession
    writer = (
        stream.writeStream.foreachBatch(batch_handler)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with scoped_default_settings(spark, STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint)
        try:
            query.awaitTermination()
        finally:
            query.stop()


def upsert_stream(
    aggregated_df: DataFrame, output_dir: str, keys: Sequence[str]
) -> KeyedTable:
    """Upsert the updated rows from each micro-batch of a streaming aggregation into a keyed table."""
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output_dir}/table",
        dict(aggregated_df.dtypes),
        keys,
    )
    run_stream(aggregated_df, f"{output_dir}/checkpoint", table.merge, "update")
    return table

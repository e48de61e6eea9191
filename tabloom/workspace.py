"""Checkpointing and caching helpers that keep intermediate results recoverable after executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tabloom.session import is_local_mode
from tabloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory, which must be accessible to all executors.

    Falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tabloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return ``out_dir`` as an absolute URI, or a unique path in shared storage if it is not set."""
    if out_dir:
        return files.to_absolute_uri(spark, out_dir)
    return f"{get_shared_folder(spark)}/tabloom-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_iteration(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with :func:`materialize` and reset its size estimate, for use in iterative joins.

    A checkpoint preserves Spark's size estimate, and a join multiplies the estimates of its inputs. When both derive
    from the previous iteration, the estimate's digit count grows exponentially until the driver runs out of memory.
    """
    spark = df.sparkSession
    return materialize(
        DataFrame(
            spark._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema()), spark
        )
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` statement. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a scan to the default parallelism before expensive per-row processing.

    A scan that already has enough partitions is returned unchanged, so large inputs are never shuffled here.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism, partition_key)

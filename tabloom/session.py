"""Spark session setup, scoped settings and concurrent job submission."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

JOB_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile methods above this size, so a stage over dozens of columns would run interpreted.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
PARTITIONS_PER_CORE = 4
MIN_CLUSTER_PARTITIONS = 200
CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for tabloom jobs. The jobs also run on any existing session."""
    builder = SparkSession.builder.appName("tabloom").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply job settings that are not already set. They are not restored, because results are evaluated lazily."""
    for name, value in _get_unset_settings(spark, get_job_settings(spark)).items():
        spark.conf.set(name, value)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_job_settings(spark: SparkSession) -> dict[str, str]:
    """Return ``JOB_SETTINGS`` with shuffle partitions scaled to the core count instead of the default 200."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = (
        cores
        if is_local_mode(spark)
        else max(PARTITIONS_PER_CORE * cores, MIN_CLUSTER_PARTITIONS)
    )
    return JOB_SETTINGS | {"spark.sql.shuffle.partitions": str(shuffle_partitions)}


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def scoped_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`scoped_settings`, but apply only the settings that are not already set on the session."""
    return scoped_settings(spark, _get_unset_settings(spark, settings))


def _get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action for each item concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrap each action separately: a wrapper holds a single mutable copy of the caller's job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return the results in input order."""
    return map_concurrently(spark, lambda action: action(), actions)

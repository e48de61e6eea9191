"""The catalogue of jobs, and the engine settings that they run under."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tabloom.session import apply_job_settings

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """List a function as a job. Running it fills in the job settings that the session leaves unset."""

    @wraps(function)
    def run(spark: SparkSession, *args, **kwargs) -> DataFrame:
        apply_job_settings(spark)
        return function(spark, *args, **kwargs)

    _JOBS[function.__name__] = run
    return run


def all_jobs() -> dict[str, Job]:
    """Every job by name."""
    plans = importlib.import_module(__package__)
    for module in pkgutil.walk_packages(plans.__path__, f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))

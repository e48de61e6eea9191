"""Materialized DataFrames with known row counts, used to reduce jobs and tasks in iterative graph algorithms."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame

from tabloom.operators.joins import join_lookup
from tabloom.workspace import materialize

# Estimated size of a row with a few key and numeric columns.
NARROW_ROW_BYTES = 64
TASK_BYTES = 64 << 20


class MaterializedFrame(NamedTuple):
    rows: DataFrame
    count: int


def store(df: DataFrame, row_bytes: int = NARROW_ROW_BYTES) -> MaterializedFrame:
    """Checkpoint and count a DataFrame, then coalesce its partitions based on its estimated size."""
    checkpointed = materialize(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    # An Observation would avoid this job, but using one makes the session's MLlib models unserializable.
    count = checkpointed.coalesce(parallelism).count()
    return MaterializedFrame(
        checkpointed.coalesce(
            max(math.ceil(count * row_bytes / TASK_BYTES), parallelism)
        ),
        count,
    )


def join_narrow_lookup(
    facts: DataFrame, lookup: DataFrame, join_key: str, max_rows: int, how: str = "left"
) -> DataFrame:
    """Call :func:`join_lookup`, estimating the lookup size from ``max_rows`` narrow rows instead of measuring it."""
    return join_lookup(
        facts, lookup, [join_key], how, lookup_bytes=max_rows * NARROW_ROW_BYTES
    )

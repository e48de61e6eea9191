"""Helpers for running vectorized code in Spark tasks on size-limited slices of text."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

import tabloom
from tabloom.sources import files
from tabloom.workspace import get_shared_folder

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_PREPARED_CONTEXTS: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to executors once per context."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    if spark.sparkContext in _PREPARED_CONTEXTS:
        return
    package_dir = Path(tabloom.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = files.to_absolute_uri(
        spark, f"{get_shared_folder(spark)}/tabloom-{uuid.uuid4().hex[:12]}.zip"
    )
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _PREPARED_CONTEXTS.add(spark.sparkContext)


def iter_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch into row slices of about ``target_bytes`` each, keeping every text intact."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // target_bytes)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    spark: SparkSession, kernel: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``kernel`` slice by slice. Its first argument must be a text column."""
    prepare_workers(spark)

    def apply_kernel(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                kernel(*(column[rows] for column in columns))
                for rows in iter_slices(columns[0])
            ]
        )

    # Marked nondeterministic only to stop Catalyst from re-evaluating the UDF for every expression that uses its result.
    return arrow_udf(apply_kernel, return_type).asNondeterministic()


def aggregate_counters(
    df: DataFrame, get_indices: Callable[..., np.ndarray], num_counters: int
) -> np.ndarray:
    """Aggregate all rows into an array of counters; ``get_indices`` maps a slice's columns to the indices to increment.

    Each task pre-aggregates to one count per index, so neither a hot key nor a large input overloads a single machine.
    """
    prepare_workers(df.sparkSession)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.int64)
        for batch in batches:
            for rows in iter_slices(batch[0]):
                counts += np.bincount(
                    get_indices(*batch[rows].columns), minlength=num_counters
                )
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "hits": counts[indices]})

    totals = (
        df.mapInArrow(count_partition, "cell bigint, hits bigint")
        .groupBy("cell")
        .agg(F.sum("hits"))
        .toArrow()
    )
    counters = np.zeros(num_counters, np.int64)
    counters[totals[0].to_numpy()] = totals[1].to_numpy()
    return counters


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs with the given lengths, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = run_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of values into one binary value, the most compact way to shuffle an array in Spark."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets, pa.py_buffer(values.tobytes())],
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat array of ``dtype`` values and the row offsets into it."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer, np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, (byte_offsets - byte_offsets[0]) // values.itemsize

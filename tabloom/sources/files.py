"""Small-file I/O and directory listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so Spark's catalog and readers resolve it the same way."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new staging directory, then atomically rename it to ``folder``.

    If another writer published first, its files are left intact: the rename either fails or moves the staging
    directory inside ``folder`` as a hidden subdirectory.
    """
    staging_dir = f"{folder.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    yield staging_dir
    file_system, target = _resolve(spark, folder)
    if not file_system.rename(
        _resolve(spark, staging_dir)[1], target
    ) and not file_system.exists(target):
        raise OSError(f"Could not publish {folder}")


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    escaped_folder = re.sub(r"([*?\[\]{}\\])", r"\\\1", folder)
    file_system, hadoop_path = _resolve(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_document(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON document, such as fitted statistics or a job report."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


def write_report(spark: SparkSession, folder: str, job: str, **figures: Any) -> None:
    """Log a job's metrics and write them to ``reports/<job>.json`` alongside its output."""
    log.info("%s: %s", job, figures)
    write_document(spark, f"{folder}/reports/{job}.json", figures)

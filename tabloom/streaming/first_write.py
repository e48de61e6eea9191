"""First-write-wins deduplication by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, min_by, struct


def deduplicate_keep_first(records: DataFrame, key: str, order_by: str) -> DataFrame:
    """Keep the record with the lowest ``order_by`` per key and count the dropped duplicates in ``refused``.

    Using an aggregation supports both batch and streaming input, partially aggregates hot keys before the
    shuffle, and lets a late-arriving record with a lower ``order_by`` replace the current one.
    """
    value_columns = [name for name in records.columns if name != key]
    return (
        records.groupBy(key)
        .agg(
            min_by(struct(*value_columns), order_by).alias("first"),
            (count("*") - 1).alias("refused"),
        )
        .select(key, "first.*", "refused")
    )

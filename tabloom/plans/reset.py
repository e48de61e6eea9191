"""Truncate and drop stored tables before a reload."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tabloom.session import map_concurrently
from tabloom.sources.tables import create_local_df
from tabloom.sources.zones import Zones

RAW_ZONE = "rawdata"
CLEAN_ZONE = "cleandata"
LOG_ZONE = "trainlogs"
LISTING_ZONES = (RAW_ZONE, CLEAN_ZONE, LOG_ZONE)
MAIN_ZONE = "main"


def reset_before_reload(
    zones: Zones,
    audited_tables: Mapping[str, str],
    truncate_tables: Sequence[str] = ("forest_cover",),
    drop_tables: Sequence[str] = ("penguins",),
    drop_zones: Sequence[str] = LISTING_ZONES,
) -> DataFrame:
    """Truncate and drop tables in the main zone, and drop entire zones. Missing tables and zones are skipped.

    Returns the row counts before and after the reset for ``audited_tables``, a mapping of table name to zone.
    """

    def count_rows(table: str) -> int | None:
        return (
            zones.read(audited_tables[table], table).count()
            if zones.has_table(audited_tables[table], table)
            else None
        )

    counts_before = map_concurrently(zones.spark, count_rows, audited_tables)
    for table in truncate_tables:
        zones.empty_table(MAIN_ZONE, table)
    for table in drop_tables:
        zones.drop_table(MAIN_ZONE, table)
    zones.drop(drop_zones)
    counts_after = map_concurrently(zones.spark, count_rows, audited_tables)
    return create_local_df(
        zones.spark,
        [
            (table, before, after is not None, after)
            for table, before, after in zip(audited_tables, counts_before, counts_after)
        ],
        "table_name string, rows_before bigint, exists_after boolean, rows_after bigint",
    )

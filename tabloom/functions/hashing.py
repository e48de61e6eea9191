"""Seeded hashes of a row's key, used as a deterministic alternative to random shuffling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import conv, expr, substring

from tabloom.functions.sql import quote

DEFAULT_SEED = 42


def key_digest(key_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the MD5 hex digest of ``<seed>:<key>``."""
    return expr(f"md5(concat('{seed:d}:', cast({quote(key_column)} AS string)))")


def key_hash(key_column: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the first eight hex digits of :func:`key_digest` as a bigint."""
    return conv(substring(key_digest(key_column, seed), 1, 8), 16, 10).cast("bigint")

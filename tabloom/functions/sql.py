"""Helpers for safely building SQL expression strings.

Operators that touch dozens of columns build their expressions as SQL strings. Spark parses a string in a
single call, whereas the Column API makes several JVM round trips per expression node.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit

Scalar = str | int | float | bool | None

# The dollar sign is escaped because Spark substitutes ${...} variables in SQL text.
_STRING_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name that may contain spaces, hyphens, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar | list[Scalar]) -> str:
    """Format a value as a SQL literal that round-trips exactly."""
    if isinstance(value, list):
        return f"array({literals(value)})"
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"'{value.translate(_STRING_ESCAPES)}'"
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def literals(values: Iterable[Scalar]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def map_literal(mapping: Mapping[Scalar, Scalar | list[Scalar]]) -> str:
    """Format a mapping as a SQL map literal."""
    return f"map({literals(part for entry in mapping.items() for part in entry)})"


def sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, keeping the expression depth logarithmic in the number of terms."""
    if len(terms) <= 2:
        return f"({' + '.join(terms) or '0D'})"
    middle = len(terms) // 2
    return f"({sum_sql(terms[:middle])} + {sum_sql(terms[middle:])})"


def integer_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array that is a single node in the query plan regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")

"""String expressions for categorical values and class labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    collate,
    concat,
    expr,
    lit,
    lower,
    try_element_at,
)

from tabloom.functions.sql import Scalar, map_literal

# Display prefix for class codes that have no mapped name.
UNNAMED_CLASS_PREFIX = "Tipo "


def lowercase(text: Column) -> Column:
    """Convert text to lowercase using the Unicode root locale, regardless of the executor's locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def decode_labels(
    code: Column,
    class_names: Mapping[Scalar, str],
    fallback_prefix: str = UNNAMED_CLASS_PREFIX,
) -> Column:
    """Map class codes to names. Unmapped codes become ``<fallback_prefix><code>``, and nulls stay null."""
    fallback_name = concat(lit(fallback_prefix), code.cast("string"))
    return coalesce(try_element_at(expr(map_literal(class_names)), code), fallback_name)

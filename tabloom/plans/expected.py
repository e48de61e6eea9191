"""DuckDB reference queries for expected job output, stored in the ``sql`` folder next to each subject's jobs.

Jobs never run these queries. Tests use them as executable specifications to verify job output.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_expected_sql(subject: str, name: str) -> str:
    """Load the named query, recursively expanding each ``{{other}}`` placeholder into a subquery."""
    template = (
        files(f"{__package__}.{subject}")
        .joinpath("sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return re.sub(
        r"\{\{(\w+)}}",
        lambda match: f"(\n{load_expected_sql(subject, match.group(1))})",
        template,
    )

import pytest

from tabloom.operators import joins
from tests.llm.samples import EDGE_CASE_DOCS, EDGE_CASE_SCHEMA, with_extra_columns


@pytest.fixture
def odd_docs(frame):
    return frame(EDGE_CASE_SCHEMA, with_extra_columns(EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(frame):
    return frame(EDGE_CASE_SCHEMA, [])


@pytest.fixture
def large_lookups(monkeypatch):
    """Disable lookup broadcasts and lower the salting threshold to simulate large joins with many hot keys."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 5)

"""Fixtures for testing the corpus operators on small document DataFrames."""

import pytest

from tests.llm.support import CONFLICTING_COLUMNS
from turnpoint.llm import rows
from turnpoint.operators.frames import derive


@pytest.fixture
def documents(frame):
    """Build documents from texts or (id, text) pairs, adding columns to test name collisions."""

    def build_documents(texts):
        records = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(texts)
        ]
        docs = frame("doc_id BIGINT, text STRING", records).repartition(3)
        return derive(docs, **dict.fromkeys(CONFLICTING_COLUMNS, "'extra'"))

    return build_documents


@pytest.fixture
def no_broadcasts(monkeypatch, configure):
    """Disable broadcast joins to exercise the code path used for large lookup tables."""
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", -1)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

"""Fixtures that force the query plans used for large data or capture executed plans."""

import pytest

from pagewright import storage
from pagewright.operators import joins
from tests.llm.corpus import get_executed_plan


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Force every size-aware join to use a salted shuffle join instead of a broadcast."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "MIN_PIECE_ROWS", 5)


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the executed plan of each DataFrame passed to ``storage.materialize``."""
    plans = []
    original_materialize = storage.materialize

    def materialize_spy(rows):
        plans.append(get_executed_plan(rows))
        return original_materialize(rows)

    monkeypatch.setattr(storage, "materialize", materialize_spy)
    return plans

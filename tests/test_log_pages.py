"""Audit-log pages on hand-made rows, near the start and deep in the log."""

from __future__ import annotations

import pytest

from deskpulse.operators import directory
from test_service_reports import at, frame


@pytest.mark.parametrize("top_rows", [2, 100])
def test_pages_by_hand(spark, monkeypatch, top_rows):
    """Newest first; a short last page; a page beyond the end is empty. Deep pages take another way to the same rows."""
    monkeypatch.setattr(directory, "TOP_ROWS", top_rows)
    logs = frame(spark, "activity_logs", [{"id": i, "action_type": "login", "timestamp": at(1 + i)} for i in range(7)])
    page = lambda offset: [(r.position, r.id, r.total_rows, r.total_pages) for r in
                           directory.activity_log_page(logs, 3, offset).orderBy("position").collect()]
    assert page(0) == [(1, 6, 7, 3), (2, 5, 7, 3), (3, 4, 7, 3)]
    assert page(6) == [(7, 0, 7, 3)]
    assert page(9) == []

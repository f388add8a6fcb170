"""The live board and deadline warnings on hand-made tickets, and against the backlog."""

from __future__ import annotations

from collections import Counter
from datetime import datetime

from deskpulse.operators import desk_board
from deskpulse.operators.changes import check_changes, ticket_versions
from deskpulse.operators.warnings import STATE, first_warnings
from deskpulse.plans import service_reports, stream_jobs
from deskpulse.sources.tables import load_tables
from pyspark.sql import functions as F
from test_service_reports import at, frame


def test_board_by_hand(spark):
    tickets = frame(spark, "tickets", [{"id": 1, "status": "Open"}, {"id": 2, "status": "Closed", "agent_id": 5}, {"id": 3, "agent_id": 6}])
    change = lambda n, moment, ticket, op, fields=(), **values: {
        "change_id": n, "changed_at": moment, "ticket_id": ticket, "op": op, "set_fields": list(fields), **values}
    feed = frame(spark, "ticket_changes", [
        change(1, at(1, 1), 1, "update", ["status", "agent_id"], status="Resolved", agent_id=5),  # taken and resolved at once
        change(2, at(1, 2), 1, "update", ["status"], status="Closed"),   # finished before and after
        change(3, at(1, 3), 1, "reassign", agent_id=5),                  # the same agent again
        change(4, at(2, 1), 2, "update", ["status"], status=None),       # reopened: no status is unfinished
        change(5, at(2, 2), 2, "reassign", agent_id=None),
        change(6, at(2, 3), 3, "delete")])
    users = frame(spark, "users", [{"id": 5}, {"id": 6}])
    names = [frame(spark, table, [{"id": 1, "name": "n", "archived": False}]) for table in ("categories", "priorities")]
    counts = desk_board.change_counts(check_changes(tickets, feed, users, *names).where("accepted"))
    got = {(r.day.day, r.agent_id): tuple(r)[2:] for r in desk_board.board(counts.drop("ticket_id")).collect()}
    assert got == {(1, 5): (0, 1, 1, 0, 0), (2, 5): (0, 0, 0, 1, 0), (2, 6): (0, 0, 0, 0, 1)}


def test_board_explains_the_growth_of_the_backlog(spark, small_dir):
    growth = Counter()
    for r in stream_jobs.live_daily_counts(spark, small_dir).collect():
        growth[r.day] += r.created - r.deleted
    totals = Counter()
    for r in service_reports.daily_backlog(spark, small_dir).collect():
        totals[r.day] += r.tickets
    days = sorted(totals)
    assert [totals[b] - totals[a] for a, b in zip(days, days[1:])] == [growth[d] for d in days[1:]]


def test_warnings_by_hand(spark, small_dir):
    """High tickets are due after 24 hours here, Critical ones after 8, both around the clock."""
    t = load_tables(spark, small_dir)
    t.priorities = frame(spark, "priorities", [{"id": 1, "name": "High"}, {"id": 2, "name": "Critical"}])
    t.sla_settings = frame(spark, "sla_settings", [{"priority_id": 1, "resolution_time_hours": 24}, {"priority_id": 2, "resolution_time_hours": 8}])
    t.system_settings = t.system_settings.limit(0)
    rows = [("ticket", 1, "Open", "High", None, at(2), None, at(2, 3)),        # close from its creation on
            ("ticket", 1, "Open", "Critical", 7, at(2), at(2, 3), at(2, 5)),   # a second deadline
            ("ticket", 1, None, "High", 8, at(2), at(2, 5), None),             # back to the first deadline
            ("ticket", 2, "Resolved", "High", 7, at(2), None, at(2, 9)), ("ticket", 2, "Open", "High", 7, at(2), at(2, 9), None),
            ("ticket", 3, "Open", "High", 7, at(2), at(3), None),              # reopened at the deadline: too late
            ("ticket", 4, "Open", None, 7, at(2), None, None), ("ticket", 5, "Open", "High", 7, datetime(2024, 3, 31, 12), None, None),
            ("submission", 1, "Open", "High", None, at(30, 12), at(30, 12), None)]
    types = ("source string, source_id long, status string, priority string, agent_id long, created_at timestamp_ntz, "
             "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(map(tuple, first_warnings(spark.createDataFrame(rows, types).select(*STATE), t, "2024-04-01", "2024-05-01").collect()))
    assert got == [("submission", 1, datetime(2024, 5, 1, 12), at(30, 12), None), ("ticket", 1, at(2, 8), at(2, 3), 7),
                   ("ticket", 1, at(3), at(2), None), ("ticket", 2, at(3), at(2, 9), 7), ("ticket", 5, at(1, 12), at(1), 7)]


def test_warnings_equal_those_of_the_whole_history(spark, small_dir):
    """The streamed warnings against one pass over every version of every ticket."""
    t = load_tables(spark, small_dir)
    accepted = check_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities).where("accepted")
    versions = ticket_versions(t.tickets, accepted).join(t.tickets.select(F.col("id").alias("ticket_id"), "created_at"), "ticket_id")
    states = versions.withColumns({"source": F.lit("ticket"), "source_id": F.col("ticket_id")}).select(*STATE)
    want = set(map(tuple, first_warnings(states, t, "2024-04-01", "2024-05-01").collect()))
    got = stream_jobs.breach_warnings(spark, small_dir).where("source = 'ticket'").drop("recipient")
    assert set(map(tuple, got.collect())) == want and want

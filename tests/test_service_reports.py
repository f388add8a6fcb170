"""Management reports on hand-made tickets with the results written out, and against plain counts."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

from deskpulse.operators import backlog, compliance, intake, metrics
from deskpulse.operators.changes import check_changes
from deskpulse.plans import change_jobs, service_reports
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.sources.tables import load_tables


def frame(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def at(day, hour=0):
    return datetime(2024, 4, day, hour)


def test_compliance_by_hand(spark):
    """A ticket in time, one late, one open past its deadline, one without a status, one without a deadline."""
    rows = [(1, "Resolved", 7, at(2), at(3)), (2, "Closed", 7, at(4), at(3)), (3, "Open", None, None, at(5)),
            (4, None, None, None, at(3)), (5, "Resolved", 8, at(2), None), (6, "Resolved", 8, None, at(3))]
    timed = spark.createDataFrame(
        [(i, "Mail", "High", s, a, at(1, 12), r, d) for i, s, a, r, d in rows],
        "id long, category string, priority string, status string, agent_id long, created_at timestamp_ntz, "
        "resolved_at timestamp_ntz, resolution_due timestamp_ntz")
    entry = lambda n, ticket, action, moment: {"id": n, "action_type": action, "resource_type": "tickets",
                                               "resource_id": ticket, "timestamp": moment}
    logs = frame(spark, "activity_logs", [
        entry(1, 1, "ticket_updated", at(1, 14)), entry(2, 1, "ticket_updated", at(1, 13)), entry(3, 1, "ticket_created", at(1, 12)),
        # Ticket 2 has a response before its creation, as from a skewed clock.
        entry(4, 2, "ticket_reassigned", at(1, 3)), entry(5, 2, "ticket_updated", at(1, 15)),
        entry(6, 5, "ticket_updated", at(1, 11)), entry(7, 99, "ticket_updated", at(2))])
    report = compliance.compliance_report(timed, logs, "2024-04-04 00:00:00")
    got = {(r.grouping, r.value): tuple(r)[2:] for r in report.collect()}
    assert got["none", "all"] == (6, 1, 2, 100 / 3, 2.0)
    assert got["agent", "7"] == (2, 1, 1, 50.0, 2.0)
    assert got["agent", None] == (2, 0, 1, 0.0, None)
    assert got["agent", "8"] == (2, 0, 0, None, None)
    assert got["day", "2024-04-01"] == got["week", "2024-14"] == got["month", "2024-04"] == got["category", "Mail"] == got["none", "all"]


def test_backlog_by_hand(spark):
    tickets = frame(spark, "tickets", [{"id": i, "status": s, "agent_id": a, "title": "t", "description": "d", "customer_id": 9}
                                       for i, s, a in ((1, "Open", None), (2, "Open", 5), (3, None, None), (4, "Closed", 5))])
    change = lambda n, moment, ticket, op, fields=(), **values: {
        "change_id": n, "changed_at": moment, "ticket_id": ticket, "op": op, "set_fields": list(fields), **values}
    feed = frame(spark, "ticket_changes", [
        change(1, at(1, 9), 1, "update", ["status"], status="Resolved"), change(2, at(1, 10), 1, "update", ["status"], status="Open"),
        change(3, at(2), 1, "reassign", agent_id=5),         # exactly at midnight: the day that begins
        change(4, at(2, 5), 4, "update", ["status"], status=None), change(5, at(3, 5), 2, "delete"),
        change(6, at(3, 6), 2, "update", ["status"], status="Open"), change(7, at(5), 3, "delete")])
    users = frame(spark, "users", [{"id": 5}, {"id": 9}])
    names = [frame(spark, table, [{"id": 1, "name": "n", "archived": False}]) for table in ("categories", "priorities")]
    accepted = check_changes(tickets, feed, users, *names).where("accepted")
    created = intake.new_tickets_from(frame(spark, "new_tickets", [{"seq": 1, "submitted_at": at(3, 23)}]), 10)
    rows = backlog.daily_backlog(tickets, accepted, created, "2024-04-01", "2024-04-04").collect()
    got = {(r.day.day, r.status): (r.tickets, r.unassigned) for r in rows}
    assert {r.day for r in rows} == {date(2024, 4, d) for d in range(1, 5)}
    assert got == {(1, "Open"): (2, 1), (1, None): (1, 1), (1, "Closed"): (1, 0),
                   (2, "Open"): (2, 0), (2, None): (2, 1),
                   (3, "Open"): (2, 1), (3, None): (2, 1), (4, "Open"): (2, 1), (4, None): (2, 1)}


def test_percentiles_are_within_a_hundredth_in_rank(spark, data_root):
    tables = f"{data_root}/sf0.1"
    tickets = [(r.priority, r.resolved_at, (r.resolved_at - r.created_at).total_seconds() / 3600)
               for r in load_tables(spark, tables).tickets.where("status in ('Resolved', 'Closed')").collect() if r.resolved_at and r.created_at]
    periods = {name: (first, last) for name, first, last in metrics.preset_bounds(date(2024, 3, 20))}
    got = {(r.preset, r.priority): r for r in service_reports.resolution_percentiles(spark, tables).collect()}
    want = {}
    for priority, resolved, hours in tickets:
        for name, (first, last) in periods.items():
            if first <= resolved.date() <= last:
                want.setdefault((name, priority), []).append(hours)
    assert got.keys() == want.keys()
    for key, hours in want.items():
        assert got[key].tickets == len(hours)
        for share, value in ((0.5, got[key].median_hours), (0.9, got[key].p90_hours)):
            assert sum(h < value - 1e-9 for h in hours) / len(hours) <= share + 0.01
            assert sum(h <= value + 1e-9 for h in hours) / len(hours) >= share - 0.01


def test_common_paths_match_a_count_of_every_sequence(spark, small_dir):
    history = {}
    for r in sorted(change_jobs.ticket_history(spark, small_dir).collect(), key=lambda r: (r.ticket_id, r.version)):
        path = history.setdefault(r.ticket_id, [])
        if not path or path[-1] != str(r.status):
            path.append(str(r.status))
    follows = Counter()
    for path in history.values():
        follows.update({tuple(path[i:j]) for i in range(len(path)) for j in range(i + 2, min(len(path), i + 12) + 1)})
    for share in (0.01, 0.05):
        least = max(2, share * len(history))
        got = {r.path: (r.length, r.tickets) for r in service_reports.common_ticket_paths(spark, small_dir, share).collect()}
        assert got == {" > ".join(p): (len(p), n) for p, n in follows.items() if n >= least}

"""The analytics bundle's manifest equals row counts stated independently in DuckDB."""

from __future__ import annotations

from deskpulse.plans import exports
from oracle import duck

RANGE = ("created_at >= TIMESTAMP '2024-01-01 00:00:00' "
         "AND created_at < TIMESTAMP '2024-03-31 00:00:00'")
RESOLVED = ("status IN ('Resolved', 'Closed') AND resolved_at >= TIMESTAMP '2024-01-01 00:00:00' "
            "AND resolved_at < TIMESTAMP '2024-03-31 00:00:00'")

COUNTS = {
    "raw_tickets": f"SELECT count(*) FROM tickets WHERE {RANGE}",
    "filtered_tickets": f"SELECT count(*) FROM tickets WHERE {RANGE}",
    "status_by_category": f"""SELECT count(*) FROM (SELECT DISTINCT category, status FROM tickets
                              WHERE {RANGE} AND category IS NOT NULL AND status IS NOT NULL)""",
    "open_ticket_age": "SELECT count(*) FROM tickets WHERE created_at IS NOT NULL AND status IN ('Open', 'In Progress')",
    "resolution_by_category": f"""SELECT count(DISTINCT category) FROM tickets
                                  WHERE {RESOLVED} AND category IS NOT NULL""",
    "resolution_by_priority": f"""SELECT count(DISTINCT priority) FROM tickets
                                  WHERE {RESOLVED} AND priority IS NOT NULL""",
    "agent_performance": f"""SELECT count(DISTINCT t.agent_id) FROM tickets t JOIN users u ON u.id = t.agent_id
                             WHERE {RANGE.replace('created_at', 't.created_at')}""",
    "created_vs_resolved": """SELECT count(*) FROM (
        SELECT strftime(created_at, '%Y-%m-%d') FROM tickets
        WHERE created_at >= TIMESTAMP '2024-01-01' AND created_at < TIMESTAMP '2024-03-31'
        UNION
        SELECT strftime(resolved_at, '%Y-%m-%d') FROM tickets
        WHERE resolved_at >= TIMESTAMP '2024-01-01' AND resolved_at < TIMESTAMP '2024-03-31')""",
}


def test_manifest_counts(spark, small_dir):
    con = duck(small_dir)
    want = {name: con.execute(sql).fetchone()[0] for name, sql in COUNTS.items()}
    want = {k: v for k, v in want.items() if v}
    got = {r["dataset"]: r["rows"] for r in exports.analytics_export_bundle(spark, small_dir).collect()}
    assert got == want

"""Management reports: SLA compliance, the backlog trend, resolution percentiles and common ticket paths."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.timecols import in_range, ts_lit
from deskpulse.operators import backlog, compliance, metrics, paths, percentiles, sla
from deskpulse.operators.changes import ticket_versions
from deskpulse.plans.change_jobs import TICKET_HISTORY_SQL, TICKET_INTAKE_SQL, accepted_intake, materialised_changes
from deskpulse.plans.common import AS_OF, RANGE_END, RANGE_START
from deskpulse.plans.sla_reports import RESOLUTION_SLA_STATUS_SQL
from deskpulse.session import run_dir
from deskpulse.sources.tables import load_tables, materialise


def sla_compliance_report(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END,
                          as_of: str = AS_OF) -> DataFrame:
    """Share of tickets resolved in time and mean first response time, overall and for each grouping.

    Tickets count by their creation time. Unfinished ones count as missed once
    ``as_of`` is past their deadline.
    """
    t = load_tables(spark, tables_dir)
    tickets = t.tickets.where(in_range(F.col("created_at"), ts_lit(start), ts_lit(end))).select(
        "id", "category", "priority", "status", "agent_id", "created_at", "resolved_at")
    timed = sla.with_deadlines(sla.with_sla_hours(tickets, t.priorities, t.sla_settings), sla.load_calendar(t.system_settings))
    return compliance.compliance_report(timed, t.activity_logs, as_of)


def daily_backlog(spark: SparkSession, tables_dir: str, first_day: str = "2024-04-01",
                  last_day: str = "2024-04-30") -> DataFrame:
    """Tickets in each status at the end of every day, unassigned ones also counted apart."""
    t = load_tables(spark, tables_dir)
    accepted = materialised_changes(t, run_dir(spark, "daily_backlog")).where("accepted")
    return backlog.daily_backlog(t.tickets, accepted, accepted_intake(t), first_day, last_day)


def resolution_percentiles(spark: SparkSession, tables_dir: str, as_of: date = date(2024, 3, 20)) -> DataFrame:
    """Median and 90th percentile of resolution hours per priority for each standard period.

    Writes a summary per day and priority, from which any other range can be answered too.
    """
    t = load_tables(spark, tables_dir)
    summaries = materialise(percentiles.daily_summaries(t.tickets), f"{run_dir(spark, 'resolution_percentiles')}/daily_summaries")
    return percentiles.period_percentiles(summaries, metrics.preset_bounds(as_of))


def common_ticket_paths(spark: SparkSession, tables_dir: str, least_share: float = 0.01) -> DataFrame:
    """The status sequences that at least two tickets and ``least_share`` of all tickets go through."""
    t, out = load_tables(spark, tables_dir), run_dir(spark, "common_ticket_paths")
    accepted = materialised_changes(t, out).where("accepted")
    least = max(2, math.ceil(round(least_share * t.tickets.count(), 6)))
    return paths.common_paths(materialise(ticket_versions(t.tickets, accepted), f"{out}/versions"), least)


SLA_COMPLIANCE_REPORT_SQL = f"""
WITH t AS (
  SELECT t.*, d.resolution_due,
         (SELECT min(l.timestamp) FROM activity_logs l
          WHERE l.resource_type = 'tickets' AND l.resource_id = t.id AND l.timestamp >= t.created_at
            AND l.action_type IN ('ticket_updated', 'ticket_reassigned')) AS responded_at
  FROM tickets t JOIN ({RESOLUTION_SLA_STATUS_SQL}) d ON d.id = t.id
  WHERE t.created_at >= TIMESTAMP '2024-01-01' AND t.created_at < TIMESTAMP '2024-04-01'),
judged AS (
  SELECT *, coalesce(status IN ('Resolved', 'Closed'), false) AS finished,
         date_diff('microsecond', created_at, responded_at) / 3600000000.0 AS hours,
         CAST(created_at AS DATE) AS day FROM t),
counted AS (
  SELECT *, finished AND coalesce(resolved_at <= resolution_due, false) AS met,
         coalesce(CASE WHEN finished THEN resolved_at > resolution_due
                       ELSE TIMESTAMP '2024-04-01' > resolution_due END, false) AS missed FROM judged),
g AS (
  SELECT 'none' AS grouping, 'all' AS value, * FROM counted
  UNION ALL SELECT 'day', strftime(day, '%Y-%m-%d'), * FROM counted
  UNION ALL SELECT 'week', strftime(day, '%Y-%W'), * FROM counted
  UNION ALL SELECT 'month', strftime(day, '%Y-%m'), * FROM counted
  UNION ALL SELECT 'category', category, * FROM counted
  UNION ALL SELECT 'priority', priority, * FROM counted
  UNION ALL SELECT 'agent', CAST(agent_id AS VARCHAR), * FROM counted)
SELECT grouping, value, count(*) AS tickets, count(*) FILTER (met) AS met, count(*) FILTER (missed) AS missed,
       CASE WHEN count(*) FILTER (met OR missed) > 0
            THEN 100.0 * count(*) FILTER (met) / count(*) FILTER (met OR missed) END AS compliance_pct,
       avg(hours) AS avg_first_response_hours
FROM g GROUP BY grouping, value
"""

DAILY_BACKLOG_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2024-04-01', TIMESTAMP '2024-04-30', INTERVAL 1 DAY)) AS DATE) AS day),
stays AS (
  SELECT status, agent_id, valid_from, valid_to FROM ({TICKET_HISTORY_SQL})
  UNION ALL SELECT status, agent_id, created_at, NULL FROM ({TICKET_INTAKE_SQL}))
SELECT day, status, count(*) AS tickets, count(*) FILTER (agent_id IS NULL) AS unassigned
FROM days JOIN stays ON (valid_from IS NULL OR valid_from < day + INTERVAL 1 DAY)
                    AND (valid_to IS NULL OR valid_to >= day + INTERVAL 1 DAY)
GROUP BY day, status
"""

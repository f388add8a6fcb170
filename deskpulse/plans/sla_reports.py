"""SLA jobs: the calendar, deadlines, statuses, the admin work queue and the agent dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import queue, sla
from deskpulse.plans.common import AS_OF
from deskpulse.sources.tables import load_tables

SLA_QUEUE_COLUMNS = [
    "id", "title", "category", "priority", "status", "customer_id", "agent_id", "created_at",
    "updated_at", "resolved_at", "customer_name", "agent_name", "resolution_due",
    "resolution_status", "response_due", "response_status",
]


def _deadlines(spark: SparkSession, tables_dir: str, force_calendar_hours: bool = False
               ) -> tuple[DataFrame, sla.Calendar]:
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    hours = sla.with_sla_hours(t.tickets, t.priorities, t.sla_settings)
    return sla.with_deadlines(hours, cal, force_calendar_hours=force_calendar_hours), cal


def sla_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed business calendar from the text settings (one row)."""
    t = load_tables(spark, tables_dir)
    return sla.calendar_frame(spark, sla.load_calendar(t.system_settings))


def next_business_moment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's creation time moved to the next business moment."""
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    created = t.tickets.where(F.col("created_at").isNotNull()).select("id", "created_at")
    return sla.with_next_business_moment(created, cal)


def sla_due_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines in plain elapsed hours, whatever the calendar's mode."""
    df, _ = _deadlines(spark, tables_dir, force_calendar_hours=True)
    return df.select("id", "response_due", "resolution_due")


def sla_due_business(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines in working hours of the desk's calendar, whatever its mode setting."""
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    business = sla.Calendar(sla.BUSINESS_MODE, cal.timezone, cal.start_minute, cal.end_minute,
                            cal.working_days)
    hours = sla.with_sla_hours(t.tickets, t.priorities, t.sla_settings)
    return sla.with_deadlines(hours, business).select("id", "response_due", "resolution_due")


def resolution_sla_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    df, _ = _deadlines(spark, tables_dir)
    return df.select("id", "resolution_due", sla.resolution_status(
        F.col("status"), F.col("resolution_due"), as_of).alias("resolution_status"))


def response_sla_status(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    df, _ = _deadlines(spark, tables_dir)
    return df.select("id", "response_due", sla.response_status(
        F.col("status"), F.col("agent_id"), F.col("updated_at"), F.col("response_due"),
        as_of).alias("response_status"))


def at_risk_tickets(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """On Track tickets due within the next 24 hours, with the time left as text."""
    df, _ = _deadlines(spark, tables_dir)
    df = df.withColumn("resolution_status", sla.resolution_status(
        F.col("status"), F.col("resolution_due"), as_of))
    return sla.at_risk(df, as_of).select("id", "resolution_due", "time_left")


def sla_due_local(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deadlines as local text in the desk's zone."""
    df, cal = _deadlines(spark, tables_dir)
    return df.select("id", sla.local_text(F.col("resolution_due"), cal).alias("resolution_due_local"),
                     sla.local_text(F.col("response_due"), cal).alias("response_due_local"))


def sla_work_queue(spark: SparkSession, tables_dir: str, as_of: str = AS_OF,
                   customer_id: int | None = None, agent_id: int | None = None,
                   include_unassigned: bool = False, filters: dict | None = None,
                   order_by: str = "updated_at", ascending: bool = False) -> DataFrame:
    """The SLA work queue for a staff viewer: scope, filters, names, deadlines, statuses, order."""
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    scoped = queue.queue_filter(queue.queue_scope(t.tickets, customer_id, agent_id,
                                                  include_unassigned), filters)
    named = queue.with_names(scoped, t.users)
    timed = sla.with_deadlines(sla.with_sla_hours(named, t.priorities, t.sla_settings), cal)
    rows = sla.with_sla_statuses(timed, as_of).select(*SLA_QUEUE_COLUMNS)
    return queue.queue_sort(rows, order_by, ascending)


def sla_queue(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The admin's SLA work queue: all tickets, most recently updated first."""
    return sla_work_queue(spark, tables_dir, as_of)


def dashboard_summary(spark: SparkSession, tables_dir: str, agent_id: int = 12,
                      include_unassigned: bool = True, as_of: str = AS_OF) -> DataFrame:
    """An agent's dashboard figures in one row: queue size, per-status counts, breached, at risk."""
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    scoped = queue.queue_scope(t.tickets, agent_id=agent_id, include_unassigned=include_unassigned)
    known = scoped.join(t.users.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    timed = sla.with_deadlines(sla.with_sla_hours(known, t.priorities, t.sla_settings), cal)
    due = F.col("resolution_due")
    status = sla.resolution_status(F.col("status"), due, as_of)
    left = F.timestamp_diff("MICROSECOND", F.lit(as_of).cast("timestamp_ntz"), due)
    risky = (status == "On Track") & (left > 0) & (left <= F.lit(24 * 3_600_000_000))
    s = F.col("status")
    return timed.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "Open").alias("open"),
        F.count_if(s == "In Progress").alias("in_progress"),
        F.count_if(s == "Resolved").alias("resolved"),
        F.count_if(s == "Closed").alias("closed"),
        F.count_if(status == "Breached").alias("breached"),
        F.count_if(F.coalesce(risky, F.lit(False))).alias("at_risk"),
    )


# Reference SQL (DuckDB) for the SLA jobs. It takes a different route from
# the closed-form Spark arithmetic: it parses the settings, lists every
# working window of every local day as UTC intervals with running totals of
# business time, finds each ticket's starting window by a range join, and
# finds the window in which its hours run out.
WORKING_WINDOWS_CTE = """
WITH st AS (
  SELECT max(setting_value) FILTER (WHERE setting_key = 'sla_calculation_mode') AS mode_raw,
         max(setting_value) FILTER (WHERE setting_key = 'timezone') AS tz_raw,
         max(setting_value) FILTER (WHERE setting_key = 'working_hour_start') AS start_raw,
         max(setting_value) FILTER (WHERE setting_key = 'working_hour_end') AS end_raw,
         max(setting_value) FILTER (WHERE setting_key = 'working_days') AS days_raw
  FROM system_settings),
cal AS (
  SELECT coalesce(mode_raw, 'calendar_hours') AS mode,
         CASE WHEN tz_raw IN (SELECT name FROM pg_timezone_names()) THEN tz_raw ELSE 'UTC' END AS tz,
         CASE WHEN regexp_full_match(coalesce(start_raw, ''), '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(substr(start_raw, 1, 2) AS INTEGER) * 60 + CAST(substr(start_raw, 4, 2) AS INTEGER)
              ELSE 540 END AS s,
         CASE WHEN regexp_full_match(coalesce(end_raw, ''), '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
              THEN CAST(substr(end_raw, 1, 2) AS INTEGER) * 60 + CAST(substr(end_raw, 4, 2) AS INTEGER)
              ELSE 1020 END AS e,
         list_sort(list_distinct(list_filter(list_transform(
             string_split(coalesce(days_raw, 'Mon,Tue,Wed,Thu,Fri'), ','),
             lambda x: coalesce(list_position(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'], x), 0) - 1),
             lambda x: x >= 0))) AS days
  FROM st),
bounds AS (SELECT CAST(min(created_at) AS DATE) - 3 AS lo, CAST(max(created_at) AS DATE) + 400 AS hi
           FROM tickets),
day_list AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
win AS (
  SELECT CAST(timezone(cal.tz, CAST(day AS TIMESTAMP) + to_minutes(cal.s)) AS TIMESTAMP) AS w_start,
         CAST(timezone(cal.tz, CAST(day AS TIMESTAMP) + to_minutes(cal.e)) AS TIMESTAMP) AS w_end
  FROM day_list, cal WHERE list_contains(cal.days, isodow(day) - 1))
"""
_SLA_CTE = WORKING_WINDOWS_CTE + """,
run AS (
  SELECT w_start, w_end, date_diff('microsecond', w_start, w_end) AS len,
         CAST(sum(date_diff('microsecond', w_start, w_end)) OVER (ORDER BY w_start)
              - date_diff('microsecond', w_start, w_end) AS BIGINT) AS cum
  FROM win),
startb AS (
  SELECT t.id, greatest(t.created_at, r.w_start) AS next_moment,
         r.cum + greatest(0, date_diff('microsecond', r.w_start, t.created_at)) AS b
  FROM tickets t JOIN run r ON r.w_end > t.created_at
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY r.w_start) = 1),
hrs AS (
  SELECT t.id, t.created_at, s.response_time_hours AS rh, s.resolution_time_hours AS xh
  FROM tickets t LEFT JOIN priorities p ON p.name = t.priority
  LEFT JOIN sla_settings s ON s.priority_id = p.id),
target AS (
  SELECT h.id, h.created_at, h.rh, h.xh, b.b,
         CASE WHEN h.rh <> 0 THEN b.b + CAST(h.rh AS BIGINT) * 3600000000 END AS rt,
         CASE WHEN h.xh <> 0 THEN b.b + CAST(h.xh AS BIGINT) * 3600000000 END AS xt
  FROM hrs h LEFT JOIN startb b ON b.id = h.id),
business AS (
  SELECT g.id,
         (SELECT r.w_start + to_microseconds(CAST(g.rt - r.cum AS BIGINT)) FROM run r
          WHERE r.cum < g.rt AND g.rt <= r.cum + r.len) AS response_due,
         (SELECT r.w_start + to_microseconds(CAST(g.xt - r.cum AS BIGINT)) FROM run r
          WHERE r.cum < g.xt AND g.xt <= r.cum + r.len) AS resolution_due
  FROM target g),
calendar AS (
  SELECT id,
         CASE WHEN rh <> 0 THEN created_at + to_hours(CAST(rh AS BIGINT)) END AS response_due,
         CASE WHEN xh <> 0 THEN created_at + to_hours(CAST(xh AS BIGINT)) END AS resolution_due
  FROM hrs),
due AS (
  SELECT c.id,
         CASE WHEN (SELECT mode FROM cal) <> 'calendar_hours' THEN b.response_due ELSE c.response_due END
           AS response_due,
         CASE WHEN (SELECT mode FROM cal) <> 'calendar_hours' THEN b.resolution_due ELSE c.resolution_due END
           AS resolution_due
  FROM calendar c JOIN business b ON b.id = c.id),
status AS (
  SELECT t.*, d.response_due, d.resolution_due,
         CASE WHEN t.status IN ('Resolved', 'Closed') OR d.resolution_due IS NULL THEN 'N/A'
              WHEN TIMESTAMP '2024-04-01 00:00:00' > d.resolution_due THEN 'Breached'
              ELSE 'On Track' END AS resolution_status,
         CASE WHEN d.response_due IS NULL THEN 'N/A'
              WHEN t.agent_id IS NOT NULL OR t.status IS DISTINCT FROM 'Open' THEN
                CASE WHEN t.updated_at > d.response_due THEN 'Breached' ELSE 'Met' END
              WHEN TIMESTAMP '2024-04-01 00:00:00' > d.response_due THEN 'Breached'
              ELSE 'Pending' END AS response_status,
         date_diff('microsecond', TIMESTAMP '2024-04-01 00:00:00', d.resolution_due) AS left_us
  FROM tickets t JOIN due d ON d.id = t.id)
"""

SLA_CALENDAR_SQL = _SLA_CTE + """
SELECT mode, tz AS timezone, s AS start_minute, e AS end_minute, days AS working_days FROM cal
"""

NEXT_BUSINESS_MOMENT_SQL = _SLA_CTE + """
SELECT t.id, t.created_at, b.next_moment FROM tickets t JOIN startb b ON b.id = t.id
"""

SLA_DUE_BUSINESS_SQL = _SLA_CTE + "SELECT id, response_due, resolution_due FROM business"

SLA_DUE_CALENDAR_SQL = _SLA_CTE + "SELECT id, response_due, resolution_due FROM calendar"

RESOLUTION_SLA_STATUS_SQL = _SLA_CTE + "SELECT id, resolution_due, resolution_status FROM status"

RESPONSE_SLA_STATUS_SQL = _SLA_CTE + "SELECT id, response_due, response_status FROM status"

AT_RISK_TICKETS_SQL = _SLA_CTE + """
SELECT id, resolution_due,
       CASE WHEN left_us = 86400000000 THEN '1 day, 0:00:00'
            ELSE format('{}:{:02d}:{:02d}', CAST(floor(left_us / 3600000000) AS BIGINT),
                        CAST(floor(left_us / 60000000) AS BIGINT) % 60,
                        CAST(floor(left_us / 1000000) AS BIGINT) % 60) END AS time_left
FROM status
WHERE resolution_status = 'On Track' AND left_us > 0 AND left_us <= 86400000000
"""

SLA_DUE_LOCAL_SQL = _SLA_CTE + """
SELECT id,
       strftime(timezone((SELECT tz FROM cal), CAST(resolution_due AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M')
         AS resolution_due_local,
       strftime(timezone((SELECT tz FROM cal), CAST(response_due AS TIMESTAMPTZ)), '%Y-%m-%d %H:%M')
         AS response_due_local
FROM status
"""

SLA_QUEUE_SQL = _SLA_CTE + """
SELECT s.id, s.title, s.category, s.priority, s.status, s.customer_id, s.agent_id, s.created_at,
       s.updated_at, s.resolved_at, c.username AS customer_name, a.username AS agent_name,
       s.resolution_due, s.resolution_status, s.response_due, s.response_status,
       row_number() OVER (ORDER BY s.updated_at DESC NULLS LAST, s.id) AS position
FROM status s JOIN users c ON c.id = s.customer_id LEFT JOIN users a ON a.id = s.agent_id
"""

DASHBOARD_SUMMARY_SQL = _SLA_CTE + """
SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'Open') AS open,
       count(*) FILTER (WHERE status = 'In Progress') AS in_progress,
       count(*) FILTER (WHERE status = 'Resolved') AS resolved,
       count(*) FILTER (WHERE status = 'Closed') AS closed,
       count(*) FILTER (WHERE resolution_status = 'Breached') AS breached,
       count(*) FILTER (WHERE resolution_status = 'On Track' AND left_us > 0
                        AND left_us <= 86400000000) AS at_risk
FROM status WHERE (agent_id = 12 OR agent_id IS NULL) AND customer_id IN (SELECT id FROM users)
"""


def sla_breach_summary(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per priority (NULL included): unfinished tickets on track, breached, at risk and without a deadline.

    Unfinished means any status other than Resolved or Closed (NULL status
    included). One aggregate over the deadline columns.
    """
    df, _ = _deadlines(spark, tables_dir)
    status = sla.resolution_status(F.col("status"), F.col("resolution_due"), as_of)
    left = F.timestamp_diff("MICROSECOND", F.lit(as_of).cast("timestamp_ntz"), F.col("resolution_due"))
    risky = (status == "On Track") & (left > 0) & (left <= F.lit(24 * 3_600_000_000))
    unfinished = ~F.coalesce(F.col("status").isin("Resolved", "Closed"), F.lit(False))
    return (df.where(unfinished).groupBy("priority").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.count_if(status == "On Track").alias("on_track"),
        F.count_if(status == "Breached").alias("breached"),
        F.count_if(F.coalesce(risky, F.lit(False))).alias("at_risk"),
        F.count_if(F.col("resolution_due").isNull()).alias("no_deadline")))


SLA_BREACH_SUMMARY_SQL = _SLA_CTE + """
SELECT priority, count(*) AS open_tickets,
       count(*) FILTER (WHERE resolution_status = 'On Track') AS on_track,
       count(*) FILTER (WHERE resolution_status = 'Breached') AS breached,
       count(*) FILTER (WHERE resolution_status = 'On Track' AND left_us > 0
                        AND left_us <= 86400000000) AS at_risk,
       count(*) FILTER (WHERE resolution_due IS NULL) AS no_deadline
FROM status WHERE status IS NULL OR status NOT IN ('Resolved', 'Closed')
GROUP BY priority
"""


def agent_sla_breaches(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Per agent: unfinished tickets on track, breached and at risk, for staffing the queue.

    Lists every active agent and whoever else holds an unfinished ticket of a
    known customer. Tickets are counted before they meet the users.
    """
    t = load_tables(spark, tables_dir)
    unfinished = ~F.coalesce(F.col("status").isin("Resolved", "Closed"), F.lit(False))
    known = t.tickets.where(unfinished & F.col("agent_id").isNotNull()).join(
        t.users.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    timed = sla.with_deadlines(sla.with_sla_hours(known, t.priorities, t.sla_settings),
                               sla.load_calendar(t.system_settings))
    due = F.col("resolution_due")
    status = sla.resolution_status(F.col("status"), due, as_of)
    left = F.timestamp_diff("MICROSECOND", F.lit(as_of).cast("timestamp_ntz"), due)
    counts = timed.groupBy("agent_id").agg(
        F.count_if(status == "On Track").alias("on_track"),
        F.count_if(status == "Breached").alias("breached"),
        F.count_if((status == "On Track") & (left > 0) & (left <= F.lit(24 * 3_600_000_000))).alias("at_risk"))
    agents = t.users.select(F.col("id").alias("agent_id"), "username",
                            ((F.col("role") == "agent") & (F.col("status") == "active")).alias("staff"))
    figures = [F.coalesce(name, F.lit(0)).alias(name) for name in ("on_track", "breached", "at_risk")]
    return (agents.join(counts, "agent_id", "left").where(F.col("staff") | F.col("on_track").isNotNull())
            .select("agent_id", "username", *figures))


AGENT_SLA_BREACHES_SQL = _SLA_CTE + """
, held AS (
  SELECT agent_id, count(*) FILTER (WHERE resolution_status = 'On Track') AS on_track,
         count(*) FILTER (WHERE resolution_status = 'Breached') AS breached,
         count(*) FILTER (WHERE resolution_status = 'On Track' AND left_us > 0
                          AND left_us <= 86400000000) AS at_risk
  FROM status WHERE (status IS NULL OR status NOT IN ('Resolved', 'Closed'))
    AND customer_id IN (SELECT id FROM users)
  GROUP BY agent_id)
SELECT u.id AS agent_id, u.username, coalesce(on_track, 0) AS on_track,
       coalesce(breached, 0) AS breached, coalesce(at_risk, 0) AS at_risk
FROM users u LEFT JOIN held ON held.agent_id = u.id
WHERE held.agent_id IS NOT NULL OR (u.role = 'agent' AND u.status = 'active')
"""


def dashboard_at_risk_list(spark: SparkSession, tables_dir: str, agent_id: int = 12,
                           include_unassigned: bool = True, as_of: str = AS_OF) -> DataFrame:
    """The viewer's queue tickets due within 24 hours, with the local deadline and the time left."""
    t = load_tables(spark, tables_dir)
    cal = sla.load_calendar(t.system_settings)
    scoped = queue.queue_scope(t.tickets, agent_id=agent_id, include_unassigned=include_unassigned)
    known = scoped.join(t.users.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    timed = sla.with_deadlines(sla.with_sla_hours(known, t.priorities, t.sla_settings), cal)
    due = timed.withColumn("resolution_status", sla.resolution_status(
        F.col("status"), F.col("resolution_due"), as_of))
    return sla.at_risk(due, as_of).select(
        "id", "title", "status", "priority",
        sla.local_text(F.col("resolution_due"), cal).alias("resolution_due_local"), "time_left")

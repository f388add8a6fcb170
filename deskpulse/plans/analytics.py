"""Analytics jobs: counts, resolution times, agent metrics, trends, backlog age, keywords.

Each ``*_SQL`` constant is DuckDB SQL over the same tables (registered as
views under their names) stating what the job beside it returns for its
default parameters; the tests compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deskpulse.functions.text import STOP_WORDS
from deskpulse.operators import ageing, keywords, metrics, scope, trends
from deskpulse.plans.common import AS_OF, RANGE_END, RANGE_START
from deskpulse.sources.tables import load_tables

_IN_RANGE = ("created_at >= TIMESTAMP '2024-01-01 00:00:00' "
             "AND created_at < TIMESTAMP '2024-04-01 00:00:00'")
_HOURS = "date_diff('microsecond', created_at, resolved_at) / 3.6e9"


def _in_range(spark: SparkSession, tables_dir: str, start: str, end: str,
              viewer_id: int | None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    role = scope.viewer_role(t.users, viewer_id) if viewer_id is not None else None
    return scope.analytics_scope(scope.created_in_range(t.tickets, start, end), role, viewer_id)


AVG_RESOLUTION_TIME_SQL = f"""
SELECT coalesce(avg({_HOURS}), 0.0) AS avg_resolution_hours
FROM tickets WHERE status IN ('Resolved', 'Closed') AND resolved_at IS NOT NULL
"""


def avg_resolution_time(spark: SparkSession, tables_dir: str, start: str | None = None,
                        end: str | None = None) -> DataFrame:
    """Mean resolution hours over all finished tickets (optionally resolved in a range)."""
    return metrics.avg_resolution_time(load_tables(spark, tables_dir).tickets, start, end)


COUNTS_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS tickets FROM tickets
WHERE {_IN_RANGE} AND category IS NOT NULL GROUP BY category
"""


def counts_by_category(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    return metrics.counts_by_category(_in_range(spark, tables_dir, start, end, viewer_id))


COUNTS_BY_PRIORITY_SQL = f"""
SELECT priority, count(*) AS tickets FROM tickets
WHERE {_IN_RANGE} AND priority IS NOT NULL GROUP BY priority
"""


def counts_by_priority(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    return metrics.counts_by_priority(_in_range(spark, tables_dir, start, end, viewer_id))


COUNTS_BY_AGENT_SQL = f"""
SELECT agent_id, count(*) AS tickets FROM tickets
WHERE {_IN_RANGE} AND agent_id IS NOT NULL GROUP BY agent_id
"""


def counts_by_agent(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                    end: str = RANGE_END) -> DataFrame:
    return metrics.counts_by_agent(_in_range(spark, tables_dir, start, end, None))


DASHBOARD_STATUS_COUNTS_SQL = """
SELECT 'Total' AS status, count(*) AS tickets FROM tickets
UNION ALL
SELECT s.status, count(t.id) AS tickets
FROM (VALUES ('Open'), ('In Progress'), ('Resolved'), ('Closed')) AS s(status)
LEFT JOIN tickets t ON t.status = s.status GROUP BY s.status
"""


def dashboard_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline counts of the admin dashboard (all tickets)."""
    return metrics.dashboard_status_counts(load_tables(spark, tables_dir).tickets)


KPI_SUMMARY_SQL = f"""
SELECT count(*) AS total_tickets,
       coalesce(avg(CASE WHEN status IN ('Resolved', 'Closed') AND resolved_at IS NOT NULL
                         THEN {_HOURS} END), 0.0) AS avg_resolution_hours,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE 100.0 * count(*) FILTER (WHERE status IN ('Resolved', 'Closed')) / count(*)
       END AS resolution_rate,
       count(*) FILTER (WHERE status IN ('Open', 'In Progress')) AS active_tickets
FROM tickets WHERE {_IN_RANGE}
"""


def kpi_summary(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    return metrics.kpi_summary(_in_range(spark, tables_dir, start, end, viewer_id))


STATUS_BY_CATEGORY_SQL = f"""
SELECT category, status, count(*) AS tickets FROM tickets
WHERE {_IN_RANGE} AND category IS NOT NULL AND status IS NOT NULL GROUP BY category, status
"""


def status_by_category(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                       end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    return metrics.status_by_category(_in_range(spark, tables_dir, start, end, viewer_id))


def _resolution_sql(key: str) -> str:
    return f"""
SELECT {key}, avg({_HOURS}) AS avg_resolution_hours FROM tickets
WHERE status IN ('Resolved', 'Closed') AND {key} IS NOT NULL
  AND resolved_at >= TIMESTAMP '2024-01-01 00:00:00' AND resolved_at < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY {key}
"""


RESOLUTION_BY_CATEGORY_SQL = _resolution_sql("category")
RESOLUTION_BY_PRIORITY_SQL = _resolution_sql("priority")


def _resolution_by(spark: SparkSession, tables_dir: str, key: str, start: str, end: str,
                   viewer_id: int | None) -> DataFrame:
    t = load_tables(spark, tables_dir)
    role = scope.viewer_role(t.users, viewer_id) if viewer_id is not None else None
    return metrics.resolution_by(scope.analytics_scope(t.tickets, role, viewer_id), key, start, end)


def resolution_by_category(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                           end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    """Mean resolution hours per category over tickets finished in the range."""
    return _resolution_by(spark, tables_dir, "category", start, end, viewer_id)


def resolution_by_priority(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                           end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    """Mean resolution hours per priority over tickets finished in the range."""
    return _resolution_by(spark, tables_dir, "priority", start, end, viewer_id)


AGENT_PERFORMANCE_SQL = f"""
SELECT u.username AS agent_name, count(*) AS tickets_assigned,
       count(*) FILTER (WHERE t.status IN ('Resolved', 'Closed')) AS tickets_resolved,
       coalesce(avg(date_diff('microsecond', t.created_at, t.resolved_at) / 3.6e9), 0.0)
         AS avg_resolution_time_hours
FROM tickets t JOIN users u ON u.id = t.agent_id
WHERE t.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND t.created_at < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY u.id, u.username
"""


def agent_performance(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                      end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    """Per agent: assigned, resolved and mean resolution hours over tickets created in the range.

    Only an agent viewer narrows the tickets (to their own).
    """
    t = load_tables(spark, tables_dir)
    tickets = scope.created_in_range(t.tickets, start, end)
    if viewer_id is not None and scope.viewer_role(t.users, viewer_id) == "agent":
        tickets = scope.analytics_scope(tickets, "agent", viewer_id)
    return metrics.agent_performance(tickets, t.users)


FILTER_FACETS_SQL = f"""
WITH s AS (SELECT * FROM tickets WHERE {_IN_RANGE})
SELECT 'category' AS facet, category AS value FROM s
UNION SELECT 'priority', priority FROM s
UNION SELECT 'status', status FROM s
UNION SELECT 'agent_id', CAST(agent_id AS VARCHAR) FROM s WHERE agent_id IS NOT NULL
UNION SELECT 'customer_id', CAST(customer_id AS VARCHAR) FROM s WHERE customer_id IS NOT NULL
"""


def filter_facets(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                  end: str = RANGE_END, viewer_id: int | None = None) -> DataFrame:
    return metrics.filter_facets(_in_range(spark, tables_dir, start, end, viewer_id))


DATE_PRESET_COUNTS_SQL = """
WITH d AS (SELECT DATE '2024-03-20' AS a),
b AS (
  SELECT 'Today' AS preset, a AS lo, a AS hi FROM d
  UNION ALL SELECT 'This Week', CAST(date_trunc('week', a) AS DATE), a FROM d
  UNION ALL SELECT 'This Month', CAST(date_trunc('month', a) AS DATE), a FROM d
  UNION ALL SELECT 'Last Month', CAST(date_trunc('month', a) - INTERVAL 1 MONTH AS DATE),
                   CAST(date_trunc('month', a) - INTERVAL 1 DAY AS DATE) FROM d
  UNION ALL SELECT 'This Quarter', CAST(date_trunc('quarter', a) AS DATE), a FROM d
  UNION ALL SELECT 'This Year', CAST(date_trunc('year', a) AS DATE), a FROM d
  UNION ALL SELECT 'Last 30 Days', CAST(a - INTERVAL 30 DAY AS DATE), a FROM d)
SELECT b.preset, b.lo AS start_date, b.hi AS end_date, count(t.id) AS tickets
FROM b LEFT JOIN tickets t ON CAST(t.created_at AS DATE) BETWEEN b.lo AND b.hi
GROUP BY b.preset, b.lo, b.hi
"""


def date_preset_counts(spark: SparkSession, tables_dir: str, as_of: str = "2024-03-20") -> DataFrame:
    """Tickets created in each standard reporting period ending on ``as_of``."""
    return metrics.date_preset_counts(load_tables(spark, tables_dir).tickets,
                                      date.fromisoformat(as_of))


TICKET_TREND_SPARSE_SQL = """
SELECT strftime(created_at, '%Y-%W') AS bucket, count(*) AS tickets FROM tickets
WHERE created_at >= TIMESTAMP '2023-10-01 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
GROUP BY 1
"""


def ticket_trend_sparse(spark: SparkSession, tables_dir: str, start: str = "2023-10-01 00:00:00",
                        end: str = "2024-04-01 00:00:00", grouping: str = "weekly") -> DataFrame:
    """Tickets per Monday-started year-week label; only weeks with tickets."""
    return trends.ticket_trend_sparse(load_tables(spark, tables_dir).tickets, start, end, grouping)


TICKET_TREND_DENSE_SQL = """
WITH c AS (
  SELECT CAST(created_at AS DATE) + CAST(7 - isodow(created_at) AS INTEGER) AS period,
         count(*) AS tickets
  FROM tickets WHERE created_at IS NOT NULL GROUP BY 1),
b AS (SELECT CAST(min(period) AS TIMESTAMP) AS lo, CAST(max(period) AS TIMESTAMP) AS hi FROM c),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS period FROM b)
SELECT s.period, coalesce(c.tickets, 0) AS tickets FROM s LEFT JOIN c ON c.period = s.period
"""


def ticket_trend_dense(spark: SparkSession, tables_dir: str, grouping: str = "weekly") -> DataFrame:
    """Tickets per week labelled by its closing Sunday, empty weeks as zero."""
    return trends.ticket_trend_dense(load_tables(spark, tables_dir).tickets, grouping)


CREATED_VS_RESOLVED_SQL = """
WITH c AS (SELECT strftime(created_at, '%Y-%m') AS b, count(*) AS n FROM tickets
           WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
           GROUP BY 1),
r AS (SELECT strftime(resolved_at, '%Y-%m') AS b, count(*) AS n FROM tickets
      WHERE resolved_at >= TIMESTAMP '2024-01-01 00:00:00' AND resolved_at < TIMESTAMP '2024-04-01 00:00:00'
      GROUP BY 1)
SELECT coalesce(c.b, r.b) AS bucket, coalesce(c.n, 0) AS created, coalesce(r.n, 0) AS resolved
FROM c FULL OUTER JOIN r ON c.b = r.b
"""


def created_vs_resolved(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                        end: str = RANGE_END, grouping: str = "monthly",
                        viewer_id: int | None = None) -> DataFrame:
    """Per month, tickets created and tickets resolved in the range."""
    t = load_tables(spark, tables_dir)
    role = scope.viewer_role(t.users, viewer_id) if viewer_id is not None else None
    return trends.created_vs_resolved(scope.analytics_scope(t.tickets, role, viewer_id), start, end,
                                      grouping)


OPEN_TICKET_AGE_SQL = """
SELECT id, title, category,
       CAST(floor(date_diff('microsecond', created_at, TIMESTAMP '2024-04-01 00:00:00') / 86400000000.0)
            AS BIGINT) AS age_days
FROM tickets WHERE status IN ('Open', 'In Progress')
"""


def open_ticket_age(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ageing.open_ticket_age(load_tables(spark, tables_dir).tickets, as_of)


OPEN_AGE_HISTOGRAM_SQL = f"""
SELECT age_days, count(*) AS tickets FROM ({OPEN_TICKET_AGE_SQL}) WHERE age_days IS NOT NULL
GROUP BY age_days
"""


def open_age_histogram(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    return ageing.open_age_histogram(open_ticket_age(spark, tables_dir, as_of))


STOP_WORD_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in STOP_WORDS)
TOP_KEYWORDS_SQL = f"""
WITH w AS (
  SELECT unnest(regexp_extract_all(lower(title || ' ' || coalesce(description, '')), '[a-z]+'))
         AS keyword
  FROM tickets)
SELECT keyword, count(*) AS count FROM w
WHERE length(keyword) >= 3 AND keyword NOT IN ({STOP_WORD_LIST})
GROUP BY keyword ORDER BY count DESC, keyword LIMIT 10
"""


def top_keywords(spark: SparkSession, tables_dir: str, top_n: int = 10) -> DataFrame:
    """The most frequent keywords over all ticket titles and descriptions."""
    return keywords.top_keywords(load_tables(spark, tables_dir).tickets, top_n)


RECURRING_ISSUES_SQL = f"""
SELECT category, tickets, CAST(row_number() OVER (ORDER BY tickets DESC, category) AS INTEGER) AS rank
FROM (SELECT category, count(*) AS tickets FROM tickets
      WHERE {_IN_RANGE} AND category IS NOT NULL GROUP BY category)
ORDER BY tickets DESC, category LIMIT 5
"""


def recurring_issues(spark: SparkSession, tables_dir: str, top_n: int = 5,
                     start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """The categories with the most tickets created in the range, ranked."""
    counts = metrics.counts_by(_in_range(spark, tables_dir, start, end, None), "category")
    return keywords.top_groups(counts, "category", "tickets", top_n)

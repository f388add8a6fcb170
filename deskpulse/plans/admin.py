"""Admin and directory jobs: user lookups, reference data, audit-log views, data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import constraints, directory
from deskpulse.schemas import TICKETS
from deskpulse.session import run_dir
from deskpulse.sources.tables import load_tables, materialise, read_table, typed_users

TYPED_SCAN_SQL = """
SELECT id, username, email, role, created_at, coalesce(status, 'active') AS status FROM users
"""


def typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The users table read with its declared types; a missing status reads as 'active'."""
    return typed_users(read_table(spark, tables_dir, "users"))


USER_SEARCH_SQL = """
SELECT id, username, email, role, created_at, status FROM users
WHERE status = 'active'
  AND (regexp_matches(username, 'BOT|ops\\.', 'i') OR regexp_matches(email, 'BOT|ops\\.', 'i'))
"""


def user_search(spark: SparkSession, tables_dir: str, pattern: str = r"BOT|ops\.",
                role: str | None = None, status: str | None = "active") -> DataFrame:
    return directory.user_search(load_tables(spark, tables_dir).users, pattern, role, status)


ACTIVE_USERS_BY_ROLE_SQL = """
SELECT role, id, username FROM users WHERE status = 'active' AND role IN ('agent', 'customer')
"""


def active_users_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.active_users_by_role(load_tables(spark, tables_dir).users)


DIMENSION_LISTING_SQL = """
SELECT 'category' AS kind, id, name, description, color, CAST(NULL AS INTEGER) AS sort_order
FROM categories WHERE NOT archived
UNION ALL
SELECT 'priority', id, name, description, color, sort_order FROM priorities
"""


def dimension_listing(spark: SparkSession, tables_dir: str, include_archived: bool = False) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return directory.dimension_listing(t.categories, t.priorities, include_archived)


ACTIVITY_LOG_FILTER_SQL = """
SELECT l.id, l.user_id, u.username, l.action_type, l.resource_type, l.resource_id, l.details,
       l.timestamp,
       row_number() OVER (ORDER BY l.timestamp DESC NULLS LAST, l.id DESC) AS position
FROM activity_logs l LEFT JOIN users u ON u.id = l.user_id
WHERE CAST(l.timestamp AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  AND l.action_type = 'ticket_updated'
"""


def activity_log_filter(spark: SparkSession, tables_dir: str, start_date: str = "2024-02-01",
                        end_date: str = "2024-02-29", user_id: int | None = None,
                        action_type: str | None = "ticket_updated") -> DataFrame:
    """Audit-log rows in an inclusive date range, with actor names, numbered newest first."""
    t = load_tables(spark, tables_dir)
    return directory.activity_log_filter(t.activity_logs, t.users, start_date, end_date, user_id,
                                         action_type)


ACTIVITY_LOG_PAGE_SQL = f"""
WITH f AS ({ACTIVITY_LOG_FILTER_SQL})
SELECT f.*, (SELECT count(*) FROM f) AS total_rows,
       CAST(ceil((SELECT count(*) FROM f) / 10.0) AS BIGINT) AS total_pages
FROM f WHERE position > 20 AND position <= 30
"""


def activity_log_page(spark: SparkSession, tables_dir: str, limit: int | None = 10,
                      offset: int | None = 20) -> DataFrame:
    """Page ``offset / limit + 1`` of the filtered audit log, with total rows and pages."""
    t = load_tables(spark, tables_dir)
    rows = directory.activity_log_rows(t.activity_logs, "2024-02-01", "2024-02-29", None, "ticket_updated")
    return directory.with_actor_names(directory.activity_log_page(rows, limit, offset), t.users)


RESOLVE_USERS_SQL = """
SELECT c.change_id,
       CASE WHEN c.user_id IS NOT NULL THEN ui.id WHEN c.email IS NOT NULL THEN ue.id
            WHEN c.username IS NOT NULL THEN un.id END AS matched_id,
       CASE WHEN c.user_id IS NOT NULL THEN ui.username WHEN c.email IS NOT NULL THEN ue.username
            WHEN c.username IS NOT NULL THEN un.username END AS matched_username
FROM user_changes c
LEFT JOIN users ui ON ui.id = c.user_id
LEFT JOIN users ue ON ue.email = c.email
LEFT JOIN users un ON un.username = c.username
"""


def resolve_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve every user-change row's user reference by its first present key."""
    t = load_tables(spark, tables_dir)
    return directory.resolve_users(t.user_changes.select("change_id", "user_id", "email", "username"),
                                   t.users)


SLA_POLICY_MATRIX_SQL = """
SELECT p.id AS priority_id, p.name, p.sort_order,
       CASE WHEN s.priority_id IS NULL THEN 24 ELSE s.response_time_hours END AS response_time_hours,
       CASE WHEN s.priority_id IS NULL THEN 48 ELSE s.resolution_time_hours END AS resolution_time_hours,
       s.priority_id IS NOT NULL AS configured
FROM priorities p LEFT JOIN sla_settings s ON s.priority_id = p.id
"""


def sla_policy_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return directory.sla_policy_matrix(t.priorities, t.sla_settings)


CATEGORY_USAGE_SQL = """
SELECT c.id, c.name, c.archived, count(t.id) AS tickets
FROM categories c LEFT JOIN tickets t ON t.category = c.name GROUP BY c.id, c.name, c.archived
"""


def category_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return directory.category_usage(t.categories, t.tickets)


AGENT_WORKLOAD_SQL = """
SELECT u.id AS agent_id, u.username, count(t.id) AS open_tickets
FROM users u LEFT JOIN tickets t ON t.agent_id = u.id AND t.status = 'Open'
WHERE u.role = 'agent' AND u.status = 'active' GROUP BY u.id, u.username
"""


def agent_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return directory.agent_workload(t.users, t.tickets)


DISTINCT_ACTIVITY_USERS_SQL = """
SELECT u.id AS user_id, u.username FROM users u
WHERE u.id IN (SELECT user_id FROM activity_logs WHERE user_id IS NOT NULL)
"""


def distinct_activity_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return directory.distinct_activity_users(t.activity_logs, t.users)


DISTINCT_ACTION_TYPES_SQL = "SELECT DISTINCT action_type FROM activity_logs"


def distinct_action_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return directory.distinct_action_types(load_tables(spark, tables_dir).activity_logs)


CONSTRAINT_AUDIT_SQL = constraints.CONSTRAINT_AUDIT_SQL

CONSTRAINT_TABLES = ("tickets", "users", "categories", "priorities", "sla_settings",
                     "system_settings", "activity_logs")


def constraint_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every not-null, unique, allowed-value and reference violation of the seven base tables.

    The tables are read as stored (no defaults filled in), since the audit
    is about the stored data.
    """
    tables = {name: read_table(spark, tables_dir, name) for name in CONSTRAINT_TABLES}
    return constraints.constraint_audit(tables)


LOAD_TICKET_SNAPSHOT_SQL = """
SELECT t.* FROM tickets t
WHERE t.id IS NOT NULL AND t.id IN (SELECT id FROM tickets GROUP BY id HAVING count(*) = 1)
  AND t.title IS NOT NULL AND t.description IS NOT NULL AND t.customer_id IS NOT NULL
  AND (t.priority IS NULL OR t.priority IN ('Low', 'Medium', 'High', 'Critical'))
  AND (t.status IS NULL OR t.status IN ('Open', 'In Progress', 'Resolved', 'Closed'))
  AND t.customer_id IN (SELECT id FROM users)
  AND (t.agent_id IS NULL OR t.agent_id IN (SELECT id FROM users))
"""


def load_ticket_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the raw snapshot with its declared schema, quarantine invalid rows, keep the valid ones.

    Writes the valid rows as the typed ticket table and the invalid rows, each
    with its first failed check, as the quarantine.
    """
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "load_ticket_snapshot")
    checked = materialise(constraints.ticket_quarantine_reason(t.tickets, t.users), f"{out}/checked")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/quarantine")
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(f"{out}/tickets")
    return spark.read.schema(TICKETS).parquet(f"{out}/tickets")

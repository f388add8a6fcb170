"""Jobs over the account feed and the reference-data feeds; each writes new table versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import account_merge, accounts, reference_data
from deskpulse.operators.intake import high_water_mark
from deskpulse.session import run_dir
from deskpulse.sources.published import publish
from deskpulse.sources.tables import load_tables, materialise, write_appended


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def ingest_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create accounts from the create requests; writes the users table, rejects and audit rows."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "ingest_users")
    checked = materialise(accounts.check_user_creates(t.user_changes, t.users), f"{out}/checked")
    created = materialise(accounts.new_users(checked.where("accepted"), high_water_mark(t.users)),
                          f"{out}/created")
    write_appended(t, "users", created, f"{out}/users")
    _write(checked.where(~F.col("accepted")).select("change_id", "reason"), f"{out}/rejected")
    _write(accounts.user_created_audit(created), f"{out}/audit_rows")
    return created


def apply_user_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply admin and self-service edits; writes the users table, rejects and audit rows."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "apply_user_updates")
    checked = materialise(accounts.check_user_updates(t.user_changes, t.users), f"{out}/checked")
    users = materialise(accounts.apply_user_updates(t.users, checked), f"{out}/users")
    _write(checked.where(~F.col("accepted")).select("change_id", "reason"), f"{out}/rejected")
    _write(accounts.user_update_audit(checked), f"{out}/audit_rows")
    return users


def delete_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process delete requests; writes the users table without the deleted users and audit rows."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "delete_users")
    outcomes = materialise(accounts.delete_outcomes(t.user_changes, t.users, t.tickets, t.activity_logs,
                                                    t.system_settings), f"{out}/outcomes")
    _write(accounts.remaining_users(t.users, outcomes), f"{out}/users")
    _write(accounts.user_deleted_audit(outcomes), f"{out}/audit_rows")
    return outcomes.select("change_id", "user_id", "outcome")


def apply_category_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply category adds, edits and archive toggles."""
    t = load_tables(spark, tables_dir)
    return reference_data.apply_category_changes(t.categories, t.dimension_changes)


def apply_priority_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return reference_data.apply_priority_updates(t.priorities, t.dimension_changes)


def upsert_sla_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert SLA hours from admin batches; writes the new table and one audit row per batch."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "upsert_sla_settings")
    checked = reference_data.sla_batches(t.setting_changes, t.priorities)
    table = materialise(reference_data.upsert_sla_settings(t.sla_settings, checked), f"{out}/sla_settings")
    _write(reference_data.sla_audit_rows(checked), f"{out}/audit_rows")
    return table


def upsert_system_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert system settings; writes the new table and one audit row per write."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "upsert_system_settings")
    table = materialise(reference_data.upsert_system_settings(t.system_settings, t.setting_changes),
                        f"{out}/system_settings")
    _write(reference_data.setting_audit_rows(t.setting_changes), f"{out}/audit_rows")
    return table


APPLY_PRIORITY_UPDATES_SQL = """
WITH c AS (SELECT * FROM dimension_changes WHERE op = 'update_priority'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT p.id, p.name, CASE WHEN c.id IS NULL THEN p.description ELSE c.description END AS description,
       CASE WHEN c.id IS NULL THEN p.color ELSE c.color END AS color, p.sort_order, p.created_at
FROM priorities p LEFT JOIN c ON c.id = p.id
"""

UPSERT_SYSTEM_SETTINGS_SQL = """
WITH w AS (SELECT * FROM setting_changes WHERE kind = 'system' AND setting_key IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY setting_key ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT coalesce(s.setting_key, w.setting_key) AS setting_key,
       CASE WHEN w.change_id IS NULL THEN s.setting_value ELSE w.setting_value END AS setting_value,
       CASE WHEN w.change_id IS NULL THEN s.updated_at ELSE w.changed_at END AS updated_at,
       CASE WHEN w.change_id IS NULL THEN s.updated_by ELSE w.actor_id END AS updated_by
FROM system_settings s FULL OUTER JOIN w ON w.setting_key = s.setting_key
"""

UPSERT_SLA_SETTINGS_SQL = """
WITH r AS (SELECT * FROM setting_changes WHERE kind = 'sla'),
bad AS (SELECT DISTINCT batch_id FROM r
        WHERE response_time_hours IS NULL OR resolution_time_hours IS NULL OR response_time_hours < 0
           OR resolution_time_hours < 0 OR priority_id IS NULL
           OR priority_id NOT IN (SELECT id FROM priorities)),
w AS (SELECT * FROM r WHERE batch_id NOT IN (SELECT batch_id FROM bad)
      QUALIFY row_number() OVER (PARTITION BY priority_id ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT s.id, s.priority_id, coalesce(w.response_time_hours, s.response_time_hours) AS response_time_hours,
       coalesce(w.resolution_time_hours, s.resolution_time_hours) AS resolution_time_hours,
       coalesce(w.changed_at, s.updated_at) AS updated_at
FROM sla_settings s LEFT JOIN w ON w.priority_id = s.priority_id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sla_settings) + row_number() OVER (ORDER BY w.priority_id),
       w.priority_id, w.response_time_hours, w.resolution_time_hours, w.changed_at
FROM w WHERE w.priority_id NOT IN (SELECT priority_id FROM sla_settings)
"""

DELETE_USERS_SQL = """
WITH d AS (SELECT change_id, changed_at, user_id FROM user_changes WHERE op = 'delete'),
b AS (
  SELECT d.*,
         CASE WHEN d.user_id IS NULL OR d.user_id NOT IN (SELECT id FROM users) THEN 'unknown_user'
              WHEN d.user_id IN (SELECT customer_id FROM tickets WHERE customer_id IS NOT NULL
                                 UNION SELECT agent_id FROM tickets WHERE agent_id IS NOT NULL)
                THEN 'has_tickets'
              WHEN d.user_id IN (SELECT user_id FROM activity_logs WHERE user_id IS NOT NULL)
                THEN 'has_log_rows'
              WHEN d.user_id IN (SELECT updated_by FROM system_settings WHERE updated_by IS NOT NULL)
                THEN 'has_settings'
              ELSE 'deleted' END AS base
  FROM d)
SELECT change_id, user_id,
       CASE WHEN base = 'deleted'
                 AND row_number() OVER (PARTITION BY user_id, base ORDER BY changed_at, change_id) > 1
            THEN 'unknown_user' ELSE base END AS outcome
FROM b
"""


def upsert_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both settings upserts; return (table, rows) of the written tables."""
    sla = upsert_sla_settings(spark, tables_dir)
    system = upsert_system_settings(spark, tables_dir)
    return spark.createDataFrame([("sla_settings", sla.count()), ("system_settings", system.count())],
                                 "table string, rows bigint")


def merge_duplicate_accounts(spark: SparkSession, tables_dir: str, published_dir: str | None = None) -> DataFrame:
    """Merge customer accounts whose e-mail addresses differ only in case; all their references move to the account kept.

    The new tables, with unchanged copies of the small ones, are published together as the last step.
    """
    t, out = load_tables(spark, tables_dir), run_dir(spark, "merge_duplicate_accounts")
    merged = materialise(account_merge.duplicate_accounts(t.users), f"{out}/merged")
    report = materialise(account_merge.merge_report(merged, t.tickets, t.activity_logs), f"{out}/report")
    tables = {
        "users": t.users.join(merged, t.users["id"] == merged["user_id"], "left_anti"),
        "tickets": account_merge.redirected(t.tickets, merged, "customer_id", "agent_id"),
        "activity_logs": account_merge.redirected(t.activity_logs, merged, "user_id"),
        "system_settings": account_merge.redirected(t.system_settings, merged, "updated_by"),
        "categories": t.categories, "priorities": t.priorities, "sla_settings": t.sla_settings,
    }
    for name, rows in tables.items():
        _write(rows, f"{out}/tables/{name}.parquet")
    publish(spark, published_dir or out, f"{out}/tables")
    return report


MERGE_DUPLICATE_ACCOUNTS_SQL = """
WITH g AS (
  SELECT id AS user_id, first_value(id) OVER (PARTITION BY lower(email) ORDER BY status <> 'active', id) AS kept_id
  FROM users WHERE role = 'customer' AND email IS NOT NULL)
SELECT user_id, kept_id,
       (SELECT count(*) FROM tickets t WHERE t.customer_id = g.user_id OR t.agent_id = g.user_id) AS tickets_moved,
       (SELECT count(*) FROM activity_logs l WHERE l.user_id = g.user_id) AS logs_moved
FROM g WHERE user_id <> kept_id
"""

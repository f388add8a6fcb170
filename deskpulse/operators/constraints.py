"""Declared table constraints, checked as data: not-null, unique, allowed values, references.

Each rule is a filter, a grouped count or an anti-join; the results are one
long list of (table_name, row_key, rule) violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import key_exists
from deskpulse.schemas import TICKET_PRIORITIES, TICKET_STATUSES, USER_ROLES, USER_STATUSES

KEY_COLUMNS = {"tickets": "id", "users": "id", "categories": "id", "priorities": "id",
               "sla_settings": "id", "system_settings": "setting_key", "activity_logs": "id"}
NOT_NULL = {
    "tickets": ["id", "title", "description", "customer_id"],
    "users": ["id", "username", "email", "role", "status"],
    "categories": ["id", "name", "archived"],
    "priorities": ["id", "name"],
    "sla_settings": ["id", "priority_id", "response_time_hours", "resolution_time_hours"],
    "system_settings": ["setting_key"],
    "activity_logs": ["id", "action_type"],
}
UNIQUE = {
    "tickets": ["id"], "users": ["id", "username", "email"], "categories": ["id", "name"],
    "priorities": ["id", "name"], "sla_settings": ["id", "priority_id"],
    "system_settings": ["setting_key"], "activity_logs": ["id"],
}
CHECKS = {
    "tickets": {"priority": TICKET_PRIORITIES, "status": TICKET_STATUSES},
    "users": {"role": USER_ROLES, "status": USER_STATUSES},
}
REFERENCES = [
    ("tickets", "customer_id", "users", "id"),
    ("tickets", "agent_id", "users", "id"),
    ("activity_logs", "user_id", "users", "id"),
    ("system_settings", "updated_by", "users", "id"),
    ("sla_settings", "priority_id", "priorities", "id"),
]

VIOLATION_COLUMNS = ["table_name", "row_key", "rule"]


def _rows(df: DataFrame, table: str, cond: Column, rule: str) -> DataFrame:
    return df.where(cond).select(F.lit(table).alias("table_name"),
                                 F.col(KEY_COLUMNS[table]).cast("string").alias("row_key"),
                                 F.lit(rule).alias("rule"))


def table_violations(tables: dict[str, DataFrame], table: str) -> list[DataFrame]:
    """Violations of one table's own rules (not-null, unique, allowed values, references)."""
    df = tables[table]
    out = []
    # Row-local rules (not-null and allowed values) in one pass over the table.
    local = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[table]]
    local += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(allowed), F.lit(f"check:{c}"))
              for c, allowed in CHECKS.get(table, {}).items()]
    out.append(df.select(F.lit(table).alias("table_name"),
                         F.col(KEY_COLUMNS[table]).cast("string").alias("row_key"),
                         F.explode(F.array(*local)).alias("rule")).where(F.col("rule").isNotNull()))
    for c in UNIQUE[table]:
        dup = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")) \
            .where(F.col("_n") > 1).select(c)
        out.append(_rows(df.join(dup, c, "left_semi"), table, F.lit(True), f"unique:{c}"))
    for src, col, dst, dst_col in REFERENCES:
        if src != table:
            continue
        targets = tables[dst].select(F.col(dst_col).alias(col)).where(F.col(col).isNotNull()).distinct()
        orphans = df.where(F.col(col).isNotNull()).join(targets, col, "left_anti")
        out.append(_rows(orphans, table, F.lit(True), f"fk:{col}"))
    return out


def constraint_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct (table_name, row_key, rule) violated across the seven base tables."""
    parts = [p for t in KEY_COLUMNS for p in table_violations(tables, t)]
    return reduce(DataFrame.unionByName, parts).distinct()


TICKET_CHECKS = ("id_missing", "id_repeated", "title_missing", "description_missing",
                 "customer_missing", "priority_invalid", "status_invalid", "customer_unknown",
                 "agent_unknown")


def ticket_quarantine_reason(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Each ticket row with ``reason``, the first failed ticket check, or NULL when valid."""
    repeated = tickets.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("_n")) \
        .where(F.col("_n") > 1).select("id", F.lit(True).alias("_repeated"))
    t = tickets.join(repeated, "id", "left")
    t = key_exists(t, "customer_id", users, "id", "_cust_ok", salt_by=["id", "title"], few_keys=False)
    t = key_exists(t, "agent_id", users, "id", "_agent_ok", salt_by=["id", "title"], keys_from=tickets)
    reason = (F.when(F.col("id").isNull(), "id_missing")
              .when(F.coalesce(F.col("_repeated"), F.lit(False)), "id_repeated")
              .when(F.col("title").isNull(), "title_missing")
              .when(F.col("description").isNull(), "description_missing")
              .when(F.col("customer_id").isNull(), "customer_missing")
              .when(F.col("priority").isNotNull() & ~F.col("priority").isin(TICKET_PRIORITIES),
                    "priority_invalid")
              .when(F.col("status").isNotNull() & ~F.col("status").isin(TICKET_STATUSES), "status_invalid")
              .when(~F.col("_cust_ok"), "customer_unknown")
              .when(F.col("agent_id").isNotNull() & ~F.col("_agent_ok"), "agent_unknown"))
    return t.withColumn("reason", reason).drop("_repeated", "_cust_ok", "_agent_ok")


def _audit_sql() -> str:
    parts = []
    for table, key in KEY_COLUMNS.items():
        rk = f"CAST({key} AS VARCHAR)"
        for c in NOT_NULL[table]:
            parts.append(f"SELECT '{table}' AS table_name, {rk} AS row_key, 'not_null:{c}' AS rule "
                         f"FROM {table} WHERE {c} IS NULL")
        for c in UNIQUE[table]:
            parts.append(f"SELECT '{table}', {rk}, 'unique:{c}' FROM {table} WHERE {c} IN "
                         f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
        for c, allowed in CHECKS.get(table, {}).items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT '{table}', {rk}, 'check:{c}' FROM {table} "
                         f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values})")
    for src, col, dst, dst_col in REFERENCES:
        rk = f"CAST({KEY_COLUMNS[src]} AS VARCHAR)"
        parts.append(f"SELECT '{src}', {rk}, 'fk:{col}' FROM {src} WHERE {col} IS NOT NULL AND {col} NOT IN "
                     f"(SELECT {dst_col} FROM {dst} WHERE {dst_col} IS NOT NULL)")
    return "\nUNION\n".join(parts)


# DuckDB statement of the same rules, one SELECT per rule, for the tests.
CONSTRAINT_AUDIT_SQL = _audit_sql()

"""Declared schemas of the help-desk tables and change feeds.

Files are always read with these schemas, never with an inferred one, so that
a column missing from older files reads as NULL instead of failing, and the
types downstream are stable. Timestamps are ``TIMESTAMP_NTZ`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, B, TS = StringType(), LongType(), IntegerType(), BooleanType(), TimestampNTZType()

TICKETS = _schema(
    ("id", L), ("title", S), ("description", S), ("category", S), ("priority", S),
    ("status", S), ("customer_id", L), ("agent_id", L), ("created_at", TS),
    ("updated_at", TS), ("resolved_at", TS))

USERS = _schema(
    ("id", L), ("username", S), ("email", S), ("role", S), ("created_at", TS), ("status", S))

CATEGORIES = _schema(
    ("id", L), ("name", S), ("description", S), ("color", S), ("archived", B),
    ("created_at", TS))

PRIORITIES = _schema(
    ("id", L), ("name", S), ("description", S), ("color", S), ("sort_order", I),
    ("created_at", TS))

SLA_SETTINGS = _schema(
    ("id", L), ("priority_id", L), ("response_time_hours", I),
    ("resolution_time_hours", I), ("updated_at", TS))

SYSTEM_SETTINGS = _schema(
    ("setting_key", S), ("setting_value", S), ("updated_at", TS), ("updated_by", L))

ACTIVITY_LOGS = _schema(
    ("id", L), ("user_id", L), ("action_type", S), ("resource_type", S),
    ("resource_id", L), ("details", S), ("timestamp", TS))

TICKET_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("actor_id", L), ("op", S), ("ticket_id", L),
    ("set_fields", ArrayType(S, True)), ("status", S), ("agent_id", L), ("category", S),
    ("priority", S))

NEW_TICKETS = _schema(
    ("seq", L), ("submitted_at", TS), ("title", S), ("description", S),
    ("customer_id", L), ("category", S), ("priority", S))

USER_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("op", S), ("user_id", L), ("username", S),
    ("email", S), ("role", S), ("status", S))

DIMENSION_CHANGES = _schema(
    ("change_id", L), ("changed_at", TS), ("op", S), ("id", L), ("name", S),
    ("description", S), ("color", S), ("archived", B))

SETTING_CHANGES = _schema(
    ("change_id", L), ("batch_id", L), ("changed_at", TS), ("actor_id", L), ("kind", S),
    ("priority_id", L), ("response_time_hours", I), ("resolution_time_hours", I),
    ("setting_key", S), ("setting_value", S))

TABLE_SCHEMAS: dict[str, StructType] = {
    "tickets": TICKETS,
    "users": USERS,
    "categories": CATEGORIES,
    "priorities": PRIORITIES,
    "sla_settings": SLA_SETTINGS,
    "system_settings": SYSTEM_SETTINGS,
    "activity_logs": ACTIVITY_LOGS,
    "ticket_changes": TICKET_CHANGES,
    "new_tickets": NEW_TICKETS,
    "user_changes": USER_CHANGES,
    "dimension_changes": DIMENSION_CHANGES,
    "setting_changes": SETTING_CHANGES,
}

TICKET_COLUMNS = [f.name for f in TICKETS.fields]
USER_COLUMNS = [f.name for f in USERS.fields]

# Allowed values of the enumerated text columns; comparisons are exact.
TICKET_STATUSES = ["Open", "In Progress", "Resolved", "Closed"]
TERMINAL_STATUSES = ["Resolved", "Closed"]
ACTIVE_STATUSES = ["Open", "In Progress"]
TICKET_PRIORITIES = ["Low", "Medium", "High", "Critical"]
USER_ROLES = ["admin", "agent", "customer"]
USER_STATUSES = ["active", "inactive"]

"""Hand-made rows that each break one rule, with the expected finding written out."""

from __future__ import annotations

from datetime import datetime

from deskpulse.operators import accounts, constraints
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.session import shared_dir
from deskpulse.sources.tables import load_tables, read_appended, write_appended

VALID = {
    "tickets": {"title": "t", "description": "d", "customer_id": 1, "priority": "High", "status": "Open"},
    "users": {"role": "agent", "status": "active"},
    "categories": {"archived": False},
    "priorities": {},
    "sla_settings": {"response_time_hours": 1, "resolution_time_hours": 2},
    "system_settings": {},
    "activity_logs": {"action_type": "login", "user_id": 1},
}
NAMED = {"users": ("username", "email"), "categories": ("name",), "priorities": ("name",)}

#: Table, what is wrong with an otherwise valid row, and the rule it breaks.
BROKEN = [
    ("tickets", {"id": None}, "not_null:id"), ("tickets", {"title": None}, "not_null:title"),
    ("tickets", {"description": None}, "not_null:description"), ("tickets", {"customer_id": None}, "not_null:customer_id"),
    ("tickets", {"priority": "Huge"}, "check:priority"), ("tickets", {"status": "Lost"}, "check:status"),
    ("tickets", {"customer_id": 999}, "fk:customer_id"), ("tickets", {"agent_id": 999}, "fk:agent_id"),
    ("tickets", {"id": 1}, "unique:id"),
    ("users", {"id": None}, "not_null:id"), ("users", {"username": None}, "not_null:username"),
    ("users", {"email": None}, "not_null:email"), ("users", {"role": None}, "not_null:role"),
    ("users", {"status": None}, "not_null:status"), ("users", {"role": "boss"}, "check:role"),
    ("users", {"status": "gone"}, "check:status"), ("users", {"id": 1}, "unique:id"),
    ("users", {"username": "username1"}, "unique:username"), ("users", {"email": "email1"}, "unique:email"),
    ("categories", {"id": None}, "not_null:id"), ("categories", {"name": None}, "not_null:name"),
    ("categories", {"archived": None}, "not_null:archived"), ("categories", {"id": 1}, "unique:id"),
    ("categories", {"name": "name1"}, "unique:name"),
    ("priorities", {"id": None}, "not_null:id"), ("priorities", {"name": None}, "not_null:name"),
    ("priorities", {"id": 1}, "unique:id"), ("priorities", {"name": "name1"}, "unique:name"),
    ("sla_settings", {"id": None}, "not_null:id"), ("sla_settings", {"priority_id": None}, "not_null:priority_id"),
    ("sla_settings", {"response_time_hours": None}, "not_null:response_time_hours"),
    ("sla_settings", {"resolution_time_hours": None}, "not_null:resolution_time_hours"),
    ("sla_settings", {"priority_id": 999}, "fk:priority_id"), ("sla_settings", {"id": 1}, "unique:id"),
    ("sla_settings", {"priority_id": 1}, "unique:priority_id"),
    ("system_settings", {"setting_key": None}, "not_null:setting_key"),
    ("system_settings", {"setting_key": "1"}, "unique:setting_key"), ("system_settings", {"updated_by": 999}, "fk:updated_by"),
    ("activity_logs", {"id": None}, "not_null:id"), ("activity_logs", {"action_type": None}, "not_null:action_type"),
    ("activity_logs", {"user_id": 999}, "fk:user_id"), ("activity_logs", {"id": 1}, "unique:id"),
]


def frame(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def valid_row(table, n):
    key = {"setting_key": str(n)} if table == "system_settings" else {"id": n}
    names = {column: f"{column}{n}" for column in NAMED.get(table, ())}
    return VALID[table] | key | names | ({"priority_id": n} if table == "sla_settings" else {})


def test_every_constraint_is_found(spark):
    rows = {table: [valid_row(table, 1)] for table in VALID}
    rows["priorities"] += [valid_row("priorities", n) for n in range(100, 100 + len(BROKEN))]
    expected = set()
    for n, (table, fault, rule) in enumerate(BROKEN, start=100):
        n += 100 * (table == "priorities")
        row = valid_row(table, n) | fault
        rows[table].append(row)
        key = row["setting_key" if table == "system_settings" else "id"]
        expected.add((table, None if key is None else str(key), rule))
        if rule.startswith("unique:"):
            expected.add((table, "1", rule))
    found = constraints.constraint_audit({table: frame(spark, table, content) for table, content in rows.items()})
    assert {tuple(row) for row in found.collect()} == expected


def test_quarantine_names_the_first_failed_check(spark):
    faults = {2: ({"title": None}, "title_missing"), 3: ({"description": None}, "description_missing"),
              4: ({"customer_id": None}, "customer_missing"), 5: ({"priority": "Huge"}, "priority_invalid"),
              6: ({"status": "Lost"}, "status_invalid"), 7: ({"customer_id": 9}, "customer_unknown"),
              8: ({"agent_id": 9}, "agent_unknown"), 10: ({"title": None, "status": "Lost"}, "title_missing"),
              None: ({"id": None}, "id_missing"), 1: ({}, None)}
    tickets = [valid_row("tickets", n) | fault for n, (fault, _) in faults.items()] + [valid_row("tickets", 11)] * 2
    judged = constraints.ticket_quarantine_reason(frame(spark, "tickets", tickets),
                                                  frame(spark, "users", [valid_row("users", 1)]))
    assert {row["id"]: row["reason"] for row in judged.collect()} == (
        {n: reason for n, (_, reason) in faults.items()} | {11: "id_repeated"})


def test_each_outcome_of_deleting_a_user(spark):
    wanted = [(1, "has_tickets"), (2, "has_tickets"), (3, "has_log_rows"), (4, "has_settings"), (5, "deleted"),
              (5, "unknown_user"), (99, "unknown_user"), (None, "unknown_user")]
    requests = [{"change_id": i, "changed_at": datetime(2024, 4, 1, i), "op": "delete", "user_id": user}
                for i, (user, _) in enumerate(wanted)]
    outcomes = accounts.delete_outcomes(
        frame(spark, "user_changes", requests), frame(spark, "users", [valid_row("users", n) for n in range(1, 6)]),
        frame(spark, "tickets", [valid_row("tickets", 1) | {"agent_id": 2}]),
        frame(spark, "activity_logs", [valid_row("activity_logs", 1) | {"user_id": 3}]),
        frame(spark, "system_settings", [{"setting_key": "k", "updated_by": 4}]))
    assert {row["change_id"]: row["outcome"] for row in outcomes.collect()} == {
        i: outcome for i, (_, outcome) in enumerate(wanted)}


def test_an_appended_table_reads_back_complete(spark, small_dir):
    t = load_tables(spark, small_dir)
    path = f"{shared_dir(spark)}/appended-tickets"
    write_appended(t, "tickets", frame(spark, "tickets", [valid_row("tickets", 10 ** 9)]), path)
    assert spark.read.parquet(f"{path}/added").count() == 1
    whole = read_appended(spark, "tickets", path)
    assert whole.count() == t.tickets.count() + 1 and whole.where("id = 1000000000").count() == 1

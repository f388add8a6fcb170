"""Ticket change application against a one-change-at-a-time replay of the feed."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from deskpulse.operators import changes as ch
from deskpulse.plans import change_jobs
from deskpulse.sources.tables import load_tables
from sequential_model import replay


def _pandas(tables_dir, name):
    return pd.read_parquet(f"{tables_dir}/{name}.parquet")


def _same(a, b):
    a = None if a is None or (not isinstance(a, str) and pd.isna(a)) else a
    b = None if b is None or (not isinstance(b, str) and pd.isna(b)) else b
    if a is not None and b is not None and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b) if hasattr(a, "year") else int(a) == int(b)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sequential_replay(spark, small_dir, odd_dir, which):
    d = small_dir if which == "small" else odd_dir
    state, rejects, events = replay(*[_pandas(d, n) for n in
                                      ("tickets", "ticket_changes", "users", "categories", "priorities")])
    t = load_tables(spark, d)
    result = ch.apply_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities)
    snap = result.snapshot.toPandas()
    assert sorted(snap["id"]) == sorted(state)
    for _, row in snap.iterrows():
        want = state[int(row["id"])]
        for col in ("status", "agent_id", "category", "priority", "updated_at", "resolved_at"):
            assert _same(row[col], want[col]), (row["id"], col, row[col], want[col])
    got = {r["change_id"]: r["reason"] for r in result.rejects.collect()}
    assert got == rejects
    ev = {(r["event"], r["source_id"]) for r in ch.change_events(result.accepted).collect()}
    assert ev == set(events)


def test_accepted_and_rejected_partition_the_feed(spark, odd_dir):
    t = load_tables(spark, odd_dir)
    checked = ch.check_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities)
    ids = checked.groupBy("accepted").agg(F.countDistinct("change_id").alias("n")).collect()
    total = t.ticket_changes.select("change_id").distinct().count()
    assert sum(r["n"] for r in ids) == total == checked.count()


def test_splitting_the_feed_keeps_the_final_snapshot(spark, small_dir):
    t = load_tables(spark, small_dir)
    cut = F.lit("2024-04-15 00:00:00").cast("timestamp_ntz")
    first = t.ticket_changes.where(F.col("changed_at") < cut)
    second = t.ticket_changes.where(F.col("changed_at") >= cut)
    once = ch.apply_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities).snapshot
    step = ch.apply_changes(t.tickets, first, t.users, t.categories, t.priorities)
    deleted = step.accepted.where(F.col("op") == "delete").select("ticket_id")
    mid = step.snapshot
    twice = ch.fold_accepted(mid, ch.check_changes(mid, second, t.users, t.categories, t.priorities,
                                                   deleted).where("accepted"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def _tickets(spark, rows):
    return spark.createDataFrame(rows, "id long, title string, description string, category string, "
                                       "priority string, status string, customer_id long, agent_id long, "
                                       "created_at timestamp_ntz, updated_at timestamp_ntz, "
                                       "resolved_at timestamp_ntz")


def test_resolved_reopened_resolved_again(spark, small_dir):
    t = load_tables(spark, small_dir)
    tickets = _tickets(spark, [(1, "a", "b", "Technical", "Low", "Open", 500, None,
                                datetime(2024, 3, 1), None, None)])
    feed = spark.createDataFrame([
        (10, datetime(2024, 4, 2), 1, "update", 1, ["status"], "Resolved", None, None, None),
        (11, datetime(2024, 4, 3), 1, "update", 1, ["status"], "Open", None, None, None),
        (12, datetime(2024, 4, 4), 1, "update", 1, ["status"], "Resolved", None, None, None),
        (12, datetime(2024, 4, 4), 1, "update", 1, ["status"], "Resolved", None, None, None),
        (13, datetime(2024, 4, 5), 1, "update", 1, ["agent_id"], None, 12, None, None),
        (14, datetime(2024, 4, 6), 1, "reassign", 1, ["agent_id"], None, 12, None, None),
    ], t.ticket_changes.schema)
    result = ch.apply_changes(tickets, feed, t.users, t.categories, t.priorities)
    row = result.snapshot.first()
    assert row["resolved_at"] == datetime(2024, 4, 2)
    assert row["updated_at"] == datetime(2024, 4, 5)     # the reassign does not move it
    events = sorted((r["event"], r["source_id"]) for r in ch.change_events(result.accepted).collect())
    assert events == [("assigned", 13), ("assigned", 14), ("resolved", 10), ("resolved", 12)]


def test_job_writes_a_new_version(spark, small_dir):
    snap = change_jobs.apply_ticket_updates(spark, small_dir)
    files = snap.inputFiles()
    assert files and all("/apply_ticket_updates/" in f for f in files)


def test_appended_audit_log_ids_are_new_and_distinct(spark, small_dir):
    t = load_tables(spark, small_dir)
    rows = change_jobs.audit_rows(t)
    logs = t.activity_logs.unionByName(change_jobs.numbered_log_rows(t.activity_logs, rows))
    old_max = t.activity_logs.agg(F.max("id")).first()[0]
    new = logs.where(F.col("id") > old_max)
    assert new.count() == rows.count()
    assert logs.select("id").distinct().count() == logs.count()

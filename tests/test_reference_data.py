"""Category, priority, SLA and system-setting changes."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from deskpulse.operators import reference_data
from deskpulse.sources.tables import load_tables


def test_category_names_stay_unique_through_renames(spark, small_dir):
    t = load_tables(spark, small_dir)
    cats = spark.createDataFrame([(1, "A", None, None, False, datetime(2023, 1, 1)),
                                  (2, "B", None, None, False, datetime(2023, 1, 1))], t.categories.schema)
    feed = spark.createDataFrame([
        (1, datetime(2024, 4, 1, 1), "add_category", None, "B", "dup", None, None),
        (2, datetime(2024, 4, 1, 2), "update_category", 2, "C", "renamed", "#111111", None),
        (3, datetime(2024, 4, 1, 3), "add_category", None, "B", "free again", "#222222", None),
        (4, datetime(2024, 4, 1, 4), "update_category", 1, "C", "clash", None, None),
        (5, datetime(2024, 4, 1, 5), "archive_category", 1, None, None, None, True),
        (6, datetime(2024, 4, 1, 6), "update_category", 9, "Z", "unknown id", None, None),
        (7, datetime(2024, 4, 1, 7), "add_category", None, "b", "case differs", None, None),
    ], t.dimension_changes.schema)
    got = {r["id"]: (r["name"], r["archived"]) for r in
           reference_data.apply_category_changes(cats, feed).collect()}
    assert got == {1: ("A", True), 2: ("C", False), 3: ("B", False), 4: ("b", False)}


def replayed(categories, feed):
    """Names by id after applying the changes one at a time."""
    names, top = dict(categories), max(categories)
    new = []
    for _, _, op, cid, name, *_ in sorted(feed, key=lambda c: (c[1], c[0])):
        holder = next((i for i, n in [*names.items(), *new] if n == name), None)
        if op == "add_category" and holder is None:
            new.append((top + len(new) + 1, name))
        elif op == "update_category" and cid in names and holder in (None, cid):
            names[cid] = name
    return names | dict(new)


@pytest.mark.parametrize("seed", range(2))
def test_random_renames_match_a_replay(spark, small_dir, seed):
    t = load_tables(spark, small_dir)
    rng = random.Random(seed)
    start = {i: chr(64 + i) for i in range(1, 7)}
    feed = [(i, datetime(2024, 4, 1, i // 3), rng.choice(["add_category", *["update_category"] * 4]),
             rng.randint(1, 7), rng.choice("ABCDEFGHIJ"), None, None, None) for i in range(40)]
    feed = [(c[0], c[1], c[2], None if c[2] == "add_category" else c[3], *c[4:]) for c in feed]
    cats = spark.createDataFrame([(i, n, None, None, False, datetime(2023, 1, 1)) for i, n in start.items()],
                                 t.categories.schema)
    got = reference_data.apply_category_changes(cats, spark.createDataFrame(feed, t.dimension_changes.schema))
    assert {r["id"]: r["name"] for r in got.collect()} == replayed(start, feed)


def test_sla_batches_fail_whole(spark, small_dir):
    t = load_tables(spark, small_dir)
    checked = reference_data.sla_batches(t.setting_changes, t.priorities)
    ok = {r["batch_id"]: r["batch_ok"] for r in checked.select("batch_id", "batch_ok").distinct().collect()}
    assert ok == {1: True, 2: True, 3: False, 4: True, 5: False}
    out = {r["priority_id"]: (r["response_time_hours"], r["resolution_time_hours"])
           for r in reference_data.upsert_sla_settings(t.sla_settings, checked).collect()}
    assert out == {4: (2, 8), 3: (4, 24), 2: (10, 60), 1: (24, 120)}


def test_last_system_write_wins(spark, small_dir):
    t = load_tables(spark, small_dir)
    out = {r["setting_key"]: (r["setting_value"], r["updated_by"]) for r in
           reference_data.upsert_system_settings(t.system_settings, t.setting_changes).collect()}
    assert out["from_name"] == ("Desk B", 2)
    assert out["sla_calculation_mode"] == ("business_hours", 1)
    assert out["smtp_port"][1] is None

"""Random change feeds, checked against the one-change-at-a-time replay."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pandas as pd
import pytest

from deskpulse.operators import changes as ch
from deskpulse.schemas import TICKET_CHANGES, TICKETS
from deskpulse.sources.tables import load_tables
from sequential_model import replay

STATUSES = ["Open", "In Progress", "Resolved", "Closed", "closed", None]
CATEGORIES = ["Technical", "Billing", "Feature Request", "billing", None]
PRIORITIES = ["Low", "High", "Critical", "Urgent", None]
OPS = ["update"] * 6 + ["reassign"] * 2 + ["delete", "merge"]
FIELDS = ["status", "agent_id", "category", "priority", "title"]


def _feed(rng: random.Random, agents: list[int], n_tickets: int):
    base = datetime(2024, 4, 1)
    tickets, changes = [], []
    for tid in range(1, n_tickets + 1):
        tickets.append((tid, f"t{tid}", "d", rng.choice(CATEGORIES[:2]), rng.choice(PRIORITIES[:3]),
                        rng.choice(STATUSES[:4]), 500, rng.choice(agents + [None]), base - timedelta(days=9),
                        None, rng.choice([None, base - timedelta(days=1)])))
    cid = 0
    for _ in range(n_tickets * 8):
        cid += 1
        tid = rng.randint(1, n_tickets + 1)       # n_tickets + 1 is an unknown ticket
        at = base + timedelta(minutes=rng.randint(0, 300))  # many equal minutes and ties
        op = rng.choice(OPS)
        fields = rng.sample(FIELDS, rng.randint(0, 3))
        row = (cid, at, 3, op, tid, fields, rng.choice(STATUSES), rng.choice(agents + [None, 99999]),
               rng.choice(CATEGORIES), rng.choice(PRIORITIES))
        changes.append(row)
        if rng.random() < 0.1:
            changes.append(row)                    # a replayed delivery
    return tickets, changes


@pytest.mark.parametrize("seed", [20240401, 7, 99])
def test_random_feeds_match_replay(spark, small_dir, seed):
    t = load_tables(spark, small_dir)
    agents = [r["id"] for r in t.users.where("role = 'agent'").limit(4).collect()]
    rng = random.Random(seed)
    tickets, changes = _feed(rng, agents, 60)
    tdf = spark.createDataFrame(tickets, TICKETS)
    cdf = spark.createDataFrame(changes, TICKET_CHANGES)
    result = ch.apply_changes(tdf, cdf, t.users, t.categories, t.priorities)
    state, rejects, events = replay(pd.DataFrame(tickets, columns=TICKETS.fieldNames()),
                                    pd.DataFrame(changes, columns=TICKET_CHANGES.fieldNames()),
                                    t.users.toPandas(), t.categories.toPandas(), t.priorities.toPandas())
    snap = {r["id"]: r for r in result.snapshot.collect()}
    assert set(snap) == set(state)
    for tid, want in state.items():
        got = snap[tid]
        for col in ("status", "agent_id", "category", "priority", "updated_at", "resolved_at"):
            w = want[col]
            w = None if w is None or (not isinstance(w, str) and pd.isna(w)) else w
            if isinstance(w, pd.Timestamp):
                w = w.to_pydatetime()
            assert got[col] == w, (tid, col, got[col], w)
    assert {r["change_id"]: r["reason"] for r in result.rejects.collect()} == rejects
    assert {(r["event"], r["source_id"]) for r in ch.change_events(result.accepted).collect()} == set(events)
    assert len(set(rejects.values())) >= 5

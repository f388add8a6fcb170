"""Account feed rules against a one-request-at-a-time replay."""

from __future__ import annotations

from datetime import datetime

import pandas as pd

from account_model import creates, updates
from deskpulse.operators import accounts
from deskpulse.plans import reference_jobs
from deskpulse.sources.tables import load_tables

SCALE = "sf0.01"


def _frames(d):
    users = pd.read_parquet(f"{d}/users.parquet")
    users["status"] = users["status"].fillna("active")
    return pd.read_parquet(f"{d}/user_changes.parquet"), users


def test_creates_match_replay(spark, data_root):
    d = f"{data_root}/{SCALE}"
    t = load_tables(spark, d)
    got = {r["change_id"]: r["accepted"] for r in accounts.check_user_creates(t.user_changes, t.users).collect()}
    assert got == creates(*_frames(d))


def test_updates_match_replay(spark, data_root):
    d = f"{data_root}/{SCALE}"
    t = load_tables(spark, d)
    checked = accounts.check_user_updates(t.user_changes, t.users)
    got = {r["change_id"]: r["accepted"] for r in checked.collect()}
    want, state = updates(*_frames(d))
    assert got == want
    after = {r["id"]: (r["username"], r["email"], r["role"], r["status"])
             for r in accounts.apply_user_updates(t.users, checked).collect()}
    assert after == {i: (s["username"], s["email"], s["role"], s["status"]) for i, s in state.items()}


def test_rejected_claim_does_not_block_later_requests(spark, small_dir):
    t = load_tables(spark, small_dir)
    # Made-up create requests: the second shares an e-mail with the first and
    # loses; the third reuses the second's username, which stays free.
    feed = spark.createDataFrame([
        (1, datetime(2024, 4, 1, 1), "create", None, "new-a", "a@x.test", None, None),
        (2, datetime(2024, 4, 1, 2), "create", None, "new-b", "a@x.test", None, None),
        (3, datetime(2024, 4, 1, 3), "create", None, "new-b", "b@x.test", None, None),
        (4, datetime(2024, 4, 1, 4), "create", None, "new-c", "not-an-email", None, None),
    ], t.user_changes.schema)
    got = {r["change_id"]: r["reason"] for r in accounts.check_user_creates(feed, t.users).collect()}
    assert got == {1: None, 2: "email_taken", 3: None, 4: "invalid_email"}


def test_delete_outcomes(spark, data_root):
    d = f"{data_root}/{SCALE}"
    out = reference_jobs.delete_users(spark, d)
    got = {r["change_id"]: r["outcome"] for r in out.collect()}
    assert set(got.values()) <= set(accounts.DELETE_OUTCOMES)
    assert len(got) == load_tables(spark, d).user_changes.where("op = 'delete'").count()

"""Random account requests with many name clashes, checked against the one-at-a-time model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from account_model import creates, updates
from deskpulse.operators import accounts
from deskpulse.schemas import USER_CHANGES, USERS

NAMES = ["ann", "bob", "cy", "Ann", "ann ", ""]
# Made-up addresses for the test, some malformed on purpose.
MAILS = ["a@x.io", "b@x.io", "A@x.io", "c@x.io", "bad-mail", "d@y"]


def _users(spark):
    rows = [(1, "ann", "a@x.io", "customer", datetime(2023, 1, 1), "active"),
            (2, "dan", "d@x.io", "agent", datetime(2023, 1, 1), "active"),
            (3, "eve", "e@x.io", "customer", datetime(2023, 1, 1), "inactive")]
    return spark.createDataFrame(rows, USERS)


def _requests(rng, n):
    base = datetime(2024, 4, 1)
    out = []
    for cid in range(1, n + 1):
        op = rng.choice(["create", "create", "update_admin", "update_self", "delete"])
        out.append((cid, base + timedelta(minutes=rng.randint(0, 40)), op,
                    None if op == "create" else rng.choice([1, 2, 3, 4]),
                    rng.choice(NAMES + [None]), rng.choice(MAILS + [None]),
                    rng.choice(["customer", "agent", "boss", None]),
                    rng.choice(["active", "inactive", "gone", None])))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_requests_match_model(spark, seed):
    rng = random.Random(seed)
    users = _users(spark)
    feed = spark.createDataFrame(_requests(rng, 60), USER_CHANGES)
    users_pd, feed_pd = users.toPandas(), feed.toPandas()
    got = {r["change_id"]: r["accepted"] for r in accounts.check_user_creates(feed, users).collect()}
    assert got == creates(feed_pd, users_pd)
    checked = accounts.check_user_updates(feed, users)
    want, state = updates(feed_pd, users_pd)
    assert {r["change_id"]: r["accepted"] for r in checked.collect()} == want
    after = {r["id"]: (r["username"], r["email"], r["role"], r["status"])
             for r in accounts.apply_user_updates(users, checked).collect()}
    assert after == {i: (s["username"], s["email"], s["role"], s["status"]) for i, s in state.items()}

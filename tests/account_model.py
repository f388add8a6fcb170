"""A plain-Python, one-request-at-a-time model of the account feed rules."""

from __future__ import annotations

import math
import re

import pandas as pd

ROLES = {"admin", "agent", "customer"}
STATUSES = {"active", "inactive"}
EMAIL = re.compile(r"[^@]+@[^@]+\.[^@]+")


def _v(x):
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return None
    return x


def creates(user_changes: pd.DataFrame, users: pd.DataFrame) -> dict[int, bool]:
    names, mails = set(users["username"]), set(users["email"])
    out = {}
    rows = user_changes[user_changes["op"] == "create"].sort_values(["changed_at", "change_id"])
    for r in rows.itertuples():
        u, e, role, st = _v(r.username), _v(r.email), _v(r.role), _v(r.status)
        ok = (u not in (None, "") and e not in (None, "") and EMAIL.match(e) is not None
              and (role is None or role in ROLES) and (st is None or st in STATUSES)
              and u not in names and e not in mails)
        out[int(r.change_id)] = ok
        if ok:
            names.add(u)
            mails.add(e)
    return out


def updates(user_changes: pd.DataFrame, users: pd.DataFrame):
    held_name = {n: i for n, i in zip(users["username"], users["id"])}
    held_mail = {m: i for m, i in zip(users["email"], users["id"])}
    claimed_name, claimed_mail = {}, {}
    state = {int(r.id): {"username": r.username, "email": r.email, "role": r.role, "status": r.status}
             for r in users.itertuples()}
    out = {}
    rows = user_changes[user_changes["op"].isin(["update_admin", "update_self"])].sort_values(
        ["changed_at", "change_id"])
    for r in rows.itertuples():
        uid = _v(r.user_id)
        uid = int(uid) if uid is not None else None
        admin = r.op == "update_admin"
        vals = {"username": _v(r.username), "email": _v(r.email)}
        if admin:
            vals.update(role=_v(r.role), status=_v(r.status))
        ok = uid in state and all(v is not None for v in vals.values())
        if ok and admin:
            ok = vals["role"] in ROLES and vals["status"] in STATUSES
        if ok:
            for value, held, claimed in ((vals["username"], held_name, claimed_name),
                                         (vals["email"], held_mail, claimed_mail)):
                if (value in held and held[value] != uid) or any(
                        o != uid for o in claimed.get(value, set())):
                    ok = False
        out[int(r.change_id)] = ok
        if ok:
            state[uid].update(vals)
            claimed_name.setdefault(vals["username"], set()).add(uid)
            claimed_mail.setdefault(vals["email"], set()).add(uid)
    return out, state

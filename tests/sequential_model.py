"""A plain-Python, one-change-at-a-time model of ticket change application.

It replays the feed row by row in (changed_at, change_id) order, exactly as
the rules read, and serves as the brute-force reference for the Spark jobs.
"""

from __future__ import annotations

import math

import pandas as pd

STATUSES = {"Open", "In Progress", "Resolved", "Closed"}
TERMINAL = {"Resolved", "Closed"}
FIELDS = ("status", "agent_id", "category", "priority")


def _v(x):
    if x is None:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if x is pd.NaT:
        return None
    return x


def replay(tickets: pd.DataFrame, changes: pd.DataFrame, users: pd.DataFrame,
           categories: pd.DataFrame, priorities: pd.DataFrame):
    user_ids = {int(u) for u in users["id"].dropna()}
    cat_names = {n for n, a in zip(categories["name"], categories["archived"]) if not a}
    prio_names = set(priorities["name"].dropna())
    state = {int(r["id"]): {k: _v(r[k]) for k in tickets.columns} for _, r in tickets.iterrows()}
    deleted = set()
    ch = changes.drop_duplicates("change_id").sort_values(["changed_at", "change_id"])
    rejects, events, audit = {}, [], []
    for _, c in ch.iterrows():
        cid, tid, op = int(c["change_id"]), int(c["ticket_id"]), c["op"]
        fields = list(c["set_fields"]) if c["set_fields"] is not None else []
        sets = {f: (op == "update" and f in fields) for f in FIELDS}
        if op == "reassign":
            sets["agent_id"] = True
        agent = _v(c["agent_id"])
        agent = int(agent) if agent is not None else None
        if tid not in state and tid not in deleted:
            rejects[cid] = "unknown_ticket"; continue
        if tid in deleted:
            rejects[cid] = "deleted_ticket"; continue
        if op not in ("update", "reassign", "delete"):
            rejects[cid] = "unknown_op"; continue
        if sets["status"] and _v(c["status"]) is not None and c["status"] not in STATUSES:
            rejects[cid] = "invalid_status"; continue
        if sets["agent_id"] and agent is not None and agent not in user_ids:
            rejects[cid] = "invalid_agent"; continue
        if sets["category"] and _v(c["category"]) not in cat_names:
            rejects[cid] = "invalid_category"; continue
        if sets["priority"] and _v(c["priority"]) not in prio_names:
            rejects[cid] = "invalid_priority"; continue
        t = state[tid]
        if op == "delete":
            del state[tid]; deleted.add(tid); continue
        if op == "reassign":
            if agent is not None:
                events.append(("assigned", cid))
            t["agent_id"] = agent
            continue
        before_agent, before_status = t["agent_id"], t["status"]
        touched = False
        for f in FIELDS:
            if sets[f]:
                touched = True
                t[f] = agent if f == "agent_id" else _v(c[f])
        if touched:
            t["updated_at"] = c["changed_at"]
        if sets["status"] and t["status"] in TERMINAL and t["resolved_at"] is None:
            t["resolved_at"] = c["changed_at"]
        if sets["agent_id"] and agent is not None and agent != before_agent:
            events.append(("assigned", cid))
        if sets["status"] and t["status"] == "Resolved" and before_status != "Resolved":
            events.append(("resolved", cid))
    return state, rejects, events

"""Repairs against a search over all edits, on made-up chat turns."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from deskpulse.llm.conversation_repair import repair_report

SPACES = " \t\n\v\f\r"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        bare = text.rstrip(SPACES)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def cheapest_by_search(rows):
    """Least cost, then least audit, over every sequence of edits that keeps a legal start."""
    fault = faults(rows)
    waiting = [(0, "", 0, ())]
    while True:
        cost, audit, i, done = heapq.heappop(waiting)
        roles = "".join(r[:1] for r, _ in done)
        if not re.fullmatch("(s?(ua)*u?)?", roles):
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, "\n".join(f"{r}:{t}" for r, t in done)
        for role in ("user", "assistant"):
            heapq.heappush(waiting, (cost + 5, audit + "I", i, (*done, (role, ""))))
        if i < len(rows):
            heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, done))
            if fault[i] in ("", "truncated"):
                more = 5 * (fault[i] == "truncated")
                heapq.heappush(waiting, (cost + more, audit + "K", i + 1, (*done, rows[i])))
                for role in ("user", "assistant"):
                    heapq.heappush(waiting, (cost + more + 1, audit + "R", i + 1, (*done, (role, rows[i][1]))))


@pytest.fixture(scope="module")
def conversations():
    pick = random.Random(6)
    texts = ["Fine.", "Well?", "cut off", "", " \n", "Yes! ", "No.\t", "one.", "two.", "three."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    return {c: [(None if pick.random() < .05 else t, pick.choice(roles), None if pick.random() < .05 else pick.choice(texts))
                for t in sorted(pick.sample(range(12), pick.randint(1, 7)))] for c in range(150)}


def test_repairs_match_a_full_search(spark, conversations):
    rows = [(c, *row, "x") for c, turns in conversations.items() for row in turns]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*conversations, 999, None]], "conv_id long")
    got = {r.conv_id: r for r in repair_report(frame, ids).collect()}
    assert len(got) == len(conversations) + 2
    for c, turns in conversations.items():
        known = [t for t, _, _ in turns if t is not None]
        ordered = sorted(((-1 if t is None else t), r or " ", " " if x is None else x) for t, r, x in turns)
        plain = [(r, x) for _, r, x in ordered]
        cost, audit, text = cheapest_by_search(plain)
        fault, pairs = faults(plain), [a[0] + b[0] for (a, _), (b, _) in zip(plain, plain[1:])]
        assert (got[c].cost, got[c].audit) == (cost, audit)
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(map(fault.count, ("blank", "duplicate", "truncated")))
        assert got[c].illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert got[c].gaps == (max(known) - min(known) + 1 - len(set(known)) if known else 0)
    for missing in (999, None):
        assert tuple(got[missing])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_long_conversations_and_no_conversations(spark):
    """A made-up conversation of 20,000 sound turns needs no edits; an empty table has no repairs."""
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_000)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair_report(frame, frame.select("conv_id")).collect()
    assert [(r.cost, r.audit, r.illegal, r.gaps) for r in got] == [(0, "K" * 20_000, 0, 0)]
    assert repair_report(frame.limit(0), frame.limit(0).select("conv_id")).count() == 0

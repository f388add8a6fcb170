"""Jobs for new and waiting tickets, against plain versions and on hand-made rows."""

from __future__ import annotations

import heapq
import math
import random
from collections import Counter
from datetime import datetime

import pyarrow as pa
import pytest

from deskpulse.functions.business_time import BusinessCalendar
from deskpulse.operators import handling, suggestions, workload
from deskpulse.plans import reference_jobs
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.sources.published import current_tables_dir
from deskpulse.sources.tables import load_tables


def frame(spark, name, rows):
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)


def handed_out_one_by_one(tickets, agents):
    """(id, agent, position) by giving each ticket in turn to the agent with the least to do."""
    loads = Counter(agent for _, agent, _ in tickets if agent in agents)
    heap = [(loads[agent], agent) for agent in agents]
    heapq.heapify(heap)
    free = sorted((due is None, due or 0, ticket) for ticket, agent, due in tickets if agent not in agents)
    moves = set()
    for position, (_, _, ticket) in enumerate(free if heap else [], 1):
        load, agent = heap[0]
        heapq.heapreplace(heap, (load + 1, agent))
        moves.add((ticket, agent, position))
    return moves


@pytest.mark.parametrize("n_agents,n_tickets", [(0, 5), (1, 7), (4, 3), (6, 200)])
def test_tickets_go_to_the_least_busy_agent(spark, n_agents, n_tickets):
    rng = random.Random(n_tickets)
    agents = [10 + i for i in range(n_agents)]
    users = frame(spark, "users", [{"id": a, "role": "agent", "status": "active"} for a in agents]
                  + [{"id": 5, "role": "agent", "status": "inactive"}, {"id": 6, "role": "customer", "status": "active"}])
    rows = [(i, rng.choice([None, 5, 6, 99, *agents[:2], *agents[:1] * 3]), rng.choice([None, 1, 2, 3])) for i in range(n_tickets)]
    tickets = spark.createDataFrame([(i, a, "Open", due) for i, a, due in rows] + [(900, None, "Closed", 1), (901, None, None, 1)],
                                    "id long, agent_id long, status string, resolution_due long")
    got = workload.rebalanced(tickets, users).collect()
    assert {(r.id, r.new_agent_id, r.position) for r in got} == handed_out_one_by_one(rows, agents)
    assert {r.id: r.old_agent_id for r in got} == {i: a for i, a, _ in rows if n_agents and a not in agents}


def test_handling_time_by_hand(spark):
    """A weekend, a night, an open end, and a stay outside the range; New York is four hours behind."""
    at = lambda day, hour: datetime(2024, 4, day, hour)
    stays = spark.createDataFrame(
        [(1, 7, "Open", None, at(1, 15)), (1, 7, "Open", at(5, 20), at(8, 14)), (2, 7, "Open", at(30, 20), None),
         (3, None, "Open", at(2, 3), at(2, 3)), (4, None, None, at(1, 0), at(1, 12)), (5, 7, "Open", datetime(2024, 5, 2), None)],
        "ticket_id long, agent_id long, status string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    calendar = BusinessCalendar("America/New_York", 9 * 60, 17 * 60, [0, 1, 2, 3, 4])
    run = lambda start, end: {(r.agent_id, r.status): tuple(r)[2:] for r in handling.handling_time(stays, calendar, start, end).collect()}
    whole = run("2024-04-01 00:00:00", "2024-05-01 00:00:00")
    assert whole == {(7, "Open"): (2, 15 + 66 + 4, 2 + 1 + 1 + 1), (None, None): (1, 12, 0)}
    first, second = run("2024-04-01 00:00:00", "2024-04-08 13:20:00"), run("2024-04-08 13:20:00", "2024-05-01 00:00:00")
    for i in (1, 2):
        assert first[7, "Open"][i] + second[7, "Open"][i] == pytest.approx(whole[7, "Open"][i])


def test_working_time_across_a_clock_change(spark):
    """A night desk in Berlin works one hour less on the night to 31 March 2024 and one more on the night to 27 October."""
    calendar = BusinessCalendar("Europe/Berlin", 0, 6 * 60, range(7))
    for day, following, hours in (("2024-03-30", "2024-04-01", 11), ("2024-10-26", "2024-10-28", 13)):
        stay = spark.sql(f"SELECT 1L AS ticket_id, 7L AS agent_id, 'Open' AS status, TIMESTAMP_NTZ'{day} 12:00:00' AS valid_from, "
                         f"TIMESTAMP_NTZ'{following} 12:00:00' AS valid_to")
        row = handling.handling_time(stay, calendar, "2024-01-01 00:00:00", "2025-01-01 00:00:00").first()
        assert (row.elapsed_hours, row.working_hours) == (48, hours)


def chances(df):
    return {r.id: r for r in df.collect()}


def test_priorities_without_any_signs_keep_their_shares(spark):
    rng = random.Random(1)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    known = rng.choices(["Low", "Medium", "High", "Critical"], [4, 3, 2, 1], k=2400)
    rows = [{"id": i, "title": " ".join(rng.choices(words, k=4)), "description": " ".join(rng.choices(words, k=20)),
             "category": rng.choice("abc"), "customer_id": rng.randint(1, 30), "priority": p} for i, p in enumerate(known)]
    found = chances(suggestions.priority_chances(frame(spark, "tickets", rows)))
    shares = {p: n / len(known) for p, n in Counter(known).items()}
    loss = -sum(math.log(found[i][p.lower()]) for i, p in enumerate(known)) / len(known)
    assert loss <= 1.05 * -sum(s * math.log(s) for s in shares.values())
    assert all(abs(sum(tuple(r)[1:5]) - 1) < 1e-6 for r in found.values())


def test_title_words_that_decide_the_priority_are_found(spark):
    rng = random.Random(2)
    deciding = {"Low": "cosmetic", "Medium": "slow", "High": "broken", "Critical": "ÜBERALL"}
    rows = []
    for i in range(2400):
        priority = rng.choices(list(deciding), [4, 3, 2, 1])[0]
        title = ["printer", "today", deciding[priority]]
        rng.shuffle(title)
        rows.append({"id": i, "title": " ".join(title), "description": "d", "customer_id": 1, "priority": priority})
    first = chances(suggestions.priority_chances(frame(spark, "tickets", rows)))
    assert sum(first[r["id"]].suggested == r["priority"] for r in rows) >= 0.9 * len(rows)
    # A ticket's own priority does not count for itself; names that are not known priorities count as none.
    changed = [{**rows[0], "priority": "low"}, *rows[1:]]
    again = chances(suggestions.priority_chances(frame(spark, "tickets", changed)))
    assert tuple(again[0])[1:5] == pytest.approx(tuple(first[0])[1:5], abs=1e-6)


def test_signs_are_counted_without_keeping_all_words(spark, monkeypatch):
    """A share as the least frequency would make the vectorizer hold every ticket's words in memory."""
    asked = []
    vectorizer = suggestions.CountVectorizer
    monkeypatch.setattr(suggestions, "CountVectorizer", lambda **settings: asked.append(settings["minDF"]) or vectorizer(**settings))
    rows = [{"id": i, "title": "a b"[i % 2 * 2:][:1], "description": "d", "customer_id": 1, "priority": "Low"} for i in range(396)]
    suggestions.priority_chances(frame(spark, "tickets", rows))
    assert asked == [pytest.approx(0.005 * 400)]


def test_merged_accounts_are_gone_everywhere(spark, odd_dir, scratch_dir):
    report = reference_jobs.merge_duplicate_accounts(spark, odd_dir, published_dir=scratch_dir).collect()
    merged, kept = {r.user_id for r in report}, {r.kept_id for r in report}
    tables = current_tables_dir(spark, scratch_dir)
    before, after = load_tables(spark, odd_dir), load_tables(spark, tables)
    assert merged and not merged & kept
    assert {r.id for r in after.users.collect()} == {r.id for r in before.users.collect()} - merged
    for name, column in (("tickets", "customer_id"), ("tickets", "agent_id"), ("activity_logs", "user_id"), ("system_settings", "updated_by")):
        old, new = getattr(before, name), getattr(after, name)
        assert new.count() == old.count()
        assert not merged & {r[0] for r in new.select(column).distinct().collect()}
    assert reference_jobs.merge_duplicate_accounts(spark, tables).isEmpty()

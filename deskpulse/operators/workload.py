"""Hand tickets that no active agent holds to the agents with the least to do."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import left_lookup
from deskpulse.functions.ordering import with_position
from deskpulse.schemas import TERMINAL_STATUSES

SLOTS_AT_ONCE = 10_000


def level_reached(agents_by_load: dict[int, int], tickets: int) -> int:
    """The load up to which the least loaded agents fill when so many tickets are handed out."""
    agents = 0
    for load, following in pairwise([*sorted(agents_by_load), math.inf]):
        agents += agents_by_load[load]
        if tickets <= agents * (following - load):
            return load + math.ceil(tickets / agents)
        tickets -= agents * (following - load)
    raise ValueError("there are no agents")


def rebalanced(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """``id``, ``old_agent_id``, ``new_agent_id`` and ``position`` of every ticket handed out.

    ``tickets`` needs ``resolution_due``. The most urgent ticket goes first, each to the active agent with the smallest load
    at that point, ties to the lowest id. An agent with load L offers places at levels L, L + 1, and so on. Sorted by level
    and agent, the n-th place is where the n-th ticket goes, so both sides are numbered and joined, without a loop over tickets.
    """
    active = users.where((F.col("role") == "agent") & (F.col("status") == "active")).select(F.col("id").alias("agent"))
    waiting = tickets.where(F.col("status").isNotNull() & ~F.col("status").isin(TERMINAL_STATUSES)).select(
        "id", "agent_id", "resolution_due")
    held = left_lookup(waiting, "agent_id", active, "agent", {"agent": "holder"}, salt_by=["id"])
    loads = active.join(held.where(F.col("holder").isNotNull()).groupBy(F.col("holder").alias("agent"))
                        .agg(F.count(F.lit(1)).alias("load")), "agent", "left").fillna(0, ["load"])
    free = with_position(held.where(F.col("holder").isNull()).drop("holder"), [F.asc_nulls_last("resolution_due"), F.col("id")])
    # One row for each distinct load: fewer than the square root of twice the number of tickets.
    by_load = {row.load: row.agents for row in loads.groupBy("load").agg(F.count(F.lit(1)).alias("agents")).collect()}
    last = level_reached(by_load, free.count()) - 1 if by_load else -1
    runs = loads.where(F.col("load") <= last).select(
        "agent", F.explode(F.sequence("load", F.lit(last).cast("long"), F.lit(SLOTS_AT_ONCE).cast("long"))).alias("first"))
    places = runs.select("agent", F.explode(F.sequence(
        "first", F.least(F.col("first") + SLOTS_AT_ONCE - 1, F.lit(last)))).alias("level"))
    numbered = with_position(places, [F.col("level"), F.col("agent")])
    return free.join(numbered, "position").select(
        "id", F.col("agent_id").alias("old_agent_id"), F.col("agent").alias("new_agent_id"), "position")


def handed_over(tickets: DataFrame, moves: DataFrame) -> DataFrame:
    """The ticket table with the new agents; ``updated_at`` stays."""
    new = moves.select("id", F.col("new_agent_id"))
    return tickets.join(new, "id", "left").withColumn("agent_id", F.coalesce("new_agent_id", "agent_id")).select(*tickets.columns)

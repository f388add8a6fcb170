"""The live board: what happened to tickets on each day, by agent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.changes import with_states
from deskpulse.schemas import TERMINAL_STATUSES

COUNTS = ("created", "taken", "resolved", "reopened", "deleted")


def change_counts(accepted: DataFrame) -> DataFrame:
    """Counts per ``ticket_id``, ``day`` and ``agent_id``, each change compared with the state just before it.

    The agent is the one after the change, for deletes the one before.
    """
    d = with_states(accepted)
    finished = lambda status: F.coalesce(status.isin(TERMINAL_STATUSES), F.lit(False))
    before = finished(F.col("status_before"))
    after = F.when(F.col("sets_status"), finished(F.col("status"))).otherwise(before)
    agent = F.when(F.col("sets_agent_id"), F.col("agent_id")).otherwise(F.col("agent_before"))
    happened = {"created": F.lit(False), "taken": agent.isNotNull() & ~agent.eqNullSafe(F.col("agent_before")),
                "resolved": ~before & after, "reopened": before & ~after, "deleted": F.col("op") == "delete"}
    events = d.select("ticket_id", F.to_date("changed_at").alias("day"), agent.alias("agent_id"),
                      *[happened[name].alias(name) for name in COUNTS])
    return (events.where(" or ".join(COUNTS)).groupBy("ticket_id", "day", "agent_id")
            .agg(*[F.count_if(name).alias(name) for name in COUNTS]))


def submission_counts(created: DataFrame) -> DataFrame:
    """Counts per ``day`` and ``agent_id`` for new tickets."""
    return (created.groupBy(F.to_date("created_at").alias("day"), "agent_id").agg(F.count(F.lit(1)).alias("created"))
            .select("day", "agent_id", "created", *[F.lit(0).cast("long").alias(name) for name in COUNTS[1:]]))


def board(counts: DataFrame) -> DataFrame:
    """The sums per ``day`` and ``agent_id``; NULL stands for no agent."""
    return counts.groupBy("day", "agent_id").agg(*[F.sum(name).alias(name) for name in COUNTS])

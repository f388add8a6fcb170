"""SLA compliance and first response times, for every grouping of the report in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import broadcast_if_small
from deskpulse.functions.timecols import bucket_label, hours_between, ts_lit
from deskpulse.schemas import TERMINAL_STATUSES

RESPONSE_ACTIONS = ("ticket_updated", "ticket_reassigned")


def first_responses(tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """``id`` and ``responded_at``, the earliest response logged at or after each ticket's creation.

    The earliest response of all is found without moving the log, however busy a
    ticket is. Only tickets whose log starts before their creation, as skewed
    clocks have it, need a second look.
    """
    responses = logs.where((F.col("resource_type") == "tickets") & F.col("action_type").isin(*RESPONSE_ACTIONS)
                           & F.col("resource_id").isNotNull()).select(F.col("resource_id").alias("id"), "timestamp")
    created = tickets.select("id", "created_at")
    first = responses.groupBy("id").agg(F.min("timestamp").alias("responded_at")).join(created, "id")
    early = broadcast_if_small(first.where(F.col("responded_at") < F.col("created_at")).select("id", "created_at"))
    later = (responses.join(early, "id").where(F.col("timestamp") >= F.col("created_at"))
             .groupBy("id").agg(F.min("timestamp").alias("responded_at")))
    return first.where(F.col("responded_at") >= F.col("created_at")).select("id", "responded_at").unionByName(later)


def compliance_report(timed: DataFrame, logs: DataFrame, as_of: str) -> DataFrame:
    """Figures per ``grouping`` and ``value`` for tickets that carry their ``resolution_due``."""
    finished, due = F.coalesce(F.col("status").isin(TERMINAL_STATUSES), F.lit(False)), F.col("resolution_due")
    ended = F.when(finished, F.col("resolved_at")).otherwise(ts_lit(as_of))
    created = F.col("created_at")
    groupings = {"none": F.lit("all"), "day": bucket_label(created, "daily"), "week": bucket_label(created, "weekly"),
                 "month": bucket_label(created, "monthly"), "category": F.col("category"), "priority": F.col("priority"),
                 "agent": F.col("agent_id").cast("string")}
    entries = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in groupings.items()])
    judged = timed.join(first_responses(timed, logs), "id", "left").select(
        F.inline(entries), (finished & (ended <= due)).alias("met"), (ended > due).alias("missed"),
        hours_between(created, F.col("responded_at")).alias("response_hours"))
    met, missed = F.count_if("met"), F.count_if("missed")
    return judged.groupBy("grouping", "value").agg(
        F.count(F.lit(1)).alias("tickets"), met.alias("met"), missed.alias("missed"),
        F.when(met + missed > 0, 100.0 * met / (met + missed)).alias("compliance_pct"),
        F.avg("response_hours").alias("avg_first_response_hours"))

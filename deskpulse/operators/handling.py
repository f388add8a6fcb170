"""How long tickets lay with each agent in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.business_time import BusinessCalendar, with_working_time
from deskpulse.functions.timecols import MICROS_PER_HOUR, micros_between, ts_lit


def handling_time(stays: DataFrame, calendar: BusinessCalendar, start: str, end: str) -> DataFrame:
    """Tickets, elapsed hours and working hours per agent and status between ``start`` and ``end``.

    ``stays`` has ``ticket_id``, ``agent_id``, ``status``, ``valid_from`` and ``valid_to``; NULL bounds are open.
    Hours are summed in whole microseconds, so the parts of a split range add up to the whole.
    """
    cut = stays.select("agent_id", "status", "ticket_id", F.greatest("valid_from", ts_lit(start)).alias("began"),
                       F.least("valid_to", ts_lit(end)).alias("ended")).where(F.col("began") < F.col("ended"))
    timed = with_working_time(cut, "began", "ended", "working", calendar)
    # Summed per ticket first, so that tickets are counted without one large set per agent.
    per_ticket = timed.groupBy("agent_id", "status", "ticket_id").agg(
        F.sum(micros_between(F.col("began"), F.col("ended"))).alias("elapsed"), F.sum("working").alias("working"))
    return per_ticket.groupBy("agent_id", "status").agg(
        F.count(F.lit(1)).alias("tickets"), (F.sum("elapsed") / MICROS_PER_HOUR).alias("elapsed_hours"),
        (F.sum("working") / MICROS_PER_HOUR).alias("working_hours"))

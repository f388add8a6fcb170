"""Warnings for tickets that come close to their resolution deadline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import left_lookup
from deskpulse.functions.text import html_escape
from deskpulse.functions.timecols import ts_lit
from deskpulse.operators import sla
from deskpulse.schemas import TERMINAL_STATUSES
from deskpulse.sources.tables import DeskTables

STATE = ["source", "source_id", "status", "priority", "agent_id", "created_at", "valid_from", "valid_to"]


def first_warnings(states: DataFrame, t: DeskTables, start: str, end: str, window_hours: int = 24) -> DataFrame:
    """The first moment in ``[start, end)`` at which each ticket is close to each deadline it had.

    ``states`` lists what tickets were like and for how long (NULL: without end). A
    ticket's deadline changes with its priority; coming close to the same one again gives no second row.
    """
    timed = sla.with_deadlines(sla.with_sla_hours(states, t.priorities, t.sla_settings), sla.load_calendar(t.system_settings))
    due = F.col("resolution_due")
    begins = F.greatest(ts_lit(start), "valid_from", F.timestamp_add("HOUR", F.lit(-window_hours), due))
    ends = F.least(ts_lit(end), "valid_to", due)  # both skip NULLs
    unfinished = ~F.coalesce(F.col("status").isin(TERMINAL_STATUSES), F.lit(False))
    return (timed.where(due.isNotNull() & unfinished & (begins < ends))
            .groupBy("source", "source_id", "resolution_due")
            .agg(F.min(F.struct(begins.alias("warned_at"), "agent_id")).alias("first"))
            .select("source", "source_id", "resolution_due", "first.warned_at", "first.agent_id"))


def with_recipients(warnings: DataFrame, users: DataFrame) -> DataFrame:
    """Add the warned agent's e-mail address as ``recipient``."""
    return left_lookup(warnings, "agent_id", users, "id", {"email": "recipient"}, salt_by=["source", "source_id"])


def warning_mails(warnings: DataFrame, from_name: str | None) -> DataFrame:
    """One mail for each warning with a recipient."""
    number = F.col("source_id").cast("string")
    name = F.when(F.col("source") == "ticket", F.concat(F.lit("Ticket #"), number)).otherwise(F.concat(F.lit("Submission #"), number))
    body = F.concat(F.lit("<html><body><p>"), name, F.lit(" has to be resolved by "), F.date_format("resolution_due", "yyyy-MM-dd HH:mm"),
                    F.lit(" UTC.</p><p>Regards,<br>"), html_escape(F.lit(from_name)), F.lit("</p></body></html>"))
    return warnings.where(F.col("recipient").isNotNull()).select(
        "source", "source_id", "resolution_due", "recipient", F.concat(name, F.lit(" is close to its deadline")).alias("subject"),
        body.alias("body"))

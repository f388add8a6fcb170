"""Who may see which tickets, date ranges and the report filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import null_safe_in
from deskpulse.functions.timecols import in_range, ts_lit


def viewer_role(users: DataFrame, user_id: int) -> str:
    """The role of one user; an unknown viewer is an error (never "all rows")."""
    rows = users.where(F.col("id") == F.lit(user_id)).select("role").limit(2).collect()
    if not rows:
        raise LookupError(f"unknown viewer {user_id}")
    return rows[0]["role"]


def analytics_scope(tickets: DataFrame, role: str | None, user_id: int | None) -> DataFrame:
    """Customers see their own tickets, agents their assigned ones (not unassigned), others all."""
    if role == "customer":
        return tickets.where(F.col("customer_id") == F.lit(user_id))
    if role == "agent":
        return tickets.where(F.col("agent_id") == F.lit(user_id))
    return tickets


def created_in_range(tickets: DataFrame, start: str | None, end: str | None,
                     column: str = "created_at") -> DataFrame:
    """``start <= column < end`` (the end moment itself excluded)."""
    return tickets.where(in_range(F.col(column), ts_lit(start) if start else None,
                                  ts_lit(end) if end else None))


def dates_in_range(df: DataFrame, column: str, start_date: str, end_date: str) -> DataFrame:
    """The date of ``column`` lies in ``[start_date, end_date]``, both days included.

    Written as a half-open range on the raw timestamp so the bound reaches the scan.
    """
    end_next = F.date_add(F.lit(end_date).cast("date"), 1).cast("timestamp_ntz")
    return df.where((F.col(column) >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
                    & (F.col(column) < end_next))


def tickets_in_range(tickets: DataFrame, users: DataFrame, start: str, end: str,
                     viewer_id: int | None = None) -> DataFrame:
    """Tickets created in ``[start, end)`` that the viewer may see."""
    role = viewer_role(users, viewer_id) if viewer_id is not None else None
    return analytics_scope(created_in_range(tickets, start, end), role, viewer_id)


def multiselect_filter(tickets: DataFrame, categories: list, priorities: list,
                       statuses: list) -> DataFrame:
    """Category, priority and status each among the selected values (a listed None matches NULL)."""
    return tickets.where(null_safe_in(F.col("category"), categories)
                         & null_safe_in(F.col("priority"), priorities)
                         & null_safe_in(F.col("status"), statuses))


def report_filter(tickets: DataFrame, categories: list, priorities: list, statuses: list,
                  agents: list, customers: list) -> DataFrame:
    """The multiselect filter plus agent in the list or unassigned, and customer in the list."""
    agent_ok = F.col("agent_id").isNull() | F.coalesce(
        F.col("agent_id").isin([a for a in agents if a is not None]), F.lit(False))
    customer_ok = null_safe_in(F.col("customer_id"), customers)
    return multiselect_filter(tickets, categories, priorities, statuses).where(
        agent_ok & customer_ok)

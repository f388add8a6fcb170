"""Ticket volume over time: sparse text buckets, zero-filled weeks, created versus resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timecols import bucket_label, closing_sunday, in_range, ts_lit


def ticket_trend_sparse(tickets: DataFrame, start: str | None, end: str | None,
                        grouping: str = "daily") -> DataFrame:
    """Created count per text bucket in ``[start, end)``; empty buckets absent."""
    scoped = tickets.where(in_range(F.col("created_at"), ts_lit(start) if start else None,
                                    ts_lit(end) if end else None))
    return (scoped.groupBy(bucket_label(F.col("created_at"), grouping).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("tickets")).orderBy("bucket"))


def _period(grouping: str):
    if grouping == "weekly":
        return closing_sunday(F.col("created_at")), "7 days"
    if grouping == "monthly":
        return F.last_day(F.col("created_at")), None
    return F.to_date(F.col("created_at")), "1 day"


def ticket_trend_dense(tickets: DataFrame, grouping: str = "weekly") -> DataFrame:
    """Created count per period, zero-filled from the first to the last period.

    Weeks are labelled by their closing Sunday and months by their last day.
    Each counted period also yields the empty ones up to the next, so the
    tickets are read once and the rest is as long as the time span, not as the data.
    """
    label, step = _period(grouping)
    counts = (tickets.where(F.col("created_at").isNotNull()).groupBy(label.alias("period"))
              .agg(F.count(F.lit(1)).alias("tickets")))
    following = counts.withColumn("next", F.lead("period").over(Window.orderBy("period")))
    if step is None:
        last = F.coalesce(F.add_months(F.trunc("next", "month"), -1), F.trunc("period", "month"))
        spine = F.transform(F.sequence(F.trunc("period", "month"), last, F.expr("INTERVAL 1 MONTH")), F.last_day)
    else:
        interval = F.expr(f"INTERVAL {step}")
        spine = F.sequence("period", F.coalesce((F.col("next") - interval).cast("date"), "period"), interval)
    return (following.select(F.col("period").alias("counted"), "tickets", F.explode(spine).alias("period"))
            .select("period", F.when(F.col("period") == F.col("counted"), F.col("tickets")).otherwise(F.lit(0))
                    .cast("long").alias("tickets"))
            .orderBy("period"))


def created_vs_resolved(tickets: DataFrame, start: str | None, end: str | None,
                        grouping: str = "daily") -> DataFrame:
    """Per bucket: tickets created and tickets resolved, each on its own timestamp.

    One scan: each ticket yields a (kind, moment) pair for creation and for
    resolution, and one aggregate counts both kinds per bucket. Reopened
    tickets keep their resolved_at and count as resolved.
    """
    lo = ts_lit(start) if start else None
    hi = ts_lit(end) if end else None
    # Lets the scan skip tickets with neither moment in the range.
    near = tickets.where(in_range(F.col("created_at"), lo, hi) | in_range(F.col("resolved_at"), lo, hi))
    events = near.select(F.explode(F.array(
        F.struct(F.lit("created").alias("kind"), F.col("created_at").alias("at")),
        F.struct(F.lit("resolved").alias("kind"), F.col("resolved_at").alias("at")))).alias("e"))
    events = events.select("e.kind", "e.at").where(in_range(F.col("at"), lo, hi))
    return (events.groupBy(bucket_label(F.col("at"), grouping).alias("bucket"))
            .agg(F.count_if(F.col("kind") == "created").alias("created"),
                 F.count_if(F.col("kind") == "resolved").alias("resolved"))
            .orderBy("bucket"))

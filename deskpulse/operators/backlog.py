"""How many tickets stood in each status at the end of every day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timecols import date_lit
from deskpulse.operators.changes import change_order

STATE = ("status", "agent_id")


def day_of(moment: Column, first_day: str) -> Column:
    """The day on which a moment counts; what came before the first day counts on it."""
    return F.greatest(F.to_date(moment), date_lit(first_day))


def daily_moves(accepted: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``day``, ``status``, ``unassigned`` and ``tickets`` (1 or -1) for each ticket that ends a day in another state.

    Changes are first summed up per ticket and day, so a busy ticket gives one row a
    day. Changes come from ``check_changes``, which knows each ticket's state in the snapshot.
    """
    set_last = lambda f: F.max_by(F.when(F.col(f"sets_{f}"), F.struct(F.col(f).alias("v"))),
                                  F.when(F.col(f"sets_{f}"), change_order())).alias(f)
    days = (accepted.where(F.to_date("changed_at") <= date_lit(last_day))
            .groupBy("ticket_id", day_of(F.col("changed_at"), first_day).alias("day"))
            .agg(*[set_last(f) for f in STATE], *[F.any_value(f"snap_{f}").alias(f"snap_{f}") for f in STATE],
                 F.max(F.col("op") == "delete").alias("deleted")))
    order = Window.partitionBy("ticket_id").orderBy("day")

    def state(last_row: int) -> Column:
        window = order.rowsBetween(Window.unboundedPreceding, last_row)
        at = {f: F.last(f, ignorenulls=True).over(window) for f in STATE}
        value = {f: F.when(at[f].isNotNull(), at[f]["v"]).otherwise(F.col(f"snap_{f}")) for f in STATE}
        return F.struct(value["status"].alias("status"), value["agent_id"].isNull().alias("unassigned"))

    moved = days.select("day", "deleted", state(-1).alias("before"), state(0).alias("after"))
    return (moved.where(F.col("deleted") | ~F.col("before").eqNullSafe(F.col("after")))
            .select("day", F.explode(F.array(F.struct(F.col("before").alias("state"), F.lit(-1).alias("tickets")),
                                             F.when(~F.col("deleted"), F.struct(F.col("after").alias("state"), F.lit(1).alias("tickets")))))
                    .alias("move"))
            .where(F.col("move").isNotNull()).select("day", "move.state.*", "move.tickets"))


def daily_backlog(tickets: DataFrame, accepted: DataFrame, created: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``day``, ``status``, ``tickets`` and ``unassigned`` at the end of each day.

    The snapshot opens the first day; accepted changes move tickets between
    statuses, and submissions in ``created`` add open ones. The running sum goes over
    a row for each status and day, whatever the number of tickets.
    """
    opening = tickets.select(date_lit(first_day).alias("day"), "status", F.col("agent_id").isNull().alias("unassigned"),
                             F.lit(1).alias("tickets"))
    added = created.where(F.to_date("created_at") <= date_lit(last_day)).select(
        day_of(F.col("created_at"), first_day).alias("day"), "status", F.lit(True).alias("unassigned"), F.lit(1).alias("tickets"))
    moves = opening.unionByName(added).unionByName(daily_moves(accepted, first_day, last_day))
    sums = moves.groupBy("status", "day").agg(
        F.sum("tickets").alias("tickets"), F.sum(F.when(F.col("unassigned"), F.col("tickets")).otherwise(0)).alias("unassigned"))
    order = Window.partitionBy("status").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(order), 1), date_lit(last_day))
    totals = sums.select("day", until.alias("until"), "status",
                         *[F.sum(c).over(order).alias(c) for c in ("tickets", "unassigned")])
    return totals.where(F.col("tickets") > 0).select(
        F.explode(F.sequence("day", "until")).alias("day"), "status", "tickets", "unassigned")

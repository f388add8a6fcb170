"""Resolution-time percentiles for any date range from daily summaries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecols import date_lit, hours_between
from deskpulse.schemas import TERMINAL_STATUSES

#: Size of a sketch; a percentile's rank is then off by less than half a percent, and exact for up to as many tickets.
SKETCH_SIZE = 800


def daily_summaries(tickets: DataFrame) -> DataFrame:
    """``day``, ``priority``, ``tickets`` and a quantile ``sketch`` of the hours of tickets resolved that day."""
    hours = hours_between(F.col("created_at"), F.col("resolved_at"))
    resolved = tickets.where(F.col("status").isin(TERMINAL_STATUSES) & F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull())
    return (resolved.select(F.to_date("resolved_at").alias("day"), "priority", hours.alias("hours"))
            .groupBy("day", "priority").agg(F.count(F.lit(1)).alias("tickets"),
                                            F.kll_sketch_agg_double("hours", F.lit(SKETCH_SIZE)).alias("sketch")))


def period_percentiles(summaries: DataFrame, periods: list[tuple[str, date, date]]) -> DataFrame:
    """Median and 90th percentile per period and priority; both days of a period are included.

    A summary enters every period that holds its day, so only summaries are read and merged.
    """
    inside = [F.when(F.col("day").between(date_lit(first), date_lit(last)), F.lit(name)) for name, first, last in periods]
    merged = (summaries.select(F.explode(F.array_compact(F.array(*inside))).alias("preset"), "priority", "tickets", "sketch")
              .groupBy("preset", "priority").agg(F.sum("tickets").alias("tickets"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")))
    at = lambda share: F.kll_sketch_get_quantile_double("sketch", F.lit(share))
    return merged.select("preset", "priority", "tickets", at(0.5).alias("median_hours"), at(0.9).alias("p90_hours"))

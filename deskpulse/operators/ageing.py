"""Backlog age of open and in-progress tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecols import MICROS_PER_DAY, floor_div, micros_between, ts_lit
from deskpulse.schemas import ACTIVE_STATUSES


def open_ticket_age(tickets: DataFrame, as_of: str) -> DataFrame:
    """Whole elapsed days since creation (floor, so one hour in the future is -1)."""
    age = floor_div(micros_between(F.col("created_at"), ts_lit(as_of)), MICROS_PER_DAY)
    return tickets.where(F.col("status").isin(ACTIVE_STATUSES)).select(
        "id", "title", "category", age.alias("age_days"))


def open_age_histogram(ages: DataFrame) -> DataFrame:
    """Tickets per whole day of age; ages with no tickets are absent."""
    return (ages.where(F.col("age_days").isNotNull()).groupBy("age_days")
            .agg(F.count(F.lit(1)).alias("tickets")).orderBy("age_days"))

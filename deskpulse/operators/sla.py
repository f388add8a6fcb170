"""SLA calendar, deadlines and deadline statuses.

The calendar comes from the text ``system_settings`` table: a handful of
keyed rows, read once on the driver and turned into literals, so the deadline
columns are pure per-row expressions over the ticket table (no join, no UDF).
"""

from __future__ import annotations

import re
import zoneinfo
from dataclasses import dataclass
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from deskpulse.functions.business_time import (
    BusinessCalendar,
    with_business_due,
    with_next_business_moment as _with_nbm,
)
from deskpulse.functions.lookup import broadcast_if_small
from deskpulse.functions.timecols import MICROS_PER_HOUR, add_hours, micros_between, ts_lit
from deskpulse.schemas import TERMINAL_STATUSES

CALENDAR_KEYS = ("sla_calculation_mode", "timezone", "working_hour_start",
                 "working_hour_end", "working_days")
# Weekday tokens of the working_days setting, Monday first (exact, case-sensitive).
WEEKDAY_TOKENS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
# Names that Python lists as time zones but Spark cannot convert.
UNUSABLE_ZONES = ("Factory", "ROC", "localtime")
DEFAULT_MODE = "calendar_hours"
BUSINESS_MODE = "business_hours"
DEFAULT_TIMEZONE = "UTC"
DEFAULT_START = "09:00"
DEFAULT_END = "17:00"
DEFAULT_DAYS = "Mon,Tue,Wed,Thu,Fri"

_TIME = re.compile(r"^(\d{2}):(\d{2})(?::(\d{2}))?$")

CALENDAR_SCHEMA = StructType([
    StructField("mode", StringType(), False),
    StructField("timezone", StringType(), False),
    StructField("start_minute", IntegerType(), False),
    StructField("end_minute", IntegerType(), False),
    StructField("working_days", ArrayType(IntegerType(), False), False),
])


@dataclass(frozen=True)
class Calendar:
    mode: str
    timezone: str
    start_minute: int
    end_minute: int
    working_days: tuple[int, ...]

    @property
    def business(self) -> bool:
        """Every mode but calendar hours counts working hours, misspelt ones too."""
        return self.mode != DEFAULT_MODE

    def validate(self) -> "Calendar":
        if not self.working_days:
            raise ValueError("business calendar has no working days")
        if self.end_minute <= self.start_minute:
            raise ValueError("business calendar closes before it opens")
        return self


@lru_cache(maxsize=1)
def _known_zones() -> frozenset[str]:
    return frozenset(zoneinfo.available_timezones().difference(UNUSABLE_ZONES))


def _minute(value: str | None, default: str) -> int:
    for text in (value, default):
        m = _TIME.match(text) if text is not None else None
        if m:
            h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(3) or 0)
            if h < 24 and mi < 60 and s < 60:
                return h * 60 + mi
    raise AssertionError("default time must parse")


def parse_calendar(settings: dict[str, str | None]) -> Calendar:
    """Typed calendar from setting texts; missing or bad values take defaults."""
    def get(key: str, default: str) -> str:
        value = settings.get(key)
        return default if value is None else value

    zone = settings.get("timezone")
    days_text = get("working_days", DEFAULT_DAYS)
    days = sorted({WEEKDAY_TOKENS.index(t) for t in days_text.split(",") if t in WEEKDAY_TOKENS})
    return Calendar(
        mode=get("sla_calculation_mode", DEFAULT_MODE),
        timezone=zone if zone in _known_zones() else DEFAULT_TIMEZONE,
        start_minute=_minute(settings.get("working_hour_start"), DEFAULT_START),
        end_minute=_minute(settings.get("working_hour_end"), DEFAULT_END),
        working_days=tuple(days),
    )


def read_settings(system_settings: DataFrame, keys: tuple[str, ...]) -> dict[str, str | None]:
    """The values of ``keys``, as one row whatever the table's size; an absent key gives None."""
    value = lambda key: F.max(F.when(F.col("setting_key") == key, F.col("setting_value"))).alias(key)
    return system_settings.agg(*[value(key) for key in keys]).first().asDict()


def load_calendar(system_settings: DataFrame) -> Calendar:
    return parse_calendar(read_settings(system_settings, CALENDAR_KEYS))


def calendar_frame(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """The calendar as one typed row; an unusable calendar is an error."""
    calendar.validate()
    return spark.createDataFrame(
        [(calendar.mode, calendar.timezone, calendar.start_minute, calendar.end_minute,
          list(calendar.working_days))], CALENDAR_SCHEMA)


def priority_policy(priorities: DataFrame, sla_settings: DataFrame) -> DataFrame:
    """priority name -> its SLA hours (only priorities that have a settings row)."""
    return priorities.select(F.col("id").alias("_pid"), F.col("name").alias("_pname")).join(
        sla_settings.select(F.col("priority_id").alias("_pid"), "response_time_hours",
                            "resolution_time_hours"), "_pid", "inner").drop("_pid")


def with_sla_hours(tickets: DataFrame, priorities: DataFrame, sla_settings: DataFrame
                   ) -> DataFrame:
    """Add response_time_hours and resolution_time_hours by exact priority name."""
    policy = broadcast_if_small(priority_policy(priorities, sla_settings))
    return tickets.join(policy, tickets["priority"] == policy["_pname"], "left").drop("_pname")


def business_calendar(calendar: Calendar) -> BusinessCalendar:
    calendar.validate()
    return BusinessCalendar(calendar.timezone, calendar.start_minute, calendar.end_minute,
                            calendar.working_days)


def calendar_due(created: Column, hours: Column) -> Column:
    """created plus the hours in elapsed time; NULL or zero hours give NULL."""
    return F.when(created.isNotNull() & hours.isNotNull() & (hours != 0),
                  add_hours(created, hours.cast("int")))


def with_deadlines(df: DataFrame, calendar: Calendar, created: str = "created_at",
                   force_calendar_hours: bool = False) -> DataFrame:
    """Add response_due and resolution_due from the SLA hour columns.

    Plain elapsed hours when the calendar's mode is calendar_hours (or forced
    to be), else business hours.
    """
    outputs = {"response_due": "response_time_hours", "resolution_due": "resolution_time_hours"}
    if calendar.business and not force_calendar_hours:
        return with_business_due(df, created, outputs, business_calendar(calendar))
    return df.withColumns({out: calendar_due(F.col(created), F.col(h)) for out, h in outputs.items()})


def resolution_status(status: Column, due: Column, as_of: datetime | str) -> Column:
    """N/A for finished tickets or no deadline; Breached once as_of is past due; else On Track."""
    return (F.when(status.isin(TERMINAL_STATUSES) | due.isNull(), F.lit("N/A"))
            .when(ts_lit(as_of) > due, F.lit("Breached"))
            .otherwise(F.lit("On Track")))


def response_status(status: Column, agent_id: Column, updated_at: Column, due: Column,
                    as_of: datetime | str) -> Column:
    """Met, Breached, Pending or N/A for the first-response deadline.

    A ticket counts as responded once it has an agent or its status is not
    exactly 'Open' (NULL status counts as responded). The response time is
    the latest update, so a later edit can turn Met into Breached.
    """
    responded = agent_id.isNotNull() | ~F.coalesce(status == F.lit("Open"), F.lit(False))
    return (F.when(due.isNull(), F.lit("N/A"))
            .when(responded, F.when(F.coalesce(updated_at > due, F.lit(False)), F.lit("Breached"))
                  .otherwise(F.lit("Met")))
            .when(ts_lit(as_of) > due, F.lit("Breached"))
            .otherwise(F.lit("Pending")))


def with_sla_statuses(df: DataFrame, as_of: datetime | str) -> DataFrame:
    return df.withColumns({
        "resolution_status": resolution_status(F.col("status"), F.col("resolution_due"), as_of),
        "response_status": response_status(F.col("status"), F.col("agent_id"),
                                           F.col("updated_at"), F.col("response_due"), as_of),
    })


def time_left_text(micros: Column) -> Column:
    """A duration as H:MM:SS with fractions cut; a whole day reads '1 day, 0:00:00'."""
    secs = F.floor(micros / F.lit(1_000_000)).cast("long")
    days = F.floor(secs / F.lit(86_400)).cast("long")
    rest = secs - days * F.lit(86_400)
    hms = F.format_string("%d:%02d:%02d", F.floor(rest / 3600).cast("long"),
                          F.floor(F.pmod(rest, F.lit(3600)) / 60).cast("long"),
                          F.pmod(rest, F.lit(60)))
    return F.when(days > 0, F.concat(days.cast("string"),
                                     F.when(days == 1, F.lit(" day, ")).otherwise(F.lit(" days, ")),
                                     hms)).otherwise(hms)


def at_risk(df: DataFrame, as_of: datetime | str, window_hours: int = 24) -> DataFrame:
    """On Track tickets due within ``window_hours`` of elapsed time after as_of."""
    left = micros_between(ts_lit(as_of), F.col("resolution_due"))
    return (df.where((F.col("resolution_status") == "On Track") & (left > 0)
                     & (left <= F.lit(window_hours * MICROS_PER_HOUR)))
            .withColumn("time_left", time_left_text(left)))


def local_text(ts: Column, calendar: Calendar, pattern: str = "yyyy-MM-dd HH:mm") -> Column:
    """A UTC timestamp as text in the calendar's zone, daylight saving respected."""
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(calendar.timezone), ts), pattern)


def with_next_business_moment(df: DataFrame, calendar: Calendar, created: str = "created_at",
                              name: str = "next_moment") -> DataFrame:
    return _with_nbm(df, created, name, business_calendar(calendar))

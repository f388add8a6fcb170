"""Business-hours deadlines and next business moments against a day-by-day stepping model."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import sla

UTC_CAL = sla.Calendar("business_hours", "UTC", 9 * 60, 17 * 60, (0, 1, 2, 3, 4))
NY_CAL = sla.Calendar("business_hours", "America/New_York", 9 * 60, 17 * 60, (0, 1, 2, 3, 4))


def _deadlines(spark, cal, cases):
    df = spark.createDataFrame([(i, s, h) for i, (s, h) in enumerate(cases)],
                               "id long, created_at timestamp_ntz, resolution_time_hours int")
    df = df.withColumn("response_time_hours", F.lit(None).cast("int"))
    got = sla.with_deadlines(df, cal).select("id", "resolution_due").collect()
    return {r["id"]: r["resolution_due"] for r in got}


VECTORS = [
    (datetime(2024, 1, 5, 15), 4, datetime(2024, 1, 8, 11)),
    (datetime(2024, 1, 5, 15), 10, datetime(2024, 1, 8, 17)),
    (datetime(2024, 1, 5, 15), 12, datetime(2024, 1, 9, 11)),
    (datetime(2024, 1, 6, 12), 1, datetime(2024, 1, 8, 10)),
    (datetime(2024, 1, 8, 4), 2, datetime(2024, 1, 8, 11)),
    (datetime(2024, 1, 8, 17), 1, datetime(2024, 1, 9, 10)),
    (datetime(2024, 1, 8, 9), 8, datetime(2024, 1, 8, 17)),
    (datetime(2024, 1, 8, 9), 40, datetime(2024, 1, 12, 17)),
]


def test_published_vectors_and_edges(spark):
    got = _deadlines(spark, UTC_CAL, [(s, h) for s, h, _ in VECTORS])
    assert [got[i] for i in range(len(VECTORS))] == [e for _, _, e in VECTORS]


def test_zero_or_missing_hours_give_no_deadline(spark):
    got = _deadlines(spark, UTC_CAL, [(datetime(2024, 1, 8, 10), 0), (datetime(2024, 1, 8, 10), None)])
    assert got == {0: None, 1: None}


def test_daylight_saving_keeps_local_business_time(spark):
    # Friday 15:00 New York (EST) plus 4 hours crosses the March change: Monday 11:00 EDT.
    got = _deadlines(spark, NY_CAL, [(datetime(2024, 3, 8, 20), 4)])
    assert got[0] == datetime(2024, 3, 11, 15)


def model_due(start_utc: datetime, hours: int, cal: sla.Calendar) -> datetime:
    """Spend the hours window by window in UTC, walking local days one at a time."""
    zone = ZoneInfo(cal.timezone)
    utc = lambda local: local.replace(tzinfo=zone).astimezone(timezone.utc).replace(tzinfo=None)
    local = start_utc.replace(tzinfo=timezone.utc).astimezone(zone).replace(tzinfo=None)
    left = timedelta(hours=hours)
    day = local.replace(hour=0, minute=0, second=0, microsecond=0)
    while True:
        if day.weekday() in cal.working_days:
            begin = max(start_utc, utc(day + timedelta(minutes=cal.start_minute)))
            room = utc(day + timedelta(minutes=cal.end_minute)) - begin
            if room > timedelta(0):
                if left <= room:
                    return begin + left
                left -= room
        day += timedelta(days=1)


def model_next(start_utc: datetime, cal: sla.Calendar) -> datetime:
    zone = ZoneInfo(cal.timezone)
    local = start_utc.replace(tzinfo=timezone.utc).astimezone(zone).replace(tzinfo=None)
    day = local.replace(hour=0, minute=0, second=0, microsecond=0)
    cursor = local
    while True:
        if day.weekday() in cal.working_days:
            open_at = day + timedelta(minutes=cal.start_minute)
            close_at = day + timedelta(minutes=cal.end_minute)
            if cursor < close_at:
                moment = max(cursor, open_at)
                return moment.replace(tzinfo=zone).astimezone(timezone.utc).replace(tzinfo=None)
        day += timedelta(days=1)
        cursor = day


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Europe/Berlin"])
def test_random_calendars_match_the_stepping_model(spark, zone):
    rng = random.Random(7)
    cases, cals = [], []
    for _ in range(6):
        start = rng.randrange(4 * 60, 11 * 60, 15)
        end = rng.randrange(start + 60, 20 * 60 + 1, 15)
        days = tuple(sorted(rng.sample(range(7), rng.randint(1, 7))))
        cals.append(sla.Calendar("business_hours", zone, start, end, days))
    base = datetime(2023, 10, 1)
    for cal in cals:
        rows = []
        for i in range(40):
            created = base + timedelta(minutes=rng.randrange(0, 60 * 24 * 180), seconds=rng.randrange(60))
            rows.append((created, rng.choice([1, 2, 4, 8, 24, 72, 100])))
        got = _deadlines(spark, cal, rows)
        want = {i: model_due(s, h, cal) for i, (s, h) in enumerate(rows)}
        assert got == want, cal
        df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(rows)],
                                   "id long, created_at timestamp_ntz")
        nxt = {r["id"]: r["next_moment"] for r in sla.with_next_business_moment(df, cal).collect()}
        assert nxt == {i: model_next(s, cal) for i, (s, _) in enumerate(rows)}, cal
        cases.append(cal)
    assert len(cases) == 6


def test_unusable_calendars_are_errors():
    with pytest.raises(ValueError):
        sla.Calendar("business_hours", "UTC", 9 * 60, 17 * 60, ()).validate()
    with pytest.raises(ValueError):
        sla.Calendar("business_hours", "UTC", 17 * 60, 9 * 60, (0,)).validate()


def test_moment_in_a_repeated_hour_stays(spark):
    night_desk = sla.Calendar("business_hours", "America/New_York", 0, 23 * 60 + 59, tuple(range(7)))
    created = datetime(2024, 11, 3, 6, 30)  # the second 01:30 of that night
    df = spark.createDataFrame([(created,)], "created_at timestamp_ntz")
    assert sla.with_next_business_moment(df, night_desk).first()["next_moment"] == created


def test_hours_are_real_hours_when_the_clock_changes_at_work(spark):
    night_desk = sla.Calendar("business_hours", "America/New_York", 0, 23 * 60 + 59, tuple(range(7)))
    rng = random.Random(3)
    changes = (datetime(2024, 3, 10, 7), datetime(2024, 11, 3, 6))
    cases = [(datetime(2024, 3, 10, 6, 30), 2)]
    cases += [(rng.choice(changes) + timedelta(minutes=rng.randrange(-4000, 2000)), rng.choice([1, 2, 5, 24, 25, 60]))
              for _ in range(80)]
    got = _deadlines(spark, night_desk, cases)
    assert got[0] == datetime(2024, 3, 10, 8, 30)
    assert got == {i: model_due(start, hours, night_desk) for i, (start, hours) in enumerate(cases)}

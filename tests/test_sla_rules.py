"""Calendar parsing, deadline statuses, at-risk text and local display."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from deskpulse.operators import sla
from deskpulse.plans import sla_reports

AS_OF = "2024-04-01 00:00:00"


def test_calendar_defaults():
    cal = sla.parse_calendar({})
    assert cal == sla.Calendar("calendar_hours", "UTC", 540, 1020, (0, 1, 2, 3, 4))


def test_calendar_parsing_rules():
    cal = sla.parse_calendar({
        "sla_calculation_mode": "business_hours", "timezone": "Mars/Olympus_Mons",
        "working_hour_start": "9:00", "working_hour_end": "17:30:59",
        "working_days": "Sun,Mon,sat,Tue, Wed,Mon"})
    assert cal.timezone == "UTC"
    assert cal.start_minute == 540          # one-digit hour is not HH:MM
    assert cal.end_minute == 17 * 60 + 30   # seconds dropped
    assert cal.working_days == (0, 1, 6)    # 'sat' and ' Wed' are not tokens


def test_calendar_without_days_is_an_error(spark):
    cal = sla.parse_calendar({"working_days": "mon, tue"})
    with pytest.raises(ValueError):
        sla.calendar_frame(spark, cal)


def _statuses(spark, rows):
    df = spark.createDataFrame(rows, "id long, status string, agent_id long, updated_at timestamp_ntz, "
                                     "resolution_due timestamp_ntz, response_due timestamp_ntz")
    out = sla.with_sla_statuses(df, AS_OF).collect()
    return {r["id"]: (r["resolution_status"], r["response_status"]) for r in out}


def test_status_rules(spark):
    due = datetime(2024, 4, 1)
    later, earlier = datetime(2024, 4, 2), datetime(2024, 3, 30)
    got = _statuses(spark, [
        (1, "Open", None, None, due, due),            # as_of equal to the deadline
        (2, "Open", None, None, earlier, earlier),    # past due, not responded
        (3, "Resolved", 5, later, earlier, earlier),  # finished: N/A; responded late
        (4, None, None, None, later, later),          # NULL status: not terminal, responded
        (5, "In Progress", None, earlier, None, None),
        (6, "Open", 7, None, later, earlier),         # agent set, no update time: Met
    ])
    assert got == {
        1: ("On Track", "Pending"),
        2: ("Breached", "Breached"),
        3: ("N/A", "Breached"),
        4: ("On Track", "Met"),
        5: ("N/A", "N/A"),
        6: ("On Track", "Met"),
    }


def test_at_risk_window_and_text(spark):
    rows = [(1, datetime(2024, 4, 2, 0, 0)), (2, datetime(2024, 4, 1, 3, 7, 9, 999999)),
            (3, datetime(2024, 4, 1, 0, 0)), (4, datetime(2024, 4, 2, 0, 0, 1))]
    df = spark.createDataFrame(rows, "id long, resolution_due timestamp_ntz").withColumn(
        "resolution_status", F.lit("On Track"))
    got = {r["id"]: r["time_left"] for r in sla.at_risk(df, AS_OF).collect()}
    assert got == {1: "1 day, 0:00:00", 2: "3:07:09"}


def test_local_text_follows_daylight_saving(spark):
    cal = sla.Calendar("business_hours", "America/New_York", 540, 1020, (0, 1, 2, 3, 4))
    df = spark.createDataFrame([(datetime(2024, 3, 8, 20),), (datetime(2024, 3, 11, 20),)], "d timestamp_ntz")
    got = [r[0] for r in df.select(sla.local_text(F.col("d"), cal)).collect()]
    assert got == ["2024-03-08 15:00", "2024-03-11 16:00"]


def test_misspelt_mode_counts_business_hours():
    assert sla.parse_calendar({"sla_calculation_mode": "busines_hours"}).business
    assert not sla.parse_calendar({}).business


def test_at_risk_list_is_the_viewers_share_of_all_at_risk_tickets(spark, small_dir):
    queue = {r.id: r for r in sla_reports.sla_queue(spark, small_dir).collect() if r.agent_id in (None, 12)}
    risky = {r.id: r.time_left for r in sla_reports.at_risk_tickets(spark, small_dir).collect() if r.id in queue}
    got = sla_reports.dashboard_at_risk_list(spark, small_dir).collect()
    assert {r.id: r.time_left for r in got} == risky
    assert all((r.title, r.status, r.priority) == (queue[r.id].title, queue[r.id].status, queue[r.id].priority) for r in got)


@pytest.mark.parametrize("zone, used", [("ROC", "UTC"), ("localtime", "UTC"), ("Factory", "UTC"), ("Asia/Taipei", "Asia/Taipei")])
def test_zones_that_spark_cannot_convert_count_as_utc(zone, used):
    assert sla.parse_calendar({"timezone": zone}).timezone == used

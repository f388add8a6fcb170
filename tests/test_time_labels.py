"""Week and month labels used by the trend reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from deskpulse.functions.timecols import bucket_label, closing_sunday


def test_monday_week_labels(spark):
    days = [datetime(2023, 1, 1), datetime(2024, 12, 31), datetime(2025, 1, 1), datetime(2024, 1, 1),
            datetime(2024, 1, 7, 23)]
    df = spark.createDataFrame([(d,) for d in days], "t timestamp_ntz")
    got = [r[0] for r in df.select(bucket_label(F.col("t"), "weekly")).collect()]
    assert got == ["2023-00", "2024-53", "2025-00", "2024-01", "2024-01"]


def test_closing_sunday(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 7, 23),), (datetime(2024, 1, 8, 0),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(closing_sunday(F.col("t"))).collect()]
    assert got == [date(2024, 1, 7), date(2024, 1, 14)]


def test_other_groupings(spark):
    df = spark.createDataFrame([(datetime(2024, 2, 29, 13),)], "t timestamp_ntz")
    row = df.select(bucket_label(F.col("t"), "daily"), bucket_label(F.col("t"), "monthly"),
                    bucket_label(F.col("t"), "hourly")).first()
    assert tuple(row) == ("2024-02-29", "2024-02", "2024-02-29")

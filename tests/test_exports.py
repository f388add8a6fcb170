"""CSV and JSON Lines exports read back to exactly the rows written."""

from __future__ import annotations

from datetime import datetime

from deskpulse.sources import exports

SCHEMA = "id long, title string, note string, at timestamp_ntz"

# Made-up rows for the round trip: separators, quotes, line breaks, outer
# spaces, empty text next to NULL, non-Latin letters and emoji.
ROWS = [
    (1, "plain", None, datetime(2024, 1, 2, 3, 4, 5, 678901)),
    (2, "comma, inside", "", None),
    (3, '"quoted" text', "line one\nline two", datetime(2024, 2, 29, 23, 59, 59)),
    (4, "  outer spaces  ", " ", datetime(2024, 3, 1)),
    (5, "Ünïcödé – 漢字 🚀", "tab\tand\r\nwindows break", datetime(2023, 12, 31, 0, 0, 0, 1)),
    (6, "\x00", "", None),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    exports.write_csv(df, f"{scratch_dir}/csv")
    back = exports.read_csv(spark, f"{scratch_dir}/csv", df.schema)
    assert _rows(back) == _rows(df)
    lines = [r[0] for r in spark.read.text(f"{scratch_dir}/csv").collect()]
    assert lines[0] == "id,title,note,at"


def test_json_round_trip_keeps_nulls(spark, scratch_dir):
    df = spark.createDataFrame(ROWS, SCHEMA)
    exports.write_json(df, f"{scratch_dir}/json")
    back = exports.read_json(spark, f"{scratch_dir}/json", df.schema)
    assert _rows(back) == _rows(df)
    raw = spark.read.text(f"{scratch_dir}/json").collect()
    assert any('"note":null' in r[0] for r in raw)

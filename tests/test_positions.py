"""Distributed positions equal a plain sort, with NULLs and ties, over many partitions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from deskpulse.functions.ordering import with_position


def test_positions_match_a_python_sort(spark):
    rng = random.Random(5)
    base = datetime(2024, 1, 1)
    rows = [(i, None if rng.random() < 0.2 else base + timedelta(hours=rng.randint(0, 30)))
            for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "id long, updated_at timestamp_ntz").repartition(7)
    got = {r["id"]: r["position"] for r in with_position(
        df, [F.col("updated_at").desc_nulls_last(), F.col("id").asc()]).collect()}
    key = sorted(rows, key=lambda r: (r[1] is None, -(r[1] - base).total_seconds() if r[1] else 0, r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(key)}


def test_positions_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "id long, updated_at timestamp_ntz")
    out = with_position(df, [F.col("id")])
    assert out.count() == 0 and "position" in out.columns

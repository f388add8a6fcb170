"""Global row positions without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the frame is range-partitioned and sorted by the order keys (a
distributed sort), and each row gets ``monotonically_increasing_id()``,
which holds its partition index and its index inside the partition. That
sorted, marked frame is written once as a table in the shared scratch folder
(so counting and numbering see the very same partitions, and a lost executor
recomputes from the written table, not from a new sort). The per-partition
row counts, one small row per partition, give each partition's starting
offset; a row's position is its partition's offset plus its index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... in the total order ``order`` (which must be total)."""
    path = f"{run_dir(df.sparkSession, 'positions')}/sorted"
    sorted_rows = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    marked = materialise(sorted_rows, path).withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition: a window over it is tiny by construction.
    offsets = counts.select(
        "_part",
        F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS)
    return (
        marked.join(F.broadcast(offsets), "_part", "left")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + F.lit(1)).cast("long"))
        .drop("_mid", "_part", "_offset")
    )

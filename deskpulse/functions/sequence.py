"""The values most recently set before (or at) each row of a per-key sequence.

"The ticket's agent just before this change" is a running ``last`` over each
ticket's changes in time order. Most keys have few rows, and a plain window per
key does. A busy key would put all its rows into a single task, so its sequence
is cut into chunks of one minute (:func:`with_chunks`):

1. inside each chunk a window gives the last value set earlier in the chunk;
2. one summary row per chunk holds the chunk's last set value, and a window over
   the summaries of one key carries it forward into later chunks. A key has at
   most one summary row per minute spanned by the feed, so this window stays
   small however busy the key is;
3. the carried value fills rows whose own chunk had nothing earlier.

Only busy keys have summaries. All rows move once, before the columns that the
windows work on are added, and several tracked values share that move.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.timecols import ts_lit

BUSY_ROWS = 10_000  # a key with more rows than this is spread over several tasks
BEGINNING = "0001-01-01 00:00:00"  # stands for "since before the history begins"


@dataclass
class Tracked:
    """One tracked value: rows where ``sets`` holds set it to ``value``; result goes to ``out``.

    ``out`` is ``struct(v)`` of the last setting row (NULL if none), so a value
    set to NULL stays apart from "never set". With ``inclusive`` the row
    itself counts.
    """

    sets: Column
    value: Column
    out: str
    inclusive: bool = False


def with_chunks(df: DataFrame, key: str, at: Column) -> DataFrame:
    """Add the chunk ``_sq_c``: the minute of ``at`` for keys with more than ``BUSY_ROWS`` rows, NULL for all others.

    The result is dealt out by key and chunk. A NULL ``at`` comes before all others.
    """
    busy = (df.groupBy(F.col(key).alias("_busy_key")).agg(F.count(F.lit(1)).alias("_busy_rows"))
            .where(F.col("_busy_rows") > BUSY_ROWS))
    minute = F.coalesce(F.date_trunc("minute", at).cast("timestamp_ntz"), ts_lit(BEGINNING))
    # At most one key in BUSY_ROWS rows is busy.
    return (df.join(F.broadcast(busy), F.col(key).eqNullSafe(F.col("_busy_key")), "left")
            .withColumn("_sq_c", F.when(F.col("_busy_rows").isNotNull(), minute)).drop("_busy_key", "_busy_rows")
            .repartition(key, "_sq_c"))


def with_previous_values(df: DataFrame, key: str, order: Column, tracked: list[Tracked]) -> DataFrame:
    """Add one column per ``Tracked`` entry to rows from :func:`with_chunks`; chunks must not decrease along ``order``."""
    d = df.withColumn("_sq_o", order)
    for i, t in enumerate(tracked):
        d = d.withColumn(f"_sq_v{i}", F.when(t.sets, F.struct(t.value.alias("v"))))
    within = Window.partitionBy(key, "_sq_c").orderBy("_sq_o")
    summary = d.where(F.col("_sq_c").isNotNull()).groupBy(key, "_sq_c").agg(*[
        F.max_by(f"_sq_v{i}", F.when(F.col(f"_sq_v{i}").isNotNull(), F.col("_sq_o"))).alias(f"_sq_l{i}")
        for i in range(len(tracked))])
    d = d.select("*", *[
        F.last(f"_sq_v{i}", ignorenulls=True).over(
            within.rowsBetween(Window.unboundedPreceding, 0 if t.inclusive else -1)).alias(f"_sq_in{i}")
        for i, t in enumerate(tracked)])
    earlier = Window.partitionBy(key).orderBy("_sq_c").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(key, "_sq_c", *[
        F.last(f"_sq_l{i}", ignorenulls=True).over(earlier).alias(f"_sq_k{i}")
        for i in range(len(tracked))])
    d = d.join(carry, [key, "_sq_c"], "left")
    d = d.withColumns({t.out: F.coalesce(F.col(f"_sq_in{i}"), F.col(f"_sq_k{i}"))
                       for i, t in enumerate(tracked)})
    return d.drop("_sq_o", *[f"_sq_{p}{i}" for i in range(len(tracked)) for p in ("v", "in", "k")])


def with_earlier_sums(df: DataFrame, key: str, order: Column, sums: dict[str, str], within: list[str] | None = None) -> DataFrame:
    """Add one column per ``{out: column}``: the column's sum over all earlier rows with the same key.

    The rows come from :func:`with_chunks`; chunks must not decrease along ``order``. ``within`` names further columns that
    the earlier rows must share.
    """
    keys = [key, *(within or [])]
    inside = Window.partitionBy(*keys, "_sq_c").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = (df.where(F.col("_sq_c").isNotNull()).groupBy(*keys, "_sq_c")
              .agg(*[F.sum(value).alias(f"_sq_sum_{out}") for out, value in sums.items()]))
    earlier = Window.partitionBy(*keys).orderBy("_sq_c").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_sq_c", *[F.sum(f"_sq_sum_{out}").over(earlier).alias(f"_sq_k_{out}") for out in sums])
    d = df.select("*", *[F.sum(value).over(inside).alias(f"_sq_in_{out}") for out, value in sums.items()])
    total = lambda out: F.coalesce(f"_sq_in_{out}", F.lit(0)) + F.coalesce(f"_sq_k_{out}", F.lit(0))
    return (d.join(carried, [*keys, "_sq_c"], "left").withColumns({out: total(out) for out in sums})
            .drop(*[f"_sq_{part}_{out}" for out in sums for part in ("in", "k")]))

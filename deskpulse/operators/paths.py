"""Status sequences that many tickets go through."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordering import with_position
from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise

ARROW = " > "


def status_steps(versions: DataFrame) -> DataFrame:
    """``position``, ``ticket_id`` and ``status`` of each change of status; a ticket's steps follow one another."""
    states = versions.select("ticket_id", "version", F.coalesce("status", F.lit("None")).alias("status"))
    before = states.select("ticket_id", (F.col("version") + 1).alias("version"), F.col("status").alias("before"))
    steps = states.join(before, ["ticket_id", "version"], "left").where(~F.col("status").eqNullSafe(F.col("before")))
    return with_position(steps.select("ticket_id", "version", "status"), [F.col("ticket_id"), F.col("version")]).drop("version")


def common_paths(versions: DataFrame, least_tickets: int) -> DataFrame:
    """``path``, ``length`` and ``tickets`` of every unbroken sequence that at least so many tickets follow.

    A sequence can only be common if both its parts without one end are. So each round joins the places of
    common sequences with the places right after them, and goes on with those that are common again.
    """
    out = run_dir(versions.sparkSession, "ticket-paths")
    steps = materialise(status_steps(versions), f"{out}/steps")
    # ``last`` is the status that a sequence starting one place earlier gains.
    places = steps.select("position", "ticket_id", F.col("status").alias("path"), F.col("status").alias("last"))
    found, length = [], 1
    while True:
        length += 1
        following = places.select((F.col("position") - 1).alias("position"), "ticket_id", F.col("last").alias("gained"))
        longer = places.join(following, ["position", "ticket_id"]).select(
            "position", "ticket_id", F.concat_ws(ARROW, "path", "gained").alias("path"), F.col("gained").alias("last"))
        longer = materialise(longer, f"{out}/places_{length}")
        counts = (longer.select("path", "ticket_id").distinct().groupBy("path").agg(F.count(F.lit(1)).alias("tickets"))
                  .where(F.col("tickets") >= least_tickets))
        counts = materialise(counts.select("path", F.lit(length).alias("length"), "tickets"), f"{out}/common_{length}")
        found.append(counts)
        if counts.isEmpty():
            return reduce(DataFrame.unionByName, found)
        places = longer.join(counts.select("path"), "path", "left_semi")

"""What else a customer had on the desk when a ticket came in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.sequence import BEGINNING, with_chunks, with_earlier_sums
from deskpulse.functions.timecols import ts_lit
from deskpulse.schemas import TERMINAL_STATUSES


def submission_context(submissions: DataFrame, versions: DataFrame, tickets: DataFrame) -> DataFrame:
    """Each submission with its customer's unfinished and finished tickets at that moment.

    Every ticket version adds one where it begins and takes one away where it ends, and so does an earlier
    submission. The counts are running sums of these, so a customer's tickets never meet each other in a join.
    """
    finished = F.coalesce(F.col("status").isin(TERMINAL_STATUSES), F.lit(False))
    owned = (versions.join(tickets.select(F.col("id").alias("ticket_id"), "customer_id"), "ticket_id")
             .select("customer_id", "category", finished.alias("done"), "valid_from", "valid_to"))
    step = lambda counts, by: F.when(counts, F.lit(by)).otherwise(0)
    # States without a beginning are one sum for each customer and category, however many tickets there are.
    initial = (owned.where(F.col("valid_from").isNull()).groupBy("customer_id", "category")
               .agg(F.sum(step(~F.col("done"), 1)).alias("opened"), F.sum(step(F.col("done"), 1)).alias("closed"))
               .withColumn("at", ts_lit(BEGINNING)))
    moments = F.inline(F.array(F.struct(F.col("valid_from").alias("at"), F.lit(1).alias("by")),
                               F.struct(F.col("valid_to").alias("at"), F.lit(-1).alias("by"))))
    steps = (owned.select("customer_id", "category", "done", moments).where(F.col("at").isNotNull())
             .select("customer_id", "category", "at", step(~F.col("done"), F.col("by")).alias("opened"),
                     step(F.col("done"), F.col("by")).alias("closed")))
    arrivals = submissions.select("customer_id", "category", F.col("submitted_at").alias("at"), F.lit(1).alias("opened"),
                                  F.lit(0).alias("closed"), "seq")
    rows = steps.unionByName(initial).withColumn("seq", F.lit(None).cast("long")).unionByName(arrivals)
    # At the same moment, changes of tickets come before submissions.
    order = F.struct("at", F.col("seq").isNotNull().alias("arrives"), "seq")
    rows = with_chunks(rows, "customer_id", F.col("at"))
    rows = with_earlier_sums(rows, "customer_id", order, {"unfinished": "opened", "finished": "closed"})
    rows = with_earlier_sums(rows, "customer_id", order, {"same_category": "opened"}, within=["category"])
    return rows.where(F.col("seq").isNotNull()).select("seq", "customer_id", "unfinished", "same_category", "finished")

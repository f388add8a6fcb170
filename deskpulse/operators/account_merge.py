"""Merge customer accounts whose e-mail addresses differ only in case."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import left_lookup
from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """``user_id`` and ``kept_id`` of every customer account to give up.

    Of each group the lowest id among the active accounts stays, or the lowest of all if none is active.
    """
    customers = users.where(F.col("role") == "customer").select(
        "id", F.lower("email").alias("mail"), F.coalesce(F.col("status") != "active", F.lit(True)).alias("inactive"))
    groups = (customers.groupBy("mail").agg(F.min(F.struct("inactive", "id")).alias("kept"), F.count(F.lit(1)).alias("accounts"))
              .where(F.col("accounts") > 1).select("mail", F.col("kept.id").alias("kept_id")))
    groups = materialise(groups, f"{run_dir(users.sparkSession, 'account-groups')}/groups")
    return customers.join(groups, "mail").where(F.col("id") != F.col("kept_id")).select(F.col("id").alias("user_id"), "kept_id")


def merge_report(merged: DataFrame, tickets: DataFrame, logs: DataFrame) -> DataFrame:
    """``merged`` with the tickets and log rows that move; a ticket counts once for each account."""
    named = F.explode(F.array_distinct(F.array("customer_id", "agent_id"))).alias("user_id")
    counts = (tickets.select(named).groupBy("user_id").agg(F.count(F.lit(1)).alias("tickets_moved"))
              .join(logs.groupBy("user_id").agg(F.count(F.lit(1)).alias("logs_moved")), "user_id", "full"))
    return merged.join(counts, "user_id", "left").fillna(0, ["tickets_moved", "logs_moved"]).select(
        "user_id", "kept_id", "tickets_moved", "logs_moved")


def redirected(table: DataFrame, merged: DataFrame, *columns: str) -> DataFrame:
    """``table`` with the kept account wherever one of ``columns`` names a merged one."""
    names = table.columns
    for column in columns:
        table = left_lookup(table, column, merged, "user_id", {"kept_id": "_kept_id"})
        table = table.withColumn(column, F.coalesce("_kept_id", column)).select(*names)
    return table

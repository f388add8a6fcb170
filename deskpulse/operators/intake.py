"""Ticket submissions: validation, new ids, audit rows and created events; bulk load with assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import broadcast_if_small, key_exists
from deskpulse.functions.ordering import with_position
from deskpulse.functions.text import shown

INTAKE_REASONS = ("missing_title", "missing_description", "unknown_customer", "invalid_category",
                  "invalid_priority")


def distinct_submissions(new_tickets: DataFrame) -> DataFrame:
    """Rows repeated under one seq are copies of one delivery; keep one."""
    return new_tickets.dropDuplicates(["seq"])


def _filled(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def _names(df: DataFrame, col: str, names: DataFrame, flag: str) -> DataFrame:
    side = broadcast_if_small(names.select(F.col("name").alias("_nm")).where(F.col("_nm").isNotNull())
                              .distinct().withColumn(flag, F.lit(True)))
    return df.join(side, df[col] == side["_nm"], "left").drop("_nm") \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def check_submissions(new_tickets: DataFrame, users: DataFrame, categories: DataFrame,
                      priorities: DataFrame) -> DataFrame:
    """Each distinct submission with ``accepted`` and the first failing ``reason``.

    Title and description must be non-empty (spaces alone pass); the customer
    must be a user; the category must name a category that is not archived;
    the priority, when given, must name a priority. Matching is exact.
    """
    s = distinct_submissions(new_tickets)
    s = key_exists(s, "customer_id", users, "id", "_customer_ok", salt_by=["seq"], few_keys=False)
    s = _names(s, "category", categories.where(~F.coalesce(F.col("archived"), F.lit(False))), "_cat_ok")
    s = _names(s, "priority", priorities, "_prio_ok")
    reason = (F.when(~_filled("title"), "missing_title")
              .when(~_filled("description"), "missing_description")
              .when(~F.col("_customer_ok"), "unknown_customer")
              .when(~F.col("_cat_ok"), "invalid_category")
              .when(F.col("priority").isNotNull() & ~F.col("_prio_ok"), "invalid_priority"))
    return (s.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
            .drop("_customer_ok", "_cat_ok", "_prio_ok"))


def high_water_mark(df: DataFrame, col: str = "id") -> int:
    """The largest id in use (0 for an empty table): one scalar for the driver."""
    value = df.agg(F.max(col)).first()[0]
    return int(value or 0)


def new_tickets_from(accepted: DataFrame, id_base: int) -> DataFrame:
    """Accepted submissions as Open, unassigned tickets with ids above ``id_base``.

    The id is the high-water mark plus one plus the submission's seq, so ids
    are distinct without any global numbering, and a stream that sees the
    submissions in several batches gives every ticket the same id as one
    batch run would. Gaps are allowed; a negative seq is refused.
    """
    seq = F.col("seq")
    new_id = F.when(seq >= 0, F.lit(id_base + 1) + seq).otherwise(
        F.raise_error(F.lit("submission seq must not be negative")))
    return accepted.select(
        "seq", new_id.cast("long").alias("id"), "title", "description",
        "customer_id", "category", "priority", F.lit("Open").alias("status"),
        F.lit(None).cast("long").alias("agent_id"), F.col("submitted_at").alias("created_at"),
        F.col("submitted_at").alias("updated_at"), F.lit(None).cast("timestamp_ntz").alias("resolved_at"))


def submission_audit_rows(intake: DataFrame) -> DataFrame:
    details = F.concat(F.lit("Created ticket '"), shown(F.col("title")), F.lit("' (category: "),
                       shown(F.col("category")), F.lit(", priority: "), shown(F.col("priority")),
                       F.lit(")"))
    return intake.select(
        F.lit("submission").alias("source"), F.col("seq").alias("source_id"),
        F.col("customer_id").alias("user_id"), F.lit("ticket_created").alias("action_type"),
        F.lit("tickets").alias("resource_type"), F.col("id").alias("resource_id"),
        details.alias("details"), F.col("created_at").alias("timestamp"))


def submission_events(intake: DataFrame) -> DataFrame:
    return intake.select(F.lit("created").alias("event"), F.col("seq").alias("source_id"),
                         F.col("id").alias("ticket_id"), F.col("created_at").alias("event_at"))


def load_and_assign(new_tickets: DataFrame, tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Bulk load: skip known (title, customer) pairs; give input row i the active agent i mod n.

    Rows are numbered 0, 1, 2 ... in seq order (a distributed numbering) and
    skipped rows still use up their number. Agents are the active agents in
    id order; the assignment is an equi-join on ``pmod(i, n)``.
    """
    rows = with_position(distinct_submissions(new_tickets), [F.col("seq").asc()], "_i") \
        .withColumn("_i", F.col("_i") - 1)
    rows = key_exists(rows, "customer_id", users, "id", "_customer_ok", salt_by=["seq"], few_keys=False)
    loadable = rows.where(F.col("title").isNotNull() & F.col("description").isNotNull()
                          & F.col("_customer_ok"))
    known = tickets.select("title", "customer_id").where(F.col("title").isNotNull()).distinct()
    fresh = loadable.join(known, ["title", "customer_id"], "left_anti")
    first = fresh.groupBy("title", "customer_id").agg(F.min("seq").alias("seq"))
    loaded = fresh.join(first, ["title", "customer_id", "seq"], "left_semi")
    agents = users.where((F.col("role") == "agent") & (F.col("status") == "active")).select("id")
    n = agents.count()
    if n == 0:
        return loaded.select("seq", "title", "customer_id", F.lit(None).cast("long").alias("agent_id"))
    ranked = with_position(agents, [F.col("id").asc()], "_slot").select(
        (F.col("_slot") - 1).alias("_slot"), F.col("id").alias("agent_id"))
    return (loaded.withColumn("_slot", F.pmod(F.col("_i"), F.lit(n)))
            .join(broadcast_if_small(ranked), "_slot", "left")
            .select("seq", "title", "customer_id", "agent_id"))

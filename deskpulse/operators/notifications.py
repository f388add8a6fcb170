"""Notification outbox: one rendered e-mail per event, ready for a mail sender.

Created and resolved mails go to the ticket's customer, assigned mails to the
agent just assigned. Values inserted into the HTML are escaped and NULL prints
as ``None``. Sending is not part of the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from deskpulse.functions.lookup import left_lookup
from deskpulse.functions.text import html_escape

OUTBOX_SCHEMA = StructType([
    StructField("event", StringType()), StructField("source_id", LongType()),
    StructField("recipient", StringType()), StructField("subject", StringType()),
    StructField("body", StringType()),
])

CONTEXT_COLUMNS = ["event", "source_id", "ticket_id", "event_at", "title", "customer_id", "agent_id",
                   "priority", "category"]


def email_enabled(settings: dict[str, str | None]) -> bool:
    return (settings.get("email_enabled") or "").lower() == "true"


def _line(label: str, value: Column) -> Column:
    return F.concat(F.lit(f"<p><strong>{label}:</strong> "), html_escape(value), F.lit("</p>"))


def created_context(created: DataFrame) -> DataFrame:
    """The context of created events, from new tickets with their submissions' ``seq``."""
    return created.select(
        F.lit("created").alias("event"), F.col("seq").alias("source_id"), F.col("id").alias("ticket_id"),
        F.col("created_at").alias("event_at"), "title", "customer_id", "agent_id", "priority", "category")


def render_outbox(context: DataFrame, users: DataFrame, from_name: str | None,
                  keep: list[str] | None = None) -> DataFrame:
    """Outbox rows (event, source_id, recipient, subject, body) for events with a reachable recipient.

    ``keep`` names context columns to carry along.
    """
    recipient_id = F.when(F.col("event") == "assigned", F.col("agent_id")).otherwise(F.col("customer_id"))
    d = context.withColumn("_to", recipient_id)
    d = left_lookup(d, "_to", users, "id", {"email": "recipient"}, salt_by=["event", "source_id"],
                    few_keys=False)
    d = left_lookup(d, "customer_id", users, "id", {"username": "customer_name"},
                    salt_by=["event", "source_id"], few_keys=False)
    d = d.where(F.col("recipient").isNotNull())
    ticket = F.col("ticket_id").cast("string")
    subject = (F.when(F.col("event") == "created", F.concat(F.lit("Ticket #"), ticket, F.lit(" received")))
               .when(F.col("event") == "assigned",
                     F.concat(F.lit("Ticket #"), ticket, F.lit(" is now assigned to you")))
               .otherwise(F.concat(F.lit("Ticket #"), ticket, F.lit(" has been resolved"))))
    intro = (F.when(F.col("event") == "created", F.lit("<p>We have received your request and will be in touch.</p>"))
             .when(F.col("event") == "assigned", F.lit("<p>A ticket has been assigned to you.</p>"))
             .otherwise(F.lit("<p>Your ticket has been marked as resolved.</p>")))
    extra = (F.when(F.col("event") == "created",
                    F.concat(_line("Priority", F.col("priority")), _line("Category", F.col("category"))))
             .when(F.col("event") == "assigned",
                   F.concat(_line("Priority", F.col("priority")), _line("Customer", F.col("customer_name"))))
             .otherwise(F.lit("")))
    body = F.concat(F.lit("<html><body>"), intro, _line("Ticket", F.col("ticket_id")),
                    _line("Title", F.col("title")), extra,
                    F.lit("<p>Regards,<br>"), html_escape(F.lit(from_name)), F.lit("</p></body></html>"))
    return d.select("event", "source_id", "recipient", subject.alias("subject"), body.alias("body"),
                    *(keep or []))


def empty_outbox(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], OUTBOX_SCHEMA)

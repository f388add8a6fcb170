"""Streaming jobs: the ticket table, the notification outbox, the live board and deadline warnings.

Each takes a ``state_root``: a run with that of an earlier one goes on where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import changes as ch
from deskpulse.operators import desk_board, notifications, warnings
from deskpulse.operators.sla import read_settings
from deskpulse.session import run_dir
from deskpulse.sources.tables import load_tables, materialise
from deskpulse.streaming.ticket_stream import History, TicketStream, run_ticket_stream


def stream_ticket_changes(spark: SparkSession, tables_dir: str, state_root: str | None = None
                          ) -> DataFrame:
    """Stream the change feed into the ticket table and return it as it stands then."""
    return run_ticket_stream(load_tables(spark, tables_dir), state_root or run_dir(spark, "stream_ticket_changes")).snapshot()


def outbox_of(job: TicketStream, from_name: str | None) -> DataFrame:
    """Every mail that follows from what the stream has received."""
    mails = notifications.render_outbox(notifications.created_context(job.created()), job.t.users, from_name)
    changed = job.latest("outbox")
    return mails if changed is None else mails.unionByName(changed.select(mails.columns))


def stream_notification_outbox(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream changes and submissions into the notification outbox; none without e-mail enabled."""
    t = load_tables(spark, tables_dir)
    settings = read_settings(t.system_settings, ("email_enabled", "from_name"))
    from_name = settings.get("from_name")

    def mails(history: History) -> tuple[DataFrame, str]:
        context = materialise(ch.change_event_context(history.accepted), f"{run_dir(spark, 'stream-events')}/events")
        return notifications.render_outbox(context.withColumn("category", F.lit(None).cast("string")), t.users, from_name,
                                           keep=["ticket_id"]), "ticket_id"

    job = run_ticket_stream(t, state_root or run_dir(spark, "stream_notification_outbox"), {"outbox": mails},
                            with_submissions=True, max_files_per_trigger=max_files_per_trigger)
    return outbox_of(job, from_name) if notifications.email_enabled(settings) else notifications.empty_outbox(spark)


def live_daily_counts(spark: SparkSession, tables_dir: str, state_root: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Per day and agent, tickets created, taken, resolved, reopened and deleted; late changes count on their own day."""
    job = run_ticket_stream(load_tables(spark, tables_dir), state_root or run_dir(spark, "live_daily_counts"),
                            {"daily_counts": lambda h: (desk_board.change_counts(h.accepted), "ticket_id")},
                            with_submissions=True, max_files_per_trigger=max_files_per_trigger)
    counts, changed = desk_board.submission_counts(job.created()), job.latest("daily_counts")
    return desk_board.board(counts if changed is None else counts.unionByName(changed.drop("ticket_id")))


def breach_warnings(spark: SparkSession, tables_dir: str, state_root: str | None = None, start: str = "2024-04-01 00:00:00",
                    end: str = "2024-05-01 00:00:00", max_files_per_trigger: int | None = None) -> DataFrame:
    """Warn the assigned agent once when an unfinished ticket comes within 24 hours of its deadline.

    Writes a mail for each warning with a recipient, if e-mail is enabled.
    """
    t, out = load_tables(spark, tables_dir), run_dir(spark, "breach_warnings")
    forever = F.lit(None).cast("timestamp_ntz")

    def states(rows: DataFrame, source: str, source_id: str) -> DataFrame:
        return rows.withColumns({"source": F.lit(source), "source_id": F.col(source_id)}).select(*warnings.STATE)

    def of_changed(history: History) -> tuple[DataFrame, str]:
        versions = ch.ticket_versions(history.tickets, history.accepted).join(
            history.tickets.select(F.col("id").alias("ticket_id"), "created_at"), "ticket_id")
        return warnings.first_warnings(states(versions, "ticket", "ticket_id"), t, start, end), "source_id"

    job = run_ticket_stream(t, state_root or out, {"warnings": of_changed}, with_submissions=True,
                            max_files_per_trigger=max_files_per_trigger)
    unchanged = states(job.untouched().withColumns({"valid_from": forever, "valid_to": forever}), "ticket", "id")
    submitted = states(job.created().withColumns({"valid_from": F.col("created_at"), "valid_to": forever}), "submission", "seq")
    found, changed = warnings.first_warnings(unchanged.unionByName(submitted), t, start, end), job.latest("warnings")
    found = materialise(found if changed is None else found.unionByName(changed), f"{out}/first_warnings")
    named = materialise(warnings.with_recipients(found, t.users), f"{out}/warnings")
    settings = read_settings(t.system_settings, ("email_enabled", "from_name"))
    if notifications.email_enabled(settings):
        warnings.warning_mails(named, settings.get("from_name")).write.parquet(f"{out}/outbox")
    return named

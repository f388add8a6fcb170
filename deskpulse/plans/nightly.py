"""The desk's nightly run: all change feeds applied to all seven base tables in one job.

The stages run in a fixed order, each on the tables as earlier ones left them:
ticket changes, submissions, categories, priorities, SLA hours, system settings,
account edits, account deletes and new accounts. What a stage logs is in the audit
log before the next one runs, so an account that has just done something is not
deleted. Every new table is written once, and all seven are published together at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import accounts, intake, notifications, reference_data
from deskpulse.operators import changes as ch
from deskpulse.operators.differences import table_differences
from deskpulse.operators.sla import read_settings
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.session import run_dir
from deskpulse.sources.published import current_tables_dir, publish
from deskpulse.sources.tables import load_tables, materialise

BASE_TABLES = ("tickets", "users", "categories", "priorities", "sla_settings", "system_settings", "activity_logs")
STAGES = ("ticket_changes", "submissions", "category_changes", "priority_changes", "sla_settings", "system_settings",
          "user_updates", "user_deletes", "new_users")


class NightlyRun:
    """The tables as they stand between two stages, and what the stages reject and log.

    Base tables come from ``base_dir``, feeds from ``feeds_dir``; everything is written below ``out``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, feeds_dir: str, out: str):
        self.out, self.tables_dir = out, f"{out}/tables"
        self.before, self.feeds = load_tables(spark, base_dir), load_tables(spark, feeds_dir)
        self.now = load_tables(spark, base_dir)  # its tables are replaced one by one
        self.first_log_id = intake.high_water_mark(self.before.activity_logs) + 1
        self.log_rows: list[DataFrame] = []
        self.rejects: list[DataFrame] = []

    def replace(self, table: str, rows: DataFrame) -> None:
        """Write the new version of a table, which later stages then read."""
        columns = TABLE_SCHEMAS[table].fieldNames()
        setattr(self.now, table, materialise(rows.select(*columns), f"{self.tables_dir}/{table}.parquet"))

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        return materialise(rows, f"{self.out}/{name}")

    def log(self, stage: str, rows: DataFrame) -> None:
        """Log a stage's audit rows under new ids: the sources' own ids, interleaved by stage."""
        new_id = self.first_log_id + F.col("source_id") * len(STAGES) + STAGES.index(stage)
        named = rows.withColumn("id", new_id).select(*TABLE_SCHEMAS["activity_logs"].fieldNames())
        self.log_rows.append(self.keep(f"log_rows/{stage}", named))

    def reject(self, stage: str, rows: DataFrame, source_id: str, reason: Column) -> None:
        """Remember the rows that have a reason to be rejected."""
        self.rejects.append(rows.where(reason.isNotNull()).select(
            F.lit(stage).alias("stage"), F.col(source_id).alias("source_id"), reason.alias("reason")))

    @property
    def logs(self) -> DataFrame:
        return reduce(DataFrame.unionByName, self.log_rows, self.before.activity_logs)


def tickets(run: NightlyRun) -> None:
    """Ticket changes, then submissions, with the mails that both lead to."""
    t, feeds = run.now, run.feeds
    checked = run.keep("checked_changes", ch.check_changes(t.tickets, feeds.ticket_changes, t.users, t.categories, t.priorities))
    accepted = checked.where("accepted")
    run.reject("ticket_changes", checked, "change_id", F.col("reason"))
    run.log("ticket_changes", ch.change_audit_rows(accepted))
    submissions = run.keep("checked_submissions", intake.check_submissions(feeds.new_tickets, t.users, t.categories, t.priorities))
    created = run.keep("created", intake.new_tickets_from(submissions.where("accepted"), intake.high_water_mark(t.tickets)))
    run.reject("submissions", submissions, "seq", F.col("reason"))
    run.log("submissions", intake.submission_audit_rows(created))

    settings = read_settings(t.system_settings, ("email_enabled", "from_name"))
    outbox = notifications.empty_outbox(t.spark)
    if notifications.email_enabled(settings):
        changed = ch.change_event_context(accepted).withColumn("category", F.lit(None).cast("string"))
        events = notifications.created_context(created).unionByName(changed.select(*notifications.CONTEXT_COLUMNS))
        outbox = notifications.render_outbox(run.keep("events", events), t.users, settings.get("from_name"))
    run.keep("outbox", outbox)
    run.replace("tickets", ch.fold_accepted(t.tickets, accepted).unionByName(created.drop("seq")))


def reference_tables(run: NightlyRun) -> None:
    """Categories and priorities, which are not logged, then SLA hours and system settings."""
    t, feed, settings = run.now, run.feeds.dimension_changes, run.feeds.setting_changes
    checked = run.keep("category_changes", reference_data.check_category_changes(t.categories, feed))
    run.reject("category_changes", checked, "change_id", F.col("reason"))
    run.replace("categories", reference_data.changed_categories(t.categories, checked))

    unknown = feed.where(F.col("op") == "update_priority").join(t.priorities.select("id"), "id", "left_anti")
    run.reject("priority_changes", unknown, "change_id", F.lit("unknown_id"))
    run.replace("priorities", reference_data.apply_priority_updates(t.priorities, feed))

    batches = run.keep("sla_batches", reference_data.sla_batches(settings, t.priorities))
    run.reject("sla_settings", batches, "change_id", F.when(~F.col("batch_ok"), "invalid_batch"))
    run.log("sla_settings", reference_data.sla_audit_rows(batches))
    run.replace("sla_settings", reference_data.upsert_sla_settings(t.sla_settings, batches))

    run.reject("system_settings", settings.where(F.col("kind") == "system"), "change_id",
               F.when(F.col("setting_key").isNull(), "missing_key"))
    run.log("system_settings", reference_data.setting_audit_rows(settings))
    run.replace("system_settings", reference_data.upsert_system_settings(t.system_settings, settings))


def users(run: NightlyRun) -> None:
    """Account edits, deletes and new accounts, in this order."""
    t, feed = run.now, run.feeds.user_changes
    updates = run.keep("user_updates", accounts.check_user_updates(feed, t.users))
    run.reject("user_updates", updates, "change_id", F.col("reason"))
    run.log("user_updates", accounts.user_update_audit(updates))
    edited = run.keep("edited_users", accounts.apply_user_updates(t.users, updates))

    outcomes = run.keep("user_deletes", accounts.delete_outcomes(feed, edited, t.tickets, run.logs, t.system_settings))
    run.reject("user_deletes", outcomes, "change_id", F.when(F.col("outcome") != "deleted", F.col("outcome")))
    run.log("user_deletes", accounts.user_deleted_audit(outcomes))
    remaining = run.keep("remaining_users", accounts.remaining_users(edited, outcomes))

    requests = run.keep("user_requests", accounts.check_user_creates(feed, remaining))
    created = run.keep("new_users", accounts.new_users(requests.where("accepted"), intake.high_water_mark(run.before.users)))
    run.reject("new_users", requests, "change_id", F.col("reason"))
    run.log("new_users", accounts.user_created_audit(created))
    run.replace("users", remaining.unionByName(created.drop("change_id")))


PARTS: tuple[Callable[[NightlyRun], None], ...] = (tickets, reference_tables, users)


def nightly_refresh(spark: SparkSession, tables_dir: str, published_dir: str | None = None) -> DataFrame:
    """Apply all feeds, publish the new tables together and report what changed in each.

    With ``published_dir`` the run starts from the tables published there last, if
    any, and publishes its own there; the feeds always come from ``tables_dir``.
    """
    out = run_dir(spark, "nightly_refresh")
    published_dir = published_dir or out
    run = NightlyRun(spark, current_tables_dir(spark, published_dir) or tables_dir, tables_dir, out)
    for part in PARTS:
        part(run)
    run.replace("activity_logs", run.logs)
    run.keep("rejected", reduce(DataFrame.unionByName, run.rejects))
    report = reduce(DataFrame.unionByName, [
        table_differences(getattr(run.before, name), getattr(run.now, name)).select(F.lit(name).alias("table_name"), "*")
        for name in BASE_TABLES])
    report = run.keep("report", report)
    publish(spark, published_dir, run.tables_dir)
    return report

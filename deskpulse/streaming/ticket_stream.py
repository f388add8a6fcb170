"""Structured Streaming jobs over the change feeds, with results that do not depend on the batches.

A change may arrive later than newer changes of its ticket, or more than once. So each
micro-batch, under ``foreachBatch``,

* adds its changes to a log, which is partitioned by a hash of the ticket;
* gathers the logged history of the tickets it touches, from their partitions only, and
  works out anew what follows from it with the batch operators;
* appends the outcome to ordinary Parquet tables as the tickets' latest version, and
  last of all the list of the tickets touched.

Readers take each ticket's latest listed version, found by an aggregate. A batch that is repeated after a
stop adds a newer version of the same rows, so nothing is lost or counted twice,
and one that stopped half-way is not listed. Submissions are never revised; the stream's own state drops their
replays, and readers drop the copies of a repeated batch.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import changes as ch
from deskpulse.operators import intake
from deskpulse.schemas import NEW_TICKETS, TICKET_CHANGES
from deskpulse.session import run_dir
from deskpulse.sources.tables import DeskTables, materialise

LOG_PARTS = 64
TOUCHED = "ticket long, version struct<batch:bigint,started:bigint>"


@dataclass(frozen=True)
class History:
    """The tickets that a batch touches: their rows in the initial table and all their checked changes."""

    tickets: DataFrame
    checked: DataFrame

    @property
    def accepted(self) -> DataFrame:
        return self.checked.where("accepted")


#: What follows from a ticket's history: rows, and their column with the ticket's id.
Derived = Callable[[History], tuple[DataFrame, str]]

TICKET_TABLES: dict[str, Derived] = {
    "tickets": lambda h: (ch.fold_accepted(h.tickets, h.accepted), "id"),
    "rejected_changes": lambda h: (h.checked.where(~F.col("accepted")).select("change_id", "ticket_id", "op", "reason"), "ticket_id"),
    "audit_rows": lambda h: (ch.change_audit_rows(h.accepted), "resource_id"),
    "notification_events": lambda h: (ch.change_events(h.accepted), "ticket_id"),
}


def stream_source(spark: SparkSession, tables_dir: str, name: str, schema,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over one table: its folder, or its single file via a name filter."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def of_tickets(rows: DataFrame, column: str, tickets: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the ``ticket`` values; NULL counts as a value."""
    return rows.join(tickets.select(F.col("ticket").alias("_ticket")),
                     F.col(column).eqNullSafe(F.col("_ticket")), "left_semi")


class TicketStream:
    """Keeps the ``derived`` tables current under ``root`` as changes and submissions arrive."""

    def __init__(self, tables: DeskTables, root: str, derived: dict[str, Derived]):
        self.t, self.spark, self.root, self.derived = tables, tables.spark, root.rstrip("/"), derived
        self.id_base = intake.high_water_mark(tables.tickets)

    def rows(self, name: str) -> DataFrame | None:
        """All rows that batches have appended to a table, or None before the first ones."""
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def versions(self) -> DataFrame:
        """The latest version of every ticket that was ever touched."""
        touched = self.rows("touched")
        touched = self.spark.createDataFrame([], TOUCHED) if touched is None else touched
        return touched.groupBy("ticket").agg(F.max("version").alias("version"))

    def latest(self, name: str) -> DataFrame | None:
        """The rows of a derived table in their tickets' latest versions."""
        rows = self.rows(name)
        if rows is None:
            return None
        last = self.versions().select(F.col("ticket").alias("_ticket"), F.col("version").alias("_version"))
        return rows.join(last, F.col("ticket").eqNullSafe(F.col("_ticket")) & (F.col("version") == F.col("_version")),
                         "left_semi").drop("ticket", "version")

    def untouched(self) -> DataFrame:
        """The rows of the initial ticket table that no change was received for."""
        return self.t.tickets.join(self.versions(), F.col("id") == F.col("ticket"), "left_anti")

    def snapshot(self) -> DataFrame:
        """The current ticket table."""
        changed = self.latest("tickets")
        return self.t.tickets if changed is None else self.untouched().unionByName(changed)

    def created(self) -> DataFrame:
        """The accepted submissions received so far, as new tickets with their ``seq``."""
        rows = self.rows("created")
        return intake.new_tickets_from(self.t.new_tickets.limit(0), 0) if rows is None else rows.dropDuplicates(["seq"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        scratch = run_dir(self.spark, "ticket-stream")
        batch = materialise(batch, f"{scratch}/received")
        changes = batch.where(F.col("kind") == "change").select(*TICKET_CHANGES.fieldNames())
        submissions = batch.where(F.col("kind") == "submission").select(*NEW_TICKETS.fieldNames())
        if not submissions.isEmpty():
            checked = intake.check_submissions(submissions, self.t.users, self.t.categories, self.t.priorities)
            self._append("created", intake.new_tickets_from(checked.where("accepted"), self.id_base))
        if not changes.isEmpty():
            self._revise(changes, batch_id, scratch)

    def _append(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(f"{self.root}/{name}")

    def _history(self, changes: DataFrame, touched: DataFrame, scratch: str) -> DataFrame:
        """Log the changes and return them with all that was logged before for the touched tickets, copies too."""
        part = F.pmod(F.xxhash64("ticket_id"), F.lit(LOG_PARTS)).alias("part")
        logged = self.rows("changes")
        if logged is not None:
            parts = [row.part for row in changes.select(part).distinct().collect()]  # at most LOG_PARTS numbers
            earlier = logged.where(F.col("part").isin(parts)).select(*TICKET_CHANGES.fieldNames())
            earlier = materialise(of_tickets(earlier, "ticket_id", touched), f"{scratch}/earlier_changes")
        changes.select("*", part).write.mode("append").partitionBy("part").parquet(f"{self.root}/changes")
        return changes if logged is None else changes.unionByName(earlier)

    def _revise(self, changes: DataFrame, batch_id: int, scratch: str) -> None:
        """Append a new version of everything that follows from the touched tickets' changes."""
        touched = materialise(changes.select(F.col("ticket_id").alias("ticket")).distinct(), f"{scratch}/touched")
        history = self._history(changes, touched, scratch)
        start = of_tickets(self.t.tickets, "id", touched)  # not written: each use reads only the columns that it needs
        checked = materialise(ch.check_changes(start, history, self.t.users, self.t.categories, self.t.priorities),
                              f"{scratch}/checked_changes")
        version = F.struct(F.lit(batch_id).cast("long").alias("batch"), F.lit(time.time_ns()).alias("started")).alias("version")
        for name, derive in self.derived.items():
            rows, ticket = derive(History(start, checked))
            self._append(name, rows.select("*", F.col(ticket).alias("ticket"), version))
        self._append("touched", touched.select("ticket", version))


def tagged(df: DataFrame, kind: str) -> DataFrame:
    """A feed's rows with their ``kind`` and the columns of both feeds, so that one stream can carry both."""
    columns = {field.name: field.dataType for feed in (TICKET_CHANGES, NEW_TICKETS) for field in feed}
    return df.select(F.lit(kind).alias("kind"), *[
        (F.col(name) if name in df.columns else F.lit(None).cast(of_type)).alias(name) for name, of_type in columns.items()])


def run_ticket_stream(tables: DeskTables, root: str, derived: dict[str, Derived] | None = None,
                      with_submissions: bool = False, max_files_per_trigger: int | None = None) -> TicketStream:
    """Run the stream until every available file is consumed (``availableNow``).

    A run with the ``root`` of an earlier one goes on where that stopped.
    """
    spark = tables.spark
    job = TicketStream(tables, f"{root}/tables", TICKET_TABLES if derived is None else derived)
    source = tagged(stream_source(spark, tables.tables_dir, "ticket_changes", TICKET_CHANGES, max_files_per_trigger), "change")
    if with_submissions:
        subs = stream_source(spark, tables.tables_dir, "new_tickets", NEW_TICKETS, max_files_per_trigger)
        source = source.unionByName(tagged(subs.dropDuplicates(), "submission"))
    query = (source.writeStream.foreachBatch(job.process)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return job

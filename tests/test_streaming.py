"""The streamed ticket table and outbox equal the batch results, across batches and restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from deskpulse.plans import change_jobs, stream_jobs
from deskpulse.sources.tables import load_tables
from deskpulse.streaming import ticket_stream
from deskpulse.streaming.ticket_stream import run_ticket_stream, tagged
from oracle import rows_of

STATIC = ("tickets", "users", "categories", "priorities", "sla_settings", "system_settings",
          "activity_logs", "new_tickets")


def _split_feed(spark, src, dst, cuts):
    """Copy the static tables and write the change feed as one folder of time-sliced files."""
    os.makedirs(dst, exist_ok=True)
    for name in STATIC:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    feed = spark.read.parquet(f"{src}/ticket_changes.parquet")
    bounds = [None, *cuts, None]
    parts = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = feed
        if lo:
            part = part.where(F.col("changed_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi:
            part = part.where(F.col("changed_at") < F.lit(hi).cast("timestamp_ntz"))
        path = f"{dst}/slices/{i}"
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return parts


def _arrive(src, target, order):
    """Copy a file into the stream folder; the file source takes files in modification-time order."""
    shutil.copy(src, target)
    stamp = 1_700_000_000 + order * 60
    os.utime(target, (stamp, stamp))


def _place(parts, dst, upto):
    os.makedirs(f"{dst}/ticket_changes.parquet", exist_ok=True)
    for i, path in enumerate(parts[:upto]):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                target = f"{dst}/ticket_changes.parquet/slice-{i}-{f}"
                if not os.path.exists(target):
                    _arrive(f"{path}/{f}", target, i)


def test_stream_equals_batch_with_restart(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/tables"
    parts = _split_feed(spark, small_dir, data, ["2024-04-08", "2024-04-15", "2024-04-22"])
    # A replayed delivery: the first slice's rows arrive again in the last slice's folder.
    _place(parts, data, 2)
    tables = load_tables(spark, data)
    run_ticket_stream(tables, f"{scratch_dir}/state", max_files_per_trigger=1)
    _place(parts, data, len(parts))
    _arrive(next(f"{parts[0]}/{f}" for f in os.listdir(parts[0]) if f.endswith(".parquet")),
            f"{data}/ticket_changes.parquet/replay-0.parquet", len(parts))
    job = run_ticket_stream(load_tables(spark, data), f"{scratch_dir}/state", max_files_per_trigger=1)
    assert job.rows("touched").select("version").distinct().count() >= 4
    assert rows_of(job.snapshot())[1] == rows_of(change_jobs.apply_ticket_updates(spark, small_dir))[1]
    assert rows_of(job.latest("rejected_changes"))[1] == rows_of(change_jobs.ticket_change_rejects(spark, small_dir))[1]


def test_late_changes_count_at_their_own_time(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/late"
    os.makedirs(f"{data}/ticket_changes.parquet", exist_ok=True)
    for name in STATIC:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{data}/{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/ticket_changes.parquet")
    for i in range(4):  # dealt out by hash, so most tickets get older changes after newer ones
        feed.where(F.pmod(F.xxhash64("change_id"), F.lit(4)) == i).coalesce(1).write.parquet(f"{scratch_dir}/late-{i}")
        src = next(f for f in os.listdir(f"{scratch_dir}/late-{i}") if f.endswith(".parquet"))
        _arrive(f"{scratch_dir}/late-{i}/{src}", f"{data}/ticket_changes.parquet/part-{i}.parquet", i)
    job = run_ticket_stream(load_tables(spark, data), f"{scratch_dir}/late-state", max_files_per_trigger=1)
    assert rows_of(job.snapshot())[1] == rows_of(change_jobs.apply_ticket_updates(spark, small_dir))[1]
    assert rows_of(job.latest("rejected_changes"))[1] == rows_of(change_jobs.ticket_change_rejects(spark, small_dir))[1]
    outbox = stream_jobs.stream_notification_outbox(spark, data, f"{scratch_dir}/late-mails", max_files_per_trigger=1)
    assert rows_of(outbox)[1] == rows_of(change_jobs.notification_outbox(spark, small_dir))[1]
    for job in (stream_jobs.live_daily_counts, stream_jobs.breach_warnings):
        cut = job(spark, data, f"{scratch_dir}/late-{job.__name__}", max_files_per_trigger=1)
        assert rows_of(cut)[1] == rows_of(job(spark, small_dir))[1]


def test_a_repeated_batch_changes_nothing(spark, small_dir, scratch_dir):
    """A batch that ran before a stop runs again afterwards, and one that stopped half-way leaves no trace."""
    t = load_tables(spark, small_dir)
    job = run_ticket_stream(t, f"{scratch_dir}/repeat", with_submissions=True)
    before, created = rows_of(job.snapshot())[1], job.created().count()
    feed = tagged(t.ticket_changes, "change").unionByName(tagged(t.new_tickets, "submission"))
    job.process(feed, 0)
    assert rows_of(job.snapshot())[1] == before and job.created().count() == created

    def stop(history):
        raise RuntimeError("stopped")

    job.derived = {**job.derived, "stopped": stop}
    with pytest.raises(RuntimeError):
        job.process(feed, 1)
    assert rows_of(job.snapshot())[1] == before


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_registered_streams_equal_batch(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert rows_of(stream_jobs.stream_ticket_changes(spark, tables_dir))[1] == rows_of(
        change_jobs.apply_ticket_updates(spark, tables_dir))[1]
    assert rows_of(stream_jobs.stream_notification_outbox(spark, tables_dir))[1] == rows_of(
        change_jobs.notification_outbox(spark, tables_dir))[1]


def test_rerun_on_same_state_changes_nothing(spark, small_dir, scratch_dir):
    root = f"{scratch_dir}/again"
    first = rows_of(stream_jobs.stream_notification_outbox(spark, small_dir, root))[1]
    second = rows_of(stream_jobs.stream_notification_outbox(spark, small_dir, root))[1]
    assert first == second
    assert max(first.values()) == 1


def test_a_batch_writes_only_the_tickets_it_touches(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/one"
    os.makedirs(f"{data}/ticket_changes.parquet", exist_ok=True)
    for name in STATIC:
        shutil.copy(f"{small_dir}/{name}.parquet", f"{data}/{name}.parquet")
    feed = spark.read.parquet(f"{small_dir}/ticket_changes.parquet").where("ticket_id = 42")
    feed.coalesce(1).write.parquet(f"{scratch_dir}/one-feed")
    src = next(f for f in os.listdir(f"{scratch_dir}/one-feed") if f.endswith(".parquet"))
    _arrive(f"{scratch_dir}/one-feed/{src}", f"{data}/ticket_changes.parquet/part-0.parquet", 0)
    job = run_ticket_stream(load_tables(spark, data), f"{scratch_dir}/one-state")
    assert {r["id"] for r in job.rows("tickets").collect()} <= {42}
    snap = {r["id"]: r for r in job.snapshot().collect()}
    assert len(snap) == load_tables(spark, data).tickets.count()


def test_outbox_with_submission_only_batches(spark, small_dir, scratch_dir):
    data = f"{scratch_dir}/subs"
    os.makedirs(f"{data}/ticket_changes.parquet", exist_ok=True)
    os.makedirs(f"{data}/new_tickets.parquet", exist_ok=True)
    for name in ("tickets", "users", "categories", "priorities", "sla_settings", "system_settings",
                 "activity_logs"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{data}/{name}.parquet")
    shutil.copy(f"{small_dir}/ticket_changes.parquet", f"{data}/ticket_changes.parquet/part-0.parquet")
    subs = spark.read.parquet(f"{small_dir}/new_tickets.parquet")
    for i, cond in enumerate(["seq % 3 = 0", "seq % 3 = 1", "seq % 3 = 2"]):
        subs.where(cond).coalesce(1).write.parquet(f"{scratch_dir}/subs-{i}")
        src = next(f for f in os.listdir(f"{scratch_dir}/subs-{i}") if f.endswith(".parquet"))
        _arrive(f"{scratch_dir}/subs-{i}/{src}", f"{data}/new_tickets.parquet/part-{i}.parquet", i)
    outbox = stream_jobs.stream_notification_outbox(spark, data, f"{scratch_dir}/subs-state", max_files_per_trigger=1)
    assert rows_of(outbox)[1] == rows_of(change_jobs.notification_outbox(spark, small_dir))[1]


def test_new_changes_are_not_looked_up_in_the_log(spark, small_dir, scratch_dir, monkeypatch):
    """Only what was logged before is matched with the touched tickets."""
    matched, of_tickets = [], ticket_stream.of_tickets
    monkeypatch.setattr(ticket_stream, "of_tickets", lambda rows, column, tickets: matched.append(column) or of_tickets(rows, column, tickets))
    t = load_tables(spark, small_dir)
    job = run_ticket_stream(t, f"{scratch_dir}/first")
    assert "ticket_id" not in matched
    job.process(tagged(t.ticket_changes.limit(5), "change"), 1)
    assert "ticket_id" in matched


def test_initial_tickets_are_not_copied(spark, small_dir, scratch_dir, monkeypatch):
    """A batch reads the columns that it needs from the initial table and writes no copy of the touched tickets."""
    written, materialise = [], ticket_stream.materialise
    monkeypatch.setattr(ticket_stream, "materialise", lambda df, path: written.append(df.columns) or materialise(df, path))
    job = run_ticket_stream(load_tables(spark, small_dir), f"{scratch_dir}/no-copy")
    assert job.rows("tickets").count() and written
    assert not any("resolved_at" in columns for columns in written)

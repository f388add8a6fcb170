"""Sequences of busy tickets and customers are spread over tasks; all others move once and need no summaries."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

from deskpulse.functions import sequence
from deskpulse.operators import changes as ch
from deskpulse.operators import contacts
from deskpulse.schemas import TICKET_CHANGES, TICKETS
from pyspark.sql import functions as F
from test_change_properties import _feed
from test_plans import plan_text
from test_service_reports import frame


def made_up_feed(spark):
    """Tickets, their changes and the reference tables, all made up for the test."""
    tickets, changes = _feed(random.Random(5), [3, 4], 30)
    names = lambda table, values: frame(spark, table, [{"id": i, "name": n, "archived": False} for i, n in enumerate(values)])
    return (spark.createDataFrame(tickets, TICKETS), spark.createDataFrame(changes, TICKET_CHANGES),
            frame(spark, "users", [{"id": 3}, {"id": 4}, {"id": 500}]), names("categories", ["Technical", "Billing"]),
            names("priorities", ["Low", "High", "Critical"]))


def test_busy_keys_give_the_same_rows(spark, monkeypatch):
    tickets, changes, *names = made_up_feed(spark)
    moments = [(i, 500 + i % 2, ["Technical", "Billing"][i % 3 % 2], datetime(2024, 4, 1) + timedelta(minutes=9 * i)) for i in range(40)]
    submissions = spark.createDataFrame(moments, "seq long, customer_id long, category string, submitted_at timestamp_ntz")
    owners = tickets.withColumn("customer_id", F.col("id") % 2 + 500)

    def results():
        checked = ch.check_changes(tickets, changes, *names).localCheckpoint()
        versions = ch.ticket_versions(tickets, checked.where("accepted")).localCheckpoint()
        found = [checked, versions, ch.change_event_context(checked.where("accepted")),
                 contacts.submission_context(submissions, versions, owners)]
        return [Counter(map(tuple, df.select(sorted(df.columns)).collect())) for df in found]

    quiet = results()
    monkeypatch.setattr(sequence, "BUSY_ROWS", 5)
    assert results() == quiet and all(quiet)


def test_changes_move_once_to_be_checked(spark):
    tickets, changes, *names = made_up_feed(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = plan_text(ch.check_changes(tickets, changes, *names)).split("\n\n")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    moves = [node for node in nodes if ") Exchange" in node and "actor_id#" in node.split("Arguments")[0]]
    assert len(moves) == 1


def test_versions_of_quiet_tickets_need_no_global_sort(spark, monkeypatch):
    tickets, changes, *names = made_up_feed(spark)
    accepted = ch.check_changes(tickets, changes, *names).where("accepted").localCheckpoint()
    numbered, with_position = [], ch.with_position
    monkeypatch.setattr(ch, "with_position", lambda rows, order: numbered.append(rows.count()) or with_position(rows, order))
    assert ch.ticket_versions(tickets, accepted).count() > tickets.count()
    assert sum(numbered) == 0

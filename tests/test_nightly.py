"""The nightly run against its single jobs, and what readers see when it stops half-way."""

from __future__ import annotations

import pytest

from deskpulse.operators.differences import table_differences
from deskpulse.plans import change_jobs, nightly, reference_jobs
from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.sources.published import current_tables_dir
from deskpulse.sources.tables import load_tables
from oracle import rows_of


def ids(rows, column="id"):
    return {r[0] for r in rows.select(column).collect()}


@pytest.fixture(scope="module")
def night(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("published"))
    report = {r.table_name: r for r in nightly.nightly_refresh(spark, small_dir, folder).collect()}
    return folder, report, load_tables(spark, small_dir), load_tables(spark, current_tables_dir(spark, folder))


def test_report_counts_the_rows_of_both_versions(night):
    _, report, before, after = night
    assert set(report) == set(nightly.BASE_TABLES)
    for name, row in report.items():
        old = {r[0]: r for r in getattr(before, name).collect()}
        new = {r[0]: r for r in getattr(after, name).collect()}
        changed = sum(old[key] != new[key] for key in old.keys() & new.keys())
        assert tuple(row)[1:] == (len(old), len(new.keys() - old.keys()), len(old.keys() - new.keys()), changed, len(new))


def test_first_stages_equal_their_own_jobs(spark, small_dir, night):
    """Stages that no earlier one influences give what their jobs give on the same tables."""
    _, _, _, after = night
    tickets = change_jobs.apply_ticket_updates(spark, small_dir)
    created = change_jobs.ticket_intake(spark, small_dir).drop("seq")
    assert rows_of(after.tickets)[1] == rows_of(tickets.unionByName(created))[1]
    for name, job in (("categories", reference_jobs.apply_category_changes), ("priorities", reference_jobs.apply_priority_updates),
                      ("sla_settings", reference_jobs.upsert_sla_settings), ("system_settings", reference_jobs.upsert_system_settings)):
        assert rows_of(getattr(after, name))[1] == rows_of(job(spark, small_dir))[1]


def test_log_grows_by_every_stage(spark, small_dir, night):
    _, _, before, after = night
    new = after.activity_logs.join(before.activity_logs.select("id"), "id", "left_anti")
    assert new.count() == len(ids(new)) == after.activity_logs.count() - before.activity_logs.count()
    derived = change_jobs.derive_audit_log(spark, small_dir)
    of_tickets = new.where("resource_type = 'tickets'")
    columns = ["user_id", "action_type", "resource_id", "details", "timestamp"]
    assert rows_of(of_tickets.select(columns))[1] == rows_of(derived.select(columns))[1]
    deleted = ids(new.where("action_type = 'user_deleted'"), "resource_id")
    assert deleted == ids(before.users) - ids(after.users)
    assert not deleted & (ids(after.activity_logs, "user_id") | ids(after.tickets, "customer_id") | ids(after.tickets, "agent_id"))


def test_a_stopped_run_leaves_all_old_tables(spark, small_dir, night, monkeypatch):
    folder, *_ = night
    before = current_tables_dir(spark, folder)

    def stop(run):
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, "PARTS", (nightly.reference_tables, stop))
    with pytest.raises(RuntimeError):
        nightly.nightly_refresh(spark, small_dir, folder)
    assert current_tables_dir(spark, folder) == before


def test_differences_by_hand(spark):
    schema = TABLE_SCHEMAS["system_settings"]
    old = spark.createDataFrame([("a", "1", None, None), ("b", None, None, 2), ("c", "3", None, None), ("d", None, None, None)], schema)
    new = spark.createDataFrame([("a", "1", None, None), ("b", "2", None, None), ("d", "", None, None), ("e", None, None, None)], schema)
    assert tuple(table_differences(old, new).first()) == (4, 1, 1, 2, 4)
    assert tuple(table_differences(old.limit(0), old.limit(0)).first()) == (0, 0, 0, 0, 0)

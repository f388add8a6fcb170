"""Plan shapes that matter at scale: pushdown, pruning, no Python or Cartesian steps, salted keys."""

from __future__ import annotations

import contextlib
import io

import pytest

from deskpulse.functions.lookup import left_lookup
from deskpulse.operators import changes as ch
from deskpulse.plans import analytics, change_jobs, queues, sla_reports
from deskpulse.sources.tables import load_tables

PURE_JOBS = [sla_reports.sla_due_business, sla_reports.resolution_sla_status, analytics.kpi_summary,
             analytics.agent_performance, analytics.created_vs_resolved, analytics.top_keywords,
             queues.enrich_tickets, queues.tickets_in_range, change_jobs.ticket_change_rejects]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_steps(spark, small_dir, job):
    text = plan_text(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_range_and_scope_reach_the_scan(spark, small_dir):
    text = plan_text(queues.tickets_in_range(spark, small_dir))
    assert "PushedFilters: [IsNotNull(agent_id), IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "EqualTo(agent_id,12)" in text


def test_columns_are_pruned(spark, small_dir):
    text = plan_text(analytics.agent_performance(spark, small_dir))
    assert "ReadSchema: struct<status:string,agent_id:bigint,created_at:timestamp_ntz,resolved_at:timestamp_ntz>" in text


def test_top_k_is_taken_without_a_global_sort(spark, small_dir):
    text = plan_text(analytics.top_keywords(spark, small_dir))
    assert "TakeOrderedAndProject" in text


def test_few_lookup_keys_are_broadcast(spark, small_dir):
    text = plan_text(queues.reassignment_candidates(spark, small_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_many_lookup_keys_use_a_salted_shuffle(spark, small_dir):
    t = load_tables(spark, small_dir)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        out = left_lookup(t.tickets, "agent_id", t.users, "id", {"username": "agent_name"},
                          salt_by=["id"], max_broadcast_rows=1)
        assert "Arguments: hashpartitioning(_lk_jk" in plan_text(out)
        assert out.count() == t.tickets.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_change_fold_is_one_aggregate_per_ticket(spark, small_dir):
    t = load_tables(spark, small_dir)
    checked = ch.check_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities)
    text = plan_text(ch.fold_accepted(t.tickets, checked.where("accepted")))
    assert "Window" not in text
    assert "HashAggregate" in text or "ObjectHashAggregate" in text or "SortAggregate" in text


def test_sequence_scan_windows_are_chunked(spark, small_dir):
    t = load_tables(spark, small_dir)
    checked = ch.check_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities)
    text = plan_text(ch.change_events(checked.where("accepted")))
    windows = [line for line in text.splitlines() if line.startswith("Arguments: [") and "windowspecdefinition" in line]
    assert windows and all("_sq_c" in line for line in windows)

"""Export jobs: the ticket report as CSV or JSON Lines, and the analytics page's dataset bundle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.lookup import null_safe_in
from deskpulse.operators import ageing, metrics, scope, trends
from deskpulse.plans.common import AS_OF
from deskpulse.plans.queues import ticket_report
from deskpulse.session import run_dir
from deskpulse.sources import exports
from deskpulse.sources.tables import load_tables


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ticket report as UTF-8 CSV with a header; return the files read back."""
    report = ticket_report(spark, tables_dir)
    path = f"{run_dir(spark, 'export_csv')}/ticket_report"
    exports.write_csv(report, path)
    return exports.read_csv(spark, path, report.schema)


def export_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ticket report as JSON Lines with NULL fields kept; return the files read back."""
    report = ticket_report(spark, tables_dir)
    path = f"{run_dir(spark, 'export_json')}/ticket_report"
    exports.write_json(report, path)
    return exports.read_json(spark, path, report.schema)


def analytics_export_bundle(spark: SparkSession, tables_dir: str,
                            start: str = "2024-01-01 00:00:00", end: str = "2024-03-31 00:00:00",
                            viewer_id: int | None = None, as_of: str = AS_OF,
                            categories: list | None = None, priorities: list | None = None,
                            statuses: list | None = None) -> DataFrame:
    """Write the analytics page's datasets for one viewer and range; return the manifest.

    The scoped range is persisted once and every dataset derives from it or
    from the scoped tickets. A facet list left as None selects every value.
    The resolution, agent and trend datasets ignore the facet selection. Open tickets
    are listed whenever they were created, as their age is what matters.
    """
    t = load_tables(spark, tables_dir)
    role = scope.viewer_role(t.users, viewer_id) if viewer_id is not None else None
    scoped = scope.analytics_scope(t.tickets, role, viewer_id)
    raw = scope.created_in_range(scoped, start, end).persist()
    try:
        # A facet left as None has every value selected, so it imposes no condition.
        selected = F.lit(True)
        for column, chosen in (("category", categories), ("priority", priorities), ("status", statuses)):
            if chosen is not None:
                selected = selected & null_safe_in(F.col(column), list(chosen))
        filtered = raw.where(selected)
        performers = scoped if role != "agent" else scope.analytics_scope(t.tickets, "agent", viewer_id)
        datasets = {
            "raw_tickets": raw,
            "filtered_tickets": filtered,
            "status_by_category": metrics.status_by_category(filtered),
            "open_ticket_age": ageing.open_ticket_age(scoped.where(selected), as_of),
            "resolution_by_category": metrics.resolution_by(scoped, "category", start, end),
            "resolution_by_priority": metrics.resolution_by(scoped, "priority", start, end),
            "agent_performance": metrics.agent_performance(
                scope.created_in_range(performers, start, end), t.users),
            "created_vs_resolved": trends.created_vs_resolved(scoped, start, end, "daily"),
        }
        return exports.write_bundle(spark, datasets, run_dir(spark, "analytics_export_bundle"))
    finally:
        raw.unpersist()

"""Queue and report jobs: scoped, filtered, enriched and ordered ticket lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.functions.ordering import with_position
from deskpulse.operators import queue, scope
from deskpulse.plans.common import RANGE_END, RANGE_START
from deskpulse.schemas import TICKET_COLUMNS, TICKET_STATUSES
from deskpulse.sources.tables import load_tables

_COLS = ", ".join(f"t.{c}" for c in TICKET_COLUMNS)

QUEUE_SCOPE_SQL = "SELECT * FROM tickets WHERE agent_id = 12 OR agent_id IS NULL"


def queue_scope(spark: SparkSession, tables_dir: str, customer_id: int | None = None,
                agent_id: int | None = 12, include_unassigned: bool = True) -> DataFrame:
    """An agent's queue: their tickets plus, optionally, the unassigned ones."""
    return queue.queue_scope(load_tables(spark, tables_dir).tickets, customer_id, agent_id,
                             include_unassigned)


QUEUE_FILTER_SQL = "SELECT * FROM tickets WHERE status = 'Open' AND priority = 'High'"


def queue_filter(spark: SparkSession, tables_dir: str, status: str = "Open",
                 priority: str = "High", category: str = "") -> DataFrame:
    """Exact status, priority and category filters; empty values ignored."""
    return queue.queue_filter(load_tables(spark, tables_dir).tickets,
                              {"status": status, "priority": priority, "category": category})


QUEUE_SORT_SQL = """
SELECT *, row_number() OVER (ORDER BY created_at ASC NULLS FIRST, id) AS position FROM tickets
"""


def queue_sort(spark: SparkSession, tables_dir: str, order_by: str = "created_at",
               ascending: bool = True) -> DataFrame:
    """All tickets numbered in queue order (oldest created first by default here)."""
    return queue.queue_sort(load_tables(spark, tables_dir).tickets, order_by, ascending)


ENRICH_TICKETS_SQL = f"""
SELECT {_COLS}, c.username AS customer_name, a.username AS agent_name,
       cat.id AS category_id, cat.description AS category_description, cat.color AS category_color,
       p.id AS priority_id, p.description AS priority_description, p.color AS priority_color,
       p.sort_order AS priority_sort_order, s.response_time_hours, s.resolution_time_hours
FROM tickets t JOIN users c ON c.id = t.customer_id
LEFT JOIN users a ON a.id = t.agent_id
LEFT JOIN categories cat ON cat.name = t.category
LEFT JOIN priorities p ON p.name = t.priority
LEFT JOIN sla_settings s ON s.priority_id = p.id
"""


def enrich_tickets(spark: SparkSession, tables_dir: str, include_sla: bool = True) -> DataFrame:
    """Tickets with names, category and priority details and (for staff) SLA hours."""
    t = load_tables(spark, tables_dir)
    return queue.enrich_tickets(t.tickets, t.users, t.categories, t.priorities,
                                t.sla_settings if include_sla else None)


TICKETS_BY_ID_SQL = f"""
SELECT {_COLS}, c.username AS customer_name, a.username AS agent_name
FROM tickets t JOIN users c ON c.id = t.customer_id LEFT JOIN users a ON a.id = t.agent_id
WHERE t.id IN (SELECT ticket_id FROM ticket_changes)
"""


def tickets_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up every ticket id named in the change feed; unknown ids give nothing."""
    t = load_tables(spark, tables_dir)
    return queue.tickets_by_id(t.tickets, t.users, t.ticket_changes, "ticket_id")


REASSIGNMENT_CANDIDATES_SQL = """
SELECT t.id, t.title, a.username AS agent_name FROM tickets t LEFT JOIN users a ON a.id = t.agent_id
WHERE t.status IS NOT NULL AND t.status NOT IN ('Resolved', 'Closed')
"""


def reassignment_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    return queue.reassignment_candidates(t.tickets, t.users)


CUSTOMER_TICKET_QUEUE_SQL = """
SELECT t.id, t.title, t.category, t.priority, t.status, a.username AS agent_name, t.created_at,
       t.updated_at,
       row_number() OVER (ORDER BY t.updated_at DESC NULLS LAST, t.id) AS position
FROM tickets t LEFT JOIN users a ON a.id = t.agent_id
WHERE t.customer_id = 500
"""


def customer_ticket_queue(spark: SparkSession, tables_dir: str, customer_id: int = 500) -> DataFrame:
    """A customer's own tickets with agent names, newest update first, no SLA columns."""
    t = load_tables(spark, tables_dir)
    return queue.customer_queue(t.tickets, t.users, customer_id)


TICKETS_IN_RANGE_SQL = """
SELECT t.* FROM tickets t, (SELECT id, role FROM users WHERE id = 12) v
WHERE t.created_at >= TIMESTAMP '2024-01-01 00:00:00' AND t.created_at < TIMESTAMP '2024-02-29 00:00:00'
  AND ((v.role = 'customer' AND t.customer_id = v.id) OR (v.role = 'agent' AND t.agent_id = v.id)
       OR v.role NOT IN ('customer', 'agent'))
"""


def tickets_in_range(spark: SparkSession, tables_dir: str, start: str = "2024-01-01 00:00:00",
                     end: str = "2024-02-29 00:00:00", viewer_id: int = 12) -> DataFrame:
    """Tickets created in ``[start, end)`` that the viewer may see."""
    t = load_tables(spark, tables_dir)
    return scope.tickets_in_range(t.tickets, t.users, start, end, viewer_id)


MULTISELECT_FILTER_SQL = """
SELECT * FROM tickets
WHERE (category IN ('Technical', 'Billing') OR category IS NULL)
  AND priority IN ('High', 'Critical')
  AND (status IN ('Open', 'In Progress') OR status IS NULL)
"""


def multiselect_filter(spark: SparkSession, tables_dir: str,
                       categories: tuple = ("Technical", "Billing", None),
                       priorities: tuple = ("High", "Critical"),
                       statuses: tuple = ("Open", "In Progress", None)) -> DataFrame:
    return scope.multiselect_filter(load_tables(spark, tables_dir).tickets, list(categories),
                                    list(priorities), list(statuses))


REPORT_FILTER_SQL = """
SELECT * FROM tickets
WHERE category IN ('Technical', 'Billing', 'Bug Report')
  AND (priority IN ('High', 'Critical') OR priority IS NULL)
  AND (status IN ('Open', 'In Progress', 'Resolved', 'Closed') OR status IS NULL)
  AND (agent_id IN (10, 11) OR agent_id IS NULL)
  AND customer_id IN (500)
"""


def report_filter(spark: SparkSession, tables_dir: str,
                  categories: tuple = ("Technical", "Billing", "Bug Report"),
                  priorities: tuple = ("High", "Critical", None),
                  statuses: tuple = (*TICKET_STATUSES, None),
                  agents: tuple = (10, 11), customers: tuple = (500,)) -> DataFrame:
    return scope.report_filter(load_tables(spark, tables_dir).tickets, list(categories),
                               list(priorities), list(statuses), list(agents), list(customers))


def report_sort(sort: str):
    """Sort key of the report: priority descending as text, the others ascending; NULLs last."""
    if sort == "priority":
        return F.col("priority").desc_nulls_last()
    column = {"status": "status", "resolution_time": "resolved_at"}.get(sort, "created_at")
    return F.col(column).asc_nulls_last()

TICKET_REPORT_SQL = f"""
SELECT *, row_number() OVER (ORDER BY priority DESC NULLS LAST, id) AS position FROM tickets
WHERE created_at >= TIMESTAMP '2024-01-01 00:00:00' AND created_at < TIMESTAMP '2024-04-01 00:00:00'
"""


def report_rows(spark: SparkSession, tables_dir: str, start: str = RANGE_START,
                end: str = RANGE_END, viewer_id: int | None = None, filters: dict | None = None,
                sort: str = "priority") -> DataFrame:
    """The ticket report: range, viewer scope, report filters, then the chosen sort.

    Priority sorts descending as text (Medium, Low, High, Critical), the
    others ascending; NULLs last, ties by id.
    """
    t = load_tables(spark, tables_dir)
    role = scope.viewer_role(t.users, viewer_id) if viewer_id is not None else None
    rows = scope.analytics_scope(scope.created_in_range(t.tickets, start, end), role, viewer_id)
    if filters:
        rows = scope.report_filter(rows, **filters)
    return with_position(rows, [report_sort(sort), F.col("id")])


def ticket_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admin's quarter report with every filter value selected, sorted by priority."""
    return report_rows(spark, tables_dir)

"""Role-scoped ticket queues: scope, filters, sort and enrichment with names.

Customer names are an inner join (a ticket whose customer is no user is
dropped, as the desk views do); agent names are a NULL-safe left lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.lookup import broadcast_if_small, left_lookup
from deskpulse.functions.ordering import with_position
from deskpulse.schemas import TERMINAL_STATUSES, TICKET_COLUMNS

QUEUE_FILTER_KEYS = ("status", "priority", "category")


def queue_scope(tickets: DataFrame, customer_id: int | None = None, agent_id: int | None = None,
                include_unassigned: bool = False) -> DataFrame:
    """A customer's own tickets; else an agent's (optionally plus unassigned); else all."""
    if customer_id is not None:
        return tickets.where(F.col("customer_id") == F.lit(customer_id))
    if agent_id is not None:
        cond = F.col("agent_id") == F.lit(agent_id)
        if include_unassigned:
            cond = cond | F.col("agent_id").isNull()
        return tickets.where(cond)
    return tickets


def queue_filter(tickets: DataFrame, filters: dict[str, str | None] | None) -> DataFrame:
    """AND of exact equalities on status, priority and category; empty values and other keys ignored."""
    for key, value in (filters or {}).items():
        if key in QUEUE_FILTER_KEYS and value:
            tickets = tickets.where(F.col(key) == F.lit(value))
    return tickets


def queue_order(order_by: str = "updated_at", ascending: bool = False) -> list[Column]:
    """created_at or updated_at in either direction; anything else is updated_at descending.

    Ascending puts NULL first (lowest), descending puts it last; ties by id.
    """
    if order_by not in ("created_at", "updated_at"):
        order_by, ascending = "updated_at", False
    key = F.col(order_by).asc_nulls_first() if ascending else F.col(order_by).desc_nulls_last()
    return [key, F.col("id").asc()]


def queue_sort(tickets: DataFrame, order_by: str = "updated_at", ascending: bool = False,
               name: str = "position") -> DataFrame:
    """Number the queue in its display order (distributed, see ``with_position``)."""
    return with_position(tickets, queue_order(order_by, ascending), name)


def with_names(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """customer_name (inner: unknown customers drop out) and agent_name (NULL if unassigned or unknown).

    Agents are few, so their lookup is reduced to the agent ids that occur
    and broadcast when proven small. Customers cover most of the users table,
    so theirs is a plain join: broadcast by Spark while the table is small,
    else a shuffle join that adaptive execution splits where one account holds
    many tickets.
    """
    named = left_lookup(tickets, "customer_id", users, "id", {"username": "customer_name"},
                        salt_by=["id"], found="_customer_known", few_keys=False)
    named = named.where(F.col("_customer_known")).drop("_customer_known")
    return left_lookup(named, "agent_id", users, "id", {"username": "agent_name"}, salt_by=["id"],
                       keys_from=tickets)


def enrich_tickets(tickets: DataFrame, users: DataFrame, categories: DataFrame,
                   priorities: DataFrame, sla_settings: DataFrame | None = None) -> DataFrame:
    """Tickets with customer and agent names, category and priority details and SLA hours.

    Category and priority match by exact name. SLA hours are left out when
    ``sla_settings`` is None (the customer view).
    """
    cats = broadcast_if_small(categories.select(
        F.col("name").alias("_cname"), F.col("id").alias("category_id"),
        F.col("description").alias("category_description"),
        F.col("color").alias("category_color")).dropDuplicates(["_cname"]))
    prio = priorities.select(
        F.col("name").alias("_pname"), F.col("id").alias("priority_id"),
        F.col("description").alias("priority_description"),
        F.col("color").alias("priority_color"), F.col("sort_order").alias("priority_sort_order"))
    if sla_settings is not None:
        prio = prio.join(sla_settings.select(
            F.col("priority_id").alias("_spid"), "response_time_hours", "resolution_time_hours"),
            F.col("priority_id") == F.col("_spid"), "left").drop("_spid")
    prio = broadcast_if_small(prio.dropDuplicates(["_pname"]))
    out = with_names(tickets, users)
    out = out.join(cats, out["category"] == cats["_cname"], "left").drop("_cname")
    out = out.join(prio, out["priority"] == prio["_pname"], "left").drop("_pname")
    return out


def tickets_by_id(tickets: DataFrame, users: DataFrame, ids: DataFrame, id_col: str = "id"
                  ) -> DataFrame:
    """Known tickets among ``ids`` (repeats give one row) with customer and agent names."""
    wanted = ids.select(F.col(id_col).alias("id")).where(F.col("id").isNotNull())
    found = tickets.join(wanted, "id", "left_semi")
    return with_names(found, users).select(*TICKET_COLUMNS, "customer_name", "agent_name")


def reassignment_candidates(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Tickets not yet resolved or closed (NULL status excluded) with their agent's name."""
    open_ones = tickets.where(F.col("status").isNotNull() & ~F.col("status").isin(TERMINAL_STATUSES))
    return left_lookup(open_ones.select("id", "title", "agent_id"), "agent_id", users, "id",
                       {"username": "agent_name"}, salt_by=["id"]).select("id", "title", "agent_name")


def customer_queue(tickets: DataFrame, users: DataFrame, customer_id: int) -> DataFrame:
    """A customer's own list with agent names and no SLA columns, newest update first.

    The viewer is the customer, so every ticket of theirs is listed.
    """
    own = queue_scope(tickets, customer_id=customer_id)
    named = left_lookup(own, "agent_id", users, "id", {"username": "agent_name"}, salt_by=["id"]).select(
        "id", "title", "category", "priority", "status", "agent_name", "created_at", "updated_at")
    return queue_sort(named)

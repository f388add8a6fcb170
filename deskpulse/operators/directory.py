"""Users, reference data and audit-log lookups used by pickers, admin pages and log views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.lookup import left_lookup
from deskpulse.functions.ordering import with_position
from deskpulse.operators.scope import dates_in_range
from deskpulse.schemas import USER_COLUMNS

DEFAULT_RESPONSE_HOURS = 24
DEFAULT_RESOLUTION_HOURS = 48
TOP_ROWS = 100_000  # log rows that a page and those before it may take in one task


def user_search(users: DataFrame, pattern: str | None = None, role: str | None = None,
                status: str | None = None) -> DataFrame:
    """Users whose username or email contains a case-insensitive, Unicode-aware regex match."""
    out = users
    if pattern:
        rx = "(?iu)" + pattern
        out = out.where(F.coalesce(F.col("username").rlike(rx), F.lit(False))
                        | F.coalesce(F.col("email").rlike(rx), F.lit(False)))
    if role:
        out = out.where(F.col("role") == F.lit(role))
    if status:
        out = out.where(F.col("status") == F.lit(status))
    return out.select(*USER_COLUMNS)


def active_users_by_role(users: DataFrame) -> DataFrame:
    """Active agents and active customers (role, id, username) for assignment and customer pickers."""
    return (users.where((F.col("status") == "active") & F.col("role").isin("agent", "customer"))
            .select("role", "id", "username")
            .orderBy("role", F.when(F.col("role") == "customer", F.col("username")), "id"))


def dimension_listing(categories: DataFrame, priorities: DataFrame,
                      include_archived: bool = False) -> DataFrame:
    """Categories (archived ones hidden unless asked) and priorities in sort order, as one list."""
    cats = categories if include_archived else categories.where(
        ~F.coalesce(F.col("archived"), F.lit(False)))
    return (cats.select(F.lit("category").alias("kind"), "id", "name", "description", "color",
                        F.lit(None).cast("int").alias("sort_order"))
            .unionByName(priorities.select(F.lit("priority").alias("kind"), "id", "name",
                                           "description", "color", "sort_order"))
            .orderBy("kind", "sort_order", "name"))


def _log_order():
    return [F.col("timestamp").desc_nulls_last(), F.col("id").desc()]


def activity_log_filter(logs: DataFrame, users: DataFrame, start_date: str | None = None,
                        end_date: str | None = None, user_id: int | None = None,
                        action_type: str | None = None) -> DataFrame:
    """Log rows with the actor's username; both date bounds inclusive; newest first (position)."""
    rows = with_position(activity_log_rows(logs, start_date, end_date, user_id, action_type), _log_order())
    return with_actor_names(rows, users)


def activity_log_rows(logs: DataFrame, start_date: str | None = None,
                      end_date: str | None = None, user_id: int | None = None,
                      action_type: str | None = None) -> DataFrame:
    """The log rows that pass the filters, not yet numbered."""
    out = logs
    if start_date and end_date:
        out = dates_in_range(out, "timestamp", start_date, end_date)
    elif start_date:
        out = out.where(F.col("timestamp") >= F.lit(start_date).cast("date").cast("timestamp_ntz"))
    elif end_date:
        out = out.where(F.col("timestamp") < F.date_add(F.lit(end_date).cast("date"), 1)
                        .cast("timestamp_ntz"))
    if user_id is not None:
        out = out.where(F.col("user_id") == F.lit(user_id))
    if action_type:
        out = out.where(F.col("action_type") == F.lit(action_type))
    return out


def with_actor_names(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add the acting user's ``username`` after ``user_id``."""
    named = left_lookup(rows, "user_id", users, "id", {"username": "username"}, salt_by=["id"], few_keys=False)
    first = ["id", "user_id", "username", "action_type", "resource_type", "resource_id", "details", "timestamp"]
    return named.select(*first, *[c for c in rows.columns if c not in first])


def activity_log_page(rows: DataFrame, limit: int | None = 10, offset: int | None = 0) -> DataFrame:
    """One page of the filtered log, newest first, with total_rows and total_pages (ceiling).

    Only the first ``offset + limit`` rows in log order are needed, so they are
    taken as a top-k (each partition keeps that many rows) instead of sorting
    the whole log; the total is a count. Beyond ``TOP_ROWS`` such rows, the log is
    numbered by a distributed sort instead, so that no task gathers them. Without
    both limit and offset the whole log is numbered.
    """
    total = rows.count()
    if limit is None or offset is None:
        return with_position(rows, _log_order()).withColumns({
            "total_rows": F.lit(total).cast("long"), "total_pages": F.lit(1).cast("long")})
    pages = -(-total // limit) if limit > 0 else 0
    if offset + limit > TOP_ROWS:
        numbered = with_position(rows, _log_order()).where(F.col("position") <= F.lit(offset + limit))
    else:
        head = rows.orderBy(*_log_order()).limit(offset + limit)
        # The window sees at most TOP_ROWS rows: the page and the rows before it.
        numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*_log_order())).cast("long"))
    return numbered.where(F.col("position") > F.lit(offset)).withColumns({
        "total_rows": F.lit(total).cast("long"), "total_pages": F.lit(pages).cast("long")})


def resolve_users(keys: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve (key_id, user_id, email, username) rows by the first non-NULL key, exactly.

    Three equi-joins, one per key kind, each only for the rows whose first
    present key is of that kind; no OR-join. Rows without that key are spread.
    """
    kind = (F.when(F.col("user_id").isNotNull(), F.lit("id"))
            .when(F.col("email").isNotNull(), F.lit("email"))
            .when(F.col("username").isNotNull(), F.lit("username")))
    k = keys.withColumn("_kind", kind)
    for i, (name, column, key) in enumerate((("id", "id", "user_id"), ("email", "email", "email"),
                                             ("username", "username", "username")), start=1):
        k = k.withColumn("_key", F.when(F.col("_kind") == name, F.col(key)))
        side = users.select(F.col(column).alias("_of"), "id", "username").dropDuplicates(["_of"])
        k = left_lookup(k, "_key", side, "_of", {"id": f"_m{i}", "username": f"_n{i}"}, salt_by=["change_id"],
                        few_keys=False)
    return k.select("change_id", F.coalesce("_m1", "_m2", "_m3").alias("matched_id"),
                    F.coalesce("_n1", "_n2", "_n3").alias("matched_username"))


def sla_policy_matrix(priorities: DataFrame, sla_settings: DataFrame,
                      fill_defaults: bool = True) -> DataFrame:
    """Every priority with its SLA hours; without a settings row, 24 and 48 (the admin form defaults)."""
    s = sla_settings.select(F.col("priority_id").alias("_pid"), "response_time_hours",
                            "resolution_time_hours", F.lit(True).alias("_has"))
    j = priorities.join(s, priorities["id"] == s["_pid"], "left")
    resp, reso = F.col("response_time_hours"), F.col("resolution_time_hours")
    if fill_defaults:
        resp = F.when(F.col("_has").isNull(), F.lit(DEFAULT_RESPONSE_HOURS)).otherwise(resp)
        reso = F.when(F.col("_has").isNull(), F.lit(DEFAULT_RESOLUTION_HOURS)).otherwise(reso)
    return j.select(F.col("id").alias("priority_id"), "name", "sort_order",
                    resp.cast("int").alias("response_time_hours"),
                    reso.cast("int").alias("resolution_time_hours"),
                    F.coalesce(F.col("_has"), F.lit(False)).alias("configured")).orderBy("sort_order")


def category_usage(categories: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every category with the number of tickets carrying its exact name (0 if none)."""
    counts = tickets.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("tickets"))
    return (categories.join(counts, categories["name"] == counts["category"], "left")
            .select("id", "name", "archived", F.coalesce(F.col("tickets"), F.lit(0)).cast("long")
                    .alias("tickets")))


def agent_workload(users: DataFrame, tickets: DataFrame) -> DataFrame:
    """Open tickets (exactly 'Open') per active agent, zero included; aggregated before the join."""
    open_counts = (tickets.where((F.col("status") == "Open") & F.col("agent_id").isNotNull())
                   .groupBy("agent_id").agg(F.count(F.lit(1)).alias("open_tickets")))
    agents = users.where((F.col("role") == "agent") & (F.col("status") == "active")).select(
        F.col("id").alias("agent_id"), "username")
    return agents.join(open_counts, "agent_id", "left").select(
        "agent_id", "username", F.coalesce(F.col("open_tickets"), F.lit(0)).cast("long")
        .alias("open_tickets"))


def distinct_activity_users(logs: DataFrame, users: DataFrame) -> DataFrame:
    """Users who act in the log at least once (semi-join; log ids without a user drop out)."""
    actors = logs.select(F.col("user_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return (users.join(actors, "id", "left_semi").select(F.col("id").alias("user_id"), "username")
            .orderBy("username", "user_id"))


def distinct_action_types(logs: DataFrame) -> DataFrame:
    return logs.select("action_type").distinct().orderBy("action_type")

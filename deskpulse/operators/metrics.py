"""Counts, resolution-time means and agent metrics over a ticket frame.

Every figure is one hash aggregate (partial on the map side, final after the
shuffle), so a hot group key such as one huge category or agent is
pre-aggregated per partition before it is shuffled.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.timecols import in_range, micros_between, ts_lit
from deskpulse.schemas import ACTIVE_STATUSES, TERMINAL_STATUSES, TICKET_STATUSES

def is_terminal(status: Column | None = None) -> Column:
    return F.coalesce((status if status is not None else F.col("status")).isin(TERMINAL_STATUSES),
                      F.lit(False))


def _resolved_rows(start: str | None = None, end: str | None = None) -> Column:
    cond = is_terminal() & F.col("resolved_at").isNotNull()
    if start or end:
        cond = cond & in_range(F.col("resolved_at"), ts_lit(start) if start else None,
                               ts_lit(end) if end else None)
    return cond


def mean_hours(cond: Column) -> Column:
    """Mean resolution hours over rows meeting ``cond``; 0.0 when there are none."""
    return F.coalesce(F.avg(F.when(cond, micros_between(F.col("created_at"), F.col("resolved_at"))))
                      / F.lit(3.6e9), F.lit(0.0))


def avg_resolution_time(tickets: DataFrame, start: str | None = None, end: str | None = None
                        ) -> DataFrame:
    """Mean hours from creation to resolution over finished tickets with a resolution time.

    The optional range is on resolved_at. Reopened tickets do not count.
    """
    return tickets.agg(mean_hours(_resolved_rows(start, end)).alias("avg_resolution_hours"))


def counts_by(tickets: DataFrame, key: str, name: str = "tickets") -> DataFrame:
    """Count per non-NULL value of ``key``, exactly as stored."""
    return tickets.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def counts_by_category(tickets: DataFrame) -> DataFrame:
    return counts_by(tickets, "category").orderBy(F.desc("tickets"), "category")


def counts_by_priority(tickets: DataFrame) -> DataFrame:
    """Count per priority, in display order Critical, High, Medium, Low, then others."""
    rank = (F.when(F.col("priority") == "Critical", 1).when(F.col("priority") == "High", 2)
            .when(F.col("priority") == "Medium", 3).when(F.col("priority") == "Low", 4)
            .otherwise(5))
    return counts_by(tickets, "priority").orderBy(rank, "priority")


def counts_by_agent(tickets: DataFrame) -> DataFrame:
    return counts_by(tickets, "agent_id").select("agent_id", "tickets")


def dashboard_status_counts(tickets: DataFrame) -> DataFrame:
    """Total plus one count per status, in one pass; NULL status counts only in Total."""
    s = F.col("status")
    wide = tickets.agg(F.count(F.lit(1)).alias("Total"),
                       *[F.count_if(s == F.lit(v)).alias(v) for v in TICKET_STATUSES])
    names = ["Total", *TICKET_STATUSES]
    stack = "stack({n}, {pairs}) as (status, tickets)".format(
        n=len(names), pairs=", ".join(f"'{v}', `{v}`" for v in names))
    return wide.selectExpr(stack)


def kpi_summary(tickets: DataFrame) -> DataFrame:
    """Total, mean resolution hours, resolution rate (percent) and active count, in one pass."""
    total = F.count(F.lit(1))
    terminal = F.count_if(is_terminal())
    return tickets.agg(
        total.alias("total_tickets"),
        mean_hours(_resolved_rows()).alias("avg_resolution_hours"),
        F.coalesce(F.try_divide(terminal * F.lit(100.0), total), F.lit(0.0)).alias("resolution_rate"),
        F.count_if(F.coalesce(F.col("status").isin(ACTIVE_STATUSES), F.lit(False)))
        .alias("active_tickets"),
    )


def status_by_category(tickets: DataFrame) -> DataFrame:
    """Count per observed (category, status); NULL keys dropped."""
    return (tickets.where(F.col("category").isNotNull() & F.col("status").isNotNull())
            .groupBy("category", "status").agg(F.count(F.lit(1)).alias("tickets")))


def resolution_by(tickets: DataFrame, key: str, start: str | None, end: str | None) -> DataFrame:
    """Mean resolution hours per non-NULL ``key`` over tickets finished within the range."""
    return (tickets.where(_resolved_rows(start, end) & F.col(key).isNotNull())
            .groupBy(key)
            .agg((F.avg(micros_between(F.col("created_at"), F.col("resolved_at"))) / F.lit(3.6e9))
                 .alias("avg_resolution_hours"))
            .orderBy(F.desc("avg_resolution_hours"), key))


def agent_performance(tickets: DataFrame, users: DataFrame) -> DataFrame:
    """Per assigned user: tickets assigned, resolved, and mean hours over any with a resolved_at.

    Aggregated per agent_id first, then joined to users: the join sees one row
    per agent instead of one per ticket.
    """
    per_agent = (tickets.where(F.col("agent_id").isNotNull()).groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("tickets_assigned"),
        F.count_if(is_terminal()).alias("tickets_resolved"),
        mean_hours(F.col("resolved_at").isNotNull()).alias("avg_resolution_time_hours")))
    names = users.select(F.col("id").alias("agent_id"), F.col("username").alias("agent_name"))
    return per_agent.join(names, "agent_id", "inner").select(
        "agent_name", "tickets_assigned", "tickets_resolved", "avg_resolution_time_hours")


FACETS_WITH_NULL = ("category", "priority", "status")
FACETS_WITHOUT_NULL = ("agent_id", "customer_id")


def filter_facets(tickets: DataFrame) -> DataFrame:
    """Distinct (facet, value) offered by the report filters, values as text."""
    pairs = [F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
             for f in (*FACETS_WITH_NULL, *FACETS_WITHOUT_NULL)]
    return (tickets.select(F.explode(F.array(*pairs)).alias("p")).select("p.facet", "p.value")
            .where(F.col("value").isNotNull() | F.col("facet").isin(list(FACETS_WITH_NULL)))
            .distinct())


def preset_bounds(as_of: date) -> list[tuple[str, date, date]]:
    """Inclusive date bounds of the standard reporting periods ending on ``as_of``."""
    first_of_month = as_of.replace(day=1)
    last_month_end = first_of_month - timedelta(days=1)
    quarter_start = date(as_of.year, 3 * ((as_of.month - 1) // 3) + 1, 1)
    return [
        ("Today", as_of, as_of),
        ("This Week", as_of - timedelta(days=as_of.weekday()), as_of),
        ("This Month", first_of_month, as_of),
        ("Last Month", last_month_end.replace(day=1), last_month_end),
        ("This Quarter", quarter_start, as_of),
        ("This Year", date(as_of.year, 1, 1), as_of),
        ("Last 30 Days", as_of - timedelta(days=30), as_of),
    ]


def date_preset_counts(tickets: DataFrame, as_of: date) -> DataFrame:
    """Tickets created in each preset period, all counted in one pass over the tickets."""
    bounds = preset_bounds(as_of)
    lo = min(b[1] for b in bounds)
    d = F.to_date(F.col("created_at"))
    scan = tickets.where((F.col("created_at") >= F.lit(str(lo)).cast("timestamp_ntz"))
                         & (F.col("created_at") < F.lit(str(as_of + timedelta(days=1)))
                            .cast("timestamp_ntz")))
    wide = scan.agg(*[F.count_if((d >= F.lit(str(s)).cast("date")) & (d <= F.lit(str(e)).cast("date")))
                      .alias(f"p{i}") for i, (_, s, e) in enumerate(bounds)])
    stack = "stack({n}, {rows}) as (preset, start_date, end_date, tickets)".format(
        n=len(bounds), rows=", ".join(
            f"'{name}', DATE'{s}', DATE'{e}', p{i}" for i, (name, s, e) in enumerate(bounds)))
    return wide.selectExpr(stack)

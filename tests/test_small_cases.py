"""Hand-built small inputs with odd rows, checked against values worked out by hand."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F

from deskpulse.operators import ageing, intake, keywords, metrics, notifications, trends
from deskpulse.schemas import NEW_TICKETS, TICKETS
from deskpulse.sources.tables import load_tables


def _tickets(spark, rows):
    return spark.createDataFrame(rows, TICKETS)


def _t(i, title="t", description="d", category=None, priority=None, status="Open", customer=500,
       agent=None, created=datetime(2024, 1, 1), updated=None, resolved=None):
    return (i, title, description, category, priority, status, customer, agent, created, updated, resolved)


def test_keywords_split_on_accents_and_count_repeats(spark):
    rows = [_t(1, "Crème brûlée PRINTER printer", "the printer jams; jams again. ok 42"),
            _t(2, "Ticket about printer", None)]
    got = {r["keyword"]: r["count"] for r in keywords.keyword_counts(_tickets(spark, rows)).collect()}
    # "crème" splits into "cr" (too short) and "me"; "brûlée" into "br", "l", "e"; stop words drop.
    assert got == {"printer": 4, "jams": 2}


def test_top_keywords_ties_break_by_keyword(spark):
    rows = [_t(1, "zeta alpha", "beta")]
    got = [r["keyword"] for r in keywords.top_keywords(_tickets(spark, rows), 2).collect()]
    assert got == ["alpha", "beta"]


def test_dense_weekly_trend_fills_gaps(spark):
    rows = [_t(1, created=datetime(2024, 1, 1)), _t(2, created=datetime(2024, 1, 7, 23)),
            _t(3, created=datetime(2024, 1, 22)), _t(4, created=None)]
    got = [(r["period"], r["tickets"]) for r in trends.ticket_trend_dense(_tickets(spark, rows)).collect()]
    assert got == [(date(2024, 1, 7), 2), (date(2024, 1, 14), 0), (date(2024, 1, 21), 0),
                   (date(2024, 1, 28), 1)]


def test_monthly_dense_trend_labels_last_days(spark):
    rows = [_t(1, created=datetime(2024, 1, 31)), _t(2, created=datetime(2024, 3, 1))]
    got = [(r["period"], r["tickets"]) for r in trends.ticket_trend_dense(_tickets(spark, rows), "monthly").collect()]
    assert got == [(date(2024, 1, 31), 1), (date(2024, 2, 29), 0), (date(2024, 3, 31), 1)]


def test_created_and_resolved_count_on_their_own_time(spark):
    rows = [_t(1, created=datetime(2023, 12, 31), resolved=datetime(2024, 1, 2), status="Open"),
            _t(2, created=datetime(2024, 1, 5))]
    got = {r["bucket"]: (r["created"], r["resolved"]) for r in
           trends.created_vs_resolved(_tickets(spark, rows), "2024-01-01", "2024-02-01", "monthly").collect()}
    assert got == {"2024-01": (1, 1)}


def test_age_is_floored_elapsed_days(spark):
    rows = [_t(1, created=datetime(2024, 3, 31, 1)), _t(2, created=datetime(2024, 4, 1, 1)),
            _t(3, created=datetime(2024, 3, 29), status="In Progress"), _t(4, status="Closed")]
    got = {r["id"]: r["age_days"] for r in ageing.open_ticket_age(_tickets(spark, rows), "2024-04-01 00:00:00").collect()}
    assert got == {1: 0, 2: -1, 3: 3}


def test_kpis_on_empty_input_are_zeros(spark):
    row = metrics.kpi_summary(_tickets(spark, [])).first()
    assert tuple(row) == (0, 0.0, 0.0, 0)
    assert metrics.avg_resolution_time(_tickets(spark, [])).first()[0] == 0.0


def test_preset_bounds():
    got = {name: (s, e) for name, s, e in metrics.preset_bounds(date(2024, 3, 20))}
    assert got["This Week"] == (date(2024, 3, 18), date(2024, 3, 20))
    assert got["Last Month"] == (date(2024, 2, 1), date(2024, 2, 29))
    assert got["This Quarter"] == (date(2024, 1, 1), date(2024, 3, 20))
    assert got["Last 30 Days"] == (date(2024, 2, 19), date(2024, 3, 20))


def test_intake_reasons(spark, small_dir):
    t = load_tables(spark, small_dir)
    customer = t.users.where("role = 'customer'").first()["id"]
    subs = spark.createDataFrame([
        (1, datetime(2024, 4, 1), "ok", "fine", customer, "Technical", None),
        (1, datetime(2024, 4, 1), "ok", "fine", customer, "Technical", None),
        (2, datetime(2024, 4, 1), "", "fine", customer, "Technical", None),
        (3, datetime(2024, 4, 1), "   ", "fine", customer, "Technical", "High"),
        (4, datetime(2024, 4, 1), "t", None, customer, "Technical", None),
        (5, datetime(2024, 4, 1), "t", "d", -1, "Technical", None),
        (6, datetime(2024, 4, 1), "t", "d", customer, "technical", None),
        (7, datetime(2024, 4, 1), "t", "d", customer, "Feature Request", None),
        (8, datetime(2024, 4, 1), "t", "d", customer, "Billing", "Urgent"),
    ], NEW_TICKETS)
    got = {r["seq"]: r["reason"] for r in intake.check_submissions(subs, t.users, t.categories,
                                                                   t.priorities).collect()}
    assert got == {1: None, 2: "missing_title", 3: None, 4: "missing_description", 5: "unknown_customer",
                   6: "invalid_category", 7: "invalid_category", 8: "invalid_priority"}
    made = intake.new_tickets_from(intake.check_submissions(subs, t.users, t.categories, t.priorities)
                                   .where("accepted"), 1000)
    assert sorted(r["id"] for r in made.collect()) == [1002, 1004]


def test_outbox_escapes_values_and_prints_none(spark, small_dir):
    t = load_tables(spark, small_dir)
    customer = t.users.where("role = 'customer' AND email IS NOT NULL").first()
    # Made-up event with markup in the title, to check escaping.
    ctx = spark.createDataFrame(
        [("created", 7, 99, datetime(2024, 4, 1), '<b>Broken</b> & "odd"', customer["id"], None, None,
          "Technical")],
        "event string, source_id long, ticket_id long, event_at timestamp_ntz, title string, "
        "customer_id long, agent_id long, priority string, category string")
    row = notifications.render_outbox(ctx, t.users, "Desk <Team>").first()
    assert row["recipient"] == customer["email"]
    assert "&lt;b&gt;Broken&lt;/b&gt; &amp; &quot;odd&quot;" in row["body"]
    assert "<strong>Priority:</strong> None" in row["body"]
    assert "Desk &lt;Team&gt;" in row["body"]
    assert "99" in row["subject"]


def test_load_and_assign_round_robin_and_skips(spark, small_dir):
    t = load_tables(spark, small_dir)
    known = t.tickets.where(F.col("customer_id").isin([r["id"] for r in t.users.collect()])).first()
    customer = t.users.where("role = 'customer'").first()["id"]
    subs = spark.createDataFrame([
        (10, datetime(2024, 4, 1), "new A", "x", customer, None, None),
        (11, datetime(2024, 4, 1), known["title"], "x", known["customer_id"], None, None),
        (12, datetime(2024, 4, 1), "new A", "x", customer, None, None),
        (13, datetime(2024, 4, 1), "new B", None, customer, None, None),
        (14, datetime(2024, 4, 1), "new C", "x", customer, None, None),
    ], NEW_TICKETS)
    agents = [r["id"] for r in t.users.where("role = 'agent' AND status = 'active'").orderBy("id").collect()]
    got = {r["seq"]: r["agent_id"] for r in intake.load_and_assign(subs, t.tickets, t.users).collect()}
    assert got == {10: agents[0], 14: agents[4 % len(agents)]}


def test_audit_details_print_none_for_null(spark, small_dir):
    from deskpulse.operators import changes as ch
    t = load_tables(spark, small_dir)
    tickets = _tickets(spark, [_t(1, agent=None)])
    agent = t.users.where("role = 'agent'").first()["id"]
    feed = spark.createDataFrame([
        (1, datetime(2024, 4, 2), 3, "update", 1, ["agent_id", "status"], None, None, None, None),
        (2, datetime(2024, 4, 3), 3, "update", 1, [], "Closed", agent, None, None),
        (3, datetime(2024, 4, 4), None, "reassign", 1, ["agent_id"], None, agent, None, None),
    ], t.ticket_changes.schema)
    result = ch.apply_changes(tickets, feed, t.users, t.categories, t.priorities)
    rows = {r["source_id"]: r for r in ch.change_audit_rows(result.accepted).collect()}
    assert set(rows) == {1, 3}                      # the empty patch logs nothing
    assert rows[1]["details"] == "Updated status: None, agent_id: None"
    assert rows[3]["action_type"] == "ticket_reassigned" and rows[3]["user_id"] is None

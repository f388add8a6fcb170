"""Batch jobs that validate and apply ticket submissions and ticket changes.

Each run writes its outputs as new table versions under a fresh folder of the
shared scratch area (``spark.checkpoint.dir``); nothing is changed in place.
The validated change table is written once and read back, so the snapshot,
rejects, audit rows and events all derive from one materialised copy, and
lost executors recompute from that copy instead of from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.operators import changes as ch
from deskpulse.operators import intake, notifications
from deskpulse.operators.sla import read_settings
from deskpulse.schemas import TICKETS
from deskpulse.session import run_dir
from deskpulse.sources.tables import DeskTables, load_tables, materialise, write_appended


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _reread(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def checked_submissions(t: DeskTables) -> DataFrame:
    return intake.check_submissions(t.new_tickets, t.users, t.categories, t.priorities)


def accepted_intake(t: DeskTables) -> DataFrame:
    """Accepted submissions as new tickets with fresh ids (seq kept)."""
    accepted = checked_submissions(t).where("accepted")
    return intake.new_tickets_from(accepted, intake.high_water_mark(t.tickets))


def materialised_changes(t: DeskTables, out: str) -> DataFrame:
    """Validated distinct changes, written once under ``out`` and read back."""
    checked = ch.check_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities)
    return materialise(checked, f"{out}/checked_changes")


def ticket_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate submissions, give accepted ones new ids and add them as Open, unassigned tickets.

    Writes a ticket table version with the new rows added, the rejected submissions with reasons,
    one ticket_created audit row and one created event per accepted ticket.
    """
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "ticket_intake")
    checked = materialise(checked_submissions(t), f"{out}/checked_submissions")
    accepted = materialise(intake.new_tickets_from(checked.where("accepted"),
                                                   intake.high_water_mark(t.tickets)), f"{out}/accepted")
    write_appended(t, "tickets", accepted, f"{out}/tickets")
    _write(checked.where(~F.col("accepted")).select("seq", "reason"), f"{out}/rejected_submissions")
    _write(intake.submission_audit_rows(accepted), f"{out}/audit_rows")
    _write(intake.submission_events(accepted), f"{out}/notification_events")
    return accepted


def apply_ticket_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the change feed to the snapshot and return the new ticket table.

    Writes the new snapshot as a new table version, the rejected changes with
    reasons, the audit rows and the notification events of accepted changes.
    """
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "apply_ticket_updates")
    checked = materialised_changes(t, out)
    accepted = checked.where("accepted")
    _write(ch.fold_accepted(t.tickets, accepted), f"{out}/tickets")
    _write(checked.where(~F.col("accepted")).select("change_id", "ticket_id", "op", "reason"),
           f"{out}/rejected_changes")
    _write(ch.change_audit_rows(accepted), f"{out}/audit_rows")
    _write(ch.change_events(accepted), f"{out}/notification_events")
    return _reread(spark, f"{out}/tickets", TICKETS)


def ticket_change_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected changes of the feed, each with the first reason that applies."""
    t = load_tables(spark, tables_dir)
    return ch.apply_changes(t.tickets, t.ticket_changes, t.users, t.categories, t.priorities).rejects


def _accepted_changes(t: DeskTables) -> DataFrame:
    return materialised_changes(t, run_dir(t.spark, "accepted_changes")).where("accepted")


def audit_rows(t: DeskTables) -> DataFrame:
    return intake.submission_audit_rows(accepted_intake(t)).unionByName(
        ch.change_audit_rows(_accepted_changes(t)))


AUDIT_SOURCES = ("change", "submission")


def numbered_log_rows(logs: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` as rows of the audit log, under new ids above the current maximum.

    A row's id comes from its source's own unique id (change_id or seq),
    interleaved by source so the two never collide: no global numbering and
    no sort. Gaps are allowed; a negative source id is refused.
    """
    base = intake.high_water_mark(logs)
    rank = F.when(F.col("source") == AUDIT_SOURCES[0], F.lit(0)).otherwise(F.lit(1))
    new_id = F.when(F.col("source_id") >= 0,
                    F.lit(base + 1) + F.col("source_id") * F.lit(len(AUDIT_SOURCES)) + rank) \
        .otherwise(F.raise_error(F.lit("audit source ids must not be negative")))
    return rows.select(new_id.cast("long").alias("id"), "user_id", "action_type", "resource_type",
                       "resource_id", "details", "timestamp")


def derive_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit rows of accepted submissions and accepted changes; writes the appended log."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "derive_audit_log")
    rows = materialise(audit_rows(t), f"{out}/audit_rows")
    write_appended(t, "activity_logs", numbered_log_rows(t.activity_logs, rows), f"{out}/activity_logs")
    return rows


def notification_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """created events of accepted submissions and assigned/resolved events of accepted changes."""
    t = load_tables(spark, tables_dir)
    return intake.submission_events(accepted_intake(t)).unionByName(
        ch.change_events(_accepted_changes(t)))


def outbox_context(t: DeskTables) -> DataFrame:
    created = notifications.created_context(accepted_intake(t))
    changed = ch.change_event_context(_accepted_changes(t)).withColumn(
        "category", F.lit(None).cast("string"))
    return created.unionByName(changed.select(*notifications.CONTEXT_COLUMNS))


def notification_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered notification mails for all events, when e-mail is enabled; writes the outbox."""
    t = load_tables(spark, tables_dir)
    settings = read_settings(t.system_settings, ("email_enabled", "from_name"))
    if not notifications.email_enabled(settings):
        return notifications.empty_outbox(spark)
    out = run_dir(spark, "notification_outbox")
    events = materialise(outbox_context(t), f"{out}/events")
    mails = notifications.render_outbox(events, t.users, settings.get("from_name"))
    return materialise(mails, f"{out}/outbox")


def load_and_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load new tickets with round-robin agents; writes the extended ticket table."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "load_and_assign")
    loaded = materialise(intake.load_and_assign(t.new_tickets, t.tickets, t.users), f"{out}/loaded")
    base = intake.high_water_mark(t.tickets)
    subs = intake.distinct_submissions(t.new_tickets).select("seq", "description", "category",
                                                              "priority", "submitted_at")
    rows = loaded.join(subs, "seq", "left").select(
        (F.lit(base + 1) + F.col("seq")).cast("long").alias("id"), "title",
        "description", "category", "priority", F.lit("Open").alias("status"), "customer_id", "agent_id",
        F.col("submitted_at").alias("created_at"), F.col("submitted_at").alias("updated_at"),
        F.lit(None).cast("timestamp_ntz").alias("resolved_at"))
    write_appended(t, "tickets", rows, f"{out}/tickets")
    return loaded


TICKET_INTAKE_SQL = """
WITH s AS (SELECT DISTINCT * FROM new_tickets)
SELECT seq, (SELECT coalesce(max(id), 0) FROM tickets) + 1 + seq AS id, title, description, customer_id,
       category, priority, 'Open' AS status, CAST(NULL AS BIGINT) AS agent_id,
       submitted_at AS created_at, submitted_at AS updated_at, CAST(NULL AS TIMESTAMP) AS resolved_at
FROM s
WHERE title IS NOT NULL AND title <> '' AND description IS NOT NULL AND description <> ''
  AND customer_id IN (SELECT id FROM users)
  AND category IN (SELECT name FROM categories WHERE NOT archived)
  AND (priority IS NULL OR priority IN (SELECT name FROM priorities))
"""

LOAD_AND_ASSIGN_SQL = """
WITH s AS (SELECT DISTINCT seq, title, description, customer_id FROM new_tickets),
n AS (SELECT *, row_number() OVER (ORDER BY seq) - 1 AS i FROM s),
ok AS (SELECT * FROM n
       WHERE title IS NOT NULL AND description IS NOT NULL AND customer_id IN (SELECT id FROM users)
         AND NOT EXISTS (SELECT 1 FROM tickets t WHERE t.title = n.title AND t.customer_id = n.customer_id)),
first AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY title, customer_id ORDER BY seq) = 1),
ag AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS slot, count(*) OVER () AS n
       FROM users WHERE role = 'agent' AND status = 'active')
SELECT f.seq, f.title, f.customer_id, a.id AS agent_id FROM first f LEFT JOIN ag a ON a.slot = f.i % a.n
"""

# Every distinct change with its patch flags and the first failing reason (NULL when accepted).
_CHECKED_CHANGES_CTE = """
WITH c AS (SELECT DISTINCT * FROM ticket_changes),
fd AS (SELECT ticket_id, changed_at AS d_at, change_id AS d_id FROM c WHERE op = 'delete'
       QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at, change_id) = 1),
x AS (
  SELECT c.*,
         coalesce(c.op = 'update' AND list_contains(c.set_fields, 'status'), false) AS s_status,
         coalesce((c.op = 'update' AND list_contains(c.set_fields, 'agent_id')) OR c.op = 'reassign', false)
           AS s_agent,
         coalesce(c.op = 'update' AND list_contains(c.set_fields, 'category'), false) AS s_category,
         coalesce(c.op = 'update' AND list_contains(c.set_fields, 'priority'), false) AS s_priority,
         fd.d_at, fd.d_id
  FROM c LEFT JOIN fd ON fd.ticket_id = c.ticket_id),
checked AS (
  SELECT x.*,
         CASE WHEN ticket_id NOT IN (SELECT id FROM tickets) THEN 'unknown_ticket'
              WHEN d_at IS NOT NULL AND (changed_at > d_at OR (changed_at = d_at AND change_id > d_id))
                THEN 'deleted_ticket'
              WHEN op IS NULL OR op NOT IN ('update', 'reassign', 'delete') THEN 'unknown_op'
              WHEN s_status AND status IS NOT NULL
                   AND status NOT IN ('Open', 'In Progress', 'Resolved', 'Closed') THEN 'invalid_status'
              WHEN s_agent AND agent_id IS NOT NULL AND agent_id NOT IN (SELECT id FROM users)
                THEN 'invalid_agent'
              WHEN s_category AND (category IS NULL OR category NOT IN
                   (SELECT name FROM categories WHERE NOT archived)) THEN 'invalid_category'
              WHEN s_priority AND (priority IS NULL OR priority NOT IN (SELECT name FROM priorities))
                THEN 'invalid_priority'
         END AS reason
  FROM x),
acc AS (SELECT * FROM checked WHERE reason IS NULL)
"""

TICKET_CHANGE_REJECTS_SQL = _CHECKED_CHANGES_CTE + """
SELECT change_id, ticket_id, op, reason FROM checked WHERE reason IS NOT NULL
"""


def _last_set(flag: str, column: str) -> str:
    return (f"(SELECT ticket_id, {column} AS v FROM acc WHERE {flag} QUALIFY row_number() OVER "
            f"(PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1)")


APPLY_TICKET_UPDATES_SQL = _CHECKED_CHANGES_CTE + f"""
SELECT t.id, t.title, t.description,
       CASE WHEN ca.ticket_id IS NULL THEN t.category ELSE ca.v END AS category,
       CASE WHEN pr.ticket_id IS NULL THEN t.priority ELSE pr.v END AS priority,
       CASE WHEN st.ticket_id IS NULL THEN t.status ELSE st.v END AS status,
       t.customer_id,
       CASE WHEN ag.ticket_id IS NULL THEN t.agent_id ELSE ag.v END AS agent_id,
       t.created_at, coalesce(up.u, t.updated_at) AS updated_at, coalesce(t.resolved_at, te.r) AS resolved_at
FROM tickets t
LEFT JOIN {_last_set("s_category", "category")} ca ON ca.ticket_id = t.id
LEFT JOIN {_last_set("s_priority", "priority")} pr ON pr.ticket_id = t.id
LEFT JOIN {_last_set("s_status", "status")} st ON st.ticket_id = t.id
LEFT JOIN {_last_set("s_agent", "agent_id")} ag ON ag.ticket_id = t.id
LEFT JOIN (SELECT ticket_id, max(changed_at) AS u FROM acc
           WHERE op = 'update' AND (s_status OR s_agent OR s_category OR s_priority)
           GROUP BY ticket_id) up ON up.ticket_id = t.id
LEFT JOIN (SELECT ticket_id, min(changed_at) AS r FROM acc
           WHERE op = 'update' AND s_status AND status IN ('Resolved', 'Closed')
           GROUP BY ticket_id) te ON te.ticket_id = t.id
WHERE t.id NOT IN (SELECT ticket_id FROM acc WHERE op = 'delete')
"""

NOTIFICATION_EVENTS_SQL = _CHECKED_CHANGES_CTE + """,
seqd AS (
  SELECT a.*, t.agent_id AS snap_agent, t.status AS snap_status,
         last_value(CASE WHEN a.s_agent THEN {'v': a.agent_id} END IGNORE NULLS) OVER w AS prev_agent,
         last_value(CASE WHEN a.s_status THEN {'v': a.status} END IGNORE NULLS) OVER w AS prev_status
  FROM acc a JOIN tickets t ON t.id = a.ticket_id
  WHERE a.op IN ('update', 'reassign')
  WINDOW w AS (PARTITION BY a.ticket_id ORDER BY a.changed_at, a.change_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
judged AS (
  SELECT *, CASE WHEN prev_agent IS NULL THEN snap_agent ELSE prev_agent.v END AS agent_before,
            CASE WHEN prev_status IS NULL THEN snap_status ELSE prev_status.v END AS status_before
  FROM seqd),
subs AS (SELECT DISTINCT * FROM new_tickets)
SELECT 'assigned' AS event, change_id AS source_id, ticket_id, changed_at AS event_at FROM judged
WHERE agent_id IS NOT NULL AND (op = 'reassign' OR (s_agent AND agent_id IS DISTINCT FROM agent_before))
UNION ALL
SELECT 'resolved', change_id, ticket_id, changed_at FROM judged
WHERE op = 'update' AND s_status AND status = 'Resolved' AND status_before IS DISTINCT FROM 'Resolved'
UNION ALL
SELECT 'created', seq, (SELECT coalesce(max(id), 0) FROM tickets) + 1 + seq, submitted_at FROM subs
WHERE title IS NOT NULL AND title <> '' AND description IS NOT NULL AND description <> ''
  AND customer_id IN (SELECT id FROM users)
  AND category IN (SELECT name FROM categories WHERE NOT archived)
  AND (priority IS NULL OR priority IN (SELECT name FROM priorities))
"""


def _apply_ops(spark: SparkSession, tables_dir: str, ops: tuple[str, ...], job: str) -> DataFrame:
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, job)
    feed = t.ticket_changes.where(F.col("op").isin(list(ops)))
    checked = materialise(ch.check_changes(t.tickets, feed, t.users, t.categories, t.priorities),
                          f"{out}/checked_changes")
    accepted = checked.where("accepted")
    _write(ch.fold_accepted(t.tickets, accepted), f"{out}/tickets")
    _write(checked.where(~F.col("accepted")).select("change_id", "ticket_id", "op", "reason"),
           f"{out}/rejected_changes")
    _write(ch.change_audit_rows(accepted), f"{out}/audit_rows")
    _write(ch.change_events(accepted), f"{out}/notification_events")
    return _reread(spark, f"{out}/tickets", TICKETS)


def reassign_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the reassignments of the feed: agent set or cleared, updated_at untouched."""
    return _apply_ops(spark, tables_dir, ("reassign",), "reassign_tickets")


def delete_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply only the deletes of the feed; audit rows of deleted tickets stay in the log."""
    return _apply_ops(spark, tables_dir, ("delete",), "delete_tickets")


# The reassign-only and delete-only runs: the same rules over the feed restricted to one op.
REASSIGN_TICKETS_SQL = APPLY_TICKET_UPDATES_SQL.replace(
    "SELECT DISTINCT * FROM ticket_changes", "SELECT DISTINCT * FROM ticket_changes WHERE op = 'reassign'", 1)
DELETE_TICKETS_SQL = APPLY_TICKET_UPDATES_SQL.replace(
    "SELECT DISTINCT * FROM ticket_changes", "SELECT DISTINCT * FROM ticket_changes WHERE op = 'delete'", 1)

DERIVE_AUDIT_LOG_SQL = _CHECKED_CHANGES_CTE + """,
subs AS (SELECT DISTINCT * FROM new_tickets)
SELECT 'change' AS source, change_id AS source_id, actor_id AS user_id,
       CASE op WHEN 'update' THEN 'ticket_updated' WHEN 'reassign' THEN 'ticket_reassigned'
               ELSE 'ticket_deleted' END AS action_type,
       'tickets' AS resource_type, ticket_id AS resource_id,
       CASE op WHEN 'update' THEN 'Updated ' || concat_ws(', ',
                    CASE WHEN s_status THEN 'status: ' || coalesce(status, 'None') END,
                    CASE WHEN s_agent THEN 'agent_id: ' || coalesce(CAST(agent_id AS VARCHAR), 'None') END,
                    CASE WHEN s_category THEN 'category: ' || coalesce(category, 'None') END,
                    CASE WHEN s_priority THEN 'priority: ' || coalesce(priority, 'None') END)
               WHEN 'reassign' THEN 'Reassigned to agent ' || coalesce(CAST(agent_id AS VARCHAR), 'None')
               ELSE 'Deleted ticket ' || CAST(ticket_id AS VARCHAR) END AS details,
       changed_at AS timestamp
FROM acc WHERE op <> 'update' OR s_status OR s_agent OR s_category OR s_priority
UNION ALL
SELECT 'submission', seq, customer_id, 'ticket_created', 'tickets',
       (SELECT coalesce(max(id), 0) FROM tickets) + 1 + seq,
       'Created ticket ''' || title || ''' (category: ' || coalesce(category, 'None') || ', priority: '
         || coalesce(priority, 'None') || ')',
       submitted_at
FROM subs
WHERE title IS NOT NULL AND title <> '' AND description IS NOT NULL AND description <> ''
  AND customer_id IN (SELECT id FROM users)
  AND category IN (SELECT name FROM categories WHERE NOT archived)
  AND (priority IS NULL OR priority IN (SELECT name FROM priorities))
"""

TICKET_HISTORY_SQL = _CHECKED_CHANGES_CTE + """,
steps AS (
  SELECT id AS ticket_id, NULL AS change_id, CAST(NULL AS TIMESTAMP) AS changed_at, 0 AS k, {'v': status} AS s,
         {'v': agent_id} AS a, {'v': category} AS c, {'v': priority} AS p FROM tickets
  UNION ALL
  SELECT ticket_id, change_id, changed_at, 1, CASE WHEN s_status THEN {'v': status} END,
         CASE WHEN s_agent THEN {'v': agent_id} END, CASE WHEN s_category THEN {'v': category} END,
         CASE WHEN s_priority THEN {'v': priority} END
  FROM acc WHERE op IN ('update', 'reassign')),
states AS (
  SELECT ticket_id, change_id, changed_at, k,
         (last_value(s IGNORE NULLS) OVER w).v AS status, (last_value(a IGNORE NULLS) OVER w).v AS agent_id,
         (last_value(c IGNORE NULLS) OVER w).v AS category, (last_value(p IGNORE NULLS) OVER w).v AS priority
  FROM steps WINDOW w AS (PARTITION BY ticket_id ORDER BY k, changed_at, change_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
versions AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY ticket_id ORDER BY k, changed_at, change_id)
  QUALIFY k = 0 OR status IS DISTINCT FROM lag(status) OVER w OR agent_id IS DISTINCT FROM lag(agent_id) OVER w
       OR category IS DISTINCT FROM lag(category) OVER w OR priority IS DISTINCT FROM lag(priority) OVER w)
SELECT v.ticket_id, row_number() OVER w AS version, v.status, v.agent_id, v.category, v.priority, v.change_id,
       v.changed_at AS valid_from, coalesce(lead(v.changed_at) OVER w, d.changed_at) AS valid_to
FROM versions v LEFT JOIN (SELECT ticket_id, changed_at FROM acc WHERE op = 'delete') d ON d.ticket_id = v.ticket_id
WINDOW w AS (PARTITION BY v.ticket_id ORDER BY v.k, v.changed_at, v.change_id)
"""


def ticket_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return every version of every ticket, with the time span in which it held."""
    t = load_tables(spark, tables_dir)
    out = run_dir(spark, "ticket_history")
    accepted = materialised_changes(t, out).where("accepted")
    return materialise(ch.ticket_versions(t.tickets, accepted), f"{out}/versions")

"""Apply the ticket change feed to a snapshot as one batch.

The feed holds updates (patching the fields named in ``set_fields``),
reassignments (agent only) and deletes, in ``(changed_at, change_id)`` order
per ticket. Replayed deliveries repeat whole rows and count once.

Validity of a change depends only on its own values and the reference tables,
except for "its ticket was deleted by an earlier change", which needs the
ticket's first delete. So the plan is:

* one lookup join per reference (users for agents; categories and priorities
  are small and broadcast) gives row-local validity;
* one partial aggregate per ticket (first delete) and one join to the
  snapshot ids give existence and deletion order;
* the new snapshot is a second per-ticket aggregate over accepted changes
  (``max_by`` of each field by change order, ``min`` of terminal times),
  joined once to the snapshot on its unique id.

Hot tickets are pre-aggregated on the map side before any shuffle of
per-ticket facts. Changes are dealt out by ticket once, for the removal of
copies and the join to the ticket's facts alike; a hot ticket's changes are
dealt over several parts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions import sequence
from deskpulse.functions.lookup import broadcast_if_small, key_exists
from deskpulse.functions.ordering import with_position
from deskpulse.functions.sequence import Tracked, with_chunks, with_previous_values
from deskpulse.functions.text import shown
from deskpulse.schemas import TERMINAL_STATUSES, TICKET_COLUMNS, TICKET_STATUSES

TICKET_OPS = ("update", "reassign", "delete")
PATCH_FIELDS = ("status", "agent_id", "category", "priority")
REJECT_REASONS = ("unknown_ticket", "deleted_ticket", "unknown_op", "invalid_status",
                  "invalid_agent", "invalid_category", "invalid_priority")


def change_order(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}changed_at").alias("at"), F.col(f"{prefix}change_id").alias("id"))


def distinct_changes(changes: DataFrame) -> DataFrame:
    """Replayed deliveries repeat whole rows under one change_id; keep one of each.

    The rows are exact copies, so a plain ``distinct`` (a hash aggregate with
    map-side pre-aggregation) removes them.
    """
    return changes.distinct()


def _sets(field: str) -> Column:
    op = F.col("op")
    touched = (op == "update") & F.coalesce(F.array_contains("set_fields", field), F.lit(False))
    if field == "agent_id":
        touched = touched | (op == "reassign")
    return touched


def _name_flag(df: DataFrame, col: str, names: DataFrame, flag: str) -> DataFrame:
    side = broadcast_if_small(names.select(F.col("name").alias("_nm")).where(F.col("_nm").isNotNull())
                              .distinct().withColumn(flag, F.lit(True)))
    joined = df.join(side, df[col] == side["_nm"], "left").drop("_nm")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


@dataclass
class ChangeResult:
    """Everything one application of a change batch produces."""

    checked: DataFrame      # every distinct change with accepted flag and reason
    snapshot: DataFrame     # the new ticket table

    @property
    def accepted(self) -> DataFrame:
        return self.checked.where("accepted")

    @property
    def rejects(self) -> DataFrame:
        return self.checked.where(~F.col("accepted")).select("change_id", "ticket_id", "op", "reason")


def check_changes(tickets: DataFrame, changes: DataFrame, users: DataFrame,
                  categories: DataFrame, priorities: DataFrame,
                  deleted_before: DataFrame | None = None) -> DataFrame:
    """Every distinct change with the patch flags, ``accepted`` and the first failing ``reason``.

    Also carries the ticket's snapshot status and agent (``snap_status``,
    ``snap_agent_id``) for the notification rules. ``deleted_before`` lists
    ticket ids (column ``ticket_id``) removed by earlier batches; their
    changes are rejected as ``deleted_ticket``.
    """
    # Changes move once, to their ticket; a busy ticket's are dealt over several parts, each with a copy of its facts.
    parts = F.ceil(F.count(F.lit(1)) / F.lit(sequence.BUSY_ROWS)).alias("_parts")
    busy = F.broadcast(changes.groupBy(F.col("ticket_id").alias("_busy_id")).agg(parts).where(F.col("_parts") > 1))
    of_busy = F.col("ticket_id").eqNullSafe(F.col("_busy_id"))
    part = F.pmod(F.xxhash64("change_id"), F.coalesce("_parts", F.lit(1))).alias("_part")
    c = distinct_changes(changes.join(busy, of_busy, "left").select(*changes.columns, part).repartition("ticket_id", "_part"))
    # The flags say all that the list of names does, and are shorter to move.
    c = c.withColumns({f"sets_{f}": _sets(f) for f in PATCH_FIELDS}).drop("set_fields")
    c = key_exists(c, "agent_id", users, "id", "agent_known", salt_by=["change_id"], keys_from=changes)
    c = _name_flag(c, "category", categories.where(~F.coalesce(F.col("archived"), F.lit(False))),
                   "category_known")
    c = _name_flag(c, "priority", priorities, "priority_known")

    # min ignores replayed copies, so the raw delete rows suffice.
    first_delete = (changes.where(F.col("op") == "delete").groupBy("ticket_id")
                    .agg(F.min(change_order()).alias("first_delete")))
    facts = (tickets.select(F.col("id").alias("ticket_id"), F.col("status").alias("snap_status"),
                            F.col("agent_id").alias("snap_agent_id"),
                            F.col("priority").alias("snap_priority"),
                            F.col("title").alias("snap_title"),
                            F.col("customer_id").alias("snap_customer_id"),
                            F.lit(True).alias("ticket_known"))
             .join(first_delete, "ticket_id", "left"))
    if deleted_before is not None:
        gone = deleted_before.select("ticket_id").distinct().withColumn("_gone", F.lit(True))
        facts = facts.join(gone, "ticket_id", "full_outer")
    else:
        facts = facts.withColumn("_gone", F.lit(None).cast("boolean"))
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    facts = facts.join(busy, of_busy, "left").select(*facts.columns, every_part)
    c = c.join(facts, ["ticket_id", "_part"], "left").drop("_part")
    gone_before = F.coalesce(F.col("_gone"), F.lit(False))

    status_ok = ~F.col("sets_status") | F.col("status").isNull() | F.col("status").isin(TICKET_STATUSES)
    reason = (F.when(~F.coalesce(F.col("ticket_known"), F.lit(False)) & ~gone_before, "unknown_ticket")
              .when(gone_before | F.coalesce(F.col("first_delete") < change_order(), F.lit(False)),
                    "deleted_ticket")
              .when(~F.coalesce(F.col("op").isin(list(TICKET_OPS)), F.lit(False)), "unknown_op")
              .when(~F.coalesce(status_ok, F.lit(False)), "invalid_status")
              .when(F.col("sets_agent_id") & F.col("agent_id").isNotNull() & ~F.col("agent_known"),
                    "invalid_agent")
              .when(F.col("sets_category") & ~F.col("category_known"), "invalid_category")
              .when(F.col("sets_priority") & ~F.col("priority_known"), "invalid_priority"))
    return c.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()) \
        .drop("first_delete", "ticket_known", "agent_known", "category_known", "priority_known", "_gone")


def _last_set(field: str) -> Column:
    sets = F.col(f"sets_{field}")
    return F.max_by(F.when(sets, F.struct(F.col(field).alias("v"))),
                    F.when(sets, change_order())).alias(f"last_{field}")


def fold_accepted(tickets: DataFrame, accepted: DataFrame) -> DataFrame:
    """The snapshot after the accepted changes: one aggregate per ticket, one join by id."""
    is_update = F.col("op") == "update"
    touches = F.col("sets_status") | F.col("sets_agent_id") | F.col("sets_category") | F.col("sets_priority")
    per_ticket = accepted.groupBy(F.col("ticket_id").alias("id")).agg(
        F.max((F.col("op") == "delete").cast("int")).alias("_deleted"),
        *[_last_set(f) for f in PATCH_FIELDS],
        F.max(F.when(is_update & touches, F.col("changed_at"))).alias("_updated_at"),
        F.min(F.when(is_update & F.col("sets_status") & F.col("status").isin(TERMINAL_STATUSES),
                     F.col("changed_at"))).alias("_terminal_at"),
    )
    joined = tickets.join(per_ticket, "id", "left").where(F.coalesce(F.col("_deleted"), F.lit(0)) == 0)
    patched = {f: F.when(F.col(f"last_{f}").isNotNull(), F.col(f"last_{f}.v")).otherwise(F.col(f))
               for f in PATCH_FIELDS}
    patched["updated_at"] = F.coalesce(F.col("_updated_at"), F.col("updated_at"))
    patched["resolved_at"] = F.coalesce(F.col("resolved_at"), F.col("_terminal_at"))
    return joined.withColumns(patched).select(*TICKET_COLUMNS)


def apply_changes(tickets: DataFrame, changes: DataFrame, users: DataFrame,
                  categories: DataFrame, priorities: DataFrame) -> ChangeResult:
    checked = check_changes(tickets, changes, users, categories, priorities)
    return ChangeResult(checked=checked, snapshot=fold_accepted(tickets, checked.where("accepted")))


AUDIT_COLUMNS = ["source", "source_id", "user_id", "action_type", "resource_type", "resource_id",
                 "details", "timestamp"]


def change_audit_rows(accepted: DataFrame) -> DataFrame:
    """One audit row per accepted change; updates that patch none of the four fields log nothing."""
    touches = F.col("sets_status") | F.col("sets_agent_id") | F.col("sets_category") | F.col("sets_priority")
    op = F.col("op")
    patch_text = F.concat_ws(", ", *[F.when(F.col(f"sets_{f}"), F.concat(F.lit(f"{f}: "), shown(F.col(f))))
                                    for f in PATCH_FIELDS])
    details = (F.when(op == "update", F.concat(F.lit("Updated "), patch_text))
               .when(op == "reassign", F.concat(F.lit("Reassigned to agent "), shown(F.col("agent_id"))))
               .otherwise(F.concat(F.lit("Deleted ticket "), F.col("ticket_id").cast("string"))))
    action = (F.when(op == "update", "ticket_updated").when(op == "reassign", "ticket_reassigned")
              .otherwise("ticket_deleted"))
    return accepted.where((op != "update") | touches).select(
        F.lit("change").alias("source"), F.col("change_id").alias("source_id"),
        F.col("actor_id").alias("user_id"), action.alias("action_type"),
        F.lit("tickets").alias("resource_type"), F.col("ticket_id").alias("resource_id"),
        details.alias("details"), F.col("changed_at").alias("timestamp"))


EVENT_COLUMNS = ["event", "source_id", "ticket_id", "event_at"]


def with_states(d: DataFrame) -> DataFrame:
    """Agent and status just before each change, and priority just after it (one shared scan)."""
    d = with_previous_values(with_chunks(d, "ticket_id", F.col("changed_at")), "ticket_id", change_order(), [
        Tracked(F.col("sets_agent_id"), F.col("agent_id"), "_prev_agent"),
        Tracked(F.col("sets_status"), F.col("status"), "_prev_status"),
        Tracked(F.col("sets_priority"), F.col("priority"), "_prio_after", inclusive=True),
    ])
    return d.withColumns({
        "agent_before": F.when(F.col("_prev_agent").isNotNull(), F.col("_prev_agent.v"))
        .otherwise(F.col("snap_agent_id")),
        "status_before": F.when(F.col("_prev_status").isNotNull(), F.col("_prev_status.v"))
        .otherwise(F.col("snap_status")),
        "priority_after": F.when(F.col("_prio_after").isNotNull(), F.col("_prio_after.v"))
        .otherwise(F.col("snap_priority")),
    }).drop("_prev_agent", "_prev_status", "_prio_after", "_sq_c")


def change_event_context(accepted: DataFrame) -> DataFrame:
    """assigned and resolved events with the ticket as it stands right after the firing change.

    Besides the event columns: title, customer_id, agent_id (the agent just
    set) and priority (after the change). Deletes end a ticket's sequence and
    set none of the tracked fields, so only updates and reassignments are scanned.
    """
    d = with_states(accepted.where(F.col("op").isin("update", "reassign")))
    op = F.col("op")
    assigned = F.col("agent_id").isNotNull() & (
        (op == "reassign")
        | ((op == "update") & F.col("sets_agent_id") & ~F.col("agent_id").eqNullSafe(F.col("agent_before"))))
    resolved = ((op == "update") & F.col("sets_status") & (F.col("status") == "Resolved")
                & ~F.coalesce(F.col("status_before") == "Resolved", F.lit(False)))
    kinds = F.array(F.when(assigned, F.lit("assigned")), F.when(resolved, F.lit("resolved")))
    return (d.select(F.explode(kinds).alias("event"), F.col("change_id").alias("source_id"),
                     "ticket_id", F.col("changed_at").alias("event_at"),
                     F.col("snap_title").alias("title"), F.col("snap_customer_id").alias("customer_id"),
                     "agent_id", F.col("priority_after").alias("priority"))
            .where(F.col("event").isNotNull()))


def change_events(accepted: DataFrame) -> DataFrame:
    """assigned and resolved events of accepted changes, each judged against the state before it."""
    return change_event_context(accepted).select(*EVENT_COLUMNS)


def _numbered_across_tasks(steps: DataFrame) -> DataFrame:
    """Number each ticket's steps from one global sort, so that a busy ticket's may span several tasks."""
    rows = with_position(steps, [F.col(c).asc_nulls_first() for c in ("ticket_id", "valid_from", "change_id")])
    starts = rows.groupBy("ticket_id").agg(F.min("position").alias("start"))
    following = rows.select("ticket_id", (F.col("position") - 1).alias("position"), F.col("valid_from").alias("valid_to"))
    return (rows.join(following, ["ticket_id", "position"], "left").join(starts, "ticket_id")
            .withColumn("version", F.col("position") - F.col("start") + 1).drop("position", "start"))


def ticket_versions(tickets: DataFrame, accepted: DataFrame) -> DataFrame:
    """Every state a ticket went through: the snapshot row, then one version for each change that altered it.

    The snapshot row opens a ticket's sequence and sets every field; a delete ends it.
    """
    first = tickets.where(F.col("id").isNotNull()).select(
        F.col("id").alias("ticket_id"), F.lit(None).cast("long").alias("change_id"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit("snapshot").alias("op"), *PATCH_FIELDS,
        *[F.lit(True).alias(f"sets_{f}") for f in PATCH_FIELDS])
    changes = accepted.withColumn("valid_from", F.col("changed_at")).select(first.columns)
    rows = with_chunks(first.unionByName(changes), "ticket_id", F.col("valid_from"))
    order = F.struct("valid_from", "change_id")
    d = with_previous_values(rows, "ticket_id", order, [Tracked(F.col(f"sets_{f}"), F.col(f), f"_before_{f}") for f in PATCH_FIELDS])
    same = F.col("op").isin("update", "reassign")
    for f in PATCH_FIELDS:
        same = same & (~F.col(f"sets_{f}") | F.col(f).eqNullSafe(F.col(f"_before_{f}.v")))
    state = [F.when(F.col(f"sets_{f}"), F.col(f)).otherwise(F.col(f"_before_{f}.v")).alias(f) for f in PATCH_FIELDS]
    steps = d.where(~same).select("ticket_id", "_sq_c", "op", *state, "change_id", "valid_from")
    sequence_of = Window.partitionBy("ticket_id", "_sq_c").orderBy(order)
    numbered = steps.where(F.col("_sq_c").isNull()).withColumns({
        "valid_to": F.lead("valid_from").over(sequence_of), "version": F.row_number().over(sequence_of).cast("long")})
    return (numbered.unionByName(_numbered_across_tasks(steps.where(F.col("_sq_c").isNotNull()))).where(F.col("op") != "delete")
            .select("ticket_id", "version", *PATCH_FIELDS, "change_id", "valid_from", "valid_to"))

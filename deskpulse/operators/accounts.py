"""Account feed: create requests, admin and self-service edits, and deletes.

Uniqueness of usernames and e-mails is checked against the starting users
table and, inside the batch, against earlier *accepted* requests
(:func:`deskpulse.functions.claims.resolve_claims`). Comparisons are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.claims import resolve_claims
from deskpulse.functions.lookup import key_exists
from deskpulse.operators.changes import change_order
from deskpulse.schemas import USER_COLUMNS, USER_ROLES, USER_STATUSES

EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+"
AUDIT_COLUMNS = ["source", "source_id", "user_id", "action_type", "resource_type", "resource_id",
                 "details", "timestamp"]


def _filled(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != F.lit(""))


def _value_taken(df: DataFrame, col: str, users: DataFrame, flag: str, owner: str | None = None
                 ) -> DataFrame:
    """``flag``: the value is held in ``users`` (by a user other than ``owner`` when given)."""
    holders = users.select(F.col(col).alias("_tv"), F.col("id").alias("_tid")).where(
        F.col("_tv").isNotNull())
    if owner is None:
        return key_exists(df, col, holders, "_tv", flag, salt_by=["change_id"])
    hits = (df.select("change_id", col, owner).join(holders, F.col(col) == F.col("_tv"))
            .where(F.col("_tid") != F.col(owner)).select("change_id").distinct()
            .withColumn(flag, F.lit(True)))
    return df.join(hits, "change_id", "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def _with_claims(checked: DataFrame, owner: str) -> DataFrame:
    cands = checked.where(F.col("reason").isNull()).withColumn("_ord", change_order())
    outcome = resolve_claims(cands, "change_id", owner, "_ord", ["username", "email"])
    lost = outcome.where(~F.col("accepted")).select(
        "change_id", F.concat(F.col("lost_on"), F.lit("_taken")).alias("_lost"))
    out = checked.join(lost, "change_id", "left")
    return (out.withColumn("reason", F.coalesce(F.col("reason"), F.col("_lost")))
            .withColumn("accepted", F.col("reason").isNull()).drop("_lost"))


def check_user_creates(user_changes: DataFrame, users: DataFrame) -> DataFrame:
    """Every create request with ``accepted`` and the first failing ``reason``."""
    c = user_changes.where(F.col("op") == "create")
    c = _value_taken(c, "username", users, "_user_taken")
    c = _value_taken(c, "email", users, "_email_taken")
    reason = (F.when(~_filled("username"), "missing_username")
              .when(~_filled("email"), "missing_email")
              .when(~F.col("email").rlike(EMAIL_PATTERN), "invalid_email")
              .when(F.col("role").isNotNull() & ~F.col("role").isin(USER_ROLES), "invalid_role")
              .when(F.col("status").isNotNull() & ~F.col("status").isin(USER_STATUSES), "invalid_status")
              .when(F.col("_user_taken"), "username_taken")
              .when(F.col("_email_taken"), "email_taken"))
    c = c.withColumn("reason", reason).drop("_user_taken", "_email_taken")
    return _with_claims(c.withColumn("_owner", F.col("change_id")), "_owner").drop("_owner")


def new_users(accepted_creates: DataFrame, id_base: int) -> DataFrame:
    """Accepted creates as users with ids above ``id_base`` (defaults: customer, active).

    The id is the high-water mark plus one plus the request's change_id:
    distinct without a global numbering or sort; gaps are allowed, and a
    negative change_id is refused.
    """
    change = F.col("change_id")
    new_id = F.when(change >= 0, F.lit(id_base + 1) + change).otherwise(
        F.raise_error(F.lit("change_id must not be negative")))
    return accepted_creates.select(
        "change_id", new_id.cast("long").alias("id"), "username", "email",
        F.coalesce(F.col("role"), F.lit("customer")).alias("role"),
        F.col("changed_at").alias("created_at"),
        F.coalesce(F.col("status"), F.lit("active")).alias("status"))


def user_created_audit(created: DataFrame) -> DataFrame:
    return created.select(
        F.lit("user_change").alias("source"), F.col("change_id").alias("source_id"),
        F.lit(None).cast("long").alias("user_id"), F.lit("user_created").alias("action_type"),
        F.lit("users").alias("resource_type"), F.col("id").alias("resource_id"),
        F.concat(F.lit("Created user "), F.col("username"), F.lit(" with role "), F.col("role"))
        .alias("details"), F.col("created_at").alias("timestamp"))


def check_user_updates(user_changes: DataFrame, users: DataFrame) -> DataFrame:
    """update_admin and update_self requests with ``accepted`` and the first failing ``reason``."""
    admin = F.col("op") == "update_admin"
    c = user_changes.where(F.col("op").isin("update_admin", "update_self"))
    c = key_exists(c, "user_id", users, "id", "_known", salt_by=["change_id"])
    c = _value_taken(c, "username", users, "_user_taken", owner="user_id")
    c = _value_taken(c, "email", users, "_email_taken", owner="user_id")
    missing = F.col("username").isNull() | F.col("email").isNull() | (
        admin & (F.col("role").isNull() | F.col("status").isNull()))
    reason = (F.when(~F.col("_known"), "unknown_user")
              .when(missing, "missing_value")
              .when(admin & ~F.col("role").isin(USER_ROLES), "invalid_role")
              .when(admin & ~F.col("status").isin(USER_STATUSES), "invalid_status")
              .when(F.col("_user_taken"), "username_taken")
              .when(F.col("_email_taken"), "email_taken"))
    c = c.withColumn("reason", reason).drop("_known", "_user_taken", "_email_taken")
    return _with_claims(c, "user_id")


def apply_user_updates(users: DataFrame, checked: DataFrame) -> DataFrame:
    """Each user's fields at their last accepted value; one aggregate per user, one join."""
    acc = checked.where("accepted")
    admin = F.col("op") == "update_admin"
    order = change_order()
    last = acc.groupBy(F.col("user_id").alias("id")).agg(
        F.max_by("username", order).alias("_username"),
        F.max_by("email", order).alias("_email"),
        F.max_by(F.when(admin, F.col("role")), F.when(admin, order)).alias("_role"),
        F.max_by(F.when(admin, F.col("status")), F.when(admin, order)).alias("_status"))
    j = users.join(last, "id", "left")
    return j.select("id", F.coalesce("_username", "username").alias("username"),
                    F.coalesce("_email", "email").alias("email"),
                    F.coalesce("_role", "role").alias("role"), "created_at",
                    F.coalesce("_status", "status").alias("status")).select(*USER_COLUMNS)


def user_update_audit(checked: DataFrame) -> DataFrame:
    acc = checked.where("accepted")
    admin = F.col("op") == "update_admin"
    return acc.select(
        F.lit("user_change").alias("source"), F.col("change_id").alias("source_id"),
        F.when(admin, F.lit(None).cast("long")).otherwise(F.col("user_id")).alias("user_id"),
        F.when(admin, "user_updated").otherwise("profile_updated").alias("action_type"),
        F.lit("users").alias("resource_type"), F.col("user_id").alias("resource_id"),
        F.when(admin, F.concat(F.lit("Updated user "), F.col("user_id").cast("string")))
        .otherwise(F.lit("Updated own profile")).alias("details"),
        F.col("changed_at").alias("timestamp"))


DELETE_OUTCOMES = ("unknown_user", "has_tickets", "has_log_rows", "has_settings", "deleted")


def delete_outcomes(user_changes: DataFrame, users: DataFrame, tickets: DataFrame,
                    activity_logs: DataFrame, system_settings: DataFrame) -> DataFrame:
    """One outcome per delete request, the first that applies.

    References never change within the batch, so only the first deletable
    request of a user deletes it; later requests for that user find it gone.
    """
    d = user_changes.where(F.col("op") == "delete").select("change_id", "changed_at", "user_id")
    ticket_refs = tickets.select(F.explode(F.array("customer_id", "agent_id")).alias("id"))
    d = key_exists(d, "user_id", users, "id", "_known", salt_by=["change_id"])
    d = key_exists(d, "user_id", ticket_refs, "id", "_tickets", salt_by=["change_id"], few_keys=False)
    d = key_exists(d, "user_id", activity_logs.select(F.col("user_id").alias("id")), "id", "_logs",
                   salt_by=["change_id"], few_keys=False)
    d = key_exists(d, "user_id", system_settings.select(F.col("updated_by").alias("id")), "id",
                   "_settings", salt_by=["change_id"])
    base = (F.when(~F.col("_known"), "unknown_user").when(F.col("_tickets"), "has_tickets")
            .when(F.col("_logs"), "has_log_rows").when(F.col("_settings"), "has_settings")
            .otherwise("deleted"))
    d = d.withColumn("_base", base).withColumn("_ord", change_order())
    firsts = (d.where(F.col("_base") == "deleted").groupBy("user_id")
              .agg(F.min("_ord").alias("_first")))
    d = d.join(firsts, "user_id", "left")
    outcome = F.when((F.col("_base") == "deleted") & (F.col("_ord") > F.col("_first")), "unknown_user") \
        .otherwise(F.col("_base"))
    return d.select("change_id", "user_id", outcome.alias("outcome"), "changed_at")


def remaining_users(users: DataFrame, outcomes: DataFrame) -> DataFrame:
    gone = outcomes.where(F.col("outcome") == "deleted").select(F.col("user_id").alias("id"))
    return users.join(gone, "id", "left_anti")


def user_deleted_audit(outcomes: DataFrame) -> DataFrame:
    return outcomes.where(F.col("outcome") == "deleted").select(
        F.lit("user_change").alias("source"), F.col("change_id").alias("source_id"),
        F.lit(None).cast("long").alias("user_id"), F.lit("user_deleted").alias("action_type"),
        F.lit("users").alias("resource_type"), F.col("user_id").alias("resource_id"),
        F.concat(F.lit("Deleted user "), F.col("user_id").cast("string")).alias("details"),
        F.col("changed_at").alias("timestamp"))

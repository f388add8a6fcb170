"""Changes to the small reference tables: categories, priorities, SLA hours, system settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskpulse.functions.ordering import with_position
from deskpulse.operators.changes import change_order
from deskpulse.operators.intake import high_water_mark
from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise

CATEGORY_OPS = ("add_category", "update_category", "archive_category")


def _judged(undecided: DataFrame, names: DataFrame) -> DataFrame:
    """Undecided changes with ``ready`` (nothing earlier can still matter) and ``free`` (the name can be had).

    An earlier change matters if it may give or take the wanted name, or rename
    the category that is being changed. Edits that keep a category's name do neither.
    """
    held = names.groupBy("name").agg(F.max("id").alias("holder"), F.lit(True).alias("taken"))
    own = names.where(F.col("id").isNotNull()).select("id", F.col("name").alias("own_name"))
    seen = undecided.join(held, "name", "left").join(own, "id", "left")
    movers = seen.where(~F.col("name").eqNullSafe(F.col("own_name")))
    ready = F.lit(True)
    for touched, column in (("id", "id"), ("id", "holder"), ("name", "name"), ("name", "own_name")):
        earliest = f"first_{column}"
        first = (movers.where(F.col(touched).isNotNull()).groupBy(F.col(touched).alias(column))
                 .agg(F.min("order").alias(earliest)))
        seen = seen.join(first, column, "left")
        ready = ready & F.coalesce(F.col(earliest) >= F.col("order"), F.lit(True))
    free = F.col("taken").isNull() | F.coalesce(F.col("holder") == F.col("id"), F.lit(False))
    return seen.select("order", "id", "name", ready.alias("ready"), free.alias("free"))


def accepted_names(categories: DataFrame, wishes: DataFrame) -> DataFrame:
    """The adds and edits (``order``, ``id``, ``name``) that get the name they want.

    Decided in rounds of joins: each round settles every change that no earlier
    undecided one can influence, at least the earliest. The number of rounds is
    the longest chain of renames that depend on each other. Each round's result is
    written out, so a round's plan is as small as the first one's.
    """
    spark = categories.sparkSession
    accepted = f"{run_dir(spark, 'category-names')}/accepted"
    names = categories.where(F.col("name").isNotNull()).select("id", "name")
    undecided = wishes.checkpoint()
    undecided.limit(0).write.parquet(accepted)
    while not undecided.isEmpty():
        judged = _judged(undecided, names).checkpoint()
        won = judged.where("ready and free").select("order", "id", "name")
        won.write.mode("append").parquet(accepted)
        renamed = won.where(F.col("id").isNotNull()).groupBy("id").agg(F.max_by("name", "order").alias("new_name"))
        names = (names.join(renamed, "id", "left").select("id", F.coalesce("new_name", "name").alias("name"))
                 .unionByName(renamed.join(names, "id", "left_anti").select("id", F.col("new_name").alias("name")))
                 .unionByName(won.where(F.col("id").isNull()).select("id", "name"))).checkpoint()
        undecided = judged.where(~F.col("ready")).select("order", "id", "name")
    return spark.read.schema(undecided.schema).parquet(accepted)


def check_category_changes(categories: DataFrame, dimension_changes: DataFrame) -> DataFrame:
    """Every distinct category change with its ``order`` and the first ``reason`` to reject it.

    Changes can name only categories of the given table, not ones that the same feed adds.
    """
    details = ["op", "id", "name", "description", "color"]
    changes = (dimension_changes.where(F.col("op").isin(list(CATEGORY_OPS)))
               .select("changed_at", "change_id", *details, "archived").distinct()
               .withColumn("order", F.struct("changed_at", "change_id", *details)))
    known = categories.select("id", F.lit(True).alias("known"))
    adds, toggles = F.col("op") == "add_category", F.col("op") == "archive_category"
    reason = (F.when(~adds & F.col("known").isNull(), "unknown_id")
              .when(~toggles & F.col("name").isNull(), "missing_name").when(toggles & F.col("archived").isNull(), "missing_value"))
    judged = materialise(changes.join(known, "id", "left").withColumn("reason", reason).drop("known"),
                         f"{run_dir(categories.sparkSession, 'category-changes')}/judged")
    wishes = (judged.where(F.col("reason").isNull() & ~toggles)
              .select("order", F.when(~adds, F.col("id")).alias("id"), "name").distinct())
    won = accepted_names(categories, wishes).select("order", F.lit(True).alias("won"))
    lost = F.when(~toggles & F.col("won").isNull(), "name_taken")
    return judged.join(won, "order", "left").withColumn("reason", F.coalesce("reason", lost)).drop("won")


def apply_category_changes(categories: DataFrame, dimension_changes: DataFrame) -> DataFrame:
    """Categories after adds, edits and archive toggles in (changed_at, change_id) order."""
    return changed_categories(categories, check_category_changes(categories, dimension_changes))


def changed_categories(categories: DataFrame, checked: DataFrame) -> DataFrame:
    """The categories after the accepted ones of the checked changes; new ones get the next ids in order."""
    accepted = checked.where(F.col("reason").isNull())
    of = lambda op: accepted.where(F.col("op") == op)
    last_edit = of("update_category").groupBy("id").agg(F.max("order").alias("edit"))
    last_toggle = of("archive_category").groupBy("id").agg(F.max_by("archived", "order").alias("toggled"))
    edited = lambda field: F.when(F.col("edit").isNotNull(), F.col("edit")[field]).otherwise(F.col(field)).alias(field)
    kept = categories.join(last_edit, "id", "left").join(last_toggle, "id", "left").select(
        "id", edited("name"), edited("description"), edited("color"),
        F.coalesce("toggled", "archived").alias("archived"), "created_at")
    added = with_position(of("add_category").select("order"), [F.col("order")]).select(
        (F.lit(high_water_mark(categories)) + F.col("position")).alias("id"), "order.name", "order.description",
        "order.color", F.lit(False).alias("archived"), F.col("order.changed_at").alias("created_at"))
    return kept.unionByName(added)


def apply_priority_updates(priorities: DataFrame, dimension_changes: DataFrame) -> DataFrame:
    """The last update_priority change per id sets description and color (NULL included); name ignored."""
    last = (dimension_changes.where(F.col("op") == "update_priority").groupBy("id")
            .agg(F.max_by(F.struct("description", "color"), change_order()).alias("_last")))
    j = priorities.join(last, "id", "left")
    return j.select("id", "name",
                    F.when(F.col("_last").isNotNull(), F.col("_last.description"))
                    .otherwise(F.col("description")).alias("description"),
                    F.when(F.col("_last").isNotNull(), F.col("_last.color"))
                    .otherwise(F.col("color")).alias("color"),
                    "sort_order", "created_at")


def sla_batches(setting_changes: DataFrame, priorities: DataFrame) -> DataFrame:
    """SLA rows with ``batch_ok``: a batch fails whole on a NULL or negative hour or unknown priority.

    Rows that belong to no batch fail.
    """
    rows = setting_changes.where(F.col("kind") == "sla")
    known = priorities.select(F.col("id").alias("priority_id"), F.lit(True).alias("_known"))
    rows = rows.join(known, "priority_id", "left")
    bad = (F.col("response_time_hours").isNull() | F.col("resolution_time_hours").isNull()
           | (F.col("response_time_hours") < 0) | (F.col("resolution_time_hours") < 0)
           | F.col("_known").isNull())
    flags = rows.groupBy("batch_id").agg(F.max(bad.cast("int")).alias("_bad"))
    return rows.join(flags, "batch_id", "left").withColumn("batch_ok", F.coalesce(F.col("_bad") == 0, F.lit(False))) \
        .drop("_bad", "_known")


def upsert_sla_settings(sla_settings: DataFrame, checked: DataFrame) -> DataFrame:
    """The last accepted row per priority replaces or creates that priority's SLA row."""
    win = (checked.where("batch_ok").groupBy("priority_id")
           .agg(F.max_by(F.struct("response_time_hours", "resolution_time_hours", "changed_at"),
                         change_order()).alias("_w")))
    j = sla_settings.join(win, "priority_id", "full_outer")
    kept = j.where(F.col("id").isNotNull()).select(
        "id", "priority_id",
        F.coalesce(F.col("_w.response_time_hours"), F.col("response_time_hours")).alias("response_time_hours"),
        F.coalesce(F.col("_w.resolution_time_hours"), F.col("resolution_time_hours"))
        .alias("resolution_time_hours"),
        F.coalesce(F.col("_w.changed_at"), F.col("updated_at")).alias("updated_at"))
    base = sla_settings.agg(F.max("id")).first()[0] or 0
    fresh = with_position(j.where(F.col("id").isNull()), [F.col("priority_id").asc()], "_n").select(
        (F.lit(base) + F.col("_n")).alias("id"), "priority_id",
        F.col("_w.response_time_hours").alias("response_time_hours"),
        F.col("_w.resolution_time_hours").alias("resolution_time_hours"),
        F.col("_w.changed_at").alias("updated_at"))
    return kept.unionByName(fresh)


def sla_audit_rows(checked: DataFrame) -> DataFrame:
    """One sla_updated row per accepted batch."""
    return (checked.where("batch_ok").groupBy("batch_id").agg(
        F.max_by("actor_id", change_order()).alias("user_id"),
        F.max("changed_at").alias("timestamp"),
        F.countDistinct("priority_id").alias("_n"))
        .select(F.lit("setting_change").alias("source"), F.col("batch_id").alias("source_id"),
                "user_id", F.lit("sla_updated").alias("action_type"),
                F.lit("sla_settings").alias("resource_type"),
                F.lit(None).cast("long").alias("resource_id"),
                F.concat(F.lit("Updated SLA settings for "), F.col("_n").cast("string"),
                         F.lit(" priorities")).alias("details"), "timestamp"))


def setting_writes(setting_changes: DataFrame) -> DataFrame:
    """The writes of single settings; one without a key does nothing and is not logged."""
    return setting_changes.where((F.col("kind") == "system") & F.col("setting_key").isNotNull())


def upsert_system_settings(system_settings: DataFrame, setting_changes: DataFrame) -> DataFrame:
    """The last write per setting_key replaces the stored row, recording when and by whom."""
    win = setting_writes(setting_changes).groupBy("setting_key").agg(
        F.max_by(F.struct("setting_value", "changed_at", "actor_id"), change_order()).alias("_w"))
    j = system_settings.join(win, "setting_key", "full_outer")
    has = F.col("_w").isNotNull()
    return j.select("setting_key",
                    F.when(has, F.col("_w.setting_value")).otherwise(F.col("setting_value")).alias("setting_value"),
                    F.when(has, F.col("_w.changed_at")).otherwise(F.col("updated_at")).alias("updated_at"),
                    F.when(has, F.col("_w.actor_id")).otherwise(F.col("updated_by")).alias("updated_by"))


def setting_audit_rows(setting_changes: DataFrame) -> DataFrame:
    """One setting_updated row per system write."""
    return setting_writes(setting_changes).select(
        F.lit("setting_change").alias("source"), F.col("change_id").alias("source_id"),
        F.col("actor_id").alias("user_id"), F.lit("setting_updated").alias("action_type"),
        F.lit("system_settings").alias("resource_type"), F.lit(None).cast("long").alias("resource_id"),
        F.concat(F.lit("Updated setting "), F.col("setting_key")).alias("details"), F.col("changed_at").alias("timestamp"))

"""Joins to lookup tables that stay safe under skew and NULL keys.

A lookup first reduces the lookup table to the keys that occur on the fact
side (a distinct over the fact's key column, pre-aggregated per partition,
then a semi-join). When that reduced side is proven small by a bounded count
it is broadcast: the fact side is never shuffled, so a key held by a large
share of the rows (a few dozen agents over all tickets) cannot overload a
reducer. Otherwise the join is a shuffle join on ``(key, salt)``: rows with a
non-NULL key use salt 0, like every lookup row, and rows with a NULL key (for
example every unassigned ticket) get a salt spread over many values that no
lookup row carries, so they match nothing, as a NULL key should, while
spreading over many partitions.

Fixed reference tables (categories, priorities, SLA settings) are broadcast
only after a bounded row count proves them small; beyond the bound the join
falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_KEY_SALTS = 4096
DIMENSION_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = DIMENSION_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` as it is.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    even when the table turns out to be large.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_lookup(left: DataFrame, key: str, right: DataFrame, right_key: str,
                columns: dict[str, str], salt_by: list[str] | None = None,
                max_broadcast_rows: int = DIMENSION_MAX_ROWS, found: str | None = None,
                few_keys: bool = True, keys_from: DataFrame | None = None) -> DataFrame:
    """Left-join ``right``'s ``columns`` (source -> output name) onto ``left`` by key.

    ``right_key`` must be unique in ``right``. NULL keys match nothing. With
    ``found``, a boolean column of that name tells whether the key matched.
    ``few_keys`` says the fact side uses few distinct keys (agents, staff), so
    the reduced lookup is worth counting for a broadcast; for keys that cover
    most of a growing table (customers) the count is skipped and the join goes
    straight to the shuffle path (which Spark still broadcasts by its own size
    estimate while the table is small). ``keys_from`` is a cheaper frame with
    the same key values as ``left`` (for example the raw feed before
    de-duplication) from which the used keys are collected.
    """
    used = (keys_from if keys_from is not None else left).select(F.col(key).alias("_lk_used")).where(F.col("_lk_used").isNotNull()).distinct()
    side = right.where(F.col(right_key).isNotNull()).join(
        used, F.col(right_key) == F.col("_lk_used"), "left_semi").select(
        F.col(right_key).alias("_lk_rk"), *[F.col(src).alias(dst) for src, dst in columns.items()],
        *([F.lit(True).alias(found)] if found else []))
    if not few_keys:
        side = right.where(F.col(right_key).isNotNull()).select(
            F.col(right_key).alias("_lk_rk"), *[F.col(src).alias(dst) for src, dst in columns.items()],
            *([F.lit(True).alias(found)] if found else []))
    elif side.limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        small = F.broadcast(side)
        return left.join(small, left[key] == small["_lk_rk"], "left").drop("_lk_rk")
    basis = [F.col(c) for c in (salt_by or left.columns)]
    salt = F.when(F.col(key).isNull(), F.lit(1) + F.pmod(F.xxhash64(*basis), F.lit(NULL_KEY_SALTS))) \
        .otherwise(F.lit(0)).cast("int")
    tagged = left.withColumn("_lk_jk", F.struct(F.col(key).alias("k"), salt.alias("s")))
    salted = side.select(F.struct(F.col("_lk_rk").alias("k"), F.lit(0).alias("s")).alias("_lk_rjk"),
                         *columns.values(), *([found] if found else []))
    return tagged.join(salted, tagged["_lk_jk"] == salted["_lk_rjk"], "left").drop("_lk_jk", "_lk_rjk")


def key_exists(df: DataFrame, key: str, lookup: DataFrame, lookup_key: str,
               flag: str, salt_by: list[str] | None = None, few_keys: bool = True,
               keys_from: DataFrame | None = None) -> DataFrame:
    """Add boolean ``flag``: the key is not NULL and occurs in ``lookup``."""
    side = lookup.select(F.col(lookup_key).alias("_ke")).where(F.col("_ke").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))
    return left_lookup(df, key, side, "_ke", {flag: flag}, salt_by, few_keys=few_keys,
                       keys_from=keys_from) \
        .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def null_safe_in(col: Column, values: list) -> Column:
    """``col`` is among ``values``, where a listed None matches NULL; empty list matches nothing."""
    concrete = [v for v in values if v is not None]
    cond = F.lit(False)
    if concrete:
        cond = col.isin(concrete)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return F.coalesce(cond, F.lit(False))

"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: ``rows_before``, ``added``, ``removed``, ``changed``, ``rows_after``; the first column is the key.

    Only keys and a digest of the other columns are shuffled. A NULL equals a NULL.
    """
    key, *others = old.columns

    def version(rows: DataFrame, is_new: bool) -> DataFrame:
        digest = F.sha2(F.to_json(F.struct(*[F.col(c).cast("string") for c in others]), {"ignoreNullFields": "false"}), 256)
        return rows.select(F.col(key).alias("key"), F.unhex(digest).alias("digest"), F.lit(is_new).alias("is_new"))

    keys = version(old, False).unionByName(version(new, True)).groupBy("key").agg(
        F.count_if(~F.col("is_new")).alias("before"), F.count_if("is_new").alias("after"),
        F.min("digest").alias("least"), F.max("digest").alias("greatest"))
    was, stays = F.col("before") > 0, F.col("after") > 0
    figure = lambda value, name: F.coalesce(value, F.lit(0)).cast("long").alias(name)
    return keys.agg(figure(F.sum("before"), "rows_before"), figure(F.count_if(~was & stays), "added"),
                    figure(F.count_if(was & ~stays), "removed"),
                    figure(F.count_if(was & stays & (F.col("least") != F.col("greatest"))), "changed"),
                    figure(F.sum("after"), "rows_after"))

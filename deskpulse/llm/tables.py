"""Reading the text tables and keeping intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import run_dir
from deskpulse.sources.tables import materialise


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder in shared storage and read it back.

    What follows then starts from files that every executor can reach, so a
    lost executor costs only its own tasks.
    """
    return materialise(df, f"{run_dir(df.sparkSession, job)}/{job}")


def smaller_side(df: DataFrame, values: int, values_allowed: int = 2_000_000) -> DataFrame:
    """``df`` marked for a broadcast if it holds few enough values, else for a shuffled hash join.

    ``values`` is the counted number of ids or positions in ``df``, each at most
    a few dozen bytes, so a broadcast table stays within some tens of megabytes.
    Either way the large side is not sorted.
    """
    return F.broadcast(df) if values <= values_allowed else df.hint("shuffle_hash")

"""Published table sets: many tables that readers see change together.

A run writes all tables of a set into a folder of its own. Readers do not know that
folder until its name is added to the list of published sets, as the run's last step.
A run that stops earlier leaves them with the set before it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

PUBLISHED = "published_at timestamp_ntz, tables_dir string"


def publish(spark: SparkSession, published_dir: str, tables_dir: str) -> None:
    """Make ``tables_dir`` the current set; this adds one file with one row."""
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    (spark.createDataFrame([(now, tables_dir)], PUBLISHED).coalesce(1)
     .write.mode("append").parquet(f"{published_dir.rstrip('/')}/published"))


def current_tables_dir(spark: SparkSession, published_dir: str) -> str | None:
    """The folder of the set published last, or None if there is none yet."""
    try:
        sets = spark.read.schema(PUBLISHED).parquet(f"{published_dir.rstrip('/')}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return sets.agg(F.max_by("tables_dir", F.struct("published_at", "tables_dir"))).first()[0]

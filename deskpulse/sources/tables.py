"""Read the help-desk tables with their declared schemas.

A table folder holds one ``<name>.parquet`` (file or directory) per table.
CSV and JSON copies can be read with the same schemas through ``fmt``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.schemas import TABLE_SCHEMAS
from deskpulse.session import pin_utc


def read_table(spark: SparkSession, tables_dir: str, name: str,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema (never an inferred one)."""
    schema = TABLE_SCHEMAS[name]
    path = f"{tables_dir.rstrip('/')}/{name}.{fmt}"
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return reader.option("header", True).option("multiLine", True).option(
            "escape", '"').csv(path)
    if fmt == "json":
        return reader.json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def typed_users(users: DataFrame) -> DataFrame:
    """Users as stored, except that accounts stored without a status are 'active'.

    Older account files have no status column at all; reading them with the
    declared schema gives NULL there, which this also turns into 'active'.
    """
    return users.withColumn("status", F.coalesce(F.col("status"), F.lit("active")))


class DeskTables:
    """Lazily read tables of one folder; each is read at most once per object."""

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet"):
        pin_utc(spark)
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name, self.fmt)

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("tickets")

    @cached_property
    def users(self) -> DataFrame:
        return typed_users(self.table("users"))

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def priorities(self) -> DataFrame:
        return self.table("priorities")

    @cached_property
    def sla_settings(self) -> DataFrame:
        return self.table("sla_settings")

    @cached_property
    def system_settings(self) -> DataFrame:
        return self.table("system_settings")

    @cached_property
    def activity_logs(self) -> DataFrame:
        return self.table("activity_logs")

    @cached_property
    def ticket_changes(self) -> DataFrame:
        return self.table("ticket_changes")

    @cached_property
    def new_tickets(self) -> DataFrame:
        return self.table("new_tickets")

    @cached_property
    def user_changes(self) -> DataFrame:
        return self.table("user_changes")

    @cached_property
    def dimension_changes(self) -> DataFrame:
        return self.table("dimension_changes")

    @cached_property
    def setting_changes(self) -> DataFrame:
        return self.table("setting_changes")


def load_tables(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DeskTables:
    return DeskTables(spark, tables_dir, fmt)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return it read back with the same schema.

    Used to cut long lineages at a written table in the shared scratch area;
    the explicit schema keeps an empty result readable.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_appended(t: DeskTables, name: str, rows: DataFrame, path: str) -> None:
    """Write a new version of a table at ``path``: the table as it is plus ``rows``.

    Only the new rows are written. A version is a list of the folders that hold its rows.
    """
    rows.select(*TABLE_SCHEMAS[name].fieldNames()).write.mode("errorifexists").parquet(f"{path}/added")
    folders = [(f"{t.tables_dir.rstrip('/')}/{name}.parquet",), (f"{path}/added",)]
    t.spark.createDataFrame(folders, "folder string").coalesce(1).write.mode("errorifexists").parquet(f"{path}/folders")


def read_appended(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a table version written by :func:`write_appended`."""
    folders = [row.folder for row in spark.read.parquet(f"{path}/folders").collect()]
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(*folders)

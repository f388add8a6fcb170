"""Report exports: CSV with a header, JSON Lines with NULLs kept, and named dataset bundles.

Both text formats are written so that reading them back with the same
schema gives the same rows: outer spaces are not trimmed, empty strings stay
apart from NULL, line breaks are quoted, and timestamps keep microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TS_FORMAT,
    "timestampFormat": TS_FORMAT,
}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "mode": "FAILFAST"}
JSON_OPTIONS = {"ignoreNullFields": "false", "encoding": "UTF-8", "timestampNTZFormat": TS_FORMAT,
                "timestampFormat": TS_FORMAT}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back; NULL and '' stay apart.

    A quoted empty field comes back as a marker, new for each read so that no
    stored text can equal it, and an unquoted empty field as NULL. The marker
    is then turned into the empty string.
    """
    marker = uuid.uuid4().hex
    df = spark.read.schema(schema).options(**CSV_READ_OPTIONS, emptyValue=marker).csv(path)
    text = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(F.col(c) == F.lit(marker), F.lit("")).otherwise(F.col(c))
                           for c in text})


def write_json(df: DataFrame, path: str) -> None:
    df.write.options(**JSON_OPTIONS).mode("errorifexists").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("mode", "FAILFAST").json(path)


MANIFEST_SCHEMA = StructType([StructField("dataset", StringType(), False),
                              StructField("rows", LongType(), False)])


def write_bundle(spark: SparkSession, datasets: dict[str, DataFrame], root: str,
                 fmt: str = "parquet") -> DataFrame:
    """Write each non-empty dataset under ``root/<name>``; return the manifest (dataset, rows).

    Empty datasets are neither written nor listed.
    """
    manifest = []
    for name, df in datasets.items():
        if df.isEmpty():
            continue
        path = f"{root}/{name}"
        if fmt == "csv":
            write_csv(df, path)
            rows = read_csv(spark, path, df.schema).count()
        else:
            df.write.mode("errorifexists").format(fmt).save(path)
            rows = spark.read.format(fmt).load(path).count()
        manifest.append((name, rows))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)

"""Query vectors against all vectors, as a grid of bounded tiles.

Vectors are dealt by hash into slices and queries into groups; each pair of a slice
and a group is one tile, small enough for a task. A tile returns its own best
rows for each query, so what is merged afterwards is a few rows for each query and slice.
The larger the tiles, the fewer copies of each vector are sent, so a tile holds as many vectors as memory allows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

TILE_VALUES = 1 << 20  # components of either side of a tile, 8 MB in double precision
LEAST_ROWS = 1024      # rows of a slice when a small table is spread over all cores


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows whose components are all finite and not NULL.

    Single-precision vectors stay so, which halves what is moved; others become double.
    """
    values = F.col(vector_column)
    if vectors.schema[vector_column].dataType != ArrayType(FloatType()):
        values = values.cast("array<double>")
    fits = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return (vectors.select(F.col(id_column).cast("long").alias("vec_id"), values.alias("vector"))
            .where(F.col("vec_id").isNotNull() & fits & (F.size("vector") > 0)))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A list column of equal lengths as a matrix; single precision becomes double."""
    lists = column.combine_chunks()
    values = lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    return values.astype(np.float64) if values.dtype == np.float32 else values


def best_of_tiles(vectors: DataFrame, is_query: Column, k: int, score_type: str,
                  tile: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], list[tuple]]) -> DataFrame:
    """The ``k`` best rows of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``tile(query_ids, queries, ids, rows, k)`` lists (query_id, vec_id, score)
    with up to ``k`` rows for each query, never the query itself. Equal scores
    rank by the smaller ``vec_id``. Vectors meet only vectors of their own length.
    """
    queries = vectors.where(is_query)
    total = vectors.agg(F.count(F.lit(1)).alias("rows"), F.count_if(is_query).alias("queries"),
                        F.max(F.size("vector")).alias("dims")).first()
    tile_rows = max(1, TILE_VALUES // (total.dims or 1))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    slices = max(total.rows // tile_rows, min(2 * cores, total.rows // LEAST_ROWS)) + 1
    groups = total.queries // tile_rows + 1
    length = F.size("vector").alias("dims")
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt_rows = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int").alias("slice"),
                                numbers(groups).alias("group"), length, "vec_id", "vector")
    dealt_queries = queries.select(numbers(slices).alias("slice"),
                                   F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"),
                                   length, "vec_id", "vector")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()),
                        ("score", pa.int64() if score_type == "long" else pa.float64())])

    def run(wanted: pa.Table, rows: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(wanted) and len(rows):
            found = tile(wanted["vec_id"].to_numpy(), matrix(wanted["vector"]),
                         rows["vec_id"].to_numpy(), matrix(rows["vector"]), k)
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)

    keys = ("slice", "group", "dims")
    partial = dealt_queries.groupBy(*keys).cogroup(dealt_rows.groupBy(*keys)).applyInArrow(
        run, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))

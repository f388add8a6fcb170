"""Nearest neighbours by inner product through a block matrix join.

Every vector is rounded to int8 with a scale of its own. The product of two
blocks of int8 codes gives all inner products of a tile within a known bound,
so only pairs that may still be among the best are computed again on the
original values in double precision; a heap for each query keeps the best of them. No true neighbour is lost.

Defined results: NULL and zero vectors, and vectors with a NULL or non-finite
component, take no part. Equal scores rank by the smaller id. With fewer
candidates than asked for, all are returned. An empty table gives no rows.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read
from deskpulse.llm.vector_tiles import best_of_tiles, usable

NEIGHBOURS = 20
QUERY_SHARE = 20   # every row whose id is divisible by this is a query
PRODUCTS = 1 << 21  # inner products held at once
LEVELS = 127
SMALLEST = 1e-300  # products below it may be rounded away, so they count as undecided


def int8_codes(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, scale and sum of absolute codes of each row: ``rows`` is within half a scale of codes * scale."""
    scale = np.maximum(np.abs(rows).max(axis=1) / LEVELS, np.nextafter(0.0, 1.0))
    codes = np.rint(rows / scale[:, None])
    return codes, scale, np.abs(codes).sum(axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                    k: int) -> list[tuple]:
    dims = rows.shape[1]
    # Sums of int8 products are whole numbers, exact in float32 up to 2 ** 24.
    exact = np.float32 if dims * LEVELS ** 2 < 1 << 24 else np.float64
    codes, scale, weight = int8_codes(rows)
    codes = codes.astype(exact).T.copy()
    found, at_once = [], max(1, PRODUCTS // len(ids))
    for first in range(0, len(queries), at_once):
        strip, strip_ids = queries[first:first + at_once], query_ids[first:first + at_once]
        q_codes, q_scale, q_weight = int8_codes(strip)
        unit = q_scale[:, None] * scale
        middle = (q_codes.astype(exact) @ codes) * unit
        bound = unit * (0.5 * (q_weight[:, None] + weight) + 0.25 * dims) * (1 + 1e-9) + SMALLEST
        own = strip_ids[:, None] == ids
        lower = np.where(own, -np.inf, middle - bound)
        if len(ids) > k:
            needed = np.partition(lower, len(ids) - k, axis=1)[:, len(ids) - k]
        else:
            needed = np.full(len(strip), -np.inf)
        q, r = np.nonzero((middle + bound >= needed[:, None]) & ~own)
        scores = np.einsum("ij,ij->i", strip[q], rows[r])
        edges = np.searchsorted(q, np.arange(len(strip) + 1))
        for i, query_id in enumerate(strip_ids.tolist()):
            part = slice(edges[i], edges[i + 1])
            best = heapq.nsmallest(k, zip((-scores[part]).tolist(), ids[r[part]].tolist()))
            found += [(query_id, vec_id, -score) for score, vec_id in best]
    return found


def nearest(vectors: DataFrame, k: int = NEIGHBOURS, query_share: int = QUERY_SHARE,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    known = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    return best_of_tiles(known, F.col("vec_id") % query_share == 0, k, "double", nearest_in_tile)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding."""
    return nearest(read(spark, tables_dir, "embeddings"))

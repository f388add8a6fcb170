"""Exact top-k search on a bit-sliced index.

Components become whole numbers, and each bit of each component is a bitmap
over the rows. A query's weighted sum is added up with bitmap arithmetic
(carry-save adders) on the leading bits. The top rows are then picked from the most significant
slice of the sum downwards. Rows near the boundary, which the dropped bits
might still lift, are settled by their exact integer inner product.

Defined results: NULL or empty vectors, and vectors with a NULL or non-finite component,
take no part. Vectors with a component of 2 ** 18 or more stay out of the index and are scored
one by one; a score that does not fit 64 bits counts as the nearest number that does. Equal
scores rank by the smaller id. An empty table gives no rows.
"""

from __future__ import annotations

import heapq
import math
import operator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read
from deskpulse.llm.vector_tiles import best_of_tiles, usable

BEST = 5
QUERY_SHARE = 50
STEPS = 256        # a component x is indexed as floor(STEPS * x)
KEPT_BITS = 8      # leading bits that have a slice each
LARGEST = 2.0 ** 18  # component in the index
LIMIT = (1 << 63) - 1


def bitmaps(values: np.ndarray, bits: int) -> np.ndarray:
    """``[bit][column]``: which rows of a matrix of unsigned numbers have that bit, 64 rows to a word."""
    rows = -(-len(values) // 64) * 64
    padded = np.zeros((values.shape[1], rows), dtype=np.int64)
    padded[:, :len(values)] = values.T
    return np.stack([np.packbits((padded >> bit & 1).astype(bool), axis=1, bitorder="little").view(np.uint64)
                     for bit in range(bits)])


def add_up(columns: list[list[np.ndarray]]) -> np.ndarray:
    """Slices of the sum of many bitmaps; ``columns[p]`` holds stacks of bitmaps worth 2 ** p each."""
    total, place = [], 0
    while place < len(columns):
        stack = np.concatenate(columns[place])
        while len(stack) > 1:
            if len(stack) == 2:
                a, b = stack
                carries, stack = (a & b)[None], (a ^ b)[None]
            else:
                thirds = len(stack) // 3
                a, b, c = stack[:thirds], stack[thirds:2 * thirds], stack[2 * thirds:3 * thirds]
                either = a ^ b
                carries = a & b | either & c
                stack = np.concatenate([either ^ c, stack[3 * thirds:]])
            if place + 1 == len(columns):
                columns.append([])
            columns[place + 1].append(carries)
        total.append(stack[0])
        place += 1
    return np.stack(total)


def kth_largest(total: np.ndarray, rows: np.ndarray, k: int) -> int:
    """The ``k``-th largest sum among ``rows``, read from the top slice downwards."""
    value, tied, above = 0, rows, 0
    for place in range(len(total) - 1, -1, -1):
        with_bit = tied & total[place]
        count = int(np.bitwise_count(with_bit).sum())
        if above + count >= k:
            tied, value = with_bit, value | 1 << place
        else:
            above, tied = above + count, tied & ~total[place]
    return value


def at_least(total: np.ndarray, rows: np.ndarray, value: int) -> np.ndarray:
    """Bitmap of the ``rows`` whose sum is ``value`` or more."""
    more, tied = np.zeros_like(rows), rows
    for place in range(len(total) - 1, -1, -1):
        if value >> place & 1:
            tied = tied & total[place]
        else:
            more, tied = more | tied & total[place], tied & ~total[place]
    return more | tied


def whole(vector: np.ndarray) -> list[int]:
    """floor(STEPS * x) of each component, however large; doubles beyond 2 ** 53 have no fraction."""
    return [math.floor(x) * STEPS if abs(x) >= 2 ** 53 else math.floor(x * STEPS) for x in vector.tolist()]


def top_one_by_one(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple]:
    """The best rows of each query by unbounded arithmetic."""
    known, found = [(i, whole(row)) for i, row in zip(ids.tolist(), rows)], []
    for query_id, query in zip(query_ids.tolist(), map(whole, queries)):
        scores = ((max(-LIMIT - 1, min(LIMIT, sum(map(operator.mul, query, row)))), i) for i, row in known if i != query_id)
        found += [(query_id, i, score) for score, i in heapq.nsmallest(k, scores, key=lambda s: (-s[0], s[1]))]
    return found


def top_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                k: int) -> list[tuple]:
    """Up to ``k`` rows for each query from the index, and as many from the vectors outside it."""
    fit, fit_queries = np.abs(rows).max(axis=1) < LARGEST, np.abs(queries).max(axis=1) < LARGEST
    found = top_one_by_one(query_ids[~fit_queries], queries[~fit_queries], ids, rows, k)
    query_ids, queries = query_ids[fit_queries], queries[fit_queries]
    found += top_one_by_one(query_ids, queries, ids[~fit], rows[~fit], k)
    return found + (top_by_slices(query_ids, queries, ids[fit], rows[fit], k) if len(query_ids) and fit.any() else [])


def top_by_slices(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                  k: int) -> list[tuple]:
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], np.floor(rows[order] * STEPS).astype(np.int64)
    weights = np.floor(queries * STEPS).astype(np.int64)
    shift = rows.min()
    bits = int(rows.max() - shift).bit_length() or 1
    dropped = max(0, bits - KEPT_BITS)
    leading = bitmaps(rows - shift >> dropped, bits - dropped)
    everyone = bitmaps(np.ones((len(rows), 1), dtype=np.int64), 1)[0, 0]
    found = []
    for query_id, weight in zip(query_ids.tolist(), weights):
        size = np.abs(weight)
        # A negative weight counts the complement of its component instead.
        slices = np.where((weight < 0)[:, None], ~leading, leading)
        columns: list[list[np.ndarray]] = [[everyone[None] & 0] for _ in range(int(size.max()).bit_length() + len(slices))]
        for bit in range(int(size.max()).bit_length()):
            chosen = np.flatnonzero(size >> bit & 1)
            for place, stack in enumerate(slices):
                columns[bit + place].append(stack[chosen])
        total = add_up(columns)
        wanted = k + int((ids == query_id).sum())
        candidates = everyone
        if len(ids) > wanted:
            # The dropped bits of a row add less than one unit of each weight.
            candidates = at_least(total, everyone, max(0, kth_largest(total, everyone, wanted) - int(size.sum())))
        near = np.flatnonzero(np.unpackbits(candidates.view(np.uint8), bitorder="little")[:len(ids)])
        near = near[ids[near] != query_id]
        scores = rows[near] @ weight
        best = np.argsort(-scores, kind="stable")[:k]  # rows stand in order of id
        found += zip([query_id] * len(best), ids[near[best]].tolist(), scores[best].tolist())
    return found


def top_scores(vectors: DataFrame, k: int = BEST, query_share: int = QUERY_SHARE,
               id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    return best_of_tiles(usable(vectors, id_column, vector_column),
                         F.col("vec_id") % query_share == 0, k, "long", top_in_tile)


def top_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th embedding."""
    return top_scores(read(spark, tables_dir, "embeddings"))

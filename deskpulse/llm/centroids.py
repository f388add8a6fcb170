"""K-means on whole numbers, with bounds that survive many rounds.

Every vector remembers its distance to each centroid and the round in which it
was taken. All earlier centroids are kept, so a stored distance is loosened by
how far that centroid lies from where it was then: the norm of its total
displacement, not the sum of its steps. A centroid that cannot be nearest by
this bound is skipped; the others are measured exactly. Bounds taken in an old
round stay usable as they are, so the vectors are written again only after a
round in which too many bounds failed.

Defined results: vectors that are NULL, of another length, or hold a NULL or non-finite
component are left out. Components beyond 2 ** 27 in magnitude after scaling count as
2 ** 27, so that distances fit 64 bits. Repeated rows are separate vectors. With fewer
vectors than clusters, each starts one. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored
from deskpulse.llm.vector_tiles import matrix, usable

CLUSTERS = 8
ROUNDS = 10
DIMENSIONS = 64
STEPS = 1024           # a component x counts as floor(STEPS * x)
SEED = 3
LARGEST = 1 << 27
REFRESH_SHARE = 0.25   # of all distances; beyond it the bounds are taken anew

BOUNDED = "vec_id long, vector array<int>, cluster int, taken int, distances array<double>"


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS, steps: int = STEPS,
                  id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, the components as whole numbers."""
    whole = lambda x: F.floor(F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x.cast("double") * steps))).cast("int")
    return (usable(vectors, id_column, vector_column).where(F.size("vector") == dimensions)
            .select("vec_id", F.transform("vector", whole).alias("vector")))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose seeded digests are smallest: a fixed random choice."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(digest, "vec_id", "vector").limit(clusters).collect()
    return np.array([row.vector for row in chosen], dtype=np.int64)


def squared(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of paired rows."""
    gap = rows - centroids
    return np.einsum("ij,ij->i", gap, gap)


class Bounds:
    """Exact nearest centroids of a block of vectors, measuring only what the bounds leave open."""

    def __init__(self, history: list[np.ndarray]):
        self.now = history[-1]
        moves = [np.sqrt(((self.now - then).astype(np.float64) ** 2).sum(axis=1)) for then in history]
        self.moved = np.stack(moves)  # [round][centroid]: total displacement since that round

    def nearest(self, rows: np.ndarray, cluster: np.ndarray, taken: np.ndarray,
                distances: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Cluster and squared distance of each row, and how many distances were measured."""
        best, cluster = squared(rows, self.now[cluster]), cluster.copy()
        # The margin covers rounding, so a centroid at an equal distance is always measured.
        least = distances * (1 - 1e-12) - self.moved[taken] * (1 + 1e-12) - 1e-6
        open_pairs = least <= np.sqrt(best.astype(np.float64))[:, None]
        open_pairs[np.arange(len(rows)), cluster] = False
        for j in range(len(self.now)):
            i = np.flatnonzero(open_pairs[:, j])
            found = squared(rows[i], self.now[j])
            closer = (found < best[i]) | ((found == best[i]) & (j < cluster[i]))
            best[i[closer]], cluster[i[closer]] = found[closer], j
        return cluster, best, int(open_pairs.sum()) + len(rows)


def columns_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, clusters, rounds and distances of a batch of bounded rows."""
    table = pa.table(batch)
    return (matrix(table["vector"]).astype(np.int64), table["cluster"].to_numpy(), table["taken"].to_numpy(),
            matrix(table["distances"]))


def with_bounds(vectors: DataFrame, centroids: np.ndarray, taken: int) -> DataFrame:
    """Measure every vector against every centroid and write the distances beside it."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = matrix(pa.table(batch)["vector"]).astype(np.int64)
            exact = np.stack([squared(rows, centroid) for centroid in centroids], axis=1)
            offsets = pa.array(np.arange(len(rows) + 1) * len(centroids), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(exact.argmin(axis=1), pa.int32()),
                 pa.array(np.full(len(rows), taken), pa.int32()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.sqrt(exact.astype(np.float64)).ravel()))],
                ["vec_id", "vector", "cluster", "taken", "distances"])

    return stored(vectors.select("vec_id", "vector").mapInArrow(measure, BOUNDED), "bounded-vectors")


def cluster_sums(bounded: DataFrame, history: list[np.ndarray]) -> tuple[dict[int, tuple[int, list[int]]], int]:
    """Size and component sums of each cluster under the latest centroids, and how many distances that took.

    Each task adds up its own vectors, so one row for each cluster and task is shuffled.
    """
    clusters, dimensions = history[-1].shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        sums, sizes, measured = np.zeros((clusters, dimensions), np.int64), np.zeros(clusters, np.int64), 0
        for batch in batches:
            rows, *state = columns_of(batch)
            cluster, _, tried = bounds.nearest(rows, *state)
            measured += tried
            sizes += np.bincount(cluster, minlength=clusters)
            for j in np.unique(cluster):
                sums[j] += rows[cluster == j].sum(axis=0)
        spent = np.zeros(clusters, np.int64)
        spent[0] = measured
        offsets = pa.array(np.arange(clusters + 1) * dimensions, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(clusters), pa.int32()), pa.array(sizes), pa.array(spent),
             pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))], ["cluster", "size", "measured", "sums"])

    parts = bounded.mapInArrow(add_up, "cluster int, size long, measured long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.sum("measured").alias("measured"),
                                          F.array(*[F.sum(F.col("sums")[i]) for i in range(dimensions)]).alias("sums"))
    found = totals.collect()
    return {row.cluster: (row.size, row.sums) for row in found}, sum(row.measured for row in found)


def fitted(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
           seed: int = SEED) -> tuple[DataFrame, list[np.ndarray]]:
    """The bounded vectors and the centroids of every round, the last ones final."""
    history = [first_centroids(vectors, clusters, seed)]
    bounded = with_bounds(vectors, history[0], 0)
    for number in range(rounds):
        totals, measured = cluster_sums(bounded, history)
        moved = history[-1].copy()
        for j, (size, sums) in totals.items():
            if size:
                moved[j] = [total // size for total in sums]
        history.append(moved)
        everything = len(moved) * sum(size for size, _ in totals.values())
        if measured > REFRESH_SHARE * everything and number + 1 < rounds:
            bounded = with_bounds(bounded, moved, number + 1)
    return bounded, history


def assigned(bounded: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``cluster`` and the exact squared ``distance`` to the latest centroids."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = Bounds(history)
        for batch in batches:
            cluster, distance, _ = bounds.nearest(*columns_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return bounded.mapInArrow(place, "vec_id long, cluster int, distance long")


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Each vector's cluster and distance, with the inertia of its cluster and of all, and the ``centroid``."""
    vectors = stored(vectors, "whole-vectors")
    if vectors.isEmpty():
        return vectors.sparkSession.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
    bounded, history = fitted(vectors, clusters, rounds, seed)
    placed = stored(assigned(bounded, history), "assigned-vectors")
    inertia = {row.cluster: row.inertia for row in
               placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(j, inertia.get(j, 0), sum(inertia.values()), centroid.tolist()) for j, centroid in enumerate(history[-1])],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of all embeddings, each named by a digest of its centroid."""
    components = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clustered(whole_vectors(read(spark, tables_dir, "embeddings"))).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256"))

"""Clusters against a plain k-means that measures every distance, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from deskpulse.llm import centroids
from deskpulse.llm.centroids import clustered, whole_vectors


def plain_kmeans(rows: dict[int, list[int]], clusters: int, rounds: int, seed: int):
    ids = sorted(rows)
    values = np.array([rows[i] for i in ids], dtype=object)
    order = sorted(ids, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    now = [rows[i] for i in order[:clusters]]
    distances = lambda: np.array([[sum((x - y) ** 2 for x, y in zip(v, c)) for c in now] for v in values], dtype=object)
    for _ in range(rounds):
        nearest = distances().argmin(axis=1)
        for j in range(len(now)):
            own = values[nearest == j]
            if len(own):
                now[j] = [int(sum(column)) // len(own) for column in own.T]
    final = distances()
    return {i: (int(row.argmin()), int(row.min())) for i, row in zip(ids, final)}, now


@pytest.mark.parametrize("refresh", [0.0, 0.25, 2.0])
def test_clusters_match_plain_kmeans(spark, monkeypatch, refresh):
    """Many equal distances, repeated vectors and far outliers; bounds taken anew always, sometimes and never."""
    monkeypatch.setattr(centroids, "REFRESH_SHARE", refresh)
    pick = np.random.default_rng(5)
    rows = {i: (pick.integers(-3, 4, 4) + 6 * (i % 3)).tolist() for i in range(400)}
    rows |= {500 + i: rows[7] for i in range(60)} | {900: [1 << 27] * 4}
    frame = spark.createDataFrame([(i, [x / 4 for x in v]) for i, v in rows.items()], "vec_id long, embedding array<double>")
    got = clustered(whole_vectors(frame.repartition(3), 4, 4), 5, 7, 3).collect()
    want, final = plain_kmeans(rows, 5, 7, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == want
    for r in got:
        assert r.centroid == final[r.cluster]
        assert r.cluster_inertia == sum(d for j, d in want.values() if j == r.cluster)
        assert r.inertia == sum(d for _, d in want.values())


def test_odd_vectors_are_left_out(spark):
    rows = [(1, [0.5, 1.0], 1), (1, [0.5, 1.0], 2), (2, None, 1), (3, [1.0], 1), (4, [1.0, None], 1), (5, [float("nan"), 1.0], 1),
            (6, [float("inf"), 1.0], 1), (7, [1e300, -1e300], 1), (None, [1.0, 1.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance long")
    got = clustered(whole_vectors(frame, 2)).collect()
    assert sorted(r.vec_id for r in got) == [1, 1, 7]
    assert all(r.distance == 0 for r in got)
    assert clustered(whole_vectors(frame.limit(0), 2)).count() == 0

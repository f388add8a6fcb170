"""Secrets, shards, mixes and quality scores against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import pytest

from deskpulse.llm import mixing, quality, secret_ledger, sharding

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def spans_of(text: str) -> list[tuple[int, int, str, int]]:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_secret_spans_match_plain_patterns(spark, folder, documents):
    for r in secret_ledger.secret_findings(spark, folder).collect():
        want = spans_of(documents[r.doc_id].text or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[2] == kind for s in want) for kind in ("assign", "access", "hex")]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def test_shards_have_near_equal_bytes(spark, folder, documents):
    rows = sharding.balanced_shards(spark, folder).toPandas()
    assert sorted(rows.doc_id) == sorted(documents)
    size = {i: len((d.text or "").encode()) + 1 for i, d in documents.items()}
    assert dict(zip(rows.doc_id, rows["size"])) == size
    assert dict(zip(rows.doc_id, rows.text_crc32)) == {i: zlib.crc32((d.text or "").encode()) for i, d in documents.items()}
    loads = rows.groupby("shard")["size"].sum()
    assert len(loads) == 8 and loads.max() - loads.min() <= 0.01 * loads.mean()


def test_mix_meets_targets_worked_out_apart(spark, folder, documents):
    """Shares by weight 1, 2, 3 in order of the sources; what exceeds three readings goes to the others, round by round."""
    words = {i: len(re.findall(r"[^\x20\x09-\x0D]+", d.text or "")) for i, d in documents.items()}
    sizes: dict = {}
    for i, d in documents.items():
        sizes[d.source] = sizes.get(d.source, 0) + words[i]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    target = {s: 0.0 for s in order}
    left = float(sum(sizes.values()))
    while left > 1e-6:  # pour out what is left by weight; full sources take no more
        free = [s for s in order if target[s] < 3 * sizes[s] - 1e-9]
        share = left / sum(weight[s] for s in free)
        step = min([share, *((3 * sizes[s] - target[s]) / weight[s] for s in free)])
        for s in free:
            target[s] += step * weight[s]
        left -= step * sum(weight[s] for s in free)
    rows = mixing.mixed_sources(spark, folder).toPandas()
    assert dict(zip(rows.doc_id, rows["size"])) == words
    for source in order:
        own = rows[rows.source.isna() if source is None else rows.source == source]
        assert own.target.sub(target[source]).abs().max() < 1e-3
        assert abs(own.taken.sum() - target[source]) <= 1 and (own.taken <= 3 * own["size"]).all()


def test_quality_scores_rank_held_out_documents(spark, folder, documents):
    known = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.quality_scores(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(documents)
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)
    high, low = ([r.score for r in rows if r.held_out and known.get(r.doc_id) == label] for label in (1, 0))
    assert sum(h > s for h in high for s in low) > 0.98 * len(high) * len(low)

"""Corpus operators against brute-force versions on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

from deskpulse.llm import (
    bit_sliced,
    block_search,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    secret_ledger,
    sharding,
    toxicity,
    vector_tiles,
)
from deskpulse.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, high long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words with copies, edited copies, a shared passage, odd white space and made-up secrets."""
    pick = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    base, passage = text(300), text(60)
    texts: list[str | None] = [None, "", " \n\t", "one", "one two", "a  b\n c ", base, base]
    for edits in (3, 8, 14, 20, 26):
        changed = base.split(" ")
        for place in pick.sample(range(300), edits):
            changed[place] = pick.choice(words)
        texts.append(" ".join(changed))
    texts += [f"{text(20)} {passage} {text(n)}" for n in (5, 40, 80)]
    # Credentials below are made up for the test.
    texts += [text(9) + ' é password = "hunter22hunter" token: token:abcdefgh', "AKIA" + "Q" * 16 + " " + "0a" * 15,
              text(3000), "<|endoftext|> x", *[text(pick.randint(1, 200)) for _ in range(30)]]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", (None, "b", "a")[i % 3], len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=6).round(2)]) for i in range(300)]
    rows += [(300 + i, rows[20][1]) for i in range(30)]
    odd = [(400, None), (420, [0.0] * 6), (440, [None] * 6), (460, [float("nan")] * 6), (480, [])]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), rows


@pytest.mark.parametrize("tile_values", [vector_tiles.TILE_VALUES, 48])
@pytest.mark.parametrize("search, share, k, steps", [(block_search.nearest, 20, 20, None), (bit_sliced.top_scores, 50, 5, 256)])
def test_search_finds_the_true_best(spark, monkeypatch, search, share, k, steps, tile_values):
    """In one tile, and merged from many small ones."""
    monkeypatch.setattr(vector_tiles, "TILE_VALUES", tile_values)
    frame, rows = vectors(spark)
    ids, values = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    if steps:
        values = np.floor(values * steps).astype(np.int64)
    got = {}
    for r in search(frame).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    for query in ids[ids % share == 0].tolist():
        scores = np.einsum("ij,j->i", values, values[ids == query][0]).round(9)
        want = [i for i in ids[np.lexsort((ids, -scores))].tolist() if i != query][:k]
        assert got[query] == want


def test_repeated_passages_match_a_window_by_window_scan(docs, texts):
    seen, got = {}, {r.doc_id: r for r in repeated_passages.without_repeats(docs).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone = set()
        for p in range(len(words) - 49):
            if seen.setdefault(tuple(words[p:p + 50]), i) < i:
                gone.update(range(p, p + 50))
        kept = " ".join(w for p, w in enumerate(words) if p not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(words), len(gone), kept)


def groups_by_all_pairs(texts, size):
    """Set size and smallest reachable id of every text, from every pair of texts."""
    lower = [WORD.findall("".join(c.lower() if c.isascii() else c for c in t or "")) for t in texts]
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set() for w in lower]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(docs, texts, size):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, size).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == groups_by_all_pairs(texts, size)


def test_members_at_the_edge_of_a_large_group_are_linked(spark):
    """Made-up copies of one text; those with many edits are similar to few others, and not to the first."""
    pick = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(400):
        words = list(base)
        for place in pick.sample(range(200), pick.randint(6, 20)):
            words[place] = f"x{pick.randint(0, 3)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == groups_by_all_pairs(texts, 2)


def test_members_far_from_the_first_are_linked_to_a_large_group(spark):
    """Made-up copies of one text and chains of ever shorter ones, each similar only to the one before it."""
    pick = random.Random(5)
    base = [f"w{i}" for i in range(300)]
    texts = [" ".join(base)]
    for i in range(60):
        words = list(base)
        words[pick.randrange(300)] = f"x{i}"
        texts.append(" ".join(words))
    for _ in range(25):
        words = base
        for _ in range(3):
            cut = len(words) * 19 // 100
            start = pick.randrange(len(words) - cut)
            words = words[:start] + words[start + cut:]
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == groups_by_all_pairs(texts, 2)


def test_secrets_are_scanned_once_and_masked(spark, docs, texts, scratch_dir):
    ledger = os.path.join(scratch_dir, "ledger")
    versions = stored(secret_ledger.addressed(docs).select("doc_id", "blob_id"), "versions")
    first = secret_ledger.scan_unseen(docs, versions, ledger).count()
    assert first == len({t or "" for t in texts}) * len(secret_ledger.RULES)
    assert secret_ledger.scan_unseen(docs, versions, ledger).count() == first
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.found or []]
             for r in secret_ledger.findings_by_version(versions, secret_ledger.read_ledger(spark, ledger)).collect()}
    hits = {i: f for i, f in found.items() if f}
    assert sorted(map(tuple, hits.values())) == sorted([
        (("assign", 'password = "hunter22hunter'),), (("access", "AKIA" + "Q" * 16), ("hex", "0a" * 15))])
    masked = {r.doc_id: r.text for r in secret_ledger.redacted(docs, ledger).collect()}
    assert all(masked[i] == t for i, t in enumerate(texts) if i not in hits)
    assert not any("hunter22" in (t or "") or "AKIA" in (t or "") for t in masked.values())


def test_shards_are_even_and_gapless(docs, texts):
    records = stored(sharding.hashed_to_slots(docs), "records")
    slot_map = sharding.SlotMap.first().rebalanced(sharding.slot_sizes(records))
    assert slot_map.version == 1
    rows = sharding.placed(records, slot_map).toPandas()
    assert len(rows) == len(texts)
    assert all(sorted(places) == list(range(len(places))) for _, places in rows.groupby("shard")["slot"])
    bigger = slot_map.rebalanced(sharding.slot_sizes(records), 9)
    assert bigger.version == 2 and 8 in bigger.shard_of


def test_packing_keeps_every_token(docs, texts):
    import zlib

    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.pack_documents(docs, folder).toPandas().sort_values(["doc_id", "piece"])
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        own = rows[rows.doc_id == i]
        assert own.length.sum() == len(ids)
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 2048
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()


def test_packing_opens_a_sequence_only_when_no_other_has_room():
    pick = random.Random(4)
    lengths = [pick.randint(1, 60) for _ in range(600)]
    limits = packing.Limits(tokens=100, documents=5, attention=3000)
    home, offset = packing.best_fit(lengths, limits)
    used = {}
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size = lengths[i]
        fits = lambda room: (room[0] + size <= limits.tokens and room[1] < limits.documents
                             and room[2] + size ** 2 <= limits.attention)
        assert home[i] in used or size ** 2 > limits.attention or not any(map(fits, used.values()))
        room = used.get(home[i], (0, 0, 0))
        assert offset[i] == room[0] and (fits(room) or room == (0, 0, 0))
        used[home[i]] = (room[0] + size, room[1] + 1, room[2] + size ** 2)


def test_mix_reaches_its_targets(docs, texts):
    rows = mixing.mix_documents(docs).toPandas()
    assert dict(zip(rows.doc_id, rows["size"])) == {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (by_source.taken - by_source.target).abs().max() <= 1


def test_mix_repeats_rows_without_an_id(spark):
    """Rows without an id, rows that share one and equal rows all give the words that were taken from them."""
    ids = lambda i: None if i % 3 else i // 6
    rows = [(ids(i), f"word{i // 2 if i % 4 < 2 else i} " * 5, "en", "ab"[i % 5 == 0], 1, 1) for i in range(240)]
    rows += [(None, "equal words", "en", "a", 1, 1)] * 40
    docs = stored(spark.createDataFrame(rows, SCHEMA), "documents")
    want = {}
    for r in mixing.mix_documents(docs).collect():
        want[r.source, r.doc_id] = want.get((r.source, r.doc_id), 0) + round(r.taken / r.size)
    got = {}
    for r in mixing.repeated_documents(docs).collect():
        got[r.source, r.doc_id] = got.get((r.source, r.doc_id), 0) + 1
    assert got == {key: copies for key, copies in want.items() if copies}
    assert got["a", None] and got["b", None]


def test_flow_shares_overlapping_sources():
    """What only one source holds is read once before a shared text is read twice."""
    alone, shared = ("a",), ("a", "b")
    flow = mixing.route({alone: {"a": 10}, shared: {"a": 5, "b": 5}}, {"a": 10, "b": 10})
    assert flow == {(alone, "a"): 10, (shared, "a"): 0, (shared, "b"): 10}
    # Twice as many words are wanted as there are, so both patterns are read twice; b can only take shared ones.
    flow = mixing.route({shared: {"a": 5, "b": 5}, alone: {"a": 10}}, {"a": 25, "b": 15})
    assert flow == {(shared, "a"): 5, (shared, "b"): 15, (alone, "a"): 20}


def test_mix_reads_shared_texts_for_the_source_that_needs_them(spark):
    """Sources a and b share some texts, and one text stands in every source."""
    rows = [("a", f"only a {i}") for i in range(20)] + [("b", f"only b {i}") for i in range(4)]
    rows += [(s, f"in both {i}") for i in range(6) for s in ("a", "b")] + [(s, "everywhere is this") for s in ("a", "b", "c", None)]
    docs = stored(spark.createDataFrame([(i, text, "en", source, 1) for i, (source, text) in enumerate(rows)],
                                        "doc_id long, text string, lang string, source string, n_chars long"), "documents")
    got = mixing.mix_documents(docs).collect()
    everywhere = (None, "a", "b", "c")
    assert {(r.source, tuple(r.sources)) for r in got} == {
        ("a", ("a",)), ("b", ("b",)), ("a", ("a", "b")), ("b", ("a", "b")), *((source, everywhere) for source in everywhere)}
    taken = lambda source, *sources: sum(r.taken for r in got if r.source == source and tuple(r.sources) == sources)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1 and all(r.taken <= 3 * r.size for r in own)
    # a's quota is filled from its own texts, so the shared ones are left to b.
    assert taken("a", "a", "b") < taken("b", "a", "b")


def test_texts_in_many_sources_are_told_apart(spark):
    """A text in a, b and c cannot fill the quota of d, which shares other texts with e and f."""
    rows = [(s, "first shared text") for s in "abc"] + [(s, "second shared text") for s in "def"]
    docs = stored(spark.createDataFrame([(i, text, "en", source, 1) for i, (source, text) in enumerate(rows)],
                                        "doc_id long, text string, lang string, source string, n_chars long"), "documents")
    got = mixing.mix_documents(docs).collect()
    assert {r.source: "".join(r.sources) for r in got} == dict.fromkeys("abc", "abc") | dict.fromkeys("def", "def")
    assert all(abs(r.taken - r.target) <= 1 for r in got)


def test_flow_is_quick_for_many_patterns():
    """Thousands of source sets that overlap are routed within their limits, up to every quota."""
    pick, names = random.Random(3), [f"s{i:02}" for i in range(20)]
    patterns = {tuple(sorted(pick.sample(names, pick.randint(1, 9)))): None for _ in range(6000)}
    patterns = {p: {s: pick.randint(0, 50) for s in p} for p in patterns}
    sizes = {s: sum(held.get(s, 0) for held in patterns.values()) for s in names}
    quotas = {s: round(words) for s, words in mixing.target_words(sizes).items()}
    flow = mixing.route(patterns, quotas)
    assert all(0 <= words <= 3 * patterns[p][s] for (p, s), words in flow.items())
    assert {s: sum(flow.get((p, s), 0) for p in patterns) for s in names} == quotas


@pytest.mark.parametrize("job, guess, label", [(quality.quality_scores, "predicted", "quality"),
                                                (toxicity.toxicity_scores, "is_toxic", "toxic")])
def test_classifiers_are_accurate(spark, data_root, job, guess, label):
    folder = os.path.join(data_root, "sf0.01")
    scored = job(spark, folder)
    if "held_out" in scored.columns:
        scored = scored.where("held_out")
    known = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    hits = [int(r[0]) == r[1] for r in scored.select("doc_id", guess).join(known, "doc_id").select(guess, label).collect()]
    assert sum(hits) / len(hits) > 0.95


def test_toxicity_depends_on_the_earlier_categories(spark, data_root):
    """Without the loud and repetitive texts' probabilities, the last model of the chain gives other scores."""
    folder = os.path.join(data_root, "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    chain = toxicity.train(docs, labels)
    deaf = toxicity.Chain(chain.features, (*[m * 0 - 30 for m in chain.models[:-1]], chain.models[-1]))
    scores = lambda c: np.array([r.toxic for r in toxicity.scored(docs, c).orderBy("doc_id").collect()])
    assert np.abs(scores(chain) - scores(deaf)).max() > 0.01


def test_stages_keep_columns_of_any_name(spark, scratch_dir):
    """Columns named like the operators' own helpers, rows without an id, and made-up secrets."""
    names = ["found", "holder", "blob_id", "id", "row_key", "copies", "copy", "row", "masked", "component_id", "kept", "start"]
    rows = [(None if i == 3 else i, f"text number {i} " * 9 + "token: abcdef123456" * (i % 2), "a", 1, *range(i, i + len(names)))
            for i in range(40)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int, "
                                        + ", ".join(f"{name} long" for name in names)), "documents")
    for stage in (lambda d: toxicity.without_toxic(d, None), near_duplicates.first_of_each,
                  lambda d: secret_ledger.redacted(d, os.path.join(scratch_dir, "names-ledger")), mixing.repeated_documents):
        out = stage(docs)
        assert sorted(out.columns) == sorted(docs.columns)
        for r in out.collect():
            assert r.id is not None and [r[n] for n in names] == list(range(r.found, r.found + len(names)))
            assert r.doc_id == (None if r.found == 3 else r.found)


def test_rows_that_share_an_id_keep_their_own_passages(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(1, f"first {passage}"), (2, f"{passage} second"), (2, "short"), (2, f"other words {passage} end"), (None, passage), (1, passage)]
    got = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.kept) for r in got) == [
        (0, 0, passage), (1, 0, f"first {passage}"), (1, 0, passage), (2, 0, "short"), (2, 60, "other words end"), (2, 60, "second")]


def test_rows_without_an_id_are_linked_with_nothing(spark):
    text = " ".join(f"w{i}" for i in range(40))
    frame = spark.createDataFrame([(None, text), (None, text), (7, text), (9, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates.near_duplicates(frame).collect())
    assert got == [(0, 0, True), (0, 0, True), (7, 7, True), (9, 7, False)]


def test_tiny_and_huge_vectors_take_part(spark):
    tiny = spark.createDataFrame([(20, [5e-324, 0.0]), (1, [5e-324, 5e-324]), (2, [-1.0, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    got = [(r.vec_id, r.score) for r in block_search.nearest(tiny).orderBy("rank").collect()]
    assert got == [(3, 5e-324), (1, 0.0), (2, -5e-324)]
    rows = [(50, [1.0, 2.0]), (1, [2.0 ** 20, 0.0]), (2, [3.0, 0.5]), (3, [-2.0 ** 30, 2.0 ** 31]), (4, [1e300, 0.0]), (100, [2.0 ** 19, 1.0])]
    got = {}
    for r in bit_sliced.top_scores(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    score = lambda a, b: max(-2 ** 63, min(2 ** 63 - 1, sum(int(x * 256) * int(y * 256) for x, y in zip(a, b))))
    for query in (50, 100):
        own = dict(rows)[query]
        assert got[query] == sorted(((i, score(own, v)) for i, v in rows if i != query), key=lambda s: (-s[1], s[0]))[:5]


def test_next_sharding_starts_from_the_stored_map(spark, docs, scratch_dir):
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    path = f"{scratch_dir}/slot-map"
    first = {r.doc_id: r.shard for r in sharding.balanced_shards(spark, scratch_dir, path).collect()}
    again = {r.doc_id: r.shard for r in sharding.balanced_shards(spark, scratch_dir, path).collect()}
    assert first == again and sharding.SlotMap.latest(spark, path).version == 2


def test_empty_tables_give_no_rows(no_docs, spark):
    assert near_duplicates.near_duplicates(no_docs).count() == 0
    assert repeated_passages.without_repeats(no_docs).count() == 0
    assert packing.pack_documents(no_docs, os.environ["TOKENIZER_DIR"]).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0
    assert toxicity.scored(no_docs, None).count() == 0
    assert quality.with_statistics(no_docs).count() == 0
    assert block_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

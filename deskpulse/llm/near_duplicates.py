"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Documents with equal sets are one
class from the start. The classes are branched recursively: each node of a tree picks
some minwise hash functions, and a document follows each to the child named by
the least token of its set. Similar sets keep meeting, others part quickly.
Small nodes are compared exhaustively on 128-bit sketches, and several trees together
reach the recall. A node in which many sets lie near one pivot is a large group of near copies:
there each member is paired with the pivot only, and members that turn out not to be linked to it are
compared with the whole node, block by block: first on sketches, and those that then still stand apart on
their full sets. So are members further from the pivot whose sketch is near any member of its group.
All pairs found are confirmed on the full sets.

Only connected groups are reported, so no group is ever expanded into all its pairs.

Defined results: letters A to Z count as a to z; a text with fewer words than
a shingle has its whole sequence as the one shingle; NULL, empty and blank texts have none and are linked
with nothing, and neither are rows without a ``doc_id``, which all stay; repeated rows fall into one
group; further columns, whatever their names, are kept; an empty table gives no rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, smaller_side, stored
from deskpulse.llm.text_arrays import chunks, mix, shingle_sets

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
TREES = 3
#: Children that a document follows on the first levels, and on all later ones. There, sets that
#: are less alike than the threshold become fewer from level to level, and similar ones still meet.
BRANCHES = (3.0, 3.0, 1.25)
SMALL_NODE = 32
BLOCK_MEMBERS = 256     # sketches compared at once
COMPARED_MEMBERS = 1024  # full sets compared at once
COMPARED_SKETCHES = 4096  # sketches of a group's surroundings compared at once
PATH_VALUES = 32        # minwise values that paths can follow
SKETCH_BITS = 128       # one bit of as many minwise values
#: Sketches of two sets at the threshold differ in 13 bits on average; 28 is over four deviations more.
NEAR_BITS = 28

_MULTIPLIERS = mix(np.arange(1, SKETCH_BITS + 1, dtype=np.uint64)) | np.uint64(1)
SKETCHES = "doc_id long, n_shingles long, set_a long, set_b long, high long, low long, path array<int>"


def minwise(tokens: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    least = np.full(SKETCH_BITS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(tokens), 512):
        np.minimum(least, (tokens[start:start + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """Set size, set fingerprint, sketch and path values of every document."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                sets = shingle_sets(chunk, words)
                least = np.array([minwise(s) for s in sets]).reshape(-1, SKETCH_BITS)
                bits = np.packbits((mix(least) >> np.uint64(63)).astype(bool), axis=1).view(np.int64)
                path = (mix(least[:, :PATH_VALUES]) & np.uint64(0x7FFFFFFF)).astype(np.int32)
                sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets],
                                dtype=np.uint64).view(np.int64)
                edges = pa.array(np.arange(0, path.size + 1, PATH_VALUES), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(bits[:, 0].copy()), pa.array(bits[:, 1].copy()),
                     pa.ListArray.from_arrays(edges, pa.array(path.ravel()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "high", "low", "path"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, SKETCHES)


def distance(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""
    return F.bit_count(a["high"].bitwiseXOR(b["high"])) + F.bit_count(a["low"].bitwiseXOR(b["low"]))


def near(a: Column, b: Column) -> Column:
    """Whether two sketches are close enough for their sets to be similar."""
    return distance(a, b) <= NEAR_BITS


def branched(nodes: DataFrame, level: int) -> DataFrame:
    """Send each row of ``node``, ``id``, ``high``, ``low`` and ``path`` to the node's chosen children.

    A fraction of a branch is one that only so many nodes have.
    """
    branches = BRANCHES[min(level, len(BRANCHES) - 1)]

    def child(branch: int) -> Column:
        choice = F.pmod(F.xxhash64("node", F.lit(branch)), F.lit(PATH_VALUES)).cast("int")
        chance = F.pmod(F.xxhash64(F.lit(branch), "node"), F.lit(1000)) < int(1000 * (branches - branch))
        return F.when(chance, F.xxhash64("node", F.lit(branch), F.get("path", choice)))

    children = F.explode(F.array_compact(F.array_distinct(F.array(*[child(b) for b in range(math.ceil(branches))]))))
    return nodes.select(children.alias("node"), "id", "high", "low")


def candidate_pairs(classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pairs ``a`` < ``b`` of class ids that may be similar, and the members of nodes that hold a large group."""
    member, pivot = F.struct("id", "high", "low"), F.col("pivot")
    frontier = branched(classes.select(F.explode(F.array(*[F.lit(t).cast("long") for t in range(TREES)])).alias("node"),
                                       "id", "high", "low", "path"), 0)
    found, crowded = [], []
    for level in itertools.count(1):
        frontier = stored(frontier, "path-nodes")
        if level > 1 and frontier.isEmpty():
            break
        small_size = SMALL_NODE * level  # what is still together further down is worth comparing in larger nodes
        heads = frontier.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.min(member).alias("pivot"))
        shared = stored(frontier.join(heads.where(F.col("members") > 1), "node"), "shared-nodes")
        small = (shared.where(F.col("members") <= small_size).groupBy("node")
                 .agg(F.sort_array(F.collect_list(member)).alias("all")))
        partners = lambda a: F.transform(F.filter("all", lambda b: (a["id"] < b["id"]) & near(a, b)),
                                         lambda b: F.struct(a["id"].alias("a"), b["id"].alias("b")))
        found.append(small.select(F.inline(F.flatten(F.transform("all", partners)))))
        large = shared.where(F.col("members") > small_size).withColumn("close", near(member, pivot))
        groups = large.where("close").groupBy("node").count().where(F.col("count") > SMALL_NODE).select("node")
        dense = stored(large.join(groups, "node", "left_semi"), "crowded-nodes")
        crowded.append(dense)
        found.append(dense.where(F.col("close") & (F.col("id") != pivot["id"]))
                     .select(pivot["id"].alias("a"), F.col("id").alias("b")))
        rest = large.join(groups, "node", "left_anti").unionByName(dense.where(~F.col("close")))
        frontier = branched(rest.select("node", "id", "high", "low").join(classes.select("id", "path"), "id"), level)
    every = lambda parts: reduce(DataFrame.unionByName, parts)
    return stored(every(found).distinct(), "near-pairs"), every(crowded)


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """The whole shingle set of each wanted document, as 32-bit hashes."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                tokens = [(s >> np.uint64(32)).astype(np.uint32).view(np.int32) for s in shingle_sets(chunk, words)]
                edges = np.concatenate([[0], np.cumsum([len(t) for t in tokens])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows),
                     pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(tokens)))],
                    ["id", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(smaller_side(ids, ids.count()), "id")
    return texts.mapInArrow(collect, "id long, tokens array<int>").dropDuplicates(["id"])


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    left = sets.select(F.col("id").alias("a"), F.col("tokens").alias("tokens_a"))
    right = sets.select(F.col("id").alias("b"), F.col("tokens").alias("tokens_b"))
    both = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.size("tokens_a") + F.size("tokens_b") - both
    return (pairs.join(right, "b").join(left, "a").where(100 * both >= SIMILAR_PERCENT * union).select("a", "b"))


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that links lead to, for every linked id.

    Each round takes the least label among the neighbours and then the label of
    that label, so distances shrink by at least half.
    """
    both = stored(links.union(links.select("b", "a")).toDF("id", "other"), "links")
    labels = stored(both.groupBy("id").agg(F.min("other").alias("least"))
                    .select("id", F.least("id", "least").alias("component")), "components")
    while True:
        ahead = labels.select(F.col("id").alias("other"), F.col("component").alias("offer"))
        offers = both.join(ahead, "other").groupBy("id").agg(F.min("offer").alias("offer"))
        nearer = labels.join(offers, "id").select("id", F.least("component", "offer").alias("next"), "component")
        jump = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = stored(nearer.join(jump, "next").select(
            "id", F.least("next", "further").alias("component"), F.col("component").alias("before")), "components")
        if moved.where(F.col("component") != F.col("before")).isEmpty():
            return moved.select("id", "component")
        labels = moved.select("id", "component")


def strays(pairs: DataFrame, links: DataFrame, crowded: DataFrame, labels: DataFrame) -> DataFrame:
    """Further pairs in crowded nodes, for members close to the pivot but not linked to it.

    Members are compared block by block, and each stray is paired with the
    nearest member of another group in every block.
    """
    placed = (crowded.select("node", "id", "high", "low", F.col("pivot")["id"].alias("pivot_id"), "close",
                             F.pmod(F.xxhash64("node", "id"), F.ceil(F.col("members") / BLOCK_MEMBERS)).alias("block"))
              .join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")))
    lone = (placed.where(F.col("close") & (F.col("id") != F.col("pivot_id")))
            .join(links.select(F.col("a").alias("pivot_id"), F.col("b").alias("id")), ["pivot_id", "id"], "left_anti"))
    blocks = lambda rows, name: rows.groupBy("node", "block").agg(
        F.collect_list(F.struct("id", "component", "high", "low")).alias(name)).drop("block")

    def nearest(a: Column) -> Column:
        others = F.filter("members", lambda b: (a["component"] != b["component"]) & near(a, b))
        b = F.array_min(F.transform(others, lambda b: F.struct(distance(a, b).alias("bits"), b["id"].alias("id"))))["id"]
        return F.struct(F.least(a["id"], b).alias("a"), F.greatest(a["id"], b).alias("b"), b.isNotNull().alias("found"))

    met = blocks(lone, "strays").join(blocks(placed, "members"), "node").select(F.inline(F.transform("strays", nearest)))
    return met.where("found").select("a", "b").distinct().join(pairs, ["a", "b"], "left_anti")


def similar_members(wanted: pa.Table, members: pa.Table) -> pa.Table:
    """One link ``a``, ``b`` from each wanted set to every other group that a member similar to it belongs to."""
    found: list[tuple[int, int]] = []
    if len(wanted) and len(members):
        ids, groups = members["id"].to_numpy(), members["component"].to_numpy()
        tokens = members["tokens"].combine_chunks()
        sizes = tokens.value_lengths().to_numpy()
        known, place = np.unique(tokens.flatten().to_numpy(), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        for own_id, own_group, own in zip(wanted["id"].to_pylist(), wanted["component"].to_pylist(), wanted["tokens"]):
            own_tokens = own.values.to_numpy()
            at = np.minimum(np.searchsorted(known, own_tokens), len(known) - 1)
            shared = np.zeros(len(known), dtype=np.int32)
            shared[at[known[at] == own_tokens]] = 1
            both = np.add.reduceat(shared[place], starts)
            similar = 100 * both >= SIMILAR_PERCENT * (sizes + len(own) - both)
            hits = np.flatnonzero(similar & (groups != own_group))
            _, first = np.unique(groups[hits], return_index=True)
            found += [(own_id, other) for other in ids[hits[first]].tolist()]
    return pa.table({"a": pa.array([min(pair) for pair in found], pa.int64()),
                     "b": pa.array([max(pair) for pair in found], pa.int64())})


def near_a_member(wanted: pa.Table, members: pa.Table) -> pa.Table:
    """``main`` and ``id`` of the wanted rows whose sketch is near that of any member."""
    bits = lambda rows, name: rows[name].to_numpy().view(np.uint64)
    high, low = bits(members, "high"), bits(members, "low")
    found = [bool((np.bitwise_count(high ^ a) + np.bitwise_count(low ^ b) <= NEAR_BITS).any())
             for a, b in zip(bits(wanted, "high"), bits(wanted, "low"))]
    return wanted.select(["main", "id"]).filter(pa.array(found, pa.bool_()))


def block_counts(around: DataFrame, wanted: Column, members: Column, size: int) -> DataFrame:
    """``main``, ``parts`` and ``blocks``: in how many blocks each group's wanted rows and members are dealt."""
    in_blocks = lambda marked: F.ceil(F.count_if(marked) / size)
    counts = around.groupBy("main").agg(in_blocks(wanted).alias("parts"), in_blocks(members).alias("blocks"))
    return stored(counts.where("parts > 0 and blocks > 0"), "group-sizes")


def compared_in_blocks(wanted: DataFrame, members: DataFrame, content: list[str],
                       compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` each block of a group's wanted rows with each block of its members, every pair on its own."""
    dealt = lambda n: F.pmod(F.xxhash64("main", "id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    wanted = wanted.select("main", dealt("parts").alias("part"), every("blocks").alias("block"), *content)
    members = members.select("main", every("parts").alias("part"), dealt("blocks").alias("block"), *content)
    keys = ("main", "part", "block")
    # Both sides stem from one table; naming the columns anew tells them apart.
    return (wanted.toDF(*wanted.columns).groupBy(*keys).cogroup(members.toDF(*members.columns).groupBy(*keys))
            .applyInArrow(compare, schema).distinct())


def links_of_outsiders(crowded: DataFrame, labels: DataFrame, sets: DataFrame) -> DataFrame:
    """Links of members of crowded nodes that are not in the pivot's group, found on full sets.

    Outsiders are the members close to a pivot, and those further away whose sketch is near any member of the
    group: the tree went on without the members close to the pivot, so such links can be missing.
    All nodes whose pivots belong to one group are taken together, so each set is sent once for the group.
    """
    placed = stored(crowded.select("node", "id", "high", "low", "close", (F.col("pivot")["id"] == F.col("id")).alias("is_pivot"))
                    .join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")), "crowded-members")
    pivots = placed.where("is_pivot").select("node", F.col("component").alias("main"))
    around = stored(placed.join(smaller_side(pivots, pivots.count()), "node")
                    .groupBy("main", "id", "component", "high", "low").agg(F.max("close").alias("close")), "group-surroundings")
    inside = F.col("component") == F.col("main")
    distant = ~inside & ~F.col("close")
    sizes = block_counts(around, distant, inside, COMPARED_SKETCHES)
    sketches = around.join(smaller_side(sizes, sizes.count()), "main")
    reached = stored(compared_in_blocks(sketches.where(distant), sketches.where(inside), ["id", "high", "low"],
                                        near_a_member, "main long, id long"), "near-groups")
    marked = stored(around.join(smaller_side(reached.withColumn("reached", F.lit(True)), reached.count()), ["main", "id"], "left")
                    .select("main", "id", "component", (~inside & (F.col("close") | F.col("reached").isNotNull())).alias("outside")),
                    "group-outsiders")
    sizes = block_counts(marked, F.col("outside"), F.lit(True), COMPARED_MEMBERS)
    near_groups = stored(marked.join(smaller_side(sizes, sizes.count()), "main"), "group-members")
    known = sets.join(smaller_side(near_groups, len(near_groups.columns) * near_groups.count()), "id")
    return compared_in_blocks(known.where("outside"), known, ["id", "component", "tokens"], similar_members, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``: the first document of each group is kept."""
    sketches = stored(sketched(docs, words), "sketches")
    has_links = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    full = sketches.where(has_links)
    of_set = ["set_a", "set_b", "n_shingles"]
    first = F.min(F.struct(F.col("doc_id").alias("id"), "high", "low", "path")).alias("first")
    classes = stored(full.groupBy(*of_set).agg(first).select(*of_set, "first.*"), "equal-sets")
    pairs, crowded = candidate_pairs(classes)
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = stored(paired.union(crowded.select("id")).distinct(), "paired-ids")
    sets = stored(full_sets(docs, wanted, words), "full-sets")
    links = stored(confirmed(pairs, sets), "confirmed-links")
    labels = smallest_reachable(links)
    more = stored(strays(pairs, links, crowded, labels), "stray-pairs")
    if not more.isEmpty():
        links = stored(links.union(confirmed(more, sets)), "confirmed-links")
        labels = smallest_reachable(links)
    last = stored(links_of_outsiders(crowded, labels, sets), "outsider-links")
    if not last.isEmpty():
        labels = smallest_reachable(links.union(last))
    grouped = classes.join(labels, "id", "left").select(*of_set, F.coalesce("component", "id").alias("component_id"))
    alone = sketches.where(~has_links).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return (full.join(grouped, of_set).select("doc_id", "n_shingles", "component_id").unionByName(alone)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def first_of_each(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Rows that repeat a ``doc_id`` are one document. A row without a ``doc_id`` stays.
    """
    groups = stored(near_duplicates(docs, words), "duplicate-groups")
    surplus = groups.where(~F.col("kept")).select("doc_id").distinct()
    kept = docs.join(smaller_side(surplus, surplus.count()), "doc_id", "left_anti")
    repeated = groups.where("kept and doc_id is not null").groupBy("doc_id").count().where(F.col("count") > 1)
    if repeated.isEmpty():
        return kept
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def word_pair_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of word pairs are at least 80% alike."""
    return near_duplicates(read(spark, tables_dir, "documents"), words=2)

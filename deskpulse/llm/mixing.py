"""Mix overlapping sources to target weights by a min-cost flow.

A text may stand in several sources. Documents are summed by the set of sources that hold
their text, so the flow works on one total for each such set, however many documents share it. Words flow from these
patterns to the sources' quotas, and each source takes its part from its own rows. Repeating text costs more with every repeat, so a second or third
reading is used only where first readings cannot fill the quotas. Each pattern's words are
then taken along a seeded order of its documents, and the same seed gives the
same mix again.

Defined results: a NULL text has no words; a NULL source is a source of its
own, last in order; the document at the end of a quota may give only its first
words; repeated rows are separate documents; further columns, whatever their names, are
kept; an empty table gives no rows.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, smaller_side, stored
from deskpulse.llm.text_arrays import chunks

WEIGHTS = (1, 2, 3)  # of the sources in order, repeating
REPEATS = 3          # how often a document may be read at most
RINGS = 4096         # parts of a pattern's seeded order, each summed on its own
SEED = 17

Pattern = tuple[str | None, ...]


def row_key(docs: DataFrame) -> Column:
    """A hash of all columns, which tells rows apart that share a ``doc_id`` or have none."""
    return F.xxhash64(*docs.columns).alias("row_key")


def with_word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size``, the number of words, ``row_key`` and ``text_key`` of every document."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [np.diff(chunk.bounds) for chunk in chunks(batch.column(2))]
            size = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), size, batch.column(3), batch.column(4)],
                                             ["doc_id", "source", "size", "row_key", "text_key"])

    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text", row_key(docs),
                       F.xxhash64("text").alias("text_key")).mapInArrow(
        count, "doc_id long, source string, size long, row_key long, text_key long")


def with_patterns(records: DataFrame) -> DataFrame:
    """Add ``sources``, all sources that hold an equal text."""
    held = records.groupBy("text_key").agg(F.sort_array(F.collect_set(F.struct("source"))).alias("held"))
    shared = stored(held.where(F.size("held") > 1).select("text_key", F.col("held.source").alias("sources")), "shared-texts")
    return (records.join(smaller_side(shared, shared.count()), "text_key", "left")
            .withColumn("sources", F.coalesce("sources", F.array("source"))))


def target_words(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                 repeats: int = REPEATS) -> dict[str | None, float]:
    """Share all words by weight; what a source cannot give goes to the others by their weights."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {source: weights[i % len(weights)] for i, source in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def route(patterns: dict[Pattern, dict[str | None, int]], quotas: dict[str | None, int],
          repeats: int = REPEATS) -> dict[tuple[Pattern, str | None], int]:
    """Words that flow from each pattern to each of its sources, at the least cost of repeats.

    ``patterns`` gives the words that each source's own rows hold of a pattern; a source takes at most ``repeats``
    times as many. The cost depends only on how often a pattern was read before, by whichever source. So filling the
    quotas as far as they go with first readings, then adding second ones, and
    so on, along augmenting paths, gives the cheapest flow. Paths are sought from source to source, of which there are
    far fewer than patterns.
    """
    limit = {(p, s): repeats * words for p, held in patterns.items() for s, words in held.items()}
    flow = dict.fromkeys(limit, 0)
    room, need = dict.fromkeys(patterns, 0), dict(quotas)
    # For two sources, patterns that may move words from the first to the second; some may no longer be able to.
    movers: dict[str | None, dict[str | None, list[Pattern]]] = {}
    stuck: set[str | None] = set()  # sources that no path leads on from; none ever will

    def can_move(p: Pattern, a: str | None, b: str | None) -> bool:
        return a != b and flow[p, a] > 0 and flow[p, b] < limit[p, b]

    def change(p: Pattern, s: str | None, words: int) -> None:
        flow[p, s] += words
        for other in patterns[p]:
            for a, b in ((s, other), (other, s)):
                if can_move(p, a, b):
                    movers.setdefault(a, {}).setdefault(b, []).append(p)

    def push(path: list[tuple[Pattern, str | None]]) -> None:
        given, taken_back = path[::2], path[1::2]
        words = min(room[path[0][0]], need[path[-1][1]], *(limit[arc] - flow[arc] for arc in given), *(flow[arc] for arc in taken_back))
        for arc in given:
            change(*arc, words)
        for arc in taken_back:
            change(*arc, -words)
        room[path[0][0]] -= words
        need[path[-1][1]] -= words

    def path_from(start: Pattern) -> list[tuple[Pattern, str | None]] | None:
        """Arcs given to and, in between, taken back from a source, up to one that still needs words."""
        paths = {s: [(start, s)] for s in patterns[start] if s not in stuck and flow[start, s] < limit[start, s]}
        waiting = deque(paths)
        while waiting:
            source = waiting.popleft()
            if need.get(source, 0) > 0:
                return paths[source]
            for other, able in movers.get(source, {}).items():
                while able and not can_move(able[-1], source, other):
                    able.pop()
                if able and other not in paths and other not in stuck:
                    paths[other] = [*paths[source], (able[-1], source), (able[-1], other)]
                    waiting.append(other)
        stuck.update(paths)
        return None

    for _ in range(repeats):
        for pattern, held in patterns.items():
            room[pattern] += sum(held.values())
        for pattern in patterns:
            while room[pattern] and (path := path_from(pattern)):
                push(path)
    return flow


def mixed(records: DataFrame, repeats: int = REPEATS, seed: int = SEED) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to a stored table of ``doc_id``, ``row_key``, ``source``, ``sources`` and ``size``.

    ``sources`` is the pattern of :func:`with_patterns`. Source and target figures are those of the document's own source.
    """
    spark = records.sparkSession
    place = F.coalesce("doc_id", "row_key")
    ring = F.pmod(F.xxhash64(F.lit(seed), place), F.lit(RINGS)).cast("int")
    # An arc of the flow leads from a pattern to one of its sources.
    records = records.withColumn("ring", ring).withColumn("arc", F.struct("sources", "source"))
    rings = stored(records.groupBy("arc", "ring").agg(F.sum("size").alias("words")), "mixing-rings")
    patterns: dict[Pattern, dict[str | None, int]] = {}
    sizes: dict[str | None, int] = {}
    for (sources, source), words in rings.groupBy("arc").agg(F.sum("words").alias("words")).orderBy("arc").collect():
        patterns.setdefault(tuple(sources), {})[source] = words
        sizes[source] = sizes.get(source, 0) + words
    targets = target_words(sizes, repeats=repeats)
    flow = route(patterns, {source: round(words) for source, words in targets.items()}, repeats)
    plan = spark.createDataFrame(
        [((list(p), s), sizes[s], targets[s], patterns[p][s], words) for (p, s), words in flow.items()],
        "arc struct<sources: array<string>, source: string>, source_size long, target double, arc_words long, wanted long")
    earlier = Window.partitionBy("arc").orderBy("ring").rowsBetween(Window.unboundedPreceding, -1)
    starts = rings.select("arc", "ring", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("ring_start"))
    before = (Window.partitionBy("arc", "ring").orderBy(F.xxhash64(F.lit(seed + 1), place), "doc_id", "size", "row_key")
              .rowsBetween(Window.unboundedPreceding, -1))
    # The wanted words are laid along the order of documents, once around for each repeat.
    reached = lambda lap: F.col("wanted") - F.lit(lap) * F.col("arc_words") - F.col("start")
    taken = sum((F.greatest(F.lit(0), F.least(F.col("size"), reached(lap))) for lap in range(repeats)), F.lit(0))
    return (records.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts.join(plan, "arc"), ["arc", "ring"])
            .withColumn("start", F.col("ring_start") + F.col("inside"))
            .select("doc_id", "row_key", "source", "sources", "size", "source_size", "target", taken.cast("long").alias("taken")))


def mix_documents(docs: DataFrame) -> DataFrame:
    return mixed(stored(with_patterns(stored(with_word_counts(docs), "word-counts")), "patterns"))


def repeated_documents(docs: DataFrame) -> DataFrame:
    """The mix as whole documents: each row as often as its words were taken, rounded.

    A document without words is left out, as no mix takes any of them. Of rows that are equal in all columns,
    one is repeated for all of them.
    """
    taken = stored(mix_documents(docs).where(F.col("size") > 0).groupBy("doc_id", "row_key")
                   .agg(F.sum(F.round(F.col("taken") / F.col("size"))).cast("int").alias("copies"),
                        F.count(F.lit(1)).alias("equal_rows")), "copies")
    # The row travels as one column, so its names cannot clash with those used here.
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"), row_key(docs))

    def rows_of(wanted: DataFrame) -> DataFrame:
        same = (keyed["row_key"] == wanted["row_key"]) & keyed["id"].eqNullSafe(wanted["doc_id"])
        return keyed.join(smaller_side(wanted, wanted.count()), same).select("row", "id", wanted["row_key"], "copies")

    wanted = taken.where(F.col("copies") > 0)
    found = rows_of(wanted.where("equal_rows = 1"))
    several = wanted.where("equal_rows > 1")
    if not several.isEmpty():
        found = found.unionByName(rows_of(several).dropDuplicates(["id", "row_key"]))
    return found.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mix_documents(read(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "sources")

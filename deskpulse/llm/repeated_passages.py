"""Remove passages that repeat an earlier document, word for word.

Seed and extend. Each window of 50 words picks the least hash among its short
word runs as its anchor, so equal windows share an anchor wherever they stand,
and neighbouring windows mostly share one. Documents are joined on the anchors
only. Around a shared anchor the match is extended both ways: equal surroundings
are settled as a whole by their first document, and only where surroundings differ is every window
compared. Overlapping windows add up to maximal repeats, which are cut from all
but the first document.

Defined results: words are runs of anything but white space; a NULL text has
none; texts of fewer than 50 words lose nothing; a repeat inside one document
stays; rows that share a ``doc_id`` are not compared with each other; rows without one lose
nothing; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, smaller_side, stored
from deskpulse.llm.text_arrays import TextChunk, chunks, span_hasher

PASSAGE_WORDS = 50
SEED_WORDS = 8
_PLACE_BITS = np.uint64(30)  # of an anchor's key: where it stands, to settle equal hashes

RUNS = "doc_id long, text_key long, anchor long, surroundings long, first int, windows int"
ROW = ["doc_id", "text_key"]  # tells texts apart that share an id


def anchored_runs(chunk: TextChunk) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, anchor, surroundings, first window and number of windows."""
    words = chunk.hashes()
    row_of = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
    windows = np.flatnonzero(np.arange(len(words)) + PASSAGE_WORDS <= chunk.bounds[1:][row_of])
    if not len(windows):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    hashes = span_hasher(words)
    place = np.arange(len(words))
    seeds = hashes(place, np.minimum(place + SEED_WORDS, len(words)))
    least = seeds >> _PLACE_BITS << _PLACE_BITS | place.astype(np.uint64)
    reach, width = 1, PASSAGE_WORDS - SEED_WORDS + 1
    while reach < width:  # the least key among the next ``reach`` words
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchor = (least[windows] & np.uint64((1 << 30) - 1)).astype(np.int64)
    starts = np.flatnonzero((np.diff(anchor, prepend=-1) != 0) | (np.diff(windows, prepend=-2) != 1))
    count = np.diff(np.append(starts, len(windows)))
    first = windows[starts]
    text = row_of[first]
    return (text, seeds[anchor[starts]].view(np.int64),
            hashes(first, first + count - 1 + PASSAGE_WORDS).view(np.int64), first - chunk.bounds[text], count)


def seeded(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                text, anchor, surroundings, first, count = anchored_runs(chunk)
                ids = [batch.column(c).slice(chunk.first_row, chunk.rows).take(pa.array(text)) for c in range(2)]
                yield pa.RecordBatch.from_arrays(
                    [*ids, pa.array(anchor), pa.array(surroundings), pa.array(first, pa.int32()), pa.array(count, pa.int32())],
                    [*ROW, "anchor", "surroundings", "first", "windows"])

    return docs.select(*ROW, "text").mapInArrow(find, RUNS)


def with_text_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``text``; where ids are unique, the key is the same for all."""
    known = docs.select(F.col("doc_id").cast("long"), "text")
    unique = known.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
    return known.select("doc_id", (F.lit(0).cast("long") if unique else F.xxhash64("text")).alias("text_key"), "text")


def with_runs(docs: DataFrame, runs: DataFrame, how: str) -> DataFrame:
    """``doc_id``, ``text_key``, ``text`` and the ``runs`` of each document; the texts are dealt out but not sorted."""
    grouped = runs.groupBy(*ROW).agg(F.collect_set(F.struct("first", "windows")).alias("runs"))
    return docs.join(grouped.hint("shuffle_hash"), ROW, how).select(*ROW, "text", "runs")


def window_starts(chunk: TextChunk, runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """For each window of each text's runs: the text's number and the window's first word in the chunk."""
    run = runs.flatten()
    first, count = (run.field(i).to_numpy(zero_copy_only=False) for i in range(2))
    text = np.repeat(np.arange(chunk.rows), np.diff(runs.offsets.to_numpy()))
    offset = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(text, count), np.repeat(chunk.bounds[text] + first, count) + offset


def window_rows(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """One row for each window of the given runs, with the hash of its 50 words."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                text, start = window_starts(chunk, batch.column(3).slice(chunk.first_row, chunk.rows))
                hashes = span_hasher(chunk.hashes())(start, start + PASSAGE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(chunk.first_row, chunk.rows).take(pa.array(text)) for c in range(2)],
                     pa.array(start - chunk.bounds[text], pa.int32()), pa.array(hashes.view(np.int64))],
                    [*ROW, "first", "window"])

    return with_runs(docs, runs, "inner").mapInArrow(extend, "doc_id long, text_key long, first int, window long")


def joined(rows: DataFrame, facts: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the stored facts about their keys."""
    return rows.join(smaller_side(facts, len(facts.columns) * facts.count()), keys)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``first`` and ``windows``: runs of windows that also start in an earlier document.

    What is known of a key is written before it is joined, so that the rows of a very common passage need not meet in one task.
    """
    runs = stored(seeded(docs), "anchored-runs")
    shared = (runs.groupBy("anchor").agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
              .where(F.col("earliest") < F.col("latest")).select("anchor"))
    seeds = stored(joined(runs, stored(shared, "shared-anchor-keys"), ["anchor"]), "shared-anchors")
    owners = stored(seeds.groupBy("anchor", "surroundings").agg(F.min("doc_id").alias("owner")), "surroundings")
    differing = owners.groupBy("anchor").agg((F.count(F.lit(1)) > 1).alias("differs"))
    judged = stored(joined(seeds, stored(owners.join(differing, "anchor"), "judged-surroundings"), ["anchor", "surroundings"])
                    .where((F.col("owner") < F.col("doc_id")) | F.col("differs"))
                    .select(*ROW, "first", "windows", (F.col("owner") < F.col("doc_id")).alias("settled")), "judged-runs")
    windows = stored(window_rows(docs, judged.where(~F.col("settled"))), "differing-windows")
    before = stored(windows.groupBy("window").agg(F.min("doc_id").alias("owner")), "window-owners")
    single = (joined(windows, before, ["window"]).where(F.col("owner") < F.col("doc_id"))
              .select(*ROW, "first", F.lit(1).alias("windows")))
    return judged.where("settled").select(*ROW, "first", "windows").unionByName(single)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(2)):
                _, start = window_starts(chunk, batch.column(3).slice(chunk.first_row, chunk.rows).fill_null([]))
                size = len(chunk.start) + 1
                change = np.bincount(start, minlength=size) - np.bincount(start + PASSAGE_WORDS, minlength=size)
                kept = np.cumsum(change)[:-1] == 0
                kept_before = np.concatenate([[0], np.cumsum(kept)])
                data = chunk.data.tobytes()
                texts = []
                for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
                    stay = np.flatnonzero(kept[a:b]) + a
                    texts.append(b" ".join([data[i:j] for i, j in zip(chunk.start[stay].tolist(), chunk.end[stay].tolist())]))
                n_words = np.diff(chunk.bounds)
                n_kept = np.diff(kept_before[chunk.bounds])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows), pa.array(n_words, pa.int64()),
                     pa.array(n_words - n_kept, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    docs = with_text_keys(docs)
    return with_runs(docs, repeated_windows(docs), "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words each document loses to earlier documents, with a digest of those that stay."""
    return without_repeats(read(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Toxicity scores from a chain of linear classifiers.

The chain predicts whether a text is ``loud``, then whether it is ``repetitive`` and
last whether it is ``toxic``, which decides. Each later model also gets the
probabilities of the earlier categories; in training these come from models
that did not see the row (out-of-fold), so they are as uncertain as they will be
on new texts. Features are beginnings of words, which also catch inflected
forms; the ones most telling for the labels are kept.

Only ``toxic`` is labelled. The tone of the training rows, which the features do not show, teaches the others:
loud texts are the fifth with the most capitals and exclamation marks for their
length, repetitive ones the fifth that repeat their words most often.

Defined results: NULL and empty texts have no features and get the chain's
base rates; without toxic and clean labels both, every score is 0; repeated
rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored
from deskpulse.llm.text_arrays import LETTERS, TextChunk, chunks

CATEGORIES = ("loud", "repetitive", "toxic")
MARKED_SHARE = 0.8      # of the training rows, those with less of a tone than the rest
TRAINING_ROWS = 8000    # labelled rows that the models are fitted on, at most
FEATURES = 256          # telling word beginnings that are kept
LEAST_DOCUMENTS = 3     # in which a word beginning must occur to count
PREFIX_BYTES = (4, 5, 6, 7)
FOLDS = 3
RIDGE = 0.1
THRESHOLD = 0.5         # of the last category, from which a document counts as toxic
LOUD = np.zeros(256, dtype=bool)
LOUD[ord("A"):ord("Z") + 1] = LOUD[ord("!")] = True


def word_beginnings(chunk: TextChunk) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of whole words and of their first bytes, each with the numbers of their words."""
    hashes = chunk.byte_hasher(fold_case=True)
    everyone = np.arange(len(chunk.start))
    yield hashes(chunk.start, chunk.end), everyone
    for size in PREFIX_BYTES:
        longer = everyone[chunk.end - chunk.start > size]
        yield hashes(chunk.start[longer], chunk.start[longer] + size), longer


def feature_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word beginning occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for chunk in chunks(batch.column(0), LETTERS):
                row_of = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
                parts = [(h, row_of[words]) for h, words in word_beginnings(chunk)]
                pairs = np.unique(np.rec.fromarrays([np.concatenate(x) for x in zip(*parts)], names="hash,row"))
                hashes, first = np.unique(pairs.hash, return_index=True)
                if len(hashes):
                    hits = np.add.reduceat(toxic[chunk.first_row + pairs.row].astype(np.int64), first)
                    total = np.diff(np.append(first, len(pairs)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes.view(np.int64)), pa.array(hits), pa.array(total - hits)],
                        ["feature", "toxic", "clean"])

    counted = sample.select("text", "toxic").mapInArrow(count, "feature long, toxic long, clean long")
    return counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def present(chunk: TextChunk, features: np.ndarray) -> np.ndarray:
    """Which of the sorted ``features`` each text has, as a matrix of 0 and 1."""
    out = np.zeros((chunk.rows, len(features)), dtype=np.float32)
    if not len(features):
        return out
    row_of = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[features >> np.uint64(48)] = True
    for hashes, words in word_beginnings(chunk):
        likely = np.flatnonzero(maybe[hashes >> np.uint64(48)])
        place = np.minimum(np.searchsorted(features, hashes[likely]), len(features) - 1)
        same = features[place] == hashes[likely]
        out[row_of[words[likely[same]]], place[same]] = 1
    return out


def tones(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the share of its bytes that are loud and that of its words that repeat an earlier one."""
    row_of = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
    words = np.unique(np.rec.fromarrays([row_of, chunk.hashes(fold_case=True)], names="row,hash"))
    distinct = np.bincount(words.row.astype(np.int64), minlength=chunk.rows)
    return (chunk.count(LOUD[chunk.data]) / np.maximum(np.diff(chunk.offsets), 1),
            1 - distinct / np.maximum(np.diff(chunk.bounds), 1))


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic model by Newton steps; the last one is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    ridge = np.full(x.shape[1], RIDGE)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(ridge)
        move = np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
        weights += move
        if np.abs(move).max() < 1e-4:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


@dataclass(frozen=True)
class Chain:
    """Sorted feature hashes and one model for each category, in order."""

    features: np.ndarray
    models: tuple[np.ndarray, ...]

    def scores(self, x: np.ndarray) -> np.ndarray:
        for weights in self.models:
            x = np.hstack([x, probability(x, weights)[:, None]])
        return x[:, len(self.features):]


def fit_chain(features: np.ndarray, x: np.ndarray, labels: list[np.ndarray], fold: np.ndarray) -> Chain:
    """Fit each category on the features and the earlier categories' out-of-fold probabilities."""
    models = []
    for y in labels:
        models.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for part in range(FOLDS):
            held = fold == part
            if held.any():
                unseen[held] = probability(x[held], fit_logistic(x[~held], y[~held]))
        x = np.hstack([x, unseen[:, None]])
    return Chain(features, tuple(models))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Chain | None:
    """Fit the chain on at most ``rows`` labelled documents, picked by a hash of their id."""
    known = (labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")  # at most ``rows`` rows
    sample = stored(labelled.repartition(8, "doc_id"), "toxicity-sample")
    totals = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("rows")).first()
    if not totals.toxic or totals.toxic == totals.rows:
        return None
    # Chi-square of the feature against the label, for features that speak for toxicity.
    share = F.lit(totals.toxic / totals.rows)
    seen = F.col("toxic") + F.col("clean")
    expected = seen * share
    telling = (feature_counts(sample).where((seen >= LEAST_DOCUMENTS) & (F.col("toxic") > expected))
               .orderBy(F.desc((F.col("toxic") - expected) ** 2 / expected), "feature").limit(FEATURES))
    features = np.sort(np.array([row.feature for row in telling.collect()], dtype=np.int64).view(np.uint64))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), LETTERS):
                part = batch.slice(chunk.first_row, chunk.rows)
                bits = np.packbits(present(chunk, features).astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array([b.tobytes() for b in bits], pa.binary()),
                     *map(pa.array, tones(chunk))], ["doc_id", "toxic", "bits", "loud", "repetitive"])

    known = sample.select(F.col("doc_id").cast("long"), "text", "toxic").mapInArrow(
        extract, "doc_id long, toxic int, bits binary, loud double, repetitive double").toPandas().sort_values(
        ["doc_id", "toxic", "loud", "repetitive"])
    packed = np.frombuffer(b"".join(known["bits"]), dtype=np.uint8).reshape(len(known), -1)
    x = np.unpackbits(packed, axis=1)[:, :len(features)].astype(np.float32)
    marked = [(known[tone] > known[tone].quantile(MARKED_SHARE)).to_numpy() for tone in CATEGORIES[:-1]]
    labelled_as = [y.astype(np.float64) for y in (*marked, known["toxic"].to_numpy())]
    return fit_chain(features, x, labelled_as, np.arange(len(x)) % FOLDS)


def scored(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """``doc_id`` and one probability for each category, for every document."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1), LETTERS):
                p = (np.zeros((chunk.rows, len(CATEGORIES))) if chain is None
                     else chain.scores(present(chunk, chain.features)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(chunk.first_row, chunk.rows), *[pa.array(c, pa.float64()) for c in p.T]],
                    ["doc_id", *CATEGORIES])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, " + ", ".join(f"{c} double" for c in CATEGORIES))


def without_toxic(docs: DataFrame, chain: Chain | None) -> DataFrame:
    """The rows of ``docs`` that do not count as toxic, with all their columns."""
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(text), LETTERS):
                part = batch.slice(chunk.first_row, chunk.rows)
                toxic = chain.scores(present(chunk, chain.features))[:, -1] >= THRESHOLD
                yield part.filter(pa.array(~toxic))

    return docs if chain is None else docs.mapInArrow(keep, docs.schema)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity probabilities of every document and whether it counts as toxic."""
    docs = read(spark, tables_dir, "documents")
    chain = train(docs, read(spark, tables_dir, "labels"))
    return scored(docs, chain).withColumn("is_toxic", F.col("toxic") >= THRESHOLD)

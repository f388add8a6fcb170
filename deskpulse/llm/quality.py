"""Text quality from a sparse ensemble of rules.

Shallow trees are grown on statistics of labelled texts. Every path in them is
a rule, a conjunction of comparisons. A lasso logistic model keeps the few
rules that matter and weighs them, and the result is compiled into one Spark
column expression over the statistics.

Defined results: NULL and empty texts have every statistic 0 and are scored
like any other; without labels of both kinds, every score is the share of
label 1 (or 0.5 without labels); repeated rows are scored alike; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored
from deskpulse.llm.text_arrays import LETTERS, TextChunk, chunks

TRAINING_ROWS = 20_000   # labelled rows that the model is fitted on, at most
TREES, DEPTH = 20, 3
LASSO = 0.002
SEED = 5

STATISTICS = ("words", "word_bytes", "capitals", "symbols", "digits", "distinct_words", "distinct_lines",
              "line_words", "lone_symbols", "common_word")
#: A rule: (statistic, whether it must exceed the threshold, threshold) for each step of a tree path.
Rule = tuple[tuple[str, bool, float], ...]

_CAPITALS = np.zeros(256, dtype=bool)
_CAPITALS[ord("A"):ord("Z") + 1] = True
_DIGITS = np.zeros(256, dtype=bool)
_DIGITS[ord("0"):ord("9") + 1] = True
_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[0x21:0x7F] = True
_SYMBOLS &= ~(LETTERS | _DIGITS)
_SYMBOLS[[ord(","), ord(".")]] = False


def text_statistics(chunk: TextChunk) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares of nothing are 0."""
    share = lambda part, whole: part / np.maximum(whole, 1)
    words = np.diff(chunk.bounds)
    hashes = chunk.hashes(fold_case=True)
    line_break = chunk.data == 0x0A
    lone = (chunk.end - chunk.start == 1) & _SYMBOLS[chunk.data[chunk.start]]
    lone_before = np.concatenate([[0], np.cumsum(lone)])
    line_of = np.concatenate([[0], np.cumsum(line_break)])[chunk.start]
    first_of_line = np.flatnonzero(np.diff(line_of, prepend=-1))
    line_hashes = np.add.reduceat(hashes, first_of_line) if len(hashes) else hashes
    line_bounds = np.searchsorted(first_of_line, chunk.bounds)
    distinct_words, common, distinct_lines = (np.zeros(chunk.rows) for _ in range(3))
    for i, (a, b, c, d) in enumerate(zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist(),
                                         line_bounds[:-1].tolist(), line_bounds[1:].tolist())):
        if b > a:
            own = np.sort(hashes[a:b])
            edges = np.flatnonzero(own[1:] != own[:-1])
            distinct_words[i] = len(edges) + 1
            common[i] = np.diff(np.concatenate([[-1], edges, [b - a - 1]])).max()
            distinct_lines[i] = len(np.unique(line_hashes[c:d]))
    size = np.diff(chunk.offsets)
    lines = np.diff(line_bounds)
    return np.column_stack([
        words, share(size, words), share(chunk.count(_CAPITALS[chunk.data]), chunk.count(LETTERS[chunk.data])),
        share(chunk.count(_SYMBOLS[chunk.data]), size), share(chunk.count(_DIGITS[chunk.data]), size),
        share(distinct_words, words), share(distinct_lines, lines), share(words, lines),
        share(np.diff(lone_before[chunk.bounds]), words), share(common, words)])


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of every whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                ids = batch.column(0).slice(chunk.first_row, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [ids, *[pa.array(c, pa.float64()) for c in text_statistics(chunk).T]], ["doc_id", *STATISTICS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{name} double" for name in STATISTICS))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to measure the score on."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def tree_paths(node, path: Rule = ()) -> Iterator[Rule]:
    """Every path from the root of a fitted tree, inner nodes included."""
    if path:
        yield path
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        yield from tree_paths(node.leftChild(), (*path, (name, False, threshold)))
        yield from tree_paths(node.rightChild(), (*path, (name, True, threshold)))


def rule_column(rule: Rule) -> Column:
    steps = [F.col(name) > threshold if above else F.col(name) <= threshold for name, above, threshold in rule]
    return reduce(Column.__and__, steps).cast("double")


def fit_rules(sample: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules from a stored sample with the statistics and ``label``."""
    counts = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return (0.0 if not counts else 30.0 if 1.0 in counts else -30.0), []
    statistics = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(statistics)
    rules = sorted({rule for tree in forest.trees for rule in tree_paths(tree._call_java("rootNode"))})
    held = F.array(*[rule_column(rule) for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, maxIter=60, standardization=False)
    model = lasso.fit(sample.select("label", array_to_vector(held).alias("features")))
    return model.intercept, [(rule, w) for rule, w in zip(rules, model.coefficients.toArray().tolist()) if w]


def compiled(intercept: float, rules: list[tuple[Rule, float]]) -> Column:
    """The model as one expression over the statistics: a probability of label 1."""
    total = reduce(Column.__add__, [rule_column(rule) * F.lit(weight) for rule, weight in rules], F.lit(intercept))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[float, list[tuple[Rule, float]]]:
    """Fit on at most ``rows`` labelled documents that are not held out, picked by a hash of their id."""
    known = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
             .select("doc_id", F.col("quality").cast("double").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id", "left_semi")  # at most ``rows`` rows
    return fit_rules(stored(with_statistics(texts).join(F.broadcast(known), "doc_id"), "quality-sample"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read(spark, tables_dir, "documents")
    score = compiled(*train(docs, read(spark, tables_dir, "labels")))
    return (with_statistics(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))

"""Prepare a text corpus for training in five stages, from raw documents to packed sequences.

Each stage is a function of (spark, docs, tables_dir). ``run`` writes every
stage's result to shared storage and reads it back as the next stage's input,
so a run that loses executors repeats at most a part of one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm import mixing, near_duplicates, packing, secret_ledger, toxicity
from deskpulse.llm.tables import read, stored
from deskpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out the documents that the classifier chain finds toxic."""
    return toxicity.without_toxic(docs, toxicity.train(docs, read(spark, tables_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.first_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; no document is left out."""
    return secret_ledger.redacted(docs, f"{run_dir(spark, 'secret-ledger')}/ledger")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop and repeat whole documents so that the sources reach their target weights."""
    return mixing.repeated_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs

"""Chunked encoding against the tokenizer itself, and exact round trips."""

from __future__ import annotations

import os
import random

import pytest

from deskpulse.llm.byte_pairs import Chunking, decoded, encoded, encoding


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up texts with all kinds of white space, contractions, digits, emoji and very long words."""
    pick = random.Random(8)
    parts = ["word", "l'eau", "it's", "we'll", "'re", "12345", "...", "!?", "é", "中文字", "🙂", "\n\n", "   ", "\t", " ", " ",
             "　 ", "\x1c", "\r\n", "x" * 90, " " * 70, "'" * 5]
    mixed = ["".join(pick.choice(parts) + pick.choice(["", " ", "  "]) for _ in range(pick.randint(1, 400))) for _ in range(60)]
    return [None, "", " ", "<|endoftext|> a", "a" * 1500, " " * 1500, "ab " * 700, "\n" * 300 + "end", *mixed]


@pytest.mark.parametrize("chunking", [Chunking(), Chunking(200, 60), Chunking(64, 20)])
def test_chunks_give_the_tokens_of_the_whole_text(spark, texts, chunking):
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids long").repartition(3)
    tokens = encoded(frame, folder, chunking)
    got = {r.doc_id: r.ids for r in tokens.collect()}
    assert got == {i: encoding(folder).encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.data).decode() for r in decoded(tokens, folder).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_repeated_and_missing_ids(spark):
    frame = spark.createDataFrame([(1, "a b " * 100), (1, "c d " * 100), (None, "e f " * 100), (None, "g")], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    got = sorted((r.doc_id or 0, bytes(r.data).decode()) for r in decoded(encoded(frame, folder, Chunking(100, 20)), folder).collect())
    assert got == [(0, "e f " * 100), (0, "g"), (1, "a b " * 100), (1, "c d " * 100)]
    assert encoded(frame.limit(0), folder).count() == 0

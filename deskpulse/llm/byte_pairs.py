"""Byte-pair encoding and decoding of whole texts, long ones in overlapping chunks.

A long text is cut into chunks that overlap, and each chunk is split into pre-tokens
on its own, in parallel. A chunk may begin inside a word, so its first pre-tokens may be wrong;
but once one of its boundaries agrees with the chunk before, all later ones do. The text is
stitched at the first such boundary in each overlap, and the pieces between are
encoded in parallel. Where an overlap has none, say inside a very long word, the
chunks around it form one piece. Shorter texts are one piece from the start. Decoding joins
the tokens' raw bytes.

Defined results: a NULL or empty text has no tokens; names of special tokens are ordinary
text; repeated rows are each encoded; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, smaller_side, stored

VOCABULARY = "byte_bpe_multi_50k"
WHITE_SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 512
LOOK_AHEAD = 8        # characters that the pattern may look beyond a pre-token, rounded up
DECODED_AT_ONCE = 65_536

CHUNKS = "text_row long, doc_id long, number int, start long, part string"
BOUNDARIES = "text_row long, number int, start long, head array<long>, tail array<long>"


@dataclass(frozen=True)
class Chunking:
    chars: int = CHUNK_CHARS
    overlap: int = OVERLAP_CHARS


@functools.lru_cache(maxsize=1)
def encoding(folder: str):
    """The worker's encoder, kept from task to task."""
    import tiktoken

    with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=1)
def token_bytes(folder: str) -> list[bytes]:
    known = encoding(folder)
    return [known.decode_single_token_bytes(rank) for rank in range(known.n_vocab)]


@functools.lru_cache(maxsize=1)
def splitter():
    """The split pattern for finding boundaries, with white space spelt out as the encoder sees it."""
    import regex

    return regex.compile(SPLIT_PATTERN.replace(r"[^\s", f"[^{WHITE_SPACE}").replace(r"\s", f"[{WHITE_SPACE}]")
                         .replace(r"\S", f"[^{WHITE_SPACE}]"))


@functools.lru_cache(maxsize=1)
def word_end():
    import regex

    return regex.compile(f"[^{WHITE_SPACE}][{WHITE_SPACE}]")


def encode_texts(texts: DataFrame, folder: str) -> DataFrame:
    """Replace the last column, ``text``, by its token ``ids``."""
    kept = texts.columns[:-1]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(folder)
        for batch in batches:
            ids = [encoder.encode_to_numpy(text.as_py() or "", disallowed_special=()) for text in batch.column(len(kept))]
            offsets = np.concatenate([[0], np.cumsum([len(i) for i in ids])]).astype(np.int32)
            values = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], [*kept, "ids"])

    types = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in texts.schema.fields[:-1])
    return texts.mapInArrow(encode, f"{types}, ids array<int>")


def overlapping_chunks(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """Cut each text into chunks; each begins ``overlap`` characters before the one before it ends."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                starts = range(0, max(1, len(text) - chunking.overlap), chunking.chars - chunking.overlap)
                for first in range(0, len(starts), 64):
                    some = starts[first:first + 64]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row] * len(some), pa.int64()), pa.array([doc_id] * len(some), pa.int64()),
                         pa.array(range(first, first + len(some)), pa.int32()), pa.array(some, pa.int64()),
                         pa.array([text[at:at + chunking.chars] for at in some])],
                        ["text_row", "doc_id", "number", "start", "part"])

    return texts.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text").mapInArrow(cut, CHUNKS)


def boundaries_of(part: str, number: int, overlap: int) -> tuple[list[int], list[int]]:
    """Where pre-tokens end inside the first and the last ``overlap`` characters of a chunk.

    Ends after white space are left out: a piece that ended there would be split
    differently on its own. From a chunk's first word end on, its pre-tokens do
    not depend on where it began; without one, the end of the chunk is not known.
    """
    ends = [m.end() for m in splitter().finditer(part)]
    ends = [e for e in ends if e <= len(part) - LOOK_AHEAD and not part[e - 1].isspace()]
    tail_start = len(part) - overlap
    known = number == 0 or word_end().search(part, 0, max(0, tail_start))
    return [e for e in ends if e < overlap], [e for e in ends if e >= tail_start] if known else []


def pretokenised(chunks: DataFrame, overlap: int) -> DataFrame:
    """The pre-token boundaries in the overlaps of each chunk, as places in the whole text."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, tails = [], []
            for number, start, part in zip(*(column.to_pylist() for column in batch.columns[1:])):
                head, tail = boundaries_of(part, number, overlap)
                heads.append([start + e for e in head])
                tails.append([start + e for e in tail])
            places = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(heads, places), pa.array(tails, places)],
                                             ["text_row", "number", "start", "head", "tail"])

    return chunks.select("text_row", "number", "start", "part").mapInArrow(split, BOUNDARIES)


def stitched(boundaries: DataFrame) -> DataFrame:
    """For each chunk the span of text that it gives, and the number of the piece that this belongs to."""
    chunks = Window.partitionBy("text_row").orderBy("number")
    agreed = F.array_min(F.array_intersect(F.lag("tail").over(chunks), "head"))
    opens = F.when((F.col("number") == 0) | F.col("agreed").isNotNull(), F.col("number"))
    return (boundaries.withColumn("agreed", agreed).withColumn("begin", F.coalesce("agreed", "start"))
            .select("text_row", "number", "begin", F.lead("begin").over(chunks).alias("end"),
                    F.last(opens, ignorenulls=True).over(chunks).alias("piece")))


def pieces_of(texts: DataFrame, chunking: Chunking) -> DataFrame:
    """The texts as pieces that can be encoded apart: ``text_row``, ``doc_id``, ``piece`` and ``text``."""
    chunks = stored(overlapping_chunks(texts, chunking).repartition("text_row", "number"), "text-chunks")
    spans = stored(stitched(pretokenised(chunks, chunking.overlap)), "chunk-spans")
    length = F.coalesce(F.col("end") - F.col("begin"), F.length("part"))
    given = F.substring("part", (F.col("begin") - F.col("start") + 1).cast("int"), length.cast("int"))
    return (chunks.join(smaller_side(spans, 5 * spans.count()), ["text_row", "number"])
            .select("text_row", "doc_id", "piece", F.struct("number", given.alias("text")).alias("given"))
            .groupBy("text_row", "doc_id", "piece").agg(F.sort_array(F.collect_list("given")).alias("given"))
            .select("text_row", "doc_id", "piece", F.array_join("given.text", "").alias("text")))


def encoded(docs: DataFrame, folder: str, chunking: Chunking = Chunking()) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > chunking.chars
    pieces = encode_texts(pieces_of(texts.where(is_long), chunking), folder)
    long_texts = (pieces.groupBy("text_row", "doc_id").agg(F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("given"))
                  .select("doc_id", F.flatten("given.ids").alias("ids")))
    return encode_texts(texts.where(~is_long), folder).unionByName(long_texts)


def decode_parts(ids: np.ndarray, folder: str) -> Iterator[bytes]:
    """The raw bytes of a text, in parts."""
    known = token_bytes(folder)
    for first in range(0, len(ids), DECODED_AT_ONCE):
        yield b"".join(map(known.__getitem__, ids[first:first + DECODED_AT_ONCE].tolist()))


def decoded(tokens: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``data``, the raw bytes that the ``ids`` stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(decode_parts(ids.values.to_numpy(), folder)) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "data"])

    return tokens.select("doc_id", "ids").mapInArrow(decode, "doc_id long, data binary")


def digests(tokens: DataFrame, folder: str) -> DataFrame:
    """Number of tokens, and digests of the ids and of the text decoded from them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for ids in batch.column(1):
                ids, text = ids.values.to_numpy(), hashlib.sha256()
                for part in decode_parts(ids, folder):
                    text.update(part)
                rows.append((len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), text.hexdigest()))
            columns = list(zip(*rows)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(columns[0], pa.int64()), *[pa.array(c, pa.string()) for c in columns[1:]]],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return tokens.select("doc_id", "ids").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trips(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode all documents and decode them again, with digests of both."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return digests(encoded(read(spark, tables_dir, "documents"), folder), folder)

"""Best-fit packing of tokenised documents into training sequences.

Each document becomes its token ids and a closing 0. Documents longer than a
sequence are cut into full sequences; what remains goes in front as a shorter
piece. The short pieces are packed by vector best fit: a sequence has room for
so many tokens, so many documents and so much attention cost (the sum of the
squared piece lengths), and a piece goes where the weighted norm of what then
stays free is least, under every one of the three limits.

Defined results: a NULL or empty text is the single id 0; repeated rows are
packed as often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.tables import read, stored

SEQUENCE_TOKENS = 2048
GROUP_PIECES = 20_000   # pieces that one task packs together; more groups, not larger ones, for more data
KNOWN_BYTES = 8 << 20   # that a worker spends on remembering words; it then starts afresh
ENTRY_BYTES = 200       # of a remembered word besides its text and ids
VOCABULARY = "byte_bpe_50k"
#: The split pattern that belongs to the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long")
PACKED = PIECES + ", sequence_id long, offset long"


@dataclass(frozen=True)
class Limits:
    """Room of one sequence. By default only the tokens can run out first."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class WordEncoder:
    """Token ids of whole texts; words seen before are looked up.

    The vocabulary never joins characters across a single space that stands
    between two words, so such a text's ids are those of its space-separated
    parts. Unseen parts are encoded in one go with the fast encoder and told
    apart by their tokens' byte lengths. Texts with other runs of white space or
    with a special token's name are encoded as a whole by the tokenizer itself.
    """

    def __init__(self, folder: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken

        self.vocabulary = os.path.join(folder, f"{VOCABULARY}.json")
        with open(self.vocabulary, encoding="utf-8") as described:
            self.special = [token["content"] for token in json.load(described)["added_tokens"]]
        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        self.token_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    @functools.cached_property
    def tokenizer(self):
        """Loaded with the first text that needs it."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.vocabulary)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words that each follow a space."""
        spaced = [" " + word for word in words]
        ids = np.array(self.fast.encode_ordinary("".join(spaced)), dtype="<u4")
        word_ends = np.cumsum([len(word.encode()) for word in spaced])
        cuts = (np.searchsorted(np.cumsum(self.token_bytes[ids]), word_ends) + 1) * 4
        data, start = ids.tobytes(), 0
        for word, cut in zip(words, cuts.tolist()):
            self.known[word] = data[start:cut]
            self.known_bytes += ENTRY_BYTES + len(word) + cut - start
            start = cut

    def ids(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        first, *parts = text.split(" ")
        new = {part for part in parts if part not in self.known}
        if (not first or first[0].isspace() or first[-1].isspace()
                or any(not part or part[0].isspace() or part[-1].isspace() for part in new)
                or any(name in text for name in self.special)):
            whole = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(whole, dtype="<u4").tobytes()
        if new:
            if self.known_bytes > KNOWN_BYTES:
                self.known.clear()
                self.known_bytes = 0
                new = set(parts)
            self._learn(list(new))
        head = np.array(self.fast.encode_ordinary(first), dtype="<u4").tobytes()
        return head + b"".join(map(self.known.__getitem__, parts))


@functools.lru_cache(maxsize=1)
def word_encoder(folder: str) -> WordEncoder:
    """The worker's encoder, kept from task to task."""
    return WordEncoder(folder)


def token_pieces(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts and cut those of more than ``size`` ids; one row for each piece."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = (encoder.ids(text.as_py()) if text.is_valid else b"") + bytes(4)
                total = len(ids) // 4
                first = total % size or size
                edges = [0, *range(first, total + 1, size)]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), SCHEMA.types)] if rows
                else [pa.array([], t) for t in SCHEMA.types], schema=SCHEMA)

    SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                        ("length", pa.int64()), ("ids_crc32", pa.int64())])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def best_fit(lengths: list[int], limits: Limits) -> tuple[list[int], list[int]]:
    """Sequence and offset of each piece; longer pieces choose first.

    Open sequences wait in one heap for each number of free tokens. Looking from
    the tightest upwards can stop as soon as the free tokens alone weigh more
    than the best norm found.
    """
    w_tokens, w_documents, w_attention = limits.weights
    waiting: list[list[tuple[float, int]]] = [[] for _ in range(limits.tokens + 1)]
    used: list[list[int]] = []  # tokens, documents, attention cost of each sequence
    home, offset = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        size, cost = lengths[i], lengths[i] ** 2
        best, chosen = float("inf"), None

        def fits(entry: tuple[float, int]) -> bool:
            _, documents, attention = used[entry[1]]
            return documents < limits.documents and attention + cost <= limits.attention

        for free in range(size, limits.tokens + 1):
            left = w_tokens * (free - size) / limits.tokens
            if left * left >= best:
                break
            if heap := waiting[free]:
                entry = heap[0] if fits(heap[0]) else min(filter(fits, heap), default=None)
                if entry and left * left + entry[0] < best:
                    best, chosen = left * left + entry[0], entry
        if chosen is None:
            chosen = len(used)
            used.append([0, 0, 0])
        else:
            heap = waiting[limits.tokens - used[chosen[1]][0]]
            if chosen == heap[0]:
                heapq.heappop(heap)
            else:
                heap.remove(chosen)
                heapq.heapify(heap)
            chosen = chosen[1]
        room = used[chosen]
        home[i], offset[i] = chosen, room[0]
        room[0] += size
        room[1] += 1
        room[2] += cost
        if room[0] < limits.tokens and room[1] < limits.documents and room[2] < limits.attention:
            rest = ((w_documents * (1 - room[1] / limits.documents)) ** 2
                    + (w_attention * (1 - room[2] / limits.attention)) ** 2)
            heapq.heappush(waiting[limits.tokens - room[0]], (rest, chosen))
    return home, offset


def packed(pieces: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of a stored table of pieces."""
    groups = pieces.count() // GROUP_PIECES + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32", "doc_id", "piece"], ascending=False)
        home, offset = best_fit(group["length"].tolist(), limits)
        number = int(group["pack_group"].iloc[0]) if len(group) else 0
        return group.drop(columns="pack_group").assign(
            sequence_id=(number << 32) + np.array(home, dtype=np.int64), offset=offset)

    # Rows that are equal in every column still go to different groups.
    spread = F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), F.lit(groups))
    return pieces.withColumn("pack_group", spread).groupBy("pack_group").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, tokenizer_dir: str, limits: Limits = Limits()) -> DataFrame:
    return packed(stored(token_pieces(docs, tokenizer_dir, limits.tokens), "token-pieces"), limits)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of at most 2048 tokens as best fit finds."""
    return pack_documents(read(spark, tables_dir, "documents"), tokenizer_dir or os.environ["TOKENIZER_DIR"])

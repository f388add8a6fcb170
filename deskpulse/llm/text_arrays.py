"""Whole-column text work on Arrow buffers: word spans, word hashes and shingle sets.

Texts are read straight from the UTF-8 buffer of an Arrow string column, so a
task never builds a Python object for a word. A word's hash is a polynomial in
its bytes, taken from one running sum over the buffer; prefixes of words come
from the same sum at no extra cost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20  # text handled at once; a longer text is a chunk of its own
WHITE_SPACE = (0x20, *range(0x09, 0x0E))

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser); a bijection."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))

NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(WHITE_SPACE)] = False
#: ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[ord("A"):ord("Z") + 1] = LETTERS[ord("a"):ord("z") + 1] = LETTERS[128:] = True
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def reach(cls, n: int) -> None:
        if len(cls.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))


def span_hasher(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes ``values[start:end]`` for many spans at once; equal spans hash alike anywhere."""
    _Powers.reach(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _Powers.up[:len(values)], out=sums[1:])

    def hashes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * _Powers.down[start] + (end - start).astype(np.uint64))

    return hashes


def window_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hasher(values)(start, end)


@dataclass
class TextChunk:
    """Some consecutive texts of a column and the spans of their words."""

    first_row: int
    data: np.ndarray      # bytes of the texts
    offsets: np.ndarray   # where each text starts in data, and the end
    start: np.ndarray     # first byte of each word
    end: np.ndarray       # byte after each word
    bounds: np.ndarray    # words of text i: bounds[i] to bounds[i + 1]

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """One 64-bit hash for each word."""
        return self.byte_hasher(fold_case)(self.start, self.end)

    def byte_hasher(self, fold_case: bool = False) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Hashes any spans of the chunk's bytes, such as the beginnings of words."""
        return span_hasher(_BYTE_VALUES[LOWER_CASE[self.data] if fold_case else self.data])

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are marked."""
        sums = np.concatenate([[0], np.cumsum(marked)])
        return np.diff(sums[self.offsets])


def chunks(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Iterator[TextChunk]:
    """Cut a string column (NULL: an empty text) into chunks with their word spans."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        part = data[offsets[row]:offsets[stop]]
        local = offsets[row:stop + 1] - offsets[row]
        inside = np.zeros(len(part) + 2, dtype=bool)
        inside[1:-1] = word_bytes[part]
        breaks = np.zeros(len(part) + 1, dtype=bool)
        breaks[local] = True
        start = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks))
        end = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
        yield TextChunk(row, part, local, start, end, np.searchsorted(start, local))
        row = stop


def shingle_sets(chunk: TextChunk, size: int, fold_case: bool = True) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words has its whole sequence as the one shingle; a text
    without words has an empty set.
    """
    words = chunk.hashes(fold_case)
    first = np.arange(len(words))
    hashes = window_hashes(words, first, np.minimum(first + size, len(words)))
    out = []
    for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(hashes[a:b - size + 1]))
        else:
            out.append(window_hashes(words[a:b], np.zeros(int(b > a), int), np.full(int(b > a), b - a)))
    return out

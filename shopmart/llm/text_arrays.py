"""Words of many texts at once, as numpy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. These are single bytes in UTF-8 and never part of another character, so words can
be found on the bytes. A NULL text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 2 << 20

SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters that aren't letters; bytes of all other characters count as letters.
NOT_LETTERS = np.ones(256, bool)
NOT_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = False
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [(1 << 64) - 1], np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def give_back_memory() -> None:
    """Returns memory that this process has freed but still holds. Spark's Python workers live on from stage to stage, and
    would keep the most that any stage took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts have about ``most`` bytes, one text at least. Memory freed by then is given back
    behind the last one."""
    sizes = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end
    give_back_memory()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts (one more entry: the end)."""
    column = column.fill_null("") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """The words of several texts: byte positions, and for each text the number of its first word
    (``first`` has one more entry: the number of all words)."""

    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        return cls.between(SPACES, *text_bytes(column))

    @classmethod
    def of_letters(cls, column: pa.Array) -> Words:
        """Runs of letters instead of words, in lower case (for Latin letters up to U+00DE)."""
        data, texts = text_bytes(column)
        capital = (data >= 65) & (data <= 90)
        capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        return cls.between(NOT_LETTERS, data + capital * np.uint8(32), texts)

    @classmethod
    def between(cls, separators: np.ndarray, data: np.ndarray, texts: np.ndarray) -> Words:
        """Runs of bytes for which the table ``separators`` has no mark."""
        space = separators[data]
        edge = np.ones(len(data) + 1, bool)  # whether a text starts here or white space stands before
        edge[1:] = space
        edge[texts] = True
        starts = np.flatnonzero(~space & edge[:-1])
        edge[:-1] = space
        edge[texts] = True
        ends = np.flatnonzero(~space & edge[1:]) + 1
        return cls(data, texts, starts, ends, np.searchsorted(starts, texts))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, eight bytes at a time. The first eight eights are chained; those of
    longer spans are scrambled with their places and added up, for all spans at once."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eights = np.ndarray(len(data) + 1, "<u8", padded.data, strides=(1,))
    sizes = (ends - starts).astype(np.int64)
    out = mix(sizes.astype(np.uint64) + _BASE)
    open_, at, left = np.arange(len(starts)), starts.astype(np.int64), sizes
    for _ in range(8):
        if not len(open_):
            return out
        out[open_] = mix((out[open_] ^ (eights[at] & _KEEP[np.minimum(left, 8)])) * _BASE)
        more = left > 8
        open_, at, left = open_[more], at[more] + 8, left[more] - 8
    if len(open_):
        counts = (left + 7) // 8
        first = np.cumsum(counts) - counts
        place = np.arange(counts.sum()) - np.repeat(first, counts)
        keep = _KEEP[np.minimum(np.repeat(left, counts) - 8 * place, 8)]
        each = mix((eights[np.repeat(at, counts) + 8 * place] & keep) ^ mix(place.astype(np.uint64) + _BASE))
        out[open_] = mix(out[open_] ^ np.add.reduceat(each, first))
    return out


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` values; entry i is the run that starts at i. Runs that would
    pass the end are left out, so the result has ``size - 1`` entries less."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    n = len(hashes) - size + 1
    out, done, power, width = np.zeros(n, np.uint64), 0, hashes, 1
    with np.errstate(over="ignore"):
        while True:
            if size & width:
                out = out * np.uint64(pow(int(_BASE), width, 1 << 64)) + power[done : done + n]
                done += width
            if 2 * width > size:
                return mix(out)
            power = power[:-width] * np.uint64(pow(int(_BASE), width, 1 << 64)) + power[width:]
            width *= 2

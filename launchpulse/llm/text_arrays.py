"""Whole columns of text as byte arrays, with words and rolling fingerprints found for many documents at once.

An Arrow string column already is one long run of UTF-8 bytes plus offsets.  These helpers cut it into pieces of a few
megabytes that hold whole documents, and find words, hashes of words and hashes of word or byte sequences with NumPy.
Words are the longest runs of bytes other than the ASCII white space 0x09-0x0D and 0x20.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
CHUNK_BYTES = 1 << 20

SOLID = np.ones(256, bool)
SOLID[[9, 10, 11, 12, 13, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Chunk(NamedTuple):
    """Rows ``first`` to ``last`` (exclusive) of a batch: their bytes, and where each document starts and ends in them."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a text column into chunks of whole documents; a NULL text counts as empty, a long one gets its own chunk."""
    texts = pc.fill_null(batch.column(column).cast(pa.large_string()), "")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that any bits of them can serve as a hash."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    x ^= x >> U64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=U64) * U64(0x9E3779B97F4A7C15))


class Rolling:
    """Hashes of any spans of a sequence of 64-bit values, from running sums of value times power of an odd base."""

    def __init__(self, base: int):
        self.base, self.powers, self.inverses = base, np.ones(1, U64), np.ones(1, U64)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The running sums that ``spans`` needs, one more than there are values."""
        n = len(values) + 1
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers))
            for name, base in (("powers", self.base), ("inverses", pow(self.base, -1, 1 << 64))):
                steps = np.full(size, base, U64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps))
        out = np.zeros(n, U64)
        np.cumsum(values * self.powers[: n - 1], out=out[1:])
        return out

    def spans(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])

    def windows(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all windows of ``length`` values, by start."""
        n = len(sums) - length
        return mix((sums[length:] - sums[:n]) * self.inverses[:n]) if n > 0 else np.zeros(0, U64)


BYTES, WORDS = Rolling(0x9E3779B97F4A7C15), Rolling(0xD1342543DE82EF95)


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = SOLID) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each document's first word (with the total count last).

    ``inside`` tells for each byte whether it is part of a word.
    """
    solid = inside[data]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    start, end = solid.copy(), solid.copy()
    start[1:] &= ~solid[:-1]
    end[:-1] &= ~solid[1:]
    start[inner] = solid[inner]
    end[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return BYTES.spans(BYTES.sums(BYTE_CODES[data]), starts, ends)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values, by start."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = np.minimum(out[:-step], out[step:])
        done += step
    return out


def spread(counts: np.ndarray) -> np.ndarray:
    """0..count-1 for each count in turn."""
    total = int(counts.sum())
    return np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)


def covered_runs(starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge windows of ``width`` that begin at ``starts`` into maximal runs (start, end)."""
    starts = np.unique(starts)
    if not len(starts):
        return starts, starts
    cut = np.flatnonzero(np.diff(starts) > width)
    return starts[np.concatenate([[0], cut + 1])], starts[np.concatenate([cut, [len(starts) - 1]])] + width

"""Words and word windows of whole texts as 64-bit hashes, computed in bulk inside a task.

Texts stay in their Arrow buffers: one pass over the bytes finds the words and
hashes them, so no Python object is made for a word.  Two words (or windows) are
taken as equal when their 64-bit hashes are equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
WINDOW_BASE = 0xC2B2AE3D27D4EB4F
CHUNK_BYTES = 1 << 20

#: Bytes that end a word: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Bytes that end a word where only letters, digits and everything beyond ASCII make words.
NOT_ALPHANUMERIC = np.array([b < 0x80 and not (chr(b).isascii() and chr(b).isalnum()) for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=U64) * U64(BASE))
    if lower:
        values[65:91] = values[97:123]
    return values


EXACT, LOWERED = _byte_values(False), _byte_values(True)


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown as longer texts come."""

    def __init__(self, base: int) -> None:
        self.base = base
        self.up = self.down = np.ones(0, U64)

    def first(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES)
            steps = np.full(size, self.base, U64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(self.base, -1, 1 << 64)
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


POWERS, WINDOW_POWERS = _Powers(BASE), _Powers(WINDOW_BASE)


@dataclass
class Words:
    """Words of consecutive texts: hashes, byte spans, and each text's first word (one more entry than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole texts of about ``max_bytes``.

    Yields (first row, end row, bytes, offsets); null texts are empty.  A longer
    text makes a run of its own.
    """
    column = column.cast(pa.large_string())
    n = len(column)
    if n == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if column.null_count:
        keep = ~column.is_null().to_numpy(zero_copy_only=False)
        if np.diff(offsets)[~keep].any():
            yield from text_chunks(column.fill_null(""), max_bytes)
            return
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """All words of the texts that lie end to end in ``data``; ``breaks`` marks the bytes that end a word."""
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, U64), none, none, np.zeros(len(offsets), np.int64))
    inside = ~breaks[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    up, down = POWERS.first(n)
    total = np.concatenate((np.zeros(1, U64), np.cumsum((LOWERED if lower else EXACT)[data] * up, dtype=U64)))
    hashes = mix((total[ends] - total[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word windows of each text, and each text's first window.

    A text with fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(first)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(per_text)))
    at = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], per_text)
    length = np.repeat(np.minimum(counts, size), per_text)
    up, down = WINDOW_POWERS.first(len(hashes))
    total = np.concatenate((np.zeros(1, U64), np.cumsum(hashes * up, dtype=U64)))
    return mix((total[at + length] - total[at]) * down[at] + length.astype(U64)), begin


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the byte spans from ``starts`` to ``ends``; spans of equal bytes have equal hashes."""
    up, down = POWERS.first(len(data) + 1)
    total = np.concatenate((np.zeros(1, U64), np.cumsum((LOWERED if lower else EXACT)[data] * up[:-1], dtype=U64)))
    return mix((total[ends] - total[starts]) * down[starts])


def seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal key comes earlier, and whether any equal key is there at all."""
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    earlier, anywhere = np.empty((2, len(keys)), bool)
    earlier[order], anywhere[order] = same[:-1], same[:-1] | same[1:]
    return earlier, anywhere


def spread(text_no: np.ndarray) -> np.ndarray:
    """A value for each text that, added to a hash, keeps equal hashes of different texts apart."""
    return mix((text_no + 1).astype(U64) * U64(WINDOW_BASE))


def per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text's span."""
    total = np.concatenate((np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


class HashFilter:
    """A blocked Bloom filter of 64-bit hashes: lets through all that were put in, and few others.

    Its size has a bound: with more hashes than it was made for, it lets more others through.
    """

    HASH_BITS, MOST_BLOCKS = 16, 1 << 22

    def __init__(self, n_hashes: int) -> None:
        self.blocks = np.zeros(min(self.MOST_BLOCKS, max(1024, n_hashes * self.HASH_BITS // 64)), U64)

    @staticmethod
    def places(hashes: np.ndarray, n_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the bits that it sets there."""
        h = mix(hashes)
        one, bits = U64(1), U64(63)
        marks = one << (h & bits) | one << (h >> U64(6) & bits) | one << (h >> U64(12) & bits) | one << (h >> U64(18) & bits)
        return ((h >> U64(24)) % U64(n_blocks)).astype(np.int64), marks

    def lets_through(self, hashes: np.ndarray) -> np.ndarray:
        block, marks = self.places(hashes, len(self.blocks))
        return self.blocks[block] & marks == marks


def hash_filter(hashes: DataFrame, n_hashes: int) -> HashFilter:
    """A filter of the hashes in the first column of a table that has ``n_hashes`` rows; only its blocks come to the driver."""
    out = HashFilter(n_hashes)
    n_blocks = len(out.blocks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, marks = HashFilter.places(batch.column(0).to_numpy().view(U64), n_blocks)
            yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(marks.view(np.int64))], ["block", "marks"])

    found = hashes.mapInArrow(place, "block long, marks long").groupBy("block").agg(F.bit_or("marks").alias("marks")).toArrow()
    out.blocks[found["block"].to_numpy()] = found["marks"].to_numpy().view(U64)
    return out

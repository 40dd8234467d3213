"""Benchmark passages inside documents, found by multi-pattern search with block shifts.

The search follows Wu and Manber (1994) with words in place of characters.  A
table says for each block of words how far the search may move on before a
pattern can end there; where the shift is nought, the patterns that end in this
block are compared with the text word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.core.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderweave.llm.columns import add_text_columns
from borderweave.llm.words import NOT_ALPHANUMERIC, find_words, text_chunks, windows
from borderweave.session import new_run_dir

BLOCK = 3


@dataclass
class PatternSet:
    """Patterns of one length: word hashes (a row for each), sorted by their last block, and the shift table."""

    words: np.ndarray
    items: np.ndarray
    last_blocks: np.ndarray
    blocks: np.ndarray
    shifts: np.ndarray

    @property
    def length(self) -> int:
        return self.words.shape[1]

    @property
    def block(self) -> int:
        return min(BLOCK, self.length)


def _blocks(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size``-word blocks that start at each word of one row of words."""
    return windows(words, np.array([0, len(words)]), size)[0]


def pattern_sets(items: list[tuple[str | None, str | None]], window: int) -> list[PatternSet]:
    """Every ``window``-word window of every (item id, text), grouped by length; a shorter item is one window."""
    by_length: dict[int, tuple[list, list]] = {}
    column = pa.array([text for _, text in items], pa.large_string())
    for row, _, data, offsets in text_chunks(column):
        found = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
        for i, (a, b) in enumerate(zip(found.first[:-1], found.first[1:], strict=True)):
            if length := min(window, b - a):
                rows = np.lib.stride_tricks.sliding_window_view(found.hashes[a:b], length)
                words, owners = by_length.setdefault(int(length), ([], []))
                words.append(rows)
                owners.append(np.full(len(rows), row + i))
    sets = []
    for length, (words, owners) in by_length.items():
        words, owners, size = np.concatenate(words), np.concatenate(owners), min(BLOCK, length)
        per_row = length - size + 1
        at = np.lib.stride_tricks.sliding_window_view(words, size, axis=1).reshape(-1, size)
        blocks = windows(at.ravel(), np.arange(0, at.size + 1, size), size)[0].reshape(len(words), per_row)
        order = np.argsort(blocks[:, -1], kind="stable")
        shifts = np.tile(np.arange(per_row - 1, -1, -1), len(words))
        nearest = np.lexsort((shifts, blocks.ravel()))
        unique, first = np.unique(blocks.ravel()[nearest], return_index=True)
        sets.append(PatternSet(words[order], owners[order], blocks[order, -1], unique, shifts[nearest][first]))
    return sets


def occurrences(hashes: np.ndarray, first: np.ndarray, patterns: PatternSet) -> tuple[np.ndarray, np.ndarray]:
    """Where patterns occur in texts: (first word, pattern row) for each occurrence.

    All texts are searched side by side, each moving on by its own shifts.
    """
    length, size = patterns.length, patterns.block
    if not len(hashes):
        return np.zeros((2, 0), np.int64)
    last = first[1:] - length
    at = first[:-1][last >= first[:-1]].copy()
    last = last[last >= first[:-1]]
    blocks = windows(hashes, np.array([0, len(hashes)]), size)[0]
    found_at, found_row = [], []
    while len(at):
        block = blocks[at + length - size]
        row = np.minimum(np.searchsorted(patterns.blocks, block), len(patterns.blocks) - 1)
        shift = np.where(patterns.blocks[row] == block, patterns.shifts[row], length - size + 1)
        if (hit := shift == 0).any():
            low = np.searchsorted(patterns.last_blocks, block[hit], "left")
            many = np.searchsorted(patterns.last_blocks, block[hit], "right") - low
            where = np.repeat(at[hit], many)
            rows = np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)
            for j in range(length):
                same = hashes[where + j] == patterns.words[rows, j]
                where, rows = where[same], rows[same]
            found_at.append(where)
            found_row.append(rows)
        at = at + np.maximum(shift, 1)
        left = at <= last
        at, last = at[left], last[left]
    if not found_at:
        return np.zeros((2, 0), np.int64)
    return np.concatenate(found_at), np.concatenate(found_row)


def _shared_patterns(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> Broadcast:
    """The pattern tables and ids of one block of items, sent to all tasks."""
    return docs.sparkSession.sparkContext.broadcast((pattern_sets(items, window), [i for i, _ in items]))


def _search(docs: DataFrame, shared: Broadcast, keep_text: bool) -> DataFrame:
    def start():
        sets, names = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, hits, found = [], [], []
            for _, _, data, offsets in text_chunks(texts):
                words = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
                n = len(offsets) - 1
                hit_words, owners = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)]
                for patterns in sets:
                    at, rows = occurrences(words.hashes, words.first, patterns)
                    hit_words.append((at[:, None] + np.arange(patterns.length)).ravel())
                    owners.append(np.stack((np.searchsorted(words.first, at, "right") - 1, patterns.items[rows])))
                hit = np.unique(np.concatenate(hit_words))
                text_of = np.searchsorted(words.first, hit, "right") - 1
                counts.append(words.counts)
                cuts = np.searchsorted(text_of, np.arange(n + 1)).astype(np.int32)
                hits.append(pa.ListArray.from_arrays(cuts, pa.array((hit - words.first[text_of]).astype(np.int32))))
                pairs = np.unique(np.concatenate(owners, axis=1), axis=1)
                cuts = np.searchsorted(pairs[0], np.arange(n + 1)).astype(np.int32)
                found.append(pa.ListArray.from_arrays(cuts, pa.array([names[i] for i in pairs[1]], pa.string())))
            if not counts:
                return [pa.array([], t) for t in (pa.int64(), pa.list_(pa.int32()), pa.list_(pa.string()))]
            return [pa.array(np.concatenate(counts)), pa.concat_arrays(hits), pa.concat_arrays(found)]

        return compute

    return add_text_columns(docs, "n_words long, hit_words array<int>, item_ids array<string>", start, keep_text=keep_text)


def _item_blocks(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's items in lists of about ``max_words`` words."""
    n_bytes = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + n_bytes // (2 * max_words)  # a word has two bytes at least, with the break after it
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    for i in range(n_blocks):
        yield [(r[0], r[1]) for r in benchmark.filter(block == i).select(F.col("item_id").cast("string"), "text").collect()]


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, max_words: int = 1_000_000, keep_text: bool = True
) -> DataFrame:
    """Add to each document what it shares with the items of ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters and digits, A-Z taken as a-z.  A pattern is any
    ``window`` consecutive words of an item, or all words of a shorter item.
    Adds ``n_words``, ``hit_words`` (numbers of the words inside any occurrence,
    from 0) and ``item_ids`` (items with an occurring pattern).  A null or empty
    text has no words; an item without words has no pattern; an item whose id is
    null hits words but is not listed; items of one id count as one.

    The items are searched in blocks of about ``max_words`` words.  One block is
    sent to all tasks; with more, the documents are written once with row
    numbers, and each block's hits are written before the next block is read, so
    memory holds the patterns of one block, however large the benchmark is.
    """
    blocks = _item_blocks(benchmark, max_words)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        found = _search(docs, _shared_patterns(docs, first, window), keep_text)
    else:
        path = new_run_dir(docs.sparkSession, "decontamination")
        docs.withColumn("_doc_row", F.monotonically_increasing_id()).write.parquet(f"{path}/documents")
        rows = docs.sparkSession.read.parquet(f"{path}/documents")
        for items in chain([first, second], blocks):
            shared = _shared_patterns(docs, items, window)
            _search(rows.select("_doc_row", "text"), shared, False).write.mode("append").parquet(f"{path}/hits")
            shared.destroy()
        merged = docs.sparkSession.read.parquet(f"{path}/hits").groupBy("_doc_row").agg(
            F.first("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("hit_words")))).alias("hit_words"),
            F.flatten(F.collect_list("item_ids")).alias("item_ids"),
        )
        found = rows.drop("n_words", "hit_words", "item_ids").join(merged, "_doc_row").drop("_doc_row")
        found = found if keep_text else found.drop("text")
    listed = F.array_sort(F.array_distinct(F.filter("item_ids", lambda i: i.isNotNull())))
    return found.withColumn("item_ids", listed)


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and not none, are hit."""
    n_hit = F.size("hit_words")
    return (n_hit > 0) & (100 * n_hit.cast("long") >= percent * F.col("n_words"))

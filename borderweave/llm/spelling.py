"""Spelling variants of words: rare words next to a much more frequent one that differs in one letter.

For each word, the hashes of all words one edit away are made and looked up in
blocked Bloom filters of the vocabulary, one for each word length.  Only edits
that a filter lets through become strings and are joined with the vocabulary,
which removes the false ones.  Filters are sent to the tasks in windows of
fixed size, so a larger vocabulary takes more windows, not more memory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.llm.words import U64, HashFilter
from borderweave.session import new_run_dir, work_dir

#: What a word is made of; only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
BASE = 0x9E3779B97F4A7C15
#: A block of a filter is one 64-bit number, and a word sets four of its bits.
WORD_BITS, LEAST_BLOCKS, WINDOW_BLOCKS = 16, 1024, 1 << 22
COUNTED_AT_ONCE, PROBES_AT_ONCE = 1_000_000, 1 << 21


def count_words(docs: DataFrame, min_length: int = 6) -> DataFrame:
    """Words of ``min_length`` letters or more in all ``docs`` (``text``), and how often each occurs: ``word, n``.

    A word is a longest run of letters.  Null and empty texts have none; repeated rows count each time.
    """
    word = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def row_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Bytes are lower-cased for A-Z alone.
                    found.update(word.findall(text.as_buffer().to_pybytes().lower().decode()))
                if len(found) > COUNTED_AT_ONCE:
                    yield row_batch()
                    found.clear()
        yield row_batch()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _points(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each word."""
    return np.array(words, f"<U{len(words[0])}").view("<u4").reshape(len(words), -1)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, BASE, U64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and code points of the words of each length."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts], np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        step = max(1, PROBES_AT_ONCE // (64 * int(length)))
        for begin in range(0, len(rows), step):
            some = rows[begin : begin + step]
            yield some, _points([texts[i] for i in some])


class Filters:
    """Where each word length's blocks lie in one long row of blocks."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.size = {length: max(LEAST_BLOCKS, n * WORD_BITS // 64) for length, n in sorted(counts.items())}
        ends = np.cumsum(list(self.size.values()))
        self.total = int(ends[-1]) if len(ends) else 0
        self.begin = {length: int(end) - size for (length, size), end in zip(self.size.items(), ends, strict=True)}

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits in it that stand for a word's hash."""
        block, marks = HashFilter.places(hashes, self.size[length])
        return block + self.begin[length], marks


def _set_bits(words: DataFrame, filters: Filters) -> DataFrame:
    """The filters' blocks that are not empty: ``block, bits``."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, points in _by_length(batch.column(0)):
                length = points.shape[1]
                block, bits = filters.place((points * _powers(length)).sum(axis=1, dtype=U64), length)
                yield pa.RecordBatch.from_arrays([pa.array(block), pa.array(bits.view(np.int64))], ["block", "bits"])

    return words.select("word").mapInArrow(place, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def _edits(points: np.ndarray, alphabet: np.ndarray, lengths: set[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of words one edit away from words of one length, each pair of words from one side only.

    Yields the edits' length, the words' row numbers, the place of the edit and
    the new letter (0: deleted) beside the hash.  Of two words that differ in a letter, the one
    with the smaller letter makes the edit; of equal letters in a row, the first is deleted.
    """
    n, length = points.shape
    power = _powers(length)
    terms = points * power
    total = terms.sum(axis=1, dtype=U64)
    if length - 1 in lengths:
        before = np.cumsum(terms, axis=1, dtype=U64) - terms
        shorter = before + (total[:, None] - before - terms) * U64(pow(BASE, -1, 1 << 64))
        first = np.ones(points.shape, bool)
        first[:, 1:] = points[:, 1:] != points[:, :-1]
        row, place = np.nonzero(first)
        yield length - 1, np.column_stack((row, place, np.zeros(len(row), np.int64))), shorter[row, place]
    step = max(1, PROBES_AT_ONCE // (n * len(alphabet)))
    for begin in range(0, length, step):
        some = points[:, begin : begin + step]
        row, place, letter = np.nonzero(alphabet > some[:, :, None])
        place, new = place + begin, alphabet[letter]
        # Differences wrap around, as the hashes do.
        edits = np.column_stack((row, place, new.astype(np.int64)))
        yield length, edits, total[row] + (new - points[row, place]) * power[place]


def _possible_pairs(words: DataFrame, filters: Filters, alphabet: np.ndarray, blocks: np.ndarray, window: int) -> DataFrame:
    """Edits of all ``words`` that a window of the filters lets through: ``word, n, other``."""
    lengths = set(filters.size)
    shared = words.sparkSession.sparkContext.broadcast(blocks)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _by_length(batch.column(0)):
                for length, edits, hashes in _edits(points.astype(U64), alphabet, lengths):
                    block, bits = filters.place(hashes, length)
                    block -= window
                    inside = np.flatnonzero((block >= 0) & (block < len(shared.value)))
                    row, place, new = edits[inside[shared.value[block[inside]] & bits[inside] == bits[inside]]].T
                    if not len(row):
                        continue
                    changed = points[row]
                    if length < points.shape[1]:
                        changed = changed[np.arange(length + 1) != place[:, None]].reshape(-1, length)
                    else:
                        changed[np.arange(len(row)), place] = new
                    others = np.ascontiguousarray(changed).view(f"<U{length}").ravel().tolist()
                    source = pa.array(rows[row])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(source), batch.column(1).take(source), pa.array(others, pa.string())], ["word", "n", "other"]
                    )

    return words.select("word", "n").mapInArrow(probe, "word string, n long, other string")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (``word, n``, each word once) that differ by one letter inserted, deleted or replaced.

    Returns ``word, other, other_n``, each pair both ways.
    """
    folder = new_run_dir(words.sparkSession, "near-words")
    spark = words.sparkSession
    filters = Filters({r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()})
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).filter("letter != ''").distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters), U64)
    _set_bits(words, filters).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    for window in range(0, max(filters.total, 1), WINDOW_BLOCKS):
        inside = blocks.filter(F.col("block").between(window, window + WINDOW_BLOCKS - 1)).toArrow()
        bits = np.zeros(min(WINDOW_BLOCKS, max(filters.total - window, 1)), U64)
        bits[inside["block"].to_numpy() - window] = inside["bits"].to_numpy().view(U64)
        _possible_pairs(words, filters, alphabet, bits, window).write.parquet(f"{folder}/possible/window={window}")
    possible = spark.read.parquet(f"{folder}/possible").select("word", "n", "other")
    known = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = possible.join(known, "other")
    both = F.explode(
        F.array(
            F.struct(F.col("word").alias("word"), F.col("other").alias("other"), F.col("other_n").alias("other_n")),
            F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")),
        )
    )
    return pairs.select(both.alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Group the spellings of the words of all ``docs`` (``text``) under their most frequent form.

    Takes words of ``min_length`` letters or more that occur ``min_count`` times or more.
    Returns ``word, form, root, n, n_near, form_n``: ``n_near`` words are one
    letter away; ``form`` is the most frequent of them (the first in code-point order of several), if it is
    ``factor`` times as frequent or more, else null; ``root`` is the last form on
    the way from form to form.  Null and empty texts have no words, repeated
    rows count each time, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    work_dir(spark)
    folder = new_run_dir(spark, "spelling")
    count_words(docs, min_length).filter(F.col("n") >= min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    nearest = (
        near_words(words)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("top"))
    )
    is_form = -F.col("top.n") >= factor * F.col("n")
    words.join(nearest, "word", "left").select(
        "word",
        F.when(is_form, F.col("top.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("top.n")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # Counts grow by the factor at each step, so this many doublings reach the end of every chain.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(63 / math.log2(factor)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")).checkpoint()
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

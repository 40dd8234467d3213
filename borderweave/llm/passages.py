"""Passages that repeat in other documents: whole paragraphs by MinHash banding, verbatim stretches by winnowing.

A paragraph is a line.  Its set of word n-grams gets 64 minima, in 16 bands of
4: two paragraphs of Jaccard similarity 0.8 share a band in 99.98 % of cases.
Paragraphs that share a band are compared exactly, and those that are similar,
directly or through others, form a cluster, of which the first stays.

Stretches don't depend on line breaks.  Of each ``WINNOW`` word windows in a row
the one with the least hash is a fingerprint (Schleimer et al., 2003), so two texts
that share a stretch of ``WINNOW - 1`` words more than a window share a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.llm.similarity_join import join_blocks, set_hashes
from borderweave.llm.words import U64, find_words, hash_filter, mix, seen_before, spread, text_chunks, windows
from borderweave.operators.graph import connected_components
from borderweave.session import work_dir

BANDS, ROWS = 16, 4
FACTORS = mix(np.arange(1, BANDS * ROWS + 1, dtype=U64)) | U64(1)
NEWLINE = 10
BROADCAST_SETS = 500_000
WINNOW = 8


def _paragraphs(texts: pa.Array, size: int, min_words: int):
    """Runs of paragraphs with ``min_words`` words or more: row and number of each, byte spans, word counts and n-gram sets."""
    for row, _, data, offsets in text_chunks(texts):
        cuts = np.union1d(offsets, np.flatnonzero(data == NEWLINE) + 1)
        words = find_words(data, cuts, lower=True)
        hashes, first = windows(words.hashes, words.first, size)
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        chosen = words.counts >= min_words
        earlier, _ = seen_before(hashes + spread(owner))
        keep = ~earlier & chosen[owner]
        lines = np.flatnonzero(chosen)
        text_no = np.searchsorted(offsets, cuts[lines], "right") - 1
        first_line = np.searchsorted(cuts, offsets)[text_no]
        yield {
            "row": row + text_no,
            "number": lines - first_line,
            "first_word": words.first[lines] - words.first[first_line],
            "starts": cuts[lines],
            "ends": cuts[lines + 1],
            "data": data,
            "n_words": words.counts[lines],
            "hashes": hashes[keep],
            "first": np.searchsorted(owner[keep], np.append(lines, len(first))),
        }


def _bands(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A row of band hashes for each set."""
    bands = np.zeros((len(first) - 1, BANDS), U64)
    for i, factor in enumerate(FACTORS):
        value = hashes * factor
        least = np.minimum.reduceat(value ^ (value >> U64(29)), first[:-1])
        bands[:, i // ROWS] = mix(bands[:, i // ROWS] + least + U64(i))
    return bands


def _least_of_each(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Places of the least hash of any ``WINNOW`` in a row of one text, and of all of a shorter text's."""
    sizes = np.diff(first)
    short = first[:-1][(sizes > 0) & (sizes < WINNOW)]
    reach = short[:, None] + np.arange(WINNOW)
    within = reach < first[np.searchsorted(first, short, "right")][:, None]
    least = np.append(hashes, np.full(WINNOW, ~U64(0)))
    found = short + np.where(within, least[reach], ~U64(0)).argmin(1)
    # A hash is the least of some row if no row around it has a greater least one.
    for step in (1, 2, 4):
        least = np.minimum(least[:-step], least[step:])
    least = least[: len(hashes)]
    least[np.arange(len(hashes)) + WINNOW > np.repeat(first[1:], sizes)] = 0
    greatest = np.append(np.zeros(WINNOW - 1, U64), least)
    for step in (1, 2, 4):
        greatest = np.maximum(greatest[:-step], greatest[step:])
    return np.union1d(found, np.flatnonzero(greatest == hashes))


def _fingerprints(texts: pa.Array, n_words: int):
    """Runs of fingerprints, windows of ``n_words`` words: row, hash, first word and the line it is in."""
    for row, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, lower=True)
        hashes, first = windows(words.hashes, words.first, n_words)
        if not len(hashes):
            continue
        at = _least_of_each(hashes, first)
        text_no = np.searchsorted(first, at, "right") - 1
        long_enough = words.counts[text_no] >= n_words
        at, text_no = at[long_enough], text_no[long_enough]
        # A window that overlaps an equal one is no copy of it, as in a word said over and over.
        order = np.lexsort((at, text_no, hashes[at]))
        found, where = hashes[at][order], at[order]
        overlaps = np.zeros(len(at), bool)
        overlaps[order[1:]] = (
            (found[1:] == found[:-1]) & (text_no[order][1:] == text_no[order][:-1]) & (np.diff(where) < n_words)
        )
        at, text_no = at[~overlaps], text_no[~overlaps]
        word = at - first[text_no]
        breaks = np.flatnonzero(data == NEWLINE)
        line = np.searchsorted(breaks, words.starts[words.first[text_no] + word]) - np.searchsorted(breaks, offsets)[text_no]
        yield row + text_no, hashes[at].view(np.int64), word, line


def repeated_stretches(docs: DataFrame, n_words: int = 25) -> DataFrame:
    """Stretches of ``docs`` (``doc_id``, ``text``) that occur word for word elsewhere, wherever lines break.

    Every stretch of ``n_words + WINNOW - 1`` words or more is found; up to
    ``WINNOW - 1`` words at either end may stay outside.  Columns are those of
    ``repeated_passages``.
    """
    work_dir(docs.sparkSession)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, found, _, _ in _fingerprints(batch.column(0), n_words):
                values, counts = np.unique(found, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(counts)], ["hash", "n"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, found, word, line in _fingerprints(batch.column(2), n_words):
                kept = likely.value.lets_through(found.view(U64))
                row, found, word, line = pa.array(row[kept]), found[kept], word[kept], line[kept]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(row), batch.column(1).take(row), pa.array(found), pa.array(word), pa.array(line.astype(np.int32))],
                    ["text_no", "doc_id", "hash", "first_word", "paragraph"],
                )

    shared = docs.select("text").mapInArrow(hashes, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).filter("n > 1")
    shared = shared.select("hash").checkpoint()
    n_shared = shared.count()
    # Nearly all places of hashes that aren't shared stay out of the join.
    likely = docs.sparkSession.sparkContext.broadcast(hash_filter(shared, n_shared))
    if n_shared <= BROADCAST_SETS:
        shared = F.broadcast(shared)
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    numbered = docs.select(F.monotonically_increasing_id().alias("text_no"), "doc_id", "text")
    place = f"text_no long, doc_id {doc_type}, hash long, first_word long, paragraph int"
    rows = numbered.mapInArrow(places, place).join(shared, "hash").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_no", "first_word", "paragraph")
    copies = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n_copies"), F.min(order).alias("least"))

    # Windows that overlap and have their copies in the same places are one stretch.
    along = Window.partitionBy("text_no").orderBy("first_word")
    same = [F.col("n_copies"), F.col("least.text_no"), F.col("first_word") - F.col("least.first_word")]
    goes_on = F.col("first_word") <= F.lag("first_word").over(along) + n_words
    for value in same:
        goes_on &= value == F.lag(value).over(along)
    begin = F.min(F.struct("first_word", "paragraph", "hash", "doc_id", "least", "n_copies"))
    return (
        rows.join(copies, "hash")
        .withColumn("goes_on", goes_on)
        .withColumn("stretch", F.sum(F.when(F.col("goes_on"), 0).otherwise(1)).over(along))
        .groupBy("text_no", "stretch")
        .agg(begin.alias("begin"), F.max("first_word").alias("last"))
        .select(
            "begin.doc_id",
            "begin.paragraph",
            "begin.first_word",
            (F.col("last") - F.col("begin.first_word") + n_words).alias("n_words"),
            F.col("begin.hash").alias("cluster_id"),
            F.col("begin.least.doc_id").alias("first_doc_id"),
            F.col("begin.least.paragraph").alias("first_paragraph"),
            "begin.n_copies",
            ((F.col("text_no") != F.col("begin.least.text_no")) | (F.col("begin.first_word") != F.col("begin.least.first_word"))).alias("removed"),
        )
    )


def repeated_passages(docs: DataFrame, min_words: int = 25, size: int = 5, percent: int = 80) -> DataFrame:
    """Passages of ``docs`` (``doc_id``, ``text``) that repeat in any document.

    These are paragraphs that repeat, exactly or nearly, and stretches that repeat
    word for word inside longer lines or over line breaks.  A stretch inside a
    repeated paragraph is listed besides it.

    Returns one row for each passage: ``doc_id``, ``paragraph`` (the line it begins
    in, from 0), ``first_word`` (its place in the text, from 0), ``n_words``,
    ``cluster_id``, ``first_doc_id`` and ``first_paragraph``
    (the cluster's first, by doc_id with null last), ``n_copies`` and
    ``removed``: all but the first go.  Passages under ``min_words`` words are
    left alone, as are null and empty texts.  Rows that repeat count as documents
    of their own, and an empty table has no passages.
    """
    return repeated_paragraphs(docs, min_words, size, percent).unionByName(repeated_stretches(docs, min_words))


def repeated_paragraphs(docs: DataFrame, min_words: int = 25, size: int = 5, percent: int = 80) -> DataFrame:
    """The whole paragraphs among ``repeated_passages``."""
    work_dir(docs.sparkSession)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in _paragraphs(batch.column(2), size, min_words):
                sets = set_hashes(p["hashes"], p["first"])
                # Equal sets have equal bands: the first of a run brings them for all.
                once = np.zeros(len(sets), bool)
                once[np.unique(sets, return_index=True)[1]] = True
                found = _bands(p["hashes"], p["first"])[once].ravel().view(np.int64) if len(sets) else np.zeros(0, np.int64)
                ends = np.concatenate(([0], np.cumsum(once) * BANDS)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(p["row"])),
                        batch.column(1).take(pa.array(p["row"])),
                        pa.array(p["number"].astype(np.int32)),
                        pa.array(p["first_word"]),
                        pa.array(p["n_words"]),
                        pa.array(sets),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(found)),
                    ],
                    ["text_no", "doc_id", "paragraph", "first_word", "n_words", "set_id", "bands"],
                )

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in _paragraphs(batch.column(0), size, min_words):
                ids, once = np.unique(set_hashes(p["hashes"], p["first"]), return_index=True)
                raw = p["data"].tobytes()
                lines = [raw[p["starts"][i] : p["ends"][i]].decode() for i in once]
                sizes = np.diff(p["first"])[once]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(sizes), pa.array(lines, pa.string())], ["set_id", "n_shingles", "text"]
                )

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    place = f"text_no long, doc_id {doc_type}, paragraph int, first_word long, n_words long, set_id long, bands array<long>"
    numbered = docs.select(F.monotonically_increasing_id().alias("text_no"), "doc_id", "text")
    rows = numbered.mapInArrow(places, place).checkpoint()
    banded = rows.select(F.explode("bands").alias("band"), "set_id")
    blocks = banded.groupBy("band").agg(F.min("set_id").alias("block"), F.max("set_id").alias("last")).filter("block < last")
    members = banded.join(blocks.select("band", "block"), "band").select("block", "set_id").distinct().checkpoint()
    wanted = members.select("set_id").distinct().checkpoint()
    if wanted.count() <= BROADCAST_SETS:
        wanted = F.broadcast(wanted)
    examples = docs.select("text").mapInArrow(texts, "set_id long, n_shingles long, text string").join(wanted, "set_id")
    links = join_blocks(members, examples.dropDuplicates(["set_id"]).checkpoint(), size, percent).checkpoint()

    nodes = links.select(F.col("src").alias("node")).union(links.select("dst"))
    named = connected_components(nodes, links)
    clusters = (
        rows.groupBy("set_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_no", "paragraph")).alias("least"),
        )
        .join(named.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("cluster_id", F.coalesce("component", "set_id"))
    )
    repeated = clusters.groupBy("cluster_id").agg(F.sum("n").alias("n_copies"), F.min("least").alias("least")).filter("n_copies > 1")
    of_set = clusters.select("set_id", "cluster_id").join(repeated, "cluster_id")
    first = (F.col("text_no") == F.col("least.text_no")) & (F.col("paragraph") == F.col("least.paragraph"))
    return rows.join(of_set, "set_id").select(
        "doc_id",
        "paragraph",
        "first_word",
        "n_words",
        "cluster_id",
        F.col("least.doc_id").alias("first_doc_id"),
        F.col("least.paragraph").alias("first_paragraph"),
        "n_copies",
        (~first).alias("removed"),
    )

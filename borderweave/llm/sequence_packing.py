"""Documents packed into sequences of a fixed number of tokens, by shortest-pack-first over lengths.

Texts longer than a sequence are cut into full pieces and a rest.  How many
pieces there are of each length decides the packing (Krell et al., 2021): from
the longest length to the shortest, pieces go to the packs that have most room
left.  Only counts of pieces and packs are kept for this, so the work does not
grow with the corpus.  The packs are then joined back to the pieces: piece
number r of a length takes that length's place number r.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.llm.token_ids import ByteIds, PieceIds, binary_rows, encode_texts, shared_ids
from borderweave.session import new_run_dir

#: The pieces of one length are numbered in so many groups, so that no common length lands in one task.
GROUPS = 64

Pack = tuple[tuple[int, ...], int]


def pack_lengths(counts: np.ndarray, size: int) -> list[Pack]:
    """Packs for ``counts[n]`` pieces of each length n up to ``size``: the lengths in a pack, and how many such packs."""
    done: list[Pack] = []
    filled: list[tuple[int, int, Pack]] = []  # a heap, so that the shortest packs come first
    made = 0
    for length in range(size, 0, -1):
        left = int(counts[length])
        while left:
            if filled and filled[0][0] + length <= size:
                total, _, (lengths, n) = heapq.heappop(filled)
            else:
                total, lengths, n = 0, (), left
            used = min(left, n)
            left -= used
            for now, pack in ((total + length, ((*lengths, length), used)), (total, (lengths, n - used))):
                if pack[1] and now == size:
                    done.append(pack)
                elif pack[1]:
                    made += 1
                    heapq.heappush(filled, (now, made, pack))
    return done + [pack for _, _, pack in sorted(filled)]


class Places:
    """Where the pieces of each length go: sequence and offset of piece number r."""

    def __init__(self, packs: list[Pack], size: int) -> None:
        rows, taken, sequence = [], np.zeros(size + 1, np.int64), 0
        for lengths, n in packs:
            offset = 0
            for length in lengths:
                rows.append((length, taken[length], sequence, offset))
                taken[length] += n
                offset += length
            sequence += n
        rows.sort()
        self.length, self.rank, self.sequence, self.offset = np.array(rows, np.int64).reshape(-1, 4).T
        self.begin = np.searchsorted(self.length, np.arange(size + 1))
        # Lengths one after the other make one ascending row of numbers to search.
        self.before = np.concatenate(([0], np.cumsum(taken)[:-1]))
        self.key = self.before[self.length] + self.rank

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.key, self.before[length] + rank, "right") - 1
        return self.sequence[at] + rank - self.rank[at], self.offset[at]


def cut_texts(docs: DataFrame, tokenizer_path: str, end_id: int, size: int, kind: type[PieceIds] = ByteIds) -> DataFrame:
    """Token ids of all ``docs`` (``doc_id``, ``text``) in pieces of ``size`` ids, and a rest of fewer.

    Returns ``doc_id, doc_tokens, start, length, ids``; ``end_id`` ends each
    document.  ``ids`` has two bytes for each id if the vocabulary allows, else four.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared_ids(kind, tokenizer_path)
        narrow = max(pieces.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16
        for batch in batches:
            ids, first = encode_texts(pieces, batch.column(1), end_id)
            tokens = np.diff(first)
            n = -(-tokens // size)
            row = np.repeat(np.arange(len(n)), n)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)) * size
            arrays = [
                batch.column(0).take(pa.array(row)),
                pa.array(tokens[row]),
                pa.array(start),
                pa.array(np.minimum(tokens[row] - start, size)),
                binary_rows(ids.astype("<u2" if narrow else "<u4"), np.append(first[row] + start, first[-1])),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "doc_tokens", "start", "length", "ids"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {key}, doc_tokens long, start long, length long, ids binary")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 1024, kind: type[PieceIds] = ByteIds) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``size`` token ids.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids`` (each a little-endian unsigned 32-bit
    integer), ``doc_tokens`` (ids of its document), ``sequence_id`` and
    ``offset`` (ids before it in its sequence).  A null or empty text has
    ``end_id`` alone.  Repeated rows and rows without an id are documents of
    their own; an empty table has no sequences; other columns are left out.
    """
    path = new_run_dir(docs.sparkSession, "pieces")
    cut = cut_texts(docs, tokenizer_path, end_id, size, kind)
    # A plain hash of the piece's place in the corpus deals the pieces of a length to groups.
    cut.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(GROUPS)).cast("int")).write.parquet(path)
    pieces = docs.sparkSession.read.parquet(path)
    found = pieces.groupBy("length", "group").count().collect()  # a row for each length and group at most
    counts = np.zeros((size + 1, GROUPS), np.int64)
    for row in found:
        counts[row["length"], row["group"]] = row["count"]
    places = Places(pack_lengths(counts.sum(axis=1), size), size)
    earlier = np.cumsum(counts, axis=1) - counts

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, ids, group, number = batch.columns
            length = kept[3].to_numpy()
            sequence, offset = places.find(length, earlier[length, group.to_numpy()] + number.to_numpy() - 1)
            first = np.concatenate(([0], np.cumsum(length)))
            data = b"".join(ids.to_pylist())
            wide = np.frombuffer(data, "<u2" if len(data) < 4 * first[-1] else "<u4").astype("<u4")
            arrays = [*kept, binary_rows(wide, first), pa.array(sequence), pa.array(offset)]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names[:5], "sequence_id", "offset"])

    order = Window.partitionBy("length", "group").orderBy("doc_id", "start", "doc_tokens", "ids")
    numbered = pieces.select("doc_id", "doc_tokens", "start", "length", "ids", "group", F.row_number().over(order).alias("number"))
    names = [f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "group"]
    return numbered.mapInArrow(place, ", ".join([*names, "sequence_id long", "offset long"]))

"""Token ids of whole documents in entropy-coded files.

A token file is a folder with two Parquet tables.

``frequencies`` (token_id, frequency): one table for the whole file; the
frequencies sum to 2**20.

``blocks``: one row for each block of about half a million ids, in the order of
``part`` and ``block``.  A block holds whole documents: ``doc_ids`` and
``doc_tokens`` (ids of each).  Its ids are coded by a range asymmetric numeral
system in ``n_lanes`` interleaved lanes: id number i is in lane i modulo
``n_lanes``.  ``states`` has each lane's state to start decoding from and
``words`` the 32-bit words that all lanes read in turn.  A block needs nothing
but the frequencies, so blocks are decoded in parallel; ``start`` is the number
of ids before it in its part, and ``ids_crc32`` checks its ids, each as a
little-endian unsigned 32-bit integer.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderweave.llm.columns import add_text_columns
from borderweave.llm.token_ids import WordIds, encode_texts, shared_ids
from borderweave.llm.words import U64
from borderweave.session import new_run_dir

BITS = 20
LOWEST = U64(1 << 31)
BLOCK_IDS, MAX_LANES, LANE_IDS = 1 << 19, 2048, 256


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Replace ``text`` by ``n_tokens`` and ``ids``: the ids and ``end_id``, packed by :func:`_pack`."""

    def start():
        words = shared_ids(WordIds, tokenizer_path)

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, first = encode_texts(words, texts, end_id)
            packed = [_pack(ids[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True)]
            return [pa.array(np.diff(first)), pa.array(packed, pa.binary())]

        return compute

    return add_text_columns(docs, "n_tokens long, ids binary", start, keep_text=False)


def _pack(ids: np.ndarray) -> bytes:
    """The ids' low bytes, then their next ones, and so on as far as they have any, compressed."""
    width = max(1, (int(ids.max(initial=0)).bit_length() + 7) // 8)
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :width].T)
    return bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    width = packed[0]
    planes = pa.decompress(memoryview(packed)[1:], decompressed_size=width * n, codec="zstd")
    ids = np.zeros((n, 4), np.uint8)
    ids[:, :width] = np.frombuffer(planes, np.uint8).reshape(width, n).T
    return ids.view("<u4").ravel()


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Integer frequencies in proportion to ``counts`` that sum to 2**20, none of them 0."""
    if len(counts) > 1 << BITS:
        raise ValueError(f"at most {1 << BITS} different token ids fit a frequency table")
    scaled = 1 + np.floor(counts / counts.sum() * ((1 << BITS) - len(counts))).astype(np.int64)
    scaled[np.argmax(scaled)] += (1 << BITS) - scaled.sum()
    return scaled


class Coder:
    """Codes runs of token ids by a shared frequency table."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray) -> None:
        self.ids = ids
        self.sizes = frequencies.astype(U64)
        self.begins = (np.cumsum(frequencies) - frequencies).astype(U64)
        self.place = np.zeros(int(ids.max(initial=0)) + 1, np.int64)
        self.place[ids] = np.arange(len(ids))
        self.of_slot = np.repeat(np.arange(len(ids)), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of lanes, their states and the words to read."""
        lanes = min(MAX_LANES, 1 + len(ids) // LANE_IDS)
        states, words = np.full(lanes, LOWEST), []
        places = self.place[ids]
        for begin in range((len(ids) - 1) // lanes * lanes, -1, -lanes):
            symbol = places[begin : begin + lanes]
            x, size = states[: len(symbol)], self.sizes[symbol]
            full = x >= (size << U64(63 - BITS))
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> U64(32), x)
            whole = x // size
            states[: len(symbol)] = (whole << U64(BITS)) + (x - whole * size) + self.begins[symbol]
        return lanes, states, np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)

    def decode(self, n: int, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ``n`` ids that :meth:`encode` coded."""
        states, lanes, read = states.copy(), len(states), 0
        places = np.empty(n, np.int64)
        for begin in range(0, n, lanes):
            x = states[: min(lanes, n - begin)]
            slot = x & U64((1 << BITS) - 1)
            symbol = self.of_slot[slot.astype(np.int64)]
            places[begin : begin + lanes] = symbol
            x = self.sizes[symbol] * (x >> U64(BITS)) + slot - self.begins[symbol]
            low = np.flatnonzero(x < LOWEST)
            x[low] = (x[low] << U64(32)) | words[read : read + len(low)]
            read += len(low)
            states[: len(x)] = x
        return self.ids[places].astype(np.uint32)


BLOCKS = (
    "part int, block int, start long, doc_ids array<long>, doc_tokens array<long>, n_tokens long, "
    "n_lanes int, states binary, words binary, ids_crc32 long"
)


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for n, packed in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            counts = np.bincount(_unpack(packed.as_py(), n))
            if len(counts) > len(total):
                total, counts = counts, total
            total[: len(counts)] += counts
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "n"])


def _coder(frequencies: DataFrame) -> Coder:
    """One row for each token id of the vocabulary goes through the driver."""
    rows = sorted((r["token_id"], r["frequency"]) for r in frequencies.collect())
    ids, sizes = np.array(rows, np.int64).reshape(-1, 2).T
    return Coder(ids, sizes)


def write_token_file(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write the token ids of all ``docs`` (``doc_id``, ``text``) in ascending order of doc_id.

    ``end_id`` follows each document's ids, so a null or empty text has this one
    id.  Documents of one id are in the order of their ids' bytes; null comes first.
    """
    spark = docs.sparkSession
    kept = new_run_dir(spark, "token-ids")
    tokenize(docs.select("doc_id", "text"), tokenizer_path, end_id).write.option("compression", "none").parquet(kept)
    tokens = spark.read.parquet(kept)
    counted = tokens.select("n_tokens", "ids").mapInArrow(_count_ids, "token_id long, n long")
    rows = counted.groupBy("token_id").agg(F.sum("n").alias("n")).orderBy("token_id").collect()
    sizes = scaled_frequencies(np.array([r["n"] for r in rows], np.int64)) if rows else []
    table = [(r["token_id"], int(f)) for r, f in zip(rows, sizes, strict=True)]
    spark.createDataFrame(table, "token_id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    shared = spark.sparkContext.broadcast(_coder(spark.read.parquet(f"{path}/frequencies")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, start, held = TaskContext.get().partitionId(), 0, 0, 0
        docs, counts, parts = [], [], []

        def block() -> pa.RecordBatch:
            ids = np.concatenate(parts)
            lanes, states, words = shared.value.encode(ids)
            row = (part, number, start, docs, counts, len(ids), lanes, states.tobytes(), words.tobytes(), zlib.crc32(ids.tobytes()))
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()]
            types += [pa.int32(), pa.binary(), pa.binary(), pa.int64()]
            names = [c.split()[0] for c in BLOCKS.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc, n, packed in zip(*(batch.column(i) for i in range(3)), strict=True):
                docs.append(doc.as_py())
                counts.append(n.as_py())
                parts.append(_unpack(packed.as_py(), n.as_py()))
                held += counts[-1]
                if held >= BLOCK_IDS:
                    yield block()
                    number, start, held = number + 1, start + held, 0
                    docs, counts, parts = [], [], []
        if docs:
            yield block()

    ordered = tokens.select(F.col("doc_id").cast("long"), "n_tokens", "ids").repartitionByRange("doc_id", F.xxhash64("ids"))
    ordered.sortWithinPartitions("doc_id", "ids").mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token file: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids`` and ``ids_crc32``.

    Fails if a block's ids don't match its checksum.
    """
    shared = spark.sparkContext.broadcast(_coder(spark.read.parquet(f"{path}/frequencies")))
    blocks = spark.read.parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in batch.to_pylist():
                ids = shared.value.decode(b["n_tokens"], np.frombuffer(b["states"], U64), np.frombuffer(b["words"], np.uint32))
                if zlib.crc32(ids.tobytes()) != b["ids_crc32"]:
                    raise ValueError(f"block {b['block']} of part {b['part']} doesn't match its checksum")
                ends = np.cumsum(b["doc_tokens"])
                own = [ids[e - n : e] for e, n in zip(ends, b["doc_tokens"], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([b["part"]] * len(own), pa.int32()),
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["start"] + ends - b["doc_tokens"]),
                        pa.array(b["doc_tokens"], pa.int64()),
                        pa.array([i.tobytes() for i in own], pa.binary()),
                        pa.array([zlib.crc32(i.tobytes()) for i in own], pa.int64()),
                    ],
                    ["part", "doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )

    docs = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")
    # One row for each part of the file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        blocks.groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return docs.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids", "ids_crc32"
    )

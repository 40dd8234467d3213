"""Vectors as short codes: each part of a vector is replaced by the nearest entry of a codebook.

All arithmetic is in whole numbers, so results don't depend on the order of
rows.  To find a part's nearest entry, its coarse grid cell is looked up: for
each cell met, the entries that can be nearest to some point of the cell's box
are remembered, namely those whose least distance to the box is not above the
least of all entries' greatest distances.  Only these are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borderweave.session import new_run_dir

SCALE = 1024
#: Components up to this size (4,096 before scaling) keep squared distances exact in 64-bit floats.
LARGEST = 1 << 22
CELL, KNOWN_CELLS, BOXES_AT_ONCE = 512, 50_000, 64


def is_whole(vector: Column) -> Column:
    """Whether a vector is there, with at least one component, and all of them are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """``floor(1024 x)`` of all components, by vector, part and place in the part."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(float) * SCALE)
    if not len(vectors):
        return np.zeros((0, parts, 1))
    size, rest = divmod(len(flat), len(vectors) * parts)
    if rest or (np.diff(vectors.offsets.to_numpy()) != size * parts).any():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    if np.abs(flat).max() > LARGEST:
        raise ValueError(f"components must lie within {LARGEST // SCALE} of 0")
    return flat.reshape(-1, parts, size)


class NearestEntry:
    """Finds the nearest entry of one codebook, by squared distance; the first one of several."""

    def __init__(self, book: np.ndarray, cell: int = CELL) -> None:
        self.book, self.cell = book.astype(float), cell
        self.squares = (self.book**2).sum(axis=1)
        self.known: dict[bytes, np.ndarray] = {}

    def _learn(self, cells: np.ndarray) -> None:
        if len(self.known) > KNOWN_CELLS:
            self.known.clear()
        for some in np.array_split(cells, -(-len(cells) // BOXES_AT_ONCE)):
            low = (some[:, None, :] - 0.5) * self.cell
            below, above = low - self.book, self.book - low - self.cell
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            greatest = (np.minimum(below, above) ** 2).sum(axis=2)
            for key, possible in zip(some, least <= greatest.min(axis=1, keepdims=True), strict=True):
                self.known[key.tobytes()] = np.flatnonzero(possible)

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry for each point, and its squared distance."""
        cells = np.floor(points / self.cell + 0.5).astype(np.int64)
        keys = cells.view(f"V{cells.shape[1] * 8}").ravel()
        _, example, which = np.unique(keys, return_index=True, return_inverse=True)
        new = [i for i in example if keys[i].tobytes() not in self.known]
        if new:
            self._learn(cells[new])
        order = np.argsort(which, kind="stable")
        index, distance = np.zeros(len(points), np.int64), (points**2).sum(axis=1)
        for rows in np.split(order, np.cumsum(np.bincount(which))[:-1]):
            entries = self.known[keys[rows[0]].tobytes()]
            off = self.squares[entries] - 2 * points[rows] @ self.book[entries].T
            best = off.argmin(axis=1)
            index[rows] = entries[best]
            distance[rows] += off[np.arange(len(rows)), best]
        return index, distance.astype(np.int64)


def _first_entries(rows: DataFrame, vector_col: str, id_col: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the first ``entries`` vectors by id, by part, entry and place in the part."""
    first = rows.orderBy(F.col(id_col).asc_nulls_last(), vector_col).limit(entries).select(vector_col).collect()
    vectors = pa.array([r[0] for r in first], pa.list_(pa.float64()))
    return whole_numbers(vectors, parts).transpose(1, 0, 2).astype(np.int64)


def _per_batch(books: np.ndarray) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """A function that gives the components, entries and squared distances of all parts of a vector column."""
    search = [NearestEntry(book) for book in books]

    def assign(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points = whole_numbers(vectors, len(books))
        if not len(points):
            return points, *np.zeros((2, 0, len(books)), np.int64)
        found = [s.find(np.ascontiguousarray(points[:, i])) for i, s in enumerate(search)]
        return points, np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])

    return assign


def train_codebooks(
    rows: DataFrame, vector_col: str = "embedding", id_col: str = "vec_id", parts: int = 4, entries: int = 256, rounds: int = 4
) -> np.ndarray:
    """Codebooks for the vectors of ``rows``, by part, entry and place in the part.

    They start as the parts of the ``entries`` vectors of smallest id (nulls last)
    and are fitted in ``rounds`` of k-means over all rows: each entry becomes the mean
    of the parts nearest to it, rounded down; an entry that no part is nearest to
    stays.  Only sums by entry come to the driver.  Vectors that are null, empty or hold null or
    non-finite components are left out; repeated rows count each time; without
    vectors the codebooks are empty.
    """
    vectors = rows.filter(is_whole(F.col(vector_col))).select(vector_col)
    books = _first_entries(rows.filter(is_whole(F.col(vector_col))), vector_col, id_col, parts, entries)
    n_parts, n_entries, size = books.shape

    for _ in range(rounds if n_entries else 0):

        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            assign = _per_batch(books)
            total = np.zeros((n_parts, n_entries, size + 1), np.int64)
            for batch in batches:
                points, index, _ = assign(batch.column(0))
                for part in range(n_parts):
                    np.add.at(total[part, :, :size], index[:, part], points[:, part].astype(np.int64))
                    total[part, :, size] += np.bincount(index[:, part], minlength=n_entries)
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], ["place", "total"])

        sums = np.zeros(n_parts * n_entries * (size + 1), np.int64)
        for row in vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total")).collect():
            sums[row[0]] = row[1]
        sums = sums.reshape(n_parts, n_entries, size + 1)
        books = np.where(sums[..., size:] > 0, sums[..., :size] // np.maximum(sums[..., size:], 1), books)
    return books


def encode_vectors(rows: DataFrame, books: np.ndarray, vector_col: str = "embedding") -> DataFrame:
    """Replace ``vector_col`` by ``code`` and ``error``; rows whose vector :func:`train_codebooks` leaves out are dropped.

    ``code`` has two hexadecimal digits for each part, the number of its nearest
    entry (the first of several), and ``error`` the sum of the squared distances.
    Columns of ``rows`` with these names are replaced.
    """
    kept = [f for f in rows.schema if f.name.lower() not in {"code", "error", vector_col.lower()}]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assign = _per_batch(books)
        for batch in batches:
            *others, vectors = batch.columns
            _, index, distance = assign(vectors)
            codes = [row.tobytes().hex() for row in index.astype(np.uint8)]
            arrays = [*others, pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))]
            yield pa.RecordBatch.from_arrays(arrays, [*(f.name for f in kept), "code", "error"])

    schema = T.StructType([*kept, *T.StructType.fromDDL("code string, error long")])
    return rows.filter(is_whole(F.col(vector_col))).select(*(f.name for f in kept), vector_col).mapInArrow(encode, schema)


def with_group_error(coded: DataFrame, group_col: str = "label") -> DataFrame:
    """Add ``<group_col>_error``: the sum of ``error`` over all rows of the same group, those without one together.

    Both tables are written first: from its size, Spark chooses whether to
    send the small one to all tasks or to split large groups.
    """
    folder = new_run_dir(coded.sparkSession, "vector-codes")
    coded.write.parquet(f"{folder}/codes")
    codes = coded.sparkSession.read.parquet(f"{folder}/codes")
    name = f"{group_col}_error"
    codes.groupBy(F.col(group_col).alias("_group")).agg(F.sum("error").alias(name)).write.parquet(f"{folder}/groups")
    groups = coded.sparkSession.read.parquet(f"{folder}/groups")
    return codes.drop(name).join(groups, F.col(group_col).eqNullSafe(F.col("_group"))).drop("_group")

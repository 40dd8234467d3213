"""Columns computed from whole texts by vectorised Python, next to the columns that are there."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: From a text column to one array for each new column.
Compute = Callable[[pa.Array], list[pa.Array]]


def add_text_columns(
    docs: DataFrame, new: str, start: Callable[[], Compute], text_col: str = "text", keep_text: bool = True
) -> DataFrame:
    """Add the columns ``new`` (a DDL string), which a function makes of ``text_col``.

    ``start`` runs once in each task and returns that function, which gets the
    texts of one Arrow batch (a batch holds 64 MB at most, or one row).  Columns of ``docs`` with the
    same names are replaced.
    """
    added = T.StructType.fromDDL(new)
    text = docs.schema[text_col].name
    names = {f.name.lower() for f in added}
    kept = [f for f in docs.schema if f.name.lower() not in names and (keep_text or f.name != text)]
    positions = [docs.schema.names.index(f.name) for f in kept]
    text_at = docs.schema.names.index(text)
    out_names = [f.name for f in kept] + added.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            arrays = [batch.column(i) for i in positions] + compute(batch.column(text_at))
            yield pa.RecordBatch.from_arrays(arrays, names=out_names)

    return docs.mapInArrow(run, T.StructType([*kept, *added]))

"""Typos put into texts, to see how well their spelling variants are found.

A checksum of document and word picks about one word in 199, which loses a letter. The same
texts always get the same typos.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from borderweave.llm.queries import read_table
from borderweave.llm.spelling import LETTERS, spelling_variants

WORD = re.compile(f"[{LETTERS}]+")
ONE_IN = 199


def misspell(doc_id: int, text: str) -> str:
    """``text`` with A-Z in lower case, and without one letter of each word that the checksum picks."""
    text = text.encode().lower().decode()
    start = zlib.crc32(f"{doc_id}:".encode())
    changed = {}
    for word in set(WORD.findall(text)):
        h = zlib.crc32(word.encode(), start)
        if h % ONE_IN == 0:
            changed[word] = word[: h % len(word)] + word[h % len(word) + 1 :]
    if not changed:
        return text
    return re.sub(f"(?<![{LETTERS}])(?:{'|'.join(changed)})(?![{LETTERS}])", lambda m: changed[m[0]], text)


def misspelt_documents(docs: DataFrame) -> DataFrame:
    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            texts = [None if text is None else misspell(doc_id, text) for doc_id, text in pairs]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return docs.select("doc_id", "text").mapInArrow(change, "doc_id long, text string")


def spelling_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group the spellings of all words of the misspelt documents."""
    return spelling_variants(misspelt_documents(read_table(spark, base_dir, "documents")))

"""The corpus pipeline: from raw documents to balanced shards of a clean mix.

Each stage takes all documents that the stage before it kept, and its result is
written before the next one starts, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderweave.llm.decontamination import find_benchmark, is_contaminated
from borderweave.llm.mixing import mixed_documents
from borderweave.llm.quality import rate_documents, train_line_model
from borderweave.llm.queries import SOURCE_WEIGHTS, read_table
from borderweave.llm.sharding import assign_shards
from borderweave.llm.similarity_join import first_of_each_group
from borderweave.session import new_run_dir


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents whose lines are mostly content."""
    model = train_line_model(docs, read_table(spark, base_dir, "labels"))
    return rate_documents(docs, model).filter("kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold benchmark passages."""
    found = find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.filter(~is_contaminated()).select(*docs.columns)


def mixing(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


def sharding(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put the documents into 24 shards of near-equal bytes: adds ``shard`` and ``slot``."""
    sized = docs.withColumn("_text_bytes", F.octet_length("text"))
    return assign_shards(sized, 24, "_text_bytes").drop("_text_bytes")


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the documents of ``base_dir`` and return the last one's result."""
    docs = read_table(spark, base_dir, "documents")
    folder = new_run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

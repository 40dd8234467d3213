"""Whole-table jobs over a folder of corpus tables: each takes (spark, base_dir) and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borderweave.llm.decontamination import find_benchmark, is_contaminated
from borderweave.llm.licenses import scan_licenses
from borderweave.llm.line_templates import template_lines
from borderweave.llm.mixing import draw_mix, word_count
from borderweave.llm.passages import repeated_passages
from borderweave.llm.quality import rate_documents, train_line_model
from borderweave.llm.sequence_packing import pack_documents
from borderweave.llm.sharding import assign_shards
from borderweave.llm.similarity_join import similar_documents
from borderweave.llm.token_files import read_token_file, write_token_file
from borderweave.llm.toxicity import score_documents, train_classifier
from borderweave.llm.vector_codes import encode_vectors, train_codebooks, with_group_error
from borderweave.session import new_run_dir

#: Weights of the sources in turn, by name.
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put all documents into 24 shards of near-equal bytes; a document counts its text and 8 bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return assign_shards(rows, 24, "size").withColumn("grown_shard", F.lit(None).cast("int"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mix all documents so that sources weigh 5, 2 and 1 in turn, none taken more than three times."""
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash")
    )
    return draw_mix(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken", "source")


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Say for each document how many of its words lie in benchmark passages of 13 words, and of which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_benchmark(docs, read_table(spark, base_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count words, symbols and repeats of every document and decide from its content lines whether to keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_line_model(docs, read_table(spark, base_dir, "labels"))
    return rate_documents(docs, model, keep_text=False)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share 80 % of their five-word shingles, directly or through others."""
    return similar_documents(read_table(spark, base_dir, "documents")).drop("set_id", "group_id")


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them, chosen by a checksum of the id, is held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    classifier = train_classifier(docs, read_table(spark, base_dir, "labels").filter(~held_out))
    return score_documents(docs, classifier, keep_text=False).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all documents to an entropy-coded file and say what the file holds of each.

    The tokenizer is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = new_run_dir(spark, "token-file")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_file(read_table(spark, base_dir, "documents"), path, tokenizer, end_id=1)
    return read_token_file(spark, path).drop("ids")


def repeated_document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the passages of 25 words or more that repeat in the documents: paragraphs, exactly or nearly, and verbatim stretches."""
    return repeated_passages(read_table(spark, base_dir, "documents"))


def document_template_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """List the lines that follow a template which ten documents or more share."""
    return template_lines(read_table(spark, base_dir, "documents"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name the licenses whose notices each document holds."""
    return scan_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"), keep_text=False)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and say where each piece of a document went.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; id 0 ends a document.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer, end_id=0).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code all embeddings by four codebooks of 256 entries, with the error of each and of its label's rows together."""
    rows = read_table(spark, base_dir, "embeddings")
    books = train_codebooks(rows)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = with_group_error(encode_vectors(rows, books))
    return coded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

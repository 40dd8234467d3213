"""Lines that follow a template many documents share, found by a fixed-depth parse tree.

The tree is that of log parsing (He et al., 2017): lines part by their number of
words, then by their leading words, where all numbers are alike; a second tree goes by
the last words, for lines that begin with a name.  A leaf can hold several
templates.  Within a leaf, the words that most lines have at their places are a
template's constants, so lines part by the most frequent of their own words, as
many of them as a template must have constants.  All leaves take the same few
passes over the lines, however long these are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderweave.session import new_run_dir

BLANKS = " \t\r\v\f"
NUMBER, FIELD = "0", "<*>"
#: So many words of leaves, as hashes, take about 10 MB and are sent to all tasks; more are joined by leaf.
BROADCAST_WORDS = 300_000


def _numbers_alike(line: Column) -> Column:
    return F.regexp_replace(line, "[0-9]+", NUMBER)


def _n_documents(lines: DataFrame, key: str, name: str) -> DataFrame:
    return lines.select(key, "doc").distinct().groupBy(key).agg(F.count(F.lit(1)).alias(name))


def _tree_lines(docs: DataFrame, depth: int) -> DataFrame:
    """The lines of ``docs`` that have words, once for each tree: ``leaf`` and the words with all numbers alike."""
    leading = F.xxhash64("n_words", _numbers_alike(F.substring_index("content", " ", depth)))
    last = F.xxhash64("n_words", _numbers_alike(F.substring_index("content", " ", -depth)), F.lit("last"))
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("text_no"), "text")
        .select("doc_id", "text_hash", "text_no", F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .withColumn("content", F.btrim("content", F.lit(BLANKS)))
        .filter("content != ''")
        .withColumn("n_words", F.octet_length("content") - F.octet_length(F.replace("content", F.lit(" "), F.lit(""))) + 1)
        .withColumn("doc", F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(F.xxhash64("doc_id")))
        .withColumn("leaf", F.explode(F.when(F.col("n_words") > depth, F.array(leading, last)).otherwise(F.array(leading))))
    )


def _frequent_words(lines: DataFrame, min_docs: int) -> DataFrame:
    """For each leaf, the hashes of the words that ``min_docs`` lines or more have at a place, and in how many lines.

    Returns ``leaf, known, counts``: arrays by place of arrays by word.
    """
    found = (
        lines.select("leaf", "n_words", F.posexplode("words").alias("place", "word"))
        .groupBy("leaf", "n_words", "place", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= min_docs)
        .groupBy("leaf", "n_words", "place")
        .agg(F.sort_array(F.collect_list(F.struct("n", "word")), asc=False).alias("words"))
        .groupBy("leaf", "n_words")
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "words"))).alias("places"))
    )
    by_place = F.transform(F.sequence(F.lit(0), F.col("n_words") - 1), lambda i: F.col("places")[i])
    return found.select("leaf", by_place.alias("places")).select(
        "leaf", F.transform("places", lambda p: p["word"]).alias("known"), F.transform("places", lambda p: p["n"]).alias("counts")
    )


def template_lines(docs: DataFrame, depth: int = 3, min_docs: int = 10, min_constant: float = 0.7) -> DataFrame:
    """Lines of ``docs`` (``doc_id``, ``text``) that follow a template found in ``min_docs`` documents or more.

    At least ``min_constant`` of a line's words are constants of its template: words that all lines of the
    template share.  Words are parted by single spaces.  Returns ``doc_id``, ``text_hash``, ``line`` (from 0),
    ``template`` (variable fields as ``<*>``) and ``n_docs``; of two templates, a line has that of more documents.
    Null and empty texts and lines without words have no template; rows of one doc_id, and all without one, count as
    one document; an empty table has no lines.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "line-templates")
    lines = _tree_lines(docs, depth)
    lines.groupBy("leaf").count().filter(F.col("count") >= min_docs).select("leaf").write.parquet(f"{folder}/leaves")
    shared = lines.join(spark.read.parquet(f"{folder}/leaves"), "leaf").withColumn(
        "words", F.transform(F.split(_numbers_alike(F.col("content")), " "), lambda w: F.xxhash64(w))
    )
    shared.select("doc_id", "text_hash", "text_no", "line", "content", "n_words", "doc", "leaf", "words").write.parquet(f"{folder}/lines")
    shared = spark.read.parquet(f"{folder}/lines")
    _frequent_words(shared, min_docs).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    n_known = frequent.select(F.sum(F.size(F.flatten(F.filter("known", lambda k: k.isNotNull()))))).first()[0] or 0

    # Each word's number of lines in the leaf, 0 if rare; the most frequent ones lead.
    seen = F.transform(
        "words",
        lambda w, i: F.struct(
            -F.coalesce(F.get(F.get("counts", i), F.array_position(F.get("known", i), w).cast("int") - 1), F.lit(0)), i, w
        ),
    )
    enough = F.ceil(F.lit(min_constant) * F.col("n_words")).cast("int")
    constant = F.slice(F.array_sort("seen"), 1, enough)
    parted = (
        shared.join(F.broadcast(frequent) if n_known <= BROADCAST_WORDS else frequent, "leaf")
        .withColumn("seen", seen)
        .withColumn("constant", constant)
        .filter(-F.element_at("constant", -1)["col1"] >= min_docs)
        .select("doc_id", "text_hash", "text_no", "line", "content", "doc", F.xxhash64("leaf", "constant").alias("group"))
    )
    parted.write.parquet(f"{folder}/parted")
    parted = spark.read.parquet(f"{folder}/parted")
    sizes = _n_documents(parted, "group", "n_docs").filter(F.col("n_docs") >= min_docs)
    sizes.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    following = parted.join(groups, "group")
    word = F.posexplode(F.split(_numbers_alike(F.col("content")), " ")).alias("place", "word")
    named = (
        following.select("group", "n_docs", word)
        .groupBy("group", "n_docs", "place", "word")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("group", "n_docs", "place")
        .agg(F.max(F.struct("n", "word")).alias("top"), F.sum("n").alias("all"))
        .groupBy("group", "n_docs")
        .agg(F.array_sort(F.collect_list(F.struct("place", F.when(2 * F.col("top.n") > F.col("all"), F.col("top.word")).alias("word")))).alias("words"))
    )
    # Numbers, and words that hold one, are fields.
    shown = F.transform("words.word", lambda w: F.when(w.contains(NUMBER), F.lit(FIELD)).otherwise(F.coalesce(w, F.lit(FIELD))))
    named.select("group", "n_docs", F.array_join(shown, " ").alias("template")).write.parquet(f"{folder}/templates")
    return (
        parted.select("group", "doc_id", "text_hash", "text_no", "line")
        .join(spark.read.parquet(f"{folder}/templates"), "group")
        .groupBy("text_no", "line")
        .agg(F.first(F.struct("doc_id", "text_hash")).alias("of"), F.max(F.struct("n_docs", "template")).alias("best"))
        .select("of.doc_id", "of.text_hash", "line", "best.template", "best.n_docs")
    )


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``dropped`` (``doc_id``, ``text_hash``, ``line``) names; a text may end up empty."""
    numbers = dropped.groupBy(F.col("doc_id").alias("_dropped_id"), F.col("text_hash").alias("_dropped_text")).agg(
        F.collect_set("line").alias("_dropped")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_dropped_id")) & (F.xxhash64("text") == F.col("_dropped_text"))
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_dropped", i))
    return (
        docs.join(numbers, same, "left")
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*docs.columns)
    )

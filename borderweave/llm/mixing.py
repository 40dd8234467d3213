"""Mixing sources to target weights by drawing fixed-length blocks of words.

The documents of a source, laid end to end in a fixed pseudorandom order, are
cut into blocks of equal length.  The mix is a row of block slots, cut into
output shards.  A pseudorandom permutation deals the slots to the sources, so
the source counts of each output shard are a multinomial draw given that the
counts of the whole mix meet the targets.  The slots of a source then run
through permutations of its block numbers, one permutation for each pass over
the source, and the blocks are joined by their number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def permuted(x: Column, n: Column, key: Column, rounds: int = 16) -> Column:
    """Where a keyed pseudorandom permutation of 0 to n - 1 sends ``x`` (the swap-or-not shuffle)."""

    def swap(at: Column, r: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, r), n) - at, n)
        return F.when(F.xxhash64(key, r, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), x.cast("long"), swap)


def _once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns so that later expressions use their values and don't compute them again."""
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (one row for each source: source, source_size).

    The sources, by code point with null last, weigh ``weights`` in turn and
    share the total size.  A target stops at ``max_repeats`` times its source's
    size and the excess goes to the others by weight, which fixes one level: the
    target is the smaller of that limit and level times weight.  Sorted by limit
    over weight, the limited sources come first, so running sums find the level.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("source_no", turn).withColumn(
        "weight", F.element_at(F.lit([float(w) for w in weights]), F.col("source_no") % len(weights) + 1)
    )
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), "source_no")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ranked.withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
            / F.sum("weight").over(after),
        )
        .withColumn("free", F.when(limit / F.col("weight") > F.col("level"), F.col("level")))
        .withColumn("level", F.first("free", ignorenulls=True).over(everything))
        .select(
            "source",
            "source_no",
            "source_size",
            F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit).alias("target"),
        )
    )


def draw_mix(
    docs: DataFrame,
    weights: Sequence[float],
    max_repeats: float = 3.0,
    block_words: int = 128,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Draw a mix of the sources and say which blocks of words it takes from every document.

    ``docs`` has ``doc_id``, ``source``, ``size`` (words) and ``text_hash``.
    Returns one row for each row of ``docs`` with these columns and
    ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``pieces``: an array of (pass, first_word, n_words, output_shard), sorted,
    with words counted from 0 in the document.

    Null is a source of its own.  Documents without words are kept with nothing
    taken.  Rows that agree in all columns are interchangeable.  The result
    depends only on the rows and the seed, not on how they are partitioned.  One
    number or two for each source pass through the driver.
    """
    spark = docs.sparkSession
    columns = ["doc_id", "source", "size", "text_hash"]
    docs = docs.select(*columns)
    targets = source_targets(docs.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    targets = targets.select(
        "*",
        blocks.alias("n_blocks"),
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks))
        .otherwise(0)
        .cast("long")
        .alias("quota"),
    )

    # Each document's place in its source, from the totals of hash buckets.
    named = targets.withColumnRenamed("source", "target_source")
    rows = docs.join(named, F.col("source").eqNullSafe(F.col("target_source"))).select(
        *columns,
        "source_no",
        "source_size",
        "target",
        F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(BUCKETS)).alias("bucket"),
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_hash", "size")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (
        rows.withColumns({"place": F.row_number().over(within), "start": F.sum("size").over(running) - F.col("size")})
        .join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("start") + F.col("offset"))
        .drop("offset")
    )

    # Each slot of the mix takes one block of one source.
    known = sorted((r["source_no"], r["quota"], r["n_blocks"]) for r in targets.collect())
    ends, total = [], 0
    for _, quota, _ in known:
        total += quota
        ends.append(total)
    ends_before, all_blocks = F.lit([0, *ends]), F.lit([max(b, 1) for *_, b in known] or [1])
    dealt = permuted(F.col("id"), F.lit(max(total, 1)), F.lit(seed))
    source_no = F.size(F.filter(F.lit(ends or [0]), lambda end: end <= F.col("dealt")))
    n_blocks = F.element_at(all_blocks, F.col("source_no") + 1)
    draw = F.col("dealt") - F.element_at(ends_before, F.col("source_no") + 1)
    key = F.xxhash64(F.lit(seed), F.col("source_no"), F.col("pass"))
    slots = _once(spark.range(total), dealt=dealt)
    slots = _once(slots, source_no=source_no)
    slots = _once(slots, n_blocks=n_blocks, draw=draw % n_blocks, **{"pass": F.floor(draw / n_blocks).cast("int")})
    slots = _once(slots, key=key)
    taken = (
        slots.select(
            "source_no",
            "pass",
            F.floor(F.col("id") / shard_blocks).alias("output_shard"),
            permuted(F.col("draw"), F.col("n_blocks"), F.col("key")).alias("block"),
        )
        .groupBy("source_no", "block")
        .agg(F.collect_list(F.struct("pass", "output_shard")).alias("draws"))  # one for each pass at most
    )

    start, end = F.col("start"), F.col("start") + F.col("size")
    low = F.greatest(start, F.col("block") * block_words)
    high = F.least(end, (F.col("block") + 1) * block_words)
    pieces = (
        rows.filter("size > 0")
        .select(
            "source_no",
            "bucket",
            "place",
            "start",
            "size",
            F.explode(F.sequence(F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"),
        )
        .join(taken, ["source_no", "block"])
        .select(
            "source_no",
            "bucket",
            "place",
            F.transform(
                "draws",
                lambda d: F.struct(
                    d["pass"].alias("pass"),
                    (low - start).alias("first_word"),
                    (high - low).alias("n_words"),
                    d["output_shard"].alias("output_shard"),
                ),
            ).alias("pieces"),
        )
        .groupBy("source_no", "bucket", "place")
        .agg(F.array_sort(F.flatten(F.collect_list("pieces"))).alias("pieces"))
    )
    return rows.join(pieces, ["source_no", "bucket", "place"], "left").select(
        *columns,
        "source_size",
        "target",
        F.coalesce(F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["n_words"]), F.lit(0)).alias("taken"),
        "pieces",
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float], **options) -> DataFrame:
    """The documents of the mix: for each pass, the words it takes of each document, in their order.

    ``docs`` has ``doc_id``, ``text``, ``source`` and any other columns; the
    result has the same columns with the text cut to the words taken, and as
    many rows for a document as there are passes that take any of it.  A
    document taken whole keeps its text unchanged.  ``n_chars``, if there, is
    set anew.  See :func:`draw_mix` for the options and the odd cases.
    """
    text_hash = F.xxhash64("text")
    plans = (
        draw_mix(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), text_hash.alias("text_hash")), weights, **options)
        .filter("taken > 0")
        .groupBy(F.xxhash64("doc_id", "source", "text_hash").alias("_mix_key"))
        .agg(F.first("size").alias("_mix_size"), F.collect_list("pieces").alias("_mix_plans"))
    )
    twin = F.row_number().over(Window.partitionBy("_mix_key").orderBy("_mix_key"))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    n_taken = F.aggregate("_mix_pieces", F.lit(0).cast("long"), lambda n, p: n + p["n_words"])
    cut = F.array_join(
        F.flatten(
            F.transform(
                "_mix_pieces",
                lambda p: F.slice("_mix_words", p["first_word"].cast("int") + 1, p["n_words"].cast("int")),
            )
        ),
        "",
    )
    mixed = (
        docs.withColumn("_mix_key", F.xxhash64("doc_id", "source", text_hash))
        .withColumn("_mix_twin", twin)
        .join(plans, "_mix_key")
        .filter(F.col("_mix_twin") <= F.size("_mix_plans"))
        .withColumn("_mix_plan", F.element_at("_mix_plans", F.col("_mix_twin")))
        .withColumn("_mix_pass", F.explode(F.array_distinct(F.transform("_mix_plan", lambda p: p["pass"]))))
        .withColumn("_mix_pieces", F.filter("_mix_plan", lambda p: p["pass"] == F.col("_mix_pass")))
        .withColumn("_mix_words", F.when(n_taken < F.col("_mix_size"), words))
        .withColumn("text", F.when(n_taken < F.col("_mix_size"), cut).otherwise(F.col("text")))
    )
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return mixed.select(*docs.columns)

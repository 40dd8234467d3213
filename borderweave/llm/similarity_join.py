"""Groups of documents whose word n-gram sets are similar, by a prefix-tree join.

Two documents are linked when the Jaccard similarity of their sets of word
n-grams reaches a threshold.  The join finds every such link that matters for
the groups, in these steps:

1. Documents with equal sets become one set.
2. N-grams that only one set has can't be shared.  A set in which they are more
   than the threshold allows has no partner and leaves.  A fixed share of all
   n-grams, chosen by hash, is enough to tell for nearly all sets.
3. Of two similar sets, the first few n-grams in one global order (frequent ones
   last) must have one in common.  The sets that have an n-gram there form a
   block, named after its smallest set.
4. The sets of a block are stored in a prefix tree and looked up in it.  Sets that begin
   alike share the count of common n-grams, and a branch is left as soon as its
   remaining length can't bring the count up to the threshold.  Large blocks are
   cut into chunks, and each pair of chunks is joined on its own; small blocks
   are joined together, many at a time.
5. The links give the groups as connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.llm.columns import add_text_columns
from borderweave.llm.words import U64, find_words, mix, seen_before, spread, text_chunks, windows
from borderweave.operators.graph import connected_components
from borderweave.session import work_dir

SAMPLED = U64(int(0.3 * 2**64))
FREQUENT_NGRAMS = 100_000
CHUNK_NGRAMS, CHUNK_SETS = 1_000_000, 2_000
BUNDLE_NGRAMS = 40_000
BROADCAST_SETS = 500_000


def text_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct n-gram hashes of runs of texts, text by text, and each text's first one."""
    for _, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, lower=True)
        hashes, first = windows(words.hashes, words.first, size)
        text_no = np.repeat(np.arange(len(first) - 1), np.diff(first))
        earlier, _ = seen_before(hashes + spread(text_no))
        yield hashes[~earlier], np.searchsorted(text_no[~earlier], np.arange(len(first)))


def set_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each set; equal sets have equal hashes."""
    total = np.concatenate((np.zeros(1, U64), np.cumsum(mix(hashes ^ U64(0xA5A5A5A5)), dtype=U64)))
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(U64)).view(np.int64)


def with_set_ids(docs: DataFrame, size: int, keep_text: bool) -> DataFrame:
    """Add ``n_shingles``, the size of each document's set of word n-grams, and ``set_id``, a hash of the set."""

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            counts, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for hashes, first in text_sets(texts, size):
                counts.append(np.diff(first))
                ids.append(set_hashes(hashes, first))
            return [pa.array(np.concatenate(counts)), pa.array(np.concatenate(ids))]

        return compute

    return add_text_columns(docs, "n_shingles long, set_id long", start, keep_text=keep_text)


def _ngram_rows(docs: DataFrame, choose) -> DataFrame:
    """Rows (ngram, set_id) of the n-grams that ``choose(texts)`` yields as two arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ngrams, ids in choose(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(ngrams.view(np.int64)), pa.array(ids)], ["ngram", "set_id"])

    return docs.select("text").mapInArrow(run, "ngram long, set_id long")


def _sampled_ngrams(docs: DataFrame, size: int) -> DataFrame:
    """The sampled n-grams of all documents; of those that several sets of a batch share, two rows."""

    def choose(texts: pa.Array):
        ngrams, ids = [np.zeros(0, U64)], [np.zeros(0, np.int64)]
        for hashes, first in text_sets(texts, size):
            ids.append(np.repeat(set_hashes(hashes, first), np.diff(first))[hashes < SAMPLED])
            ngrams.append(hashes[hashes < SAMPLED])
        ngrams, ids = np.concatenate(ngrams), np.concatenate(ids)
        order = np.lexsort((ids, ngrams))
        ngrams, ids = ngrams[order], ids[order]
        new = np.ones(len(ngrams), bool)
        new[1:] = (ngrams[1:] != ngrams[:-1]) | (ids[1:] != ids[:-1])
        ngrams, ids = ngrams[new], ids[new]
        third = np.zeros(len(ngrams), bool)
        third[2:] = ngrams[2:] == ngrams[:-2]
        yield ngrams[~third], ids[~third]

    return _ngram_rows(docs, choose)


def _leading_ngrams(sets: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """The n-grams of each set among which a similar set must have one too."""
    shared = sets.sparkSession.sparkContext.broadcast(frequent)

    def choose(texts: pa.Array):
        for hashes, first in text_sets(texts, size):
            counts = np.diff(first)
            text_no = np.repeat(np.arange(len(counts)), counts)
            late = np.isin(hashes, shared.value)
            order = np.lexsort((hashes, late, text_no))
            place = np.arange(len(hashes)) - first[text_no]
            leading = place < (counts - -(-counts * percent // 100) + 1)[text_no]
            yield hashes[order][leading], np.repeat(set_hashes(hashes, first), counts)[leading]

    return _ngram_rows(sets, choose)


class PrefixTree:
    """Sets of n-grams in a tree whose nodes hold runs of n-grams; sets that begin alike share nodes.

    ``ranks`` are the n-grams of all sets, set by set, as places in the order
    used, sorted within each set; ``first`` is where each set begins.
    """

    def __init__(self, ranks: np.ndarray, first: np.ndarray, n_ranks: int) -> None:
        self.sizes = np.diff(first)
        self.n_ranks = n_ranks
        self.width = max(8, -(-int(self.sizes.max()) // 8))
        self.levels = []
        at = np.arange(len(self.sizes))
        parent = np.zeros(len(at), np.int64)
        padded = np.concatenate((ranks, np.full(self.width, n_ranks)))
        depth = 0
        while len(at):
            runs = padded[(first[at] + depth)[:, None] + np.arange(self.width)]
            runs[np.arange(self.width) >= (self.sizes[at] - depth)[:, None]] = n_ranks
            alike = windows(runs.ravel().astype(U64) + U64(1), np.arange(0, runs.size + 1, self.width), self.width)[0]
            order = np.lexsort((alike, parent))
            new = np.ones(len(at), bool)
            new[1:] = (parent[order][1:] != parent[order][:-1]) | (alike[order][1:] != alike[order][:-1])
            node = np.empty(len(at), np.int64)
            node[order] = np.cumsum(new) - 1
            begins = np.flatnonzero(new)
            depth += self.width
            ended = self.sizes[at] <= depth
            by_node = at[ended][np.argsort(node[ended], kind="stable")]
            n = len(begins)
            self.levels.append(
                {
                    "runs": runs[order][new],
                    "parent": parent[order][new],
                    "smallest": np.minimum.reduceat(self.sizes[at[order]], begins),
                    "largest": np.maximum.reduceat(self.sizes[at[order]], begins),
                    "sets": by_node,
                    "sets_from": np.searchsorted(np.sort(node[ended]), np.arange(n + 1)),
                }
            )
            at, parent = at[~ended], node[~ended]
        for above, level in zip([None, *self.levels], self.levels, strict=False):
            n = len(above["runs"]) if above else 1
            level["from"] = np.searchsorted(level["parent"], np.arange(n + 1))

    def similar(self, probe: np.ndarray, percent: int) -> np.ndarray:
        """Numbers of the stored sets similar to ``probe``, an array of ranks."""
        has = np.zeros(self.n_ranks + 1, np.int64)
        has[probe] = 1
        size, found = len(probe), []
        nodes, common = np.zeros(1, np.int64), np.zeros(1, np.int64)
        for depth, level in enumerate(self.levels, 1):
            nodes, parents = _ranges(level["from"], nodes)
            common = common[parents] + has[level["runs"][nodes]].sum(1)
            ended, owners = _ranges(level["sets_from"], nodes)
            ended = level["sets"][ended]
            shared = common[owners]
            found.append(ended[100 * shared >= percent * (size + self.sizes[ended] - shared)])
            largest = level["largest"][nodes]
            most = common + np.maximum(largest - depth * self.width, 0)
            # Common n-grams needed: percent / (100 + percent) of both sizes together.
            open_ = (largest > depth * self.width) & ((100 + percent) * most >= percent * (size + largest))
            open_ &= (100 + percent) * size >= percent * (size + level["smallest"][nodes])
            nodes, common = nodes[open_], common[open_]
            if not len(nodes):
                break
        return np.concatenate(found)


def _ranges(cuts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from ``cuts[row]`` to ``cuts[row + 1]`` for each row, and which row each comes from."""
    counts = cuts[rows + 1] - cuts[rows]
    owner = np.repeat(np.arange(len(rows)), counts)
    return np.arange(len(owner)) - (np.cumsum(counts) - counts - cuts[rows])[owner], owner


def join_sets(hashes: np.ndarray, first: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """Links that connect all similar sets: pairs of set numbers.

    ``side`` is 0 or 1 for each set.  If both are there, only links between the
    sides are looked for.  Links between sets that are connected already are left out.
    """
    values, ranks, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    order = np.empty(len(values), np.int64)
    order[np.argsort(-counts, kind="stable")] = np.arange(len(values))
    owner = np.repeat(np.arange(len(side)), np.diff(first))
    ranks = order[ranks][np.lexsort((order[ranks], owner))]
    stored = np.flatnonzero(side == side.min())
    probes = np.flatnonzero(side == side.max())
    inside = np.isin(owner, stored)
    tree = PrefixTree(ranks[inside], np.concatenate(([0], np.cumsum(np.diff(first)[stored]))), len(values))
    group = np.arange(len(side))
    links = []
    for probe in probes:
        near = stored[tree.similar(ranks[first[probe] : first[probe + 1]], percent)]
        for other in near[np.unique(group[near], return_index=True)[1]]:
            if group[other] != group[probe]:
                links.append((probe, other))
                group[group == group[other]] = group[probe]
    return np.array(links, np.int64).reshape(-1, 2)


def _join_block(size: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        block = block.combine_chunks()
        ids = block["set_id"].to_numpy()
        sets = list(text_sets(block["text"].combine_chunks(), size))
        hashes = np.concatenate([h for h, _ in sets])
        first = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(f) for _, f in sets]))))
        links = join_sets(hashes, first, block["side"].to_numpy(), percent)
        return pa.table({"src": ids[links[:, 0]], "dst": ids[links[:, 1]]})

    return run


def _broadcast_if_small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_SETS else df


def linked_sets(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (``src``, ``dst``) between the ids of similar, different sets; enough to connect each group.

    ``sets`` has one row for each set that isn't empty: ``set_id``, ``n_shingles`` and
    ``example``, the least id of its documents.
    """
    owner = _sampled_ngrams(docs, size).repartition("ngram").groupBy("ngram").agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
    alone = owner.filter("set_id = last").groupBy("set_id").agg(F.count(F.lit(1)).alias("n_alone"))
    most = F.floor(F.col("n_shingles") * (100 - percent) / 100)
    left = sets.join(alone, "set_id", "left").filter(F.coalesce("n_alone", F.lit(0)) <= most).drop("n_alone").checkpoint()
    n_left = left.count()

    # One document of each set that may have a partner.
    texts = (
        with_set_ids(docs.select("doc_id", "text"), size, keep_text=True)
        .join(
            _broadcast_if_small(left.select("set_id", "example"), n_left),
            ["set_id"],
        )
        .filter(F.col("doc_id").eqNullSafe(F.col("example")))
        .select("set_id", "n_shingles", "text")
        .dropDuplicates(["set_id"])
        .checkpoint()
    )
    counted = _sampled_ngrams(texts, size).groupBy("ngram").count().filter("count > 2")
    frequent = [r["ngram"] for r in counted.orderBy(F.desc("count"), "ngram").limit(FREQUENT_NGRAMS).collect()]
    leading = _leading_ngrams(texts, size, percent, np.array(frequent, np.int64).view(U64))
    blocks = leading.groupBy("ngram").agg(F.min("set_id").alias("block"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = leading.join(blocks.select("ngram", "block"), "ngram").select("block", "set_id").distinct().checkpoint()

    return join_blocks(members, texts, size, percent)


def join_blocks(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between similar sets that are in one block.

    ``members`` (``block``, ``set_id``) says which sets may be similar;
    ``texts`` has one ``text`` for each ``set_id``, and ``n_shingles``.
    """
    chunks = F.ceil(F.greatest(F.sum("n_shingles") / CHUNK_NGRAMS, F.count(F.lit(1)) / CHUNK_SETS)).cast("int")
    sized = (
        members.join(texts.select("set_id", "n_shingles"), "set_id")
        .groupBy("block")
        .agg(chunks.alias("n_chunks"), F.sum("n_shingles").alias("n"), F.log2(F.avg("n_shingles")).cast("int").alias("scale"))
        .withColumn("scale", F.when((F.col("n_chunks") == 1) & (F.col("n") <= BUNDLE_NGRAMS), F.col("scale")).otherwise(-1))
        .checkpoint()
    )
    # Small blocks with sets of like size share a tree; there are at most 64 scales.
    scales = sized.groupBy("scale").agg(F.ceil(F.sum("n") / BUNDLE_NGRAMS).alias("n_bundles"))
    bundle = F.when(F.col("scale") < 0, F.col("block")).otherwise(F.pmod(F.xxhash64("block"), "n_bundles"))
    bundled = sized.join(F.broadcast(scales), "scale").select("block", "n_chunks", "scale", bundle.alias("bundle"))
    own = F.pmod(F.xxhash64("set_id"), F.col("n_chunks")).cast("int")
    cells = (
        members.join(bundled, "block")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1)))
        .select(
            "scale",
            "bundle",
            "set_id",
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )
    return (
        cells.join(texts.select("set_id", "text"), "set_id")
        .groupBy("scale", "bundle", "low", "high")
        .applyInArrow(_join_block(size, percent), "src long, dst long")
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group the documents (``doc_id``, ``text``) that are linked directly or through others.

    Words are runs of anything but white space, A-Z taken as a-z.  A document
    with fewer than ``size`` words has one n-gram of them all.  Two documents
    are linked when they share ``percent`` % of all their n-grams or more.

    Returns one row for each document: ``doc_id``, ``n_shingles`` (size of its
    set), ``set_id``, ``group_id`` and ``component_id``, the smallest doc_id of its group.  A
    document without words has no links.  Rows that repeat an id are documents
    of their own; one without an id takes its group's smallest, or null.
    """
    work_dir(docs.sparkSession)
    rows = with_set_ids(docs.select("doc_id", "text"), size, keep_text=False).checkpoint()
    sets = (
        rows.filter("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.first("n_shingles").alias("n_shingles"), F.min("doc_id").alias("example"))
    )
    links = linked_sets(docs, sets, size, percent).checkpoint()
    named = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
    smallest = (
        sets.join(named, sets["set_id"] == named["node"], "left")
        .select("set_id", "example", F.coalesce("component", "set_id").alias("component"))
    )
    firsts = smallest.groupBy("component").agg(F.min("example").alias("component_id"))
    labelled = smallest.join(firsts, "component").select("set_id", F.col("component").alias("group_id"), "component_id")
    return rows.join(labelled, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        "set_id",
        "group_id",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def first_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones: that of the smallest doc_id.

    Documents without an id come last in their group; those without words all stay.
    """
    groups = similar_documents(docs, size, percent).filter("group_id is not null").checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "set_id")
    stays = groups.groupBy("group_id").agg(F.min(order).alias("least"))
    keys = groups.groupBy("group_id", "doc_id", "set_id").count().join(stays, "group_id")
    stay = F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("set_id") == F.col("least.set_id"))
    # Documents to drop, and those whose row repeats.
    marked = (
        keys.filter(~stay | (F.col("count") > 1))
        .select(F.col("doc_id").alias("marked_id"), F.col("set_id").alias("marked_set"), stay.alias("stays"))
        .checkpoint()
    )
    n_marked, repeats = marked.agg(F.count(F.lit(1)), F.max("stays")).first()
    found = with_set_ids(docs, size, keep_text=True).join(
        _broadcast_if_small(marked, n_marked),
        (F.col("set_id") == F.col("marked_set")) & F.col("doc_id").eqNullSafe(F.col("marked_id")),
        "left",
    )
    first = found.filter(F.col("stays").isNull())
    if repeats:
        first = first.unionByName(found.filter("stays").dropDuplicates(["marked_id", "marked_set"]))
    return first.select(*docs.columns)

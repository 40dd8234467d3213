"""The three whole jobs, the restartable labelling job and the coverage merge.

Each job writes its tables under a run folder (a fresh folder per run under
the shared checkpoint folder unless one is given) and returns its summary
table.  Nothing is deleted: a rerun writes new attempt folders, and readers
take the committed attempt recorded in the job's ledger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.labels import labelled_midlines
from borderweave.operators.pieces import PIECE
from borderweave.plans.catalog import model, original_labels
from borderweave.plans.model import Model
from borderweave.session import new_run_dir, work_dir
from borderweave.sources.adjacency import read_adjacency_file, write_adjacency_file
from borderweave.sources.buckets import BucketTable, table_exists, with_keys
from borderweave.sources.tables import COVERAGE_SCHEMA, read_table

LABEL_COLS = [*PAIR_CHAIN, "m_lo", "m_hi", "label"]
#: Villages that are labelled and committed together, unless a job says otherwise.
BATCH_VILLAGES = 20_000


# ---- adjacency file ---------------------------------------------------------
def adjacency_file_export(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Write the adjacent pairs as one JSON array file and return what the file holds."""
    run_dir = run_dir or new_run_dir(spark, "adjacency")
    m = model(spark, base_dir)
    write_adjacency_file(m.adjacent_pairs, f"{run_dir}/adjacency.json")
    m.adjacent_pairs.write.json(f"{run_dir}/adjacency_lines")
    pairs, _ = read_adjacency_file(spark, f"{run_dir}/adjacency.json")
    return pairs.select("village1", "village2")


def adjacency_file_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the adjacency file from the coverage, then read it into pair rows; bad entries quarantined."""
    run_dir = new_run_dir(spark, "adjacency")
    adjacency_file_export(spark, base_dir, run_dir)
    pairs, bad = read_adjacency_file(spark, f"{run_dir}/adjacency.json")
    bad.write.parquet(f"{run_dir}/quarantine")
    return pairs


# ---- first job ----------------------------------------------------------------
def run_primal(m: Model, run_dir: str) -> DataFrame:
    """Triple points, village graph, split rings of listed villages, pair midlines, adjacency file."""
    m.triple_point_villages.drop("owners").write.parquet(f"{run_dir}/triple_points")
    m.graph.write.parquet(f"{run_dir}/village_graph")
    m.ring_pieces.join(m.listed, "village", "left_semi").drop("is_cut").write.parquet(f"{run_dir}/combined_split_boundaries")
    pm = m.pair_midlines.select(*PAIR_CHAIN, "length_m", "n_segments", "is_loop", "from_degree", "to_degree")
    pm.write.parquet(f"{run_dir}/pair_midlines")
    m.piece_segments.join(m.listed, "village", "left_semi").write.parquet(f"{run_dir}/split_boundary_segments")
    lines = m.chain_segments.withColumnRenamed("owner1", "village1").withColumnRenamed("owner2", "village2")
    lines.join(pm.select(*PAIR_CHAIN), PAIR_CHAIN, "left_semi").write.parquet(f"{run_dir}/pair_midline_segments")
    m.adjacent_pairs.write.parquet(f"{run_dir}/adjacent_pairs")
    spark = m.inputs.coverage.sparkSession
    pairs = spark.read.parquet(f"{run_dir}/adjacent_pairs")
    write_adjacency_file(pairs, f"{run_dir}/adjacency.json")  # for other tools; jobs read the table
    pm = spark.read.parquet(f"{run_dir}/pair_midlines")
    tp = spark.read.parquet(f"{run_dir}/triple_points")
    tp_pairs = (
        tp.filter(F.col("n_villages").isin(2, 3))
        .select("x", "y", F.array_compact(F.array("village1", "village2", "village3")).alias("v"))
        .select("x", "y", F.explode("v").alias("a"), "v")
        .select("x", "y", "a", F.explode("v").alias("b"))
        .filter(F.col("a") < F.col("b"))
        .groupBy(F.col("a").alias("village1"), F.col("b").alias("village2"))
        .agg(F.countDistinct("x", "y").alias("n_triple_points"))
    )
    chains = pm.groupBy("village1", "village2").agg(
        F.count(F.lit(1)).alias("n_chains"), F.sum("length_m").alias("midline_length_m")
    )
    return (
        pairs.select("village1", "village2")
        .join(tp_pairs, ["village1", "village2"], "left")
        .join(chains, ["village1", "village2"], "left")
        .select(
            "village1",
            "village2",
            F.coalesce("n_triple_points", F.lit(0)).cast("long").alias("n_triple_points"),
            F.coalesce("n_chains", F.lit(0)).cast("long").alias("n_chains"),
            F.coalesce("midline_length_m", F.lit(0.0)).alias("midline_length_m"),
        )
    )


def primal_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_primal(model(spark, base_dir), new_run_dir(spark, "primal"))


# ---- second job ---------------------------------------------------------------
def label_villages(m: Model, pairs: DataFrame, run_dir: str, n_batches: int | None = None, stop_after_batches: int | None = None) -> int:
    """Write the one-sided labelled boundary of every listed village not yet committed.

    Villages are dealt by a hash of their name to ``n_batches`` batches (if not
    given, one for every ``BATCH_VILLAGES`` left to label).  Originals and the faces along
    them are prepared once for all villages, as the labels of the originals need them too.
    Each batch is appended under ``side_spans/attempt=<id>`` and committed to the ledger ``finished`` (village, attempt) before the next
    one is computed.  A stop part-way costs the batch at hand: readers ignore its
    folder, and a restart labels only the uncommitted villages.  Returns the
    number of batches written.
    """
    spark = m.inputs.coverage.sparkSession
    attempt = uuid.uuid4().hex[:12]
    ledger = f"{run_dir}/finished"
    todo = m.listed
    restarted = table_exists(spark, ledger)
    if restarted:
        todo = todo.join(spark.read.parquet(ledger).select("village"), "village", "left_anti")
    todo = todo.checkpoint(eager=True)
    n_batches = n_batches or max(1, -(-todo.count() // BATCH_VILLAGES))
    todo = todo.withColumn("batch", F.pmod(F.xxhash64("village"), F.lit(n_batches)))
    # At most n_batches rows.
    batches = sorted(r["batch"] for r in todo.select("batch").distinct().collect())
    for b in batches[:stop_after_batches]:
        vs = todo.filter(F.col("batch") == b).select("village")
        whole = len(batches) == 1 and not restarted
        (
            (m if whole else m.for_villages(vs)).side_spans.join(vs, "village", "left_semi")
            .join(pairs.select("village1", "village2"), ["village1", "village2"], "left_semi")
            .withColumn("attempt", F.lit(attempt))
            .write.mode("append")
            .partitionBy("attempt")
            .parquet(f"{run_dir}/side_spans")
        )
        vs.withColumn("attempt", F.lit(attempt)).withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(ledger)
    return len(batches[:stop_after_batches])


def committed_side_spans(spark: SparkSession, run_dir: str) -> DataFrame:
    """Side spans of the latest committed attempt of every finished village."""
    ledger = spark.read.parquet(f"{run_dir}/finished")
    w = Window.partitionBy("village").orderBy(F.desc("committed_at"), F.desc("attempt"))
    last = ledger.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select("village", "attempt")
    return spark.read.parquet(f"{run_dir}/side_spans").join(last, ["village", "attempt"], "left_semi").drop("attempt")


def finish_labels(m: Model, pairs: DataFrame, run_dir: str) -> DataFrame:
    """Overlay the committed side spans into labelled midlines for pairs of listed villages, plus void rows."""
    spark = m.inputs.coverage.sparkSession
    sides = committed_side_spans(spark, run_dir)
    listed = m.listed
    both = (
        pairs.select("village1", "village2")
        .join(listed.withColumnRenamed("village", "village1"), "village1", "left_semi")
        .join(listed.withColumnRenamed("village", "village2"), "village2", "left_semi")
    )
    lab = labelled_midlines(sides.join(both, ["village1", "village2"], "left_semi")).select(*LABEL_COLS)
    void = (
        m.void_labelled_midlines.join(listed, "village", "left_semi")
        .join(pairs.select("village1", "village2"), ["village1", "village2"], "left_semi")
        .select(*LABEL_COLS)
    )
    out = f"{run_dir}/all_labelled_midlines/attempt={uuid.uuid4().hex[:12]}"
    lab.unionByName(void).write.parquet(out)
    original_labels(m).join(listed, "village", "left_semi").write.parquet(
        f"{run_dir}/labelled_originals/attempt={uuid.uuid4().hex[:12]}"
    )
    return spark.read.parquet(out)


def run_labels(
    m: Model, pairs: DataFrame, run_dir: str, stop_after_batches: int | None = None, n_batches: int | None = None
) -> DataFrame | None:
    """Label the midlines of ``pairs``; with ``stop_after_batches`` it ends early, for a later call to go on."""
    label_villages(m, pairs, run_dir, n_batches=n_batches, stop_after_batches=stop_after_batches)
    if stop_after_batches is not None:
        return None
    return finish_labels(m, pairs, run_dir)


def label_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """First job for the adjacent pairs, then the labelling job on them."""
    m = model(spark, base_dir)
    primal_dir = new_run_dir(spark, "primal")
    run_primal(m, primal_dir)
    return run_labels(m, spark.read.parquet(f"{primal_dir}/adjacent_pairs"), new_run_dir(spark, "labels"))


def labelling_restart(spark: SparkSession, base_dir: str, stop_after_batches: int = 1, n_batches: int = 4) -> DataFrame:
    """Labelling stopped after some village batches, restarted, then run once more: one clean result."""
    m = model(spark, base_dir)
    primal_dir = new_run_dir(spark, "primal")
    run_primal(m, primal_dir)
    pairs = spark.read.parquet(f"{primal_dir}/adjacent_pairs")
    run_dir = new_run_dir(spark, "labels")
    run_labels(m, pairs, run_dir, stop_after_batches=stop_after_batches, n_batches=n_batches)
    run_labels(m, pairs, run_dir)
    return run_labels(m, pairs, run_dir)


# ---- third job ------------------------------------------------------------------
def run_repair(m: Model, run_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """Mutual node insertion for every non-void pair (or one ``pair``).

    Writes the repaired lines vertex by vertex, their counts and the repaired
    face edges; returns what was inserted for each pair.
    """
    if pair is not None:
        m = m.for_pair(*pair)
    m.repaired_original_lines.write.parquet(f"{run_dir}/repaired_original_lines")
    m.repaired_midline_lines.write.parquet(f"{run_dir}/repaired_midline_lines")
    m.repaired_original_edges.write.parquet(f"{run_dir}/repaired_original_edges")
    m.repaired_midline_edges.write.parquet(f"{run_dir}/repaired_midline_edges")
    m.repaired_face_edges.write.parquet(f"{run_dir}/repaired_face_edges")
    return m.repair_summary()


def repair_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_repair(model(spark, base_dir), new_run_dir(spark, "repair"))


def repair_pair(spark: SparkSession, base_dir: str, pair: tuple[str, str] | None = None) -> DataFrame:
    """The repaired midlines and original pieces of one pair of villages, one row per vertex.

    Without ``pair`` it takes the first adjacent pair by name whose villages
    both have original boundaries.
    """
    m = model(spark, base_dir)
    if pair is None:
        known = m.clean_originals.filter("valid").select("village").distinct()
        candidates = m.void_free(m.adjacent_pairs)
        for side in ("village1", "village2"):
            candidates = candidates.join(known.withColumnRenamed("village", side), side, "left_semi")
        first = candidates.select("village1", "village2").orderBy("village1", "village2").first()
        pair = tuple(first) if first else ("", "")
    run_dir = new_run_dir(spark, "repair_pair")
    run_repair(m.for_pair(*pair), run_dir)
    midlines = spark.read.parquet(f"{run_dir}/repaired_midline_lines").withColumn("village", F.lit(None).cast("string"))
    originals = spark.read.parquet(f"{run_dir}/repaired_original_lines")

    def rows(df: DataFrame, line: str, key: list[str]) -> DataFrame:
        whole = Window.partitionBy(*key).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ends = [F.first(c).over(whole).alias(f"from_{c}") for c in "xy"] + [F.last(c).over(whole).alias(f"to_{c}") for c in "xy"]
        return df.select(F.lit(line).alias("line"), "village", *ends, "seq", "x", "y", "inserted")

    return rows(midlines, "midline", PAIR_CHAIN).unionByName(rows(originals, "original", PIECE))


# ---- coverage merge ---------------------------------------------------------------
def merge_coverage(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch into the coverage target by shape_id; the newest digitisation wins.

    Ties on digitized_at go to the ring with more points, then the larger
    village name, then the larger ring: a total order, so the merge is a
    maximum — order-independent, and merging the same rows again changes nothing.
    """
    cols = [c.name for c in COVERAGE_SCHEMA.fields]
    u = target.select(*cols).unionByName(batch.select(*cols))
    others = [c for c in cols if c != "shape_id"]
    win = F.max_by(F.struct(*others), F.struct("digitized_at", F.size("ring"), "village", "ring"))
    return u.groupBy("shape_id").agg(win.alias("w")).select("shape_id", "w.*")


def upsert_coverage(table: BucketTable, batch: DataFrame) -> list[int]:
    """Merge a batch into the stored coverage; returns the buckets rewritten, none if the batch brings nothing new."""
    work_dir(table.spark)
    same_shapes = with_keys(table.read(), batch, ["shape_id"], "left_semi")
    changed = merge_coverage(same_shapes, batch).exceptAll(same_shapes).checkpoint(eager=True)
    return table.replace(changed, changed)


def coverage_upsert(spark: SparkSession, base_dir: str, n_batches: int = 3) -> DataFrame:
    """Merge the coverage into an empty target in several batches, then merge it all again."""
    table = BucketTable(spark, f"{new_run_dir(spark, 'coverage')}/table", COVERAGE_SCHEMA, ["shape_id"])
    src = read_table(spark, base_dir, "midline_coverage")
    parts = src.withColumn("_b", F.pmod(F.xxhash64("shape_id", "digitized_at"), F.lit(n_batches)))
    for batch in [parts.filter(F.col("_b") == b).drop("_b") for b in range(n_batches)] + [src]:
        upsert_coverage(table, batch)
    return table.read().select("shape_id", "village", "part_no", "digitized_at", F.size("ring").cast("int").alias("n_points"))


# ---- streaming --------------------------------------------------------------------
def _faces_glob(base_dir: str) -> str:
    return f"{base_dir.rstrip('/')}/survey_face[s].parquet"


def faces_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the faces in, then start the stream again from its checkpoint: counts must not change."""
    from borderweave.streaming.faces import run_face_ingest

    out = new_run_dir(spark, "faces_stream")
    run_face_ingest(spark, _faces_glob(base_dir), out)
    return run_face_ingest(spark, _faces_glob(base_dir), out)


def incremental_relabel(spark: SparkSession, base_dir: str) -> DataFrame:
    from borderweave.streaming.faces import run_incremental_relabel

    return run_incremental_relabel(model(spark, base_dir), _faces_glob(base_dir), new_run_dir(spark, "relabel"))

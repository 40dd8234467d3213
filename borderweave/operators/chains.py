"""Line merge of noded borders into chains between nodes of degree other than two.

A chain never leaves the ring it starts on: at a node of degree two both
segments belong to every ring passing that node.  So a chain is a run of
consecutive noded segments of any ring that runs along it, between break nodes.
Runs come from a running sum of break flags in a window per ring; the run before
the first break closes the ring's last run.  A chain shared by two rings is
found twice and kept once, from the ring with the smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.functions.geometry import point_key_order
from borderweave.operators.noding import with_canonical
from borderweave.operators.topology import EDGE, VOID

CHAIN = ["owner1", "owner2", "from_x", "from_y", "to_x", "to_y"]
PAIR_CHAIN = ["village1", "village2", "from_x", "from_y", "to_x", "to_y"]


def _ring_runs(directed: DataFrame, owners: DataFrame, nodes: DataFrame) -> DataFrame:
    w = Window.partitionBy("shape_id").orderBy("seq", "sub")
    deg = nodes.select(F.col("x").alias("x1"), F.col("y").alias("y1"), F.col("degree").alias("start_degree"))
    own = owners.select(*EDGE, "owner1", "owner2")
    d = (
        with_canonical(directed)
        .join(own, EDGE)
        .join(deg, ["x1", "y1"])
        .withColumn("pos", F.row_number().over(w) - 1)
        .withColumn("brk", (F.col("start_degree") != 2).cast("int"))
    )
    wr = Window.partitionBy("shape_id")
    wc = Window.partitionBy("shape_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    d = (
        d.withColumn("run", F.sum("brk").over(wc))
        .withColumn("nruns", F.max("run").over(wr))
        .withColumn("nring", F.count(F.lit(1)).over(wr))
    )
    wrap = (F.col("run") == 0) & (F.col("nruns") > 0)
    return (
        d.withColumn("crun", F.when(wrap, F.col("nruns")).otherwise(F.col("run")))
        .withColumn("cpos", F.when(wrap, F.col("pos") + F.col("nring")).otherwise(F.col("pos")))
        .withColumn("is_loop", F.col("nruns") == 0)
    )


def build_chains(directed: DataFrame, owners: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Chains and their segments in canonical direction.

    Returns ``(chains, chain_segments)``.  ``chains``: owner1, owner2, from/to,
    length_m, n_segments, is_loop, from_degree, to_degree.  ``chain_segments``:
    the chain key, seq, x1, y1, x2, y2, len, m0 along the canonical direction.
    """
    d = _ring_runs(directed, owners, nodes)
    runs = d.groupBy("shape_id", "crun").agg(
        F.min_by(F.struct("x1", "y1"), "cpos").alias("s"),
        F.max_by(F.struct("x2", "y2"), "cpos").alias("e"),
        F.sum("len").alias("length_m"),
        F.count(F.lit(1)).alias("n_segments"),
        F.first("owner1").alias("owner1"),
        F.first("owner2").alias("owner2"),
        F.first("is_loop").alias("is_loop"),
        F.min(F.struct(*EDGE)).alias("min_seg"),
    )
    rev = (~F.col("is_loop")) & point_key_order(F.col("e.x2"), F.col("e.y2"), F.col("s.x1"), F.col("s.y1"))
    runs = runs.withColumn("reversed", rev).select(
        "shape_id",
        "crun",
        "reversed",
        "owner1",
        "owner2",
        F.when(rev, F.col("e.x2")).otherwise(F.col("s.x1")).alias("from_x"),
        F.when(rev, F.col("e.y2")).otherwise(F.col("s.y1")).alias("from_y"),
        F.when(rev, F.col("s.x1")).otherwise(F.col("e.x2")).alias("to_x"),
        F.when(rev, F.col("s.y1")).otherwise(F.col("e.y2")).alias("to_y"),
        "length_m",
        "n_segments",
        "is_loop",
        "min_seg",
    )
    chosen = (
        runs.groupBy("min_seg")
        .agg(F.min_by(F.struct(*[c for c in runs.columns if c != "min_seg"]), "shape_id").alias("c"))
        .select("c.*")
    )
    deg = nodes.select("x", "y", "degree")
    chains = (
        chosen.join(deg.select(F.col("x").alias("from_x"), F.col("y").alias("from_y"), F.col("degree").alias("from_degree")), ["from_x", "from_y"], "left")
        .join(deg.select(F.col("x").alias("to_x"), F.col("y").alias("to_y"), F.col("degree").alias("to_degree")), ["to_x", "to_y"], "left")
    )
    segs = d.select("shape_id", "crun", "cpos", "x1", "y1", "x2", "y2", "len").join(
        chosen.select("shape_id", "crun", "reversed", *CHAIN), ["shape_id", "crun"]
    )
    r = F.col("reversed")
    segs = segs.select(
        *CHAIN,
        F.when(r, -F.col("cpos")).otherwise(F.col("cpos")).alias("okey"),
        F.when(r, F.col("x2")).otherwise(F.col("x1")).alias("x1"),
        F.when(r, F.col("y2")).otherwise(F.col("y1")).alias("y1"),
        F.when(r, F.col("x1")).otherwise(F.col("x2")).alias("x2"),
        F.when(r, F.col("y1")).otherwise(F.col("y2")).alias("y2"),
        "len",
    )
    w = Window.partitionBy(*CHAIN).orderBy("okey")
    wm = w.rowsBetween(Window.unboundedPreceding, -1)
    segs = (
        segs.withColumn("seq", (F.row_number().over(w) - 1).cast("int"))
        .withColumn("m0", F.coalesce(F.sum("len").over(wm), F.lit(0.0)))
        .drop("okey")
    )
    return chains, segs


def chain_rows(chains: DataFrame) -> DataFrame:
    return chains.select(*CHAIN, "length_m", "n_segments", "is_loop")


def pair_midlines(chains: DataFrame, pairs: DataFrame) -> DataFrame:
    """Chains whose two owners form an adjacent pair, renamed village1/village2."""
    p = pairs.select(F.col("village1").alias("owner1"), F.col("village2").alias("owner2"))
    return (
        chains.filter(F.col("owner1") != F.col("owner2"))
        .join(p, ["owner1", "owner2"], "left_semi")
        .withColumnRenamed("owner1", "village1")
        .withColumnRenamed("owner2", "village2")
    )


def pair_chain_rows(pm: DataFrame) -> DataFrame:
    return pm.select(*PAIR_CHAIN, "length_m", "n_segments", "is_loop")


def non_void(pm: DataFrame) -> DataFrame:
    return pm.filter((F.col("village1") != VOID) & (F.col("village2") != VOID))


def chain_loops(chains: DataFrame, pairs: DataFrame) -> DataFrame:
    p = pairs.select(F.col("village1").alias("owner1"), F.col("village2").alias("owner2"), F.lit(True).alias("in_pairs"))
    return (
        chains.filter("is_loop")
        .join(p, ["owner1", "owner2"], "left")
        .select("owner1", "owner2", "from_x", "from_y", "length_m", F.coalesce("in_pairs", F.lit(False)).alias("in_pairs"))
    )


def usable_range(chains: DataFrame, trim: float = 0.01) -> DataFrame:
    """Add u_lo, u_hi: the chain trimmed by ``trim`` at ends that are triple points."""
    return chains.withColumn(
        "u_lo", F.when((~F.col("is_loop")) & (F.col("from_degree") == 3), F.lit(trim)).otherwise(F.lit(0.0))
    ).withColumn(
        "u_hi",
        F.col("length_m") - F.when((~F.col("is_loop")) & (F.col("to_degree") == 3), F.lit(trim)).otherwise(F.lit(0.0)),
    )

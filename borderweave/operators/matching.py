"""Which original ring piece follows a pair midline: five-sample scoring and deviations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.functions.geometry import lerp, point_segment_distance
from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.pieces import PIECE
from borderweave.operators.projection import closest_points, join_in_reach

FRACTIONS = [0.0, 0.25, 0.5, 0.75, 1.0]  # sample positions along a midline, as fractions of its length


def midline_samples(pair_chains: DataFrame, chain_segs: DataFrame) -> DataFrame:
    """Points at the fixed fractions of each non-void pair midline, in canonical direction."""
    qs = F.array(*[F.lit(q) for q in FRACTIONS])
    targets = pair_chains.select(*PAIR_CHAIN, "length_m", F.explode(qs).alias("q")).withColumn(
        "_t", F.col("q") * F.col("length_m")
    )
    cand = chain_segs.join(targets, PAIR_CHAIN).filter(F.col("m0") <= F.col("_t"))
    pick = F.max_by(F.struct("x1", "y1", "x2", "y2", "len", "m0"), F.col("m0"))
    g = cand.groupBy(*PAIR_CHAIN, "q", "_t").agg(pick.alias("s"))
    frac = F.when(F.col("s.len") > 0, F.least(F.lit(1.0), (F.col("_t") - F.col("s.m0")) / F.col("s.len"))).otherwise(0.0)
    return g.select(
        *PAIR_CHAIN,
        "q",
        lerp(F.col("s.x1"), F.col("s.x2"), frac).alias("x"),
        lerp(F.col("s.y1"), F.col("s.y2"), frac).alias("y"),
    )


def both_sides(df: DataFrame) -> DataFrame:
    """Repeat each pair row once per village of the pair, as column ``village``."""
    return df.withColumn("village", F.explode(F.array("village1", "village2")))


def matched_boundary(samples: DataFrame, piece_segs: DataFrame, reach: float = 100.0) -> DataFrame:
    """Best ring piece per (chain, village): smallest sum of the five sample distances; ties all kept.

    The samples first meet the segments within ``reach`` alone.  If the best piece
    found near all five scores no more than ``reach``, it is the best of all: any
    other piece is farther than that from some sample.  The remaining chains are
    compared with every piece of the village.  The five distances are added in
    the fixed order of the fractions, so the score is bit-identical however the
    aggregation is split.
    """
    side = [*PAIR_CHAIN, "village"]
    pts = both_sides(samples).withColumnRenamed("x", "px").withColumnRenamed("y", "py")
    segs = piece_segs.select(*PIECE, "x1", "y1", "x2", "y2")
    near = _best_pieces(join_in_reach(pts, segs, ["village"], reach)).filter(F.col("score") <= reach)
    rest = _best_pieces(pts.join(near.select(*side).distinct(), side, "left_anti").join(segs, "village"))
    return near.unionByName(rest)


def _best_pieces(met: DataFrame) -> DataFrame:
    """The pieces of least score among samples joined with segments; pieces that some sample did not meet have none."""
    off = point_segment_distance(*[F.col(c) for c in ("px", "py", "x1", "y1", "x2", "y2")])
    distances = [F.min(F.when(F.col("q") == q, F.col("_d"))).alias(f"d{i}") for i, q in enumerate(FRACTIONS)]
    by_piece = met.withColumn("_d", off).groupBy(*PAIR_CHAIN, *PIECE).agg(*distances)
    score = by_piece.withColumn("score", F.col("d0") + F.col("d1") + F.col("d2") + F.col("d3") + F.col("d4"))
    w = Window.partitionBy(*PAIR_CHAIN, "village")
    return (
        score.withColumn("_best", F.min("score").over(w))
        .filter(F.col("score") == F.col("_best"))
        .select(*PAIR_CHAIN, "village", "boundary_id", "from_m", "score")
    )


def piece_vertices(piece_segs: DataFrame) -> DataFrame:
    """Vertices of each kept piece in order (segment starts and the final end): PIECE + vseq, x, y, pm."""
    w = Window.partitionBy(*PIECE)
    last = piece_segs.withColumn("_n", F.max("pseq").over(w)).filter(F.col("pseq") == F.col("_n"))
    starts = piece_segs.select(*PIECE, F.col("pseq").alias("vseq"), F.col("x1").alias("x"), F.col("y1").alias("y"), F.col("pm0").alias("pm"), F.col("rm0").alias("rm"))
    ends = last.select(
        *PIECE,
        (F.col("pseq") + 1).alias("vseq"),
        F.col("x2").alias("x"),
        F.col("y2").alias("y"),
        (F.col("pm0") + F.col("len")).alias("pm"),
        (F.col("rm0") + F.col("len")).alias("rm"),
    )
    return starts.unionByName(ends)


def chain_vertices(chain_segs: DataFrame) -> DataFrame:
    """Vertices of each chain (segment starts and the final end): PAIR_CHAIN + vseq, x, y, m."""
    w = Window.partitionBy(*PAIR_CHAIN)
    last = chain_segs.withColumn("_n", F.max("seq").over(w)).filter(F.col("seq") == F.col("_n"))
    starts = chain_segs.select(*PAIR_CHAIN, F.col("seq").alias("vseq"), F.col("x1").alias("x"), F.col("y1").alias("y"), F.col("m0").alias("m"))
    ends = last.select(*PAIR_CHAIN, (F.col("seq") + 1).alias("vseq"), F.col("x2").alias("x"), F.col("y2").alias("y"), (F.col("m0") + F.col("len")).alias("m"))
    return starts.unionByName(ends)


def piece_to_chain(matched: DataFrame, piece_segs: DataFrame, chain_segs: DataFrame) -> DataFrame:
    """Every vertex of each matched kept piece with its closest point on the pair midline."""
    pv = piece_vertices(piece_segs).join(matched.select(*PAIR_CHAIN, *PIECE), PIECE)
    pts = pv.withColumn("px", F.col("x")).withColumn("py", F.col("y"))
    segs = chain_segs.select(*PAIR_CHAIN, "x1", "y1", "x2", "y2", "len", "m0")
    return closest_points(pts, segs, PAIR_CHAIN, [*PIECE, "vseq", "x", "y", "pm"])


def chain_to_piece(matched: DataFrame, piece_segs: DataFrame, chain_segs: DataFrame) -> DataFrame:
    """Every vertex of each pair midline with its closest point on the matched kept piece.

    ``foot_m`` is the ring measure of the foot.
    """
    cv = chain_vertices(chain_segs).join(matched.select(*PAIR_CHAIN, *PIECE), PAIR_CHAIN)
    pts = cv.withColumn("px", F.col("x")).withColumn("py", F.col("y"))
    segs = piece_segs.select(*PIECE, "x1", "y1", "x2", "y2", "len", "rm0")
    return closest_points(pts, segs, PIECE, [*PAIR_CHAIN, "vseq", "x", "y", "m"], measure="rm0")


def pair_disagreement(matched: DataFrame, piece_segs: DataFrame, chain_segs: DataFrame, chains: DataFrame) -> DataFrame:
    """Largest and mean vertex distance of each matched kept piece from its midline, and length ratio."""
    feet = piece_to_chain(matched, piece_segs, chain_segs)
    dev = feet.groupBy(*PAIR_CHAIN, *PIECE).agg(
        F.max("distance").alias("max_dev_m"), F.avg("distance").alias("mean_dev_m")
    )
    plen = piece_segs.groupBy(*PIECE).agg(F.sum("len").alias("_kept"))
    return (
        dev.join(plen, PIECE)
        .join(chains.select(*PAIR_CHAIN, F.col("length_m").alias("_L")), PAIR_CHAIN)
        .select(*PAIR_CHAIN, *PIECE, "max_dev_m", "mean_dev_m", (F.col("_kept") / F.col("_L")).alias("length_ratio"))
    )

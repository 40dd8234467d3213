"""Feet of triple points on the original rings, and the cutting of rings into pieces."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.operators.projection import closest_points
from borderweave.operators.topology import VOID, node_owners

PIECE = ["boundary_id", "village", "from_m"]
#: Metres searched for a foot before the whole border of the village is.
REACHES = (50.0,)


def perpendicular_base_points(tps: DataFrame, owners: DataFrame, orig_segs: DataFrame) -> DataFrame:
    """Closest point of each adjacent village's original rings to each triple point.

    Every non-void owner of a triple point's segments gets a foot, whatever the
    number of villages there; ties go to the smaller boundary_id, then measure.
    """
    pts = (
        tps.select("x", "y")
        .join(node_owners(owners), ["x", "y"])
        .select(F.col("x").alias("node_x"), F.col("y").alias("node_y"), F.explode("owners").alias("village"))
        .filter(F.col("village") != VOID)
        .withColumn("px", F.col("node_x"))
        .withColumn("py", F.col("node_y"))
    )
    segs = orig_segs.select("village", "boundary_id", "x1", "y1", "x2", "y2", "len", "m0")
    return closest_points(
        pts, segs, ["village"], ["node_x", "node_y"], carry=["boundary_id"], tie=["boundary_id"], reaches=REACHES
    )


def cut_rings(cuts: DataFrame, rings: DataFrame, key: list[str], merge_within: float = 0.01, trim: float = 0.01) -> DataFrame:
    """Cut closed rings at measures into pieces.

    ``cuts``: ``key + [m]``; ``rings``: ``key + [ring_len]``.  Cuts closer than
    ``merge_within`` along the ring, also across its start, count as one (the
    first is kept).  The piece across the ring start is one piece (to_m < from_m).  A ring without cuts is
    one whole piece from 0 to its length and is not trimmed; cut pieces keep
    ``length_m - 2 * trim``.
    """
    w = Window.partitionBy(*key).orderBy("m")
    c = (
        cuts.select(*key, "m")
        .withColumn("_prev", F.lag("m").over(w))
        .filter(F.col("_prev").isNull() | (F.col("m") - F.col("_prev") >= merge_within))
        .drop("_prev")
    )
    wk = Window.partitionBy(*key)
    c = (
        c.join(rings.select(*key, "ring_len"), key)
        .withColumn("_first", F.min("m").over(wk))
        .filter((F.col("m") == F.col("_first")) | (F.col("_first") + F.col("ring_len") - F.col("m") >= merge_within))
        .withColumn("_next", F.lead("m").over(w))
        .select(
            *key,
            F.col("m").alias("from_m"),
            F.coalesce(F.col("_next"), F.col("_first")).alias("to_m"),
            F.when(F.col("_next").isNotNull(), F.col("_next") - F.col("m"))
            .otherwise(F.col("ring_len") - F.col("m") + F.col("_first"))
            .alias("length_m"),
            F.lit(True).alias("is_cut"),
        )
    )
    whole = rings.join(cuts.select(*key), key, "left_anti").select(
        *key,
        F.lit(0.0).alias("from_m"),
        F.col("ring_len").alias("to_m"),
        F.col("ring_len").alias("length_m"),
        F.lit(False).alias("is_cut"),
    )
    out = c.unionByName(whole)
    return out.withColumn(
        "kept_m", F.when(F.col("is_cut"), F.col("length_m") - 2 * trim).otherwise(F.col("length_m"))
    )


def ring_lengths(segs: DataFrame, key: list[str]) -> DataFrame:
    return segs.groupBy(*key).agg(F.sum("len").alias("ring_len"))


def ring_pieces(feet: DataFrame, orig_segs: DataFrame, trim: float = 0.01) -> DataFrame:
    """Pieces of every original ring cut at the feet lying on it."""
    rings = ring_lengths(orig_segs, ["boundary_id", "village"])
    cuts = feet.select("boundary_id", "village", F.col("foot_m").alias("m"))
    return cut_rings(cuts, rings, ["boundary_id", "village"], trim=trim)


def piece_segments(pieces: DataFrame, ring_segs: DataFrame, key: list[str], trim: float = 0.01) -> DataFrame:
    """Segments of the kept part of each piece, clipped, in piece order.

    Output: ``key + from_m`` plus pseq, x1, y1, x2, y2, len, pm0 (measure from
    the piece start at ``from_m``, so the kept part spans [trim, length - trim])
    and rm0 (ring measure of the clipped start).  Each ring segment is tried at
    its own measure and one ring length later, which handles the wrapping piece.
    """
    p = pieces.withColumn("lo", F.col("from_m") + F.when(F.col("is_cut"), F.lit(trim)).otherwise(0.0)).withColumn(
        "hi", F.col("from_m") + F.col("length_m") - F.when(F.col("is_cut"), F.lit(trim)).otherwise(0.0)
    )
    rl = ring_segs.groupBy(*key).agg(F.sum("len").alias("_L"))
    s = ring_segs.select(*key, "seq", "x1", "y1", "x2", "y2", "len", "m0").join(rl, key)
    s = s.withColumn("_shift", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "s0", F.col("m0") + F.col("_shift") * F.col("_L")
    )
    j = (
        s.join(p.select(*key, "from_m", "lo", "hi"), key)
        .filter((F.col("s0") < F.col("hi")) & (F.col("s0") + F.col("len") > F.col("lo")) & (F.col("len") > 0))
        .withColumn("a", F.greatest(F.lit(0.0), F.try_divide(F.col("lo") - F.col("s0"), F.col("len"))))
        .withColumn("b", F.least(F.lit(1.0), F.try_divide(F.col("hi") - F.col("s0"), F.col("len"))))
        .filter(F.col("b") > F.col("a"))
    )
    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    out = j.select(
        *key,
        "from_m",
        (F.col("s0") + F.col("a") * F.col("len")).alias("_abs"),
        (F.col("x1") + F.col("a") * dx).alias("x1"),
        (F.col("y1") + F.col("a") * dy).alias("y1"),
        (F.col("x1") + F.col("b") * dx).alias("x2"),
        (F.col("y1") + F.col("b") * dy).alias("y2"),
        ((F.col("b") - F.col("a")) * F.col("len")).alias("len"),
        "_L",
    )
    w = Window.partitionBy(*key, "from_m").orderBy("_abs")
    return (
        out.withColumn("pseq", F.row_number().over(w) - 1)
        .withColumn("pm0", F.col("_abs") - F.col("from_m"))
        .withColumn("rm0", F.when(F.col("_abs") >= F.col("_L"), F.col("_abs") - F.col("_L")).otherwise(F.col("_abs")))
        .drop("_abs", "_L")
    )

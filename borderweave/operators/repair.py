"""Mutual node insertion between pair midlines and matched original pieces.

Points are inserted in increasing measure; a point within the tolerance of a
vertex already on the line (original, or inserted before it) reuses that
vertex, otherwise it becomes a new vertex.  The decision is sequential only
among points near each other, so each line's points are parted at gaps wider
than the tolerance and every group is folded in order by a JVM-side ``aggregate``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.functions.geometry import lerp, project_fraction
from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.matching import chain_vertices, piece_vertices
from borderweave.operators.noding import _cells, node_segments, with_canonical
from borderweave.operators.pieces import PIECE

EDGE = ["ax", "ay", "bx", "by"]


def insert_points(feet: DataFrame, vertices: DataFrame, line: list[str], point_id: list[str], tol: float) -> DataFrame:
    """Decide for each foot whether it is a new vertex (``is_new``) or reuses one within ``tol``.

    ``feet``: ``line + point_id`` plus foot_x, foot_y, foot_m; ``vertices``:
    ``line`` plus x, y (the line's own vertices).
    """
    cell = 20 * tol
    feet = feet.select(*line, *point_id, *[c for c in ("foot_x", "foot_y", "foot_m") if c not in point_id])
    around = _cells(_cells(feet, "foot_x", "foot_x", cell, tol, "_cx"), "foot_y", "foot_y", cell, tol, "_cy")
    own = vertices.select(
        *line, F.col("x").alias("_vx"), F.col("y").alias("_vy"), F.floor(F.col("x") / cell).alias("_cx"), F.floor(F.col("y") / cell).alias("_cy")
    )
    reused = (
        around.join(own, [*line, "_cx", "_cy"])
        .filter(F.hypot(F.col("foot_x") - F.col("_vx"), F.col("foot_y") - F.col("_vy")) <= tol)
        .select(*line, *point_id, F.lit(True).alias("near"))
        .distinct()
    )
    flagged = feet.join(reused, line + point_id, "left").withColumn("near", F.coalesce("near", F.lit(False)))
    ids = F.struct(*[F.col(c) for c in point_id]).alias("id")
    group = [*line, "near", "_gx", "_gy"]
    placed = (
        "aggregate(pts, slice(pts, 1, 0), (placed, p) -> IF(p.near OR exists(placed, "
        f"q -> hypot(q.foot_x - p.foot_x, q.foot_y - p.foot_y) <= {float(tol)!r}), placed, concat(placed, array(p))))"
    )
    return (
        _parted(_parted(flagged, [*line, "near"], "foot_x", tol, "_gx"), [*line, "near", "_gx"], "foot_y", tol, "_gy")
        .groupBy(*group)
        .agg(F.array_sort(F.collect_list(F.struct("foot_m", "foot_x", "foot_y", ids, "near"))).alias("pts"))
        .withColumn("placed", F.expr(placed))
        .select(*line, "placed", F.explode("pts").alias("p"))
        .select(*line, "p.id.*", F.array_contains("placed", F.col("p")).alias("is_new"))
    )


def _parted(points: DataFrame, group: list[str], at: str, tol: float, out: str) -> DataFrame:
    """Number the runs of points in each ``group`` that gaps wider than ``tol`` in coordinate ``at`` part from each other."""
    w = Window.partitionBy(*group).orderBy(at)
    gap = F.coalesce(F.col(at) - F.lag(at).over(w) > tol, F.lit(False)).cast("int")
    return points.withColumn("_gap", gap).withColumn(out, F.sum("_gap").over(w)).drop("_gap")


def repaired_lines(vertices: DataFrame, feet: DataFrame, decisions: DataFrame, line: list[str], order: list[str]) -> DataFrame:
    """The vertices of every line with the new ones among them: ``line``, seq (from 0), x, y and inserted.

    ``vertices``: ``line``, x, y and ``order``, the columns that order them;
    ``feet``: what :func:`insert_points` decided on, with the same columns.
    """
    keys = [c for c in decisions.columns if c != "is_new"]
    new = feet.join(decisions.filter("is_new").select(*keys), keys, "left_semi")
    points = vertices.select(*line, "x", "y", *order, F.lit(False).alias("inserted")).unionByName(
        new.select(*line, F.col("foot_x").alias("x"), F.col("foot_y").alias("y"), *order, F.lit(True).alias("inserted"))
    )
    w = Window.partitionBy(*line).orderBy(*order, "inserted", "x", "y")
    return points.select(*line, (F.row_number().over(w) - 1).alias("seq"), "x", "y", "inserted")


def repaired_original_lines(nodes_on_original: DataFrame, piece_segs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every matched piece with the new vertices in it, in ring direction from the piece's start."""
    used = piece_segs.join(nodes_on_original.select(*PIECE).distinct(), PIECE, "left_semi")
    wraps = lambda m: F.col(m) < F.col("from_m")  # a piece across the ring's start goes on at measure 0
    vertices = piece_vertices(used).withColumn("wrapped", wraps("rm")).withColumnRenamed("rm", "at")
    feet = nodes_on_original.withColumn("wrapped", wraps("foot_m")).withColumn("at", F.col("foot_m"))
    return repaired_lines(vertices, feet, decisions, PIECE, ["wrapped", "at"])


def repaired_midline_lines(nodes_on_midline: DataFrame, chain_segs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Every pair midline with the new vertices in it, from its canonical start."""
    vertices = chain_vertices(chain_segs).withColumnRenamed("m", "at")
    return repaired_lines(vertices, nodes_on_midline.withColumn("at", F.col("foot_m")), decisions, PAIR_CHAIN, ["at"])


def repaired_rings(nodes_on_original: DataFrame, ring_segs: DataFrame, tol: float = 0.05) -> DataFrame:
    """Every original ring with the feet on it inserted: boundary_id, ring (closed, to the millimetre) and n_inserted."""
    ring = ["boundary_id"]
    vertices = ring_segs.select(*ring, F.col("x1").alias("x"), F.col("y1").alias("y"), F.col("m0").alias("at"))
    feet = nodes_on_original.withColumn("at", F.col("foot_m"))
    decisions = insert_points(feet, vertices, ring, ["from_m", *PAIR_CHAIN, "vseq"], tol)
    point = F.struct(F.round("x", 3).alias("x"), F.round("y", 3).alias("y"))
    return (
        repaired_lines(vertices, feet, decisions, ring, ["at"])
        .groupBy(*ring)
        .agg(F.array_sort(F.collect_list(F.struct("seq", point.alias("p")))).alias("_p"), F.sum(F.col("inserted").cast("long")).alias("n_inserted"))
        .select(*ring, F.concat(F.col("_p.p"), F.array(F.col("_p")[0]["p"])).alias("ring"), "n_inserted")
    )


def _same(df: DataFrame) -> DataFrame:
    return df


def repaired_original_edges(
    nodes_on_original: DataFrame, piece_segs: DataFrame, tol: float = 0.05, keep: Callable[[DataFrame], DataFrame] = _same
) -> tuple[DataFrame, DataFrame]:
    """Insert projected midline vertices into each matched piece; returns (per-piece counts, per-foot decisions).

    ``keep`` materialises the decisions (for example a checkpoint) before the
    counts are taken from them, so callers that read both compute them once.
    """
    used = piece_segs.join(nodes_on_original.select(*PIECE).distinct(), PIECE, "left_semi")
    verts = piece_vertices(used)
    dec = keep(insert_points(nodes_on_original, verts, PIECE, [*PAIR_CHAIN, "vseq"], tol))
    counts = dec.groupBy(*PIECE).agg(
        F.sum(F.col("is_new").cast("long")).alias("n_new"), F.sum((~F.col("is_new")).cast("long")).alias("n_reused")
    )
    before = verts.groupBy(*PIECE).agg(F.count(F.lit(1)).alias("n_before"))
    length = used.groupBy(*PIECE).agg(F.sum("len").alias("length_m"))
    out = counts.join(before, PIECE).join(length, PIECE).select(*PIECE, "n_before", "n_new", "n_reused", "length_m")
    return out, dec


def repaired_midline_edges(
    nodes_on_midline: DataFrame,
    chain_segs: DataFrame,
    chains: DataFrame,
    tol: float = 0.1,
    keep: Callable[[DataFrame], DataFrame] = _same,
) -> tuple[DataFrame, DataFrame]:
    """Insert projected piece vertices of both villages into each pair midline; (per-chain counts, decisions)."""
    used = chain_segs.join(nodes_on_midline.select(*PAIR_CHAIN).distinct(), PAIR_CHAIN, "left_semi")
    verts = chain_vertices(used)
    dec = keep(insert_points(nodes_on_midline, verts, PAIR_CHAIN, [*PIECE, "vseq"], tol))
    counts = dec.groupBy(*PAIR_CHAIN).agg(
        F.sum(F.col("is_new").cast("long")).alias("n_new"), F.sum((~F.col("is_new")).cast("long")).alias("n_reused")
    )
    before = (
        chains.select(*PAIR_CHAIN, "n_segments", "is_loop", "length_m")
        .withColumn("n_before", F.col("n_segments") + F.when(F.col("is_loop"), 0).otherwise(1))
    )
    out = before.join(counts, PAIR_CHAIN, "left").fillna(0, ["n_new", "n_reused"]).select(*PAIR_CHAIN, "n_before", "n_new", "n_reused", "length_m")
    return out, dec


def face_noded_edges(face_segs: DataFrame, tol: float = 0.01, cell: float = 50.0) -> DataFrame:
    """Per village, the distinct elementary edges of its faces after noding, with the faces along each."""
    segs = face_segs.select("village", "face_id", "seq", "x1", "y1", "x2", "y2")
    d = node_segments(segs, "face_id", group=["village"], tol=tol, cell=cell)
    return (
        with_canonical(d)
        .groupBy("village", *EDGE)
        .agg(F.first("len").alias("len"), F.countDistinct("face_id").cast("int").alias("n_faces"))
    )


def repaired_face_edges(nodes_on_original: DataFrame, face_edges: DataFrame, tol: float = 0.05, cell: float = 50.0) -> DataFrame:
    """Insert the feet of midline vertices on the original boundary into the village's face topology.

    The feet of a village are taken by x, then y.  A foot within ``tol`` of a
    vertex of the faces, or of one inserted before, reuses it; any other is new
    and splits the nearest edge within ``tol``.  One row per face edge that feet
    lie on: n_new and n_reused; feet with no edge within ``tol`` form one row
    per village with NULL edge ends (isolated nodes).
    """
    feet = nodes_on_original.select("village", "foot_x", "foot_y", F.lit(0.0).alias("foot_m")).distinct()
    edges = face_edges.select("village", *EDGE)
    ends = F.explode(F.array(F.struct(F.col("ax").alias("x"), F.col("ay").alias("y")), F.struct(F.col("bx").alias("x"), F.col("by").alias("y"))))
    vertices = edges.select("village", ends.alias("v")).select("village", "v.*").distinct()
    decided = insert_points(feet, vertices, ["village"], ["foot_x", "foot_y"], tol)
    fc = feet.withColumn("cx", F.floor(F.col("foot_x") / cell)).withColumn("cy", F.floor(F.col("foot_y") / cell))
    ec = _cells(_cells(edges, "ax", "bx", cell, tol, "cx"), "ay", "by", cell, tol, "cy")
    f = project_fraction(F.col("foot_x"), F.col("foot_y"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    off = F.hypot(F.col("foot_x") - lerp(F.col("ax"), F.col("bx"), F.col("_f")), F.col("foot_y") - lerp(F.col("ay"), F.col("by"), F.col("_f")))
    nearest = (
        fc.join(ec, ["village", "cx", "cy"])
        .withColumn("_f", f)
        .withColumn("_d", off)
        .filter(F.col("_d") <= tol)
        .groupBy("village", "foot_x", "foot_y")
        .agg(F.min_by(F.struct(*EDGE), F.struct("_d", *EDGE)).alias("e"))
    )
    return (
        decided.join(nearest, ["village", "foot_x", "foot_y"], "left")
        .select("village", "e.*", "is_new")
        .groupBy("village", *EDGE)
        .agg(F.sum(F.col("is_new").cast("long")).alias("n_new"), F.sum((~F.col("is_new")).cast("long")).alias("n_reused"))
    )

"""Noding: split ring segments at vertices of other rings lying on them and at crossings.

Spatial pruning uses a regular grid: every segment is exploded to the cells its
bounding box (grown by the tolerance) covers, vertices fall in one cell, and the
candidate pairs come from an equi-join on (group, cell).  The distinct pairs are
then tested exactly.  Only rows of the same ``group`` (for example one village
for face topologies, or nothing for the whole coverage) are noded together.
Large tables should come partitioned by their group and be kept with
``stored(..., in_place=True)``: then no step shuffles them again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderweave.functions.geometry import cross, point_key_order
from borderweave.functions.rings import let

SEG = ["x1", "y1", "x2", "y2"]
#: Sine of the angle up to which two segments count as parallel.
PARALLEL = 1e-9


def _cells(df: DataFrame, lo: str, hi: str, cell: float, tol: float, out: str) -> DataFrame:
    a = F.floor((F.least(F.col(lo), F.col(hi)) - tol) / cell)
    b = F.floor((F.greatest(F.col(lo), F.col(hi)) + tol) / cell)
    # The range is never empty; the outer form spares Spark a filter that would build it a second time.
    return df.withColumn(out, F.explode_outer(F.sequence(a, b)))


def _boxes_meet(c: str) -> Column:
    """Whether segments a and b cover a common range of coordinate ``c``, without which they cannot cross."""
    a, b = [(F.col(f"{s}_{c}1"), F.col(f"{s}_{c}2")) for s in "ab"]
    return (F.least(*a) <= F.greatest(*b)) & (F.least(*b) <= F.greatest(*a))


def node_segments(
    segs: DataFrame,
    ring: str,
    group: list[str] | None = None,
    carry: list[str] | None = None,
    tol: float = 0.01,
    cell: float = 500.0,
) -> DataFrame:
    """Directed elementary segments of every ring after noding.

    Input rows: ``group + [ring, 'seq'] + carry + x1, y1, x2, y2``.  Output keeps
    those columns plus ``sub`` (0.. along the original segment) and the piece's
    own x1, y1, x2, y2, ``len``.  A vertex within ``tol`` of a segment's interior
    splits it and keeps its own coordinates; proper crossings split both
    segments at one shared computed point.
    """
    group = group or []
    carry = carry or []
    sid = group + [ring, "seq"]
    base = segs.select(*sid, *carry, *SEG)

    cells = _cells(_cells(base.select(*sid, *SEG), "x1", "x2", cell, tol, "cx"), "y1", "y2", cell, tol, "cy")

    verts = (
        base.select(*group, F.col("x1").alias("vx"), F.col("y1").alias("vy"))
        .distinct()
        .withColumn("cx", F.floor(F.col("vx") / cell))
        .withColumn("cy", F.floor(F.col("vy") / cell))
    )

    dx = F.col("x2") - F.col("x1")
    dy = F.col("y2") - F.col("y1")
    l2 = dx * dx + dy * dy
    t = F.try_divide((F.col("vx") - F.col("x1")) * dx + (F.col("vy") - F.col("y1")) * dy, l2)
    dist = F.try_divide(F.abs(cross(dx, dy, F.col("vx") - F.col("x1"), F.col("vy") - F.col("y1"))), F.sqrt(l2))
    on_seg = (
        cells.join(verts, group + ["cx", "cy"])
        .filter(l2 > 0)
        .withColumn("t", t)
        .filter((F.col("t") > 0) & (F.col("t") < 1) & (dist <= tol))
        .filter(~(((F.col("vx") == F.col("x1")) & (F.col("vy") == F.col("y1"))) | ((F.col("vx") == F.col("x2")) & (F.col("vy") == F.col("y2")))))
        .select(*sid, "t", F.col("vx").alias("x"), F.col("vy").alias("y"))
    )

    a = cells.select(*[F.col(c).alias("a_" + c) for c in sid + SEG + ["cx", "cy"]])
    b = cells.select(*[F.col(c).alias("b_" + c) for c in sid + SEG + ["cx", "cy"]])
    cond = [F.col("a_" + g) == F.col("b_" + g) for g in group + ["cx", "cy"]]
    order = (F.col("a_" + ring) < F.col("b_" + ring)) | (
        (F.col("a_" + ring) == F.col("b_" + ring)) & (F.col("a_seq") < F.col("b_seq"))
    )
    adx = F.col("a_x2") - F.col("a_x1")
    ady = F.col("a_y2") - F.col("a_y1")
    bdx = F.col("b_x2") - F.col("b_x1")
    bdy = F.col("b_y2") - F.col("b_y1")
    den = cross(adx, ady, bdx, bdy)
    ox = F.col("b_x1") - F.col("a_x1")
    oy = F.col("b_y1") - F.col("a_y1")
    ta = F.try_divide(cross(ox, oy, bdx, bdy), den)
    tb = F.try_divide(cross(ox, oy, adx, ady), den)
    la = F.hypot(adx, ady)
    lb = F.hypot(bdx, bdy)
    pairs = (
        a.join(b, cond)
        .filter(order)
        .filter(_boxes_meet("x") & _boxes_meet("y"))
        # Lines this close to parallel have no sure crossing; vertices on the segment part them where they run together.
        .filter(F.abs(den) > PARALLEL * la * lb)
        .withColumn("ta", ta)
        .withColumn("tb", tb)
        .filter(
            (F.col("ta") * la > tol)
            & ((1 - F.col("ta")) * la > tol)
            & (F.col("tb") * lb > tol)
            & ((1 - F.col("tb")) * lb > tol)
        )
        .withColumn("x", F.col("a_x1") + F.col("ta") * adx)
        .withColumn("y", F.col("a_y1") + F.col("ta") * ady)
    )
    both = F.array(*[F.struct(F.col(f"{s}_{ring}").alias(ring), F.col(f"{s}_seq").alias("seq"), F.col(f"t{s}").alias("t"), "x", "y") for s in "ab"])
    crossings = pairs.select(*[F.col("a_" + g).alias(g) for g in group], F.explode(both).alias("c")).select(*group, "c.*")

    splits = (
        on_seg.unionByName(crossings)
        .groupBy(*sid, "x", "y")
        .agg(F.min("t").alias("t"))
        .groupBy(*sid)
        .agg(F.array_sort(F.collect_list(F.struct("t", "x", "y"))).alias("sp"))
    )

    pts = F.concat(
        F.array(F.struct(F.lit(0.0).alias("t"), F.col("x1").alias("x"), F.col("y1").alias("y"))),
        F.col("sp"),
        F.array(F.struct(F.lit(1.0).alias("t"), F.col("x2").alias("x"), F.col("y2").alias("y"))),
    )
    pieces = F.expr(
        let(
            "_pts",
            "_p",
            "transform(sequence(0, size(_p) - 2), i -> named_struct('sub', i, 'x1', _p[i].x, 'y1', _p[i].y, "
            "'x2', _p[i + 1].x, 'y2', _p[i + 1].y))",
        )
    )
    whole = F.array(F.struct(F.lit(0).alias("sub"), *SEG))
    return (
        base.join(splits, sid, "left")
        .withColumn("_pts", pts)
        .select(*sid, *carry, F.explode_outer(F.when(F.col("sp").isNull(), whole).otherwise(pieces)).alias("s"))
        .select(*sid, *carry, "s.*")
        .withColumn("len", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    )


def with_canonical(df: DataFrame) -> DataFrame:
    """Add ax, ay, bx, by: the segment's ends with (ax, ay) smaller by x then y."""
    fwd = point_key_order(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    return (
        df.withColumn("ax", F.when(fwd, F.col("x1")).otherwise(F.col("x2")))
        .withColumn("ay", F.when(fwd, F.col("y1")).otherwise(F.col("y2")))
        .withColumn("bx", F.when(fwd, F.col("x2")).otherwise(F.col("x1")))
        .withColumn("by", F.when(fwd, F.col("y2")).otherwise(F.col("y1")))
    )

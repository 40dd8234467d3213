"""Area of the intersection of two polygon sets, as a segment-table job.

The area of A ∩ B is the boundary integral of x dy around its outline, and that
outline is made of three kinds of pieces once both boundaries are noded
together: pieces of A's boundary lying inside B, pieces of B's boundary lying
inside A, and pieces both boundaries share running the same way (counted once).
Shared pieces running opposite ways are where A and B touch from either side;
they bound no common area.  So the job is:

1. candidate pairs (a group of A rings, a group of B rings) with a local origin;
2. both groups' segments noded together per pair (``node_segments``, at the
   library tolerance), which makes shared stretches identical segments;
3. a window over each pair's canonical segment key that finds shared pieces;
4. for the other pieces, an even-odd ray count towards +x against the other
   side's pieces, joined on horizontal bands so no pair of segments is formed
   that the ray could not cross;
5. per pair, the sum of the shoelace terms of the kept pieces.

Rings are the cleaned counter-clockwise rings of the library; a group with
several rings is their even-odd union (separate parts of one village).
Coordinates are shifted to the pair's origin before any product is taken, so
the sums keep their precision far from the coordinate origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.operators.noding import node_segments, with_canonical
from borderweave.session import stored

_XS = "transform(v, p -> p.x)"
_YS = "transform(v, p -> p.y)"


def ring_boxes(clean: DataFrame, key: str, carry: list[str] | None = None) -> DataFrame:
    """Bounding box (minx, miny, maxx, maxy) of every valid cleaned ring, computed per row without a shuffle."""
    carry = carry or []
    return clean.filter("valid").select(
        key,
        *carry,
        F.expr(f"array_min({_XS})").alias("minx"),
        F.expr(f"array_min({_YS})").alias("miny"),
        F.expr(f"array_max({_XS})").alias("maxx"),
        F.expr(f"array_max({_YS})").alias("maxy"),
    )


def box_overlap_pairs(boxes: DataFrame, key: str, cell: float) -> DataFrame:
    """Pairs (key_a < key_b) whose boxes overlap with positive area, with the pair's origin ox, oy.

    Boxes are exploded to the grid cells they cover and joined on the cell, so a
    box meets only boxes near it; the distinct pairs are then tested exactly.
    """
    cells = boxes.withColumn(
        "cx", F.explode(F.sequence(F.floor(F.col("minx") / cell), F.floor(F.col("maxx") / cell)))
    ).withColumn("cy", F.explode(F.sequence(F.floor(F.col("miny") / cell), F.floor(F.col("maxy") / cell))))
    a = cells.select(*[F.col(c).alias(f"a_{c}") for c in (key, "minx", "miny", "maxx", "maxy")], "cx", "cy")
    b = cells.select(*[F.col(c).alias(f"b_{c}") for c in (key, "minx", "miny", "maxx", "maxy")], "cx", "cy")
    return (
        a.join(b, ["cx", "cy"])
        .filter(F.col(f"a_{key}") < F.col(f"b_{key}"))
        .filter(
            (F.greatest("a_minx", "b_minx") < F.least("a_maxx", "b_maxx"))
            & (F.greatest("a_miny", "b_miny") < F.least("a_maxy", "b_maxy"))
        )
        .select(
            F.col(f"a_{key}").alias("ka"),
            F.col(f"b_{key}").alias("kb"),
            F.least("a_minx", "b_minx").alias("ox"),
            F.least("a_miny", "b_miny").alias("oy"),
        )
        .distinct()
    )


def intersection_area(
    segs_a: DataFrame, segs_b: DataFrame, pairs: DataFrame, tol: float = 0.01, cell: float = 500.0
) -> DataFrame:
    """Area of (union of A rings) ∩ (union of B rings) for every row of ``pairs``.

    ``segs_a``: ``ka, ring, seq, x1, y1, x2, y2`` (segments of the A rings of group
    ``ka``); ``segs_b`` the same with ``kb``; ``pairs``: ``ka, kb, ox, oy``.
    Returns ``ka, kb, area`` with one row per pair (0.0 when they do not overlap).

    The pairs and the noded borders are stored, as later steps read them several times:
    otherwise each of them would repeat the whole plan up to there.
    """
    p = stored(pairs.select("ka", "kb", "ox", "oy"))

    def side(segs: DataFrame, key: str, s: int) -> DataFrame:
        return segs.join(p, key).select(
            "ka",
            "kb",
            F.concat(F.lit(f"{s}:"), F.col("ring").cast("string")).alias("rk"),
            "seq",
            F.lit(s).alias("side"),
            (F.col("x1") - F.col("ox")).alias("x1"),
            (F.col("y1") - F.col("oy")).alias("y1"),
            (F.col("x2") - F.col("ox")).alias("x2"),
            (F.col("y2") - F.col("oy")).alias("y2"),
        )

    both = side(segs_a, "ka", 0).unionByName(side(segs_b, "kb", 1)).repartition("ka", "kb")
    noded = node_segments(both, "rk", group=["ka", "kb"], carry=["side"], tol=tol, cell=cell).filter(F.col("len") > 0)
    noded = stored(noded, in_place=True)
    pieces = with_canonical(noded).withColumn(
        "dir", F.when((F.col("x1") == F.col("ax")) & (F.col("y1") == F.col("ay")), F.lit(1)).otherwise(F.lit(-1))
    )

    # Shared pieces: the same canonical segment on both sides of the pair.
    same = Window.partitionBy("ka", "kb", "ax", "ay", "bx", "by")
    pieces = (
        pieces.withColumn("a_dir", F.max(F.when(F.col("side") == 0, F.col("dir"))).over(same))
        .withColumn("b_dir", F.max(F.when(F.col("side") == 1, F.col("dir"))).over(same))
        .withColumn("shared", F.col("a_dir").isNotNull() & F.col("b_dir").isNotNull())
    )
    term = (F.col("x1") * F.col("y2") - F.col("x2") * F.col("y1")) / 2.0
    shared_terms = pieces.filter(
        F.col("shared") & (F.col("side") == 0) & (F.col("a_dir") == F.col("b_dir"))
    ).select("ka", "kb", term.alias("t"))

    # Even-odd test of the other pieces' midpoints against the other side's boundary.
    own = pieces.filter(~F.col("shared")).select(
        "ka",
        "kb",
        "side",
        "rk",
        "seq",
        "sub",
        term.alias("t"),
        ((F.col("x1") + F.col("x2")) / 2.0).alias("mx"),
        ((F.col("y1") + F.col("y2")) / 2.0).alias("my"),
    )
    probes = own.withColumn("band", F.floor(F.col("my") / cell))
    walls = pieces.filter(F.col("y1") != F.col("y2")).select(
        "ka",
        "kb",
        (1 - F.col("side")).alias("side"),
        F.col("x1").alias("wx1"),
        F.col("y1").alias("wy1"),
        F.col("x2").alias("wx2"),
        F.col("y2").alias("wy2"),
        F.explode(
            F.sequence(F.floor(F.least("y1", "y2") / cell), F.floor(F.greatest("y1", "y2") / cell))
        ).alias("band"),
    )
    x_at = F.col("wx1") + (F.col("my") - F.col("wy1")) * (F.col("wx2") - F.col("wx1")) / (F.col("wy2") - F.col("wy1"))
    hits = (
        probes.join(walls, ["ka", "kb", "side", "band"])
        .filter(((F.col("wy1") > F.col("my")) != (F.col("wy2") > F.col("my"))) & (x_at > F.col("mx")))
        .groupBy("ka", "kb", "side", "rk", "seq", "sub")
        .agg(F.count(F.lit(1)).alias("n_hits"))
    )
    inside_terms = (
        own.join(hits, ["ka", "kb", "side", "rk", "seq", "sub"], "left")
        .filter(F.coalesce(F.col("n_hits"), F.lit(0)) % 2 == 1)
        .select("ka", "kb", "t")
    )

    sums = shared_terms.unionByName(inside_terms).groupBy("ka", "kb").agg(F.sum("t").alias("area"))
    return p.join(sums, ["ka", "kb"], "left").select(
        "ka", "kb", F.greatest(F.coalesce(F.col("area"), F.lit(0.0)), F.lit(0.0)).alias("area")
    )

"""Faces on the village boundary, narrow faces, and where lines run along them.

"Within tol of a face" is the face polygon grown by ``tol``.  For a line
segment P + t (Q - P) and a face, the covered parameters are the union of
(a) the parameters inside the face, found between consecutive crossings of the
face's edges by testing each midpoint, and (b) for each face edge the interval
within ``tol`` of that edge (a capsule: a slab and two end discs).  Both are
closed-form per (segment, face) pair, written as Spark SQL higher-order
expressions over the face's vertex array; the pairs come from an equi-join on
(village, grid cell).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borderweave.functions.geometry import segment_distance
from borderweave.functions.rings import let
from borderweave.operators.ingest import is_narrow
from borderweave.operators.intervals import merge_intervals
from borderweave.operators.noding import _cells

_EMPTY = "named_struct('lo', CAST(2 AS DOUBLE), 'hi', CAST(-1 AS DOUBLE))"


def _lin(c0: str, c1: str, a: str, b: str) -> str:
    """Interval of t with a <= c0 + t * c1 <= b (empty as lo > hi)."""
    return (
        f"IF({c1} = 0, IF({c0} >= {a} AND {c0} <= {b}, named_struct('lo', CAST(-1e300 AS DOUBLE), 'hi', CAST(1e300 AS DOUBLE)), {_EMPTY}), "
        f"named_struct('lo', least(({a} - {c0}) / {c1}, ({b} - {c0}) / {c1}), 'hi', greatest(({a} - {c0}) / {c1}, ({b} - {c0}) / {c1})))"
    )


def _disc(cx: str, cy: str, r: float) -> str:
    """Interval of t with |P + tD - C| <= r; uses px, py (P) and ddx, ddy (D)."""
    a = "(ddx * ddx + ddy * ddy)"
    b = f"(2 * (ddx * (px - {cx}) + ddy * (py - {cy})))"
    c = f"((px - {cx}) * (px - {cx}) + (py - {cy}) * (py - {cy}) - {r * r})"
    disc = f"({b} * {b} - 4 * {a} * {c})"
    return (
        f"IF({a} = 0 OR {disc} < 0, {_EMPTY}, named_struct('lo', (-{b} - sqrt({disc})) / (2 * {a}), "
        f"'hi', (-{b} + sqrt({disc})) / (2 * {a})))"
    )


def _capsule(r: float) -> str:
    """Interval of t within r of edge A-B (lambda vars _A, _B); P = (px, py), D = (ddx, ddy)."""
    el = "hypot(_B.x - _A.x, _B.y - _A.y)"
    ux = f"((_B.x - _A.x) / {el})"
    uy = f"((_B.y - _A.y) / {el})"
    s0 = f"((px - _A.x) * {ux} + (py - _A.y) * {uy})"
    s1 = f"(ddx * {ux} + ddy * {uy})"
    w0 = f"({ux} * (py - _A.y) - {uy} * (px - _A.x))"
    w1 = f"({ux} * ddy - {uy} * ddx)"
    along = _lin(s0, s1, "0", el)
    perp = _lin(w0, w1, str(-r), str(r))
    slab = let(along, "_s", let(perp, "_w", f"named_struct('lo', greatest(_s.lo, _w.lo), 'hi', least(_s.hi, _w.hi))"))
    slab = f"IF({el} = 0, {_EMPTY}, {slab})"
    parts = f"array({slab}, {_disc('_A.x', '_A.y', r)}, {_disc('_B.x', '_B.y', r)})"
    return let(
        f"filter({parts}, z -> z.lo <= z.hi)",
        "_z",
        f"IF(size(_z) = 0, {_EMPTY}, named_struct('lo', array_min(transform(_z, z -> z.lo)), 'hi', array_max(transform(_z, z -> z.hi))))",
    )


def _inside(mx: str, my: str) -> str:
    """Point-in-polygon (even-odd) of (mx, my) against open ring fv."""
    return (
        "aggregate(sequence(0, size(fv) - 1), false, (acc, i) -> "
        + let(
            "fv[i]",
            "_a",
            let(
                "fv[(i + 1) % size(fv)]",
                "_b",
                f"IF((_a.y > {my}) != (_b.y > {my}) AND {mx} < (_b.x - _a.x) * ({my} - _a.y) / (_b.y - _a.y) + _a.x, NOT acc, acc)",
            ),
        )
        + ")"
    )


def clip_sql(r: float) -> str:
    """SQL: array of (lo, hi) parameter intervals of segment (px,py)+t(ddx,ddy) within r of face fv."""
    caps = (
        "transform(sequence(0, size(fv) - 1), i -> "
        + let("fv[i]", "_A", let("fv[(i + 1) % size(fv)]", "_B", _capsule(r)))
        + ")"
    )
    crossing = (
        "transform(sequence(0, size(fv) - 1), i -> "
        + let(
            "fv[i]",
            "_a",
            let(
                "fv[(i + 1) % size(fv)]",
                "_b",
                let(
                    "(ddx * (_b.y - _a.y) - ddy * (_b.x - _a.x))",
                    "_den",
                    "IF(_den = 0, CAST(NULL AS DOUBLE), "
                    + let(
                        "(((_a.x - px) * (_b.y - _a.y) - (_a.y - py) * (_b.x - _a.x)) / _den)",
                        "_t",
                        let(
                            "(((_a.x - px) * ddy - (_a.y - py) * ddx) / _den)",
                            "_u",
                            "IF(_t > 0 AND _t < 1 AND _u >= 0 AND _u <= 1, _t, CAST(NULL AS DOUBLE))",
                        ),
                    )
                    + ")",
                ),
            ),
        )
        + ")"
    )
    ts = f"array_sort(concat(array(CAST(0 AS DOUBLE)), filter({crossing}, t -> t IS NOT NULL), array(CAST(1 AS DOUBLE))))"
    inner = let(
        ts,
        "_ts",
        "filter(transform(sequence(0, size(_ts) - 2), k -> named_struct('lo', _ts[k], 'hi', _ts[k + 1], "
        "'ins', " + _inside("(px + (_ts[k] + _ts[k + 1]) / 2 * ddx)", "(py + (_ts[k] + _ts[k + 1]) / 2 * ddy)") + ")), "
        "z -> z.ins AND z.hi > z.lo)",
    )
    inner = f"transform({inner}, z -> named_struct('lo', z.lo, 'hi', z.hi))"
    capped = f"transform(filter({caps}, z -> z.lo <= z.hi AND z.hi >= 0 AND z.lo <= 1), z -> named_struct('lo', greatest(z.lo, CAST(0 AS DOUBLE)), 'hi', least(z.hi, CAST(1 AS DOUBLE))))"
    return f"concat({capped}, {inner})"


def face_rings(clean_faces: DataFrame) -> DataFrame:
    """Valid faces with their cleaned ring as ``fv`` and bounding box."""
    return clean_faces.filter("valid").select(
        "face_id",
        "village",
        "survey_no",
        "kind",
        "recorded_at",
        F.col("v").alias("fv"),
        F.expr("array_min(transform(v, p -> p.x))").alias("fx0"),
        F.expr("array_max(transform(v, p -> p.x))").alias("fx1"),
        F.expr("array_min(transform(v, p -> p.y))").alias("fy0"),
        F.expr("array_max(transform(v, p -> p.y))").alias("fy1"),
    )


def _face_cells(faces: DataFrame, cell: float, tol: float) -> DataFrame:
    return _cells(_cells(faces, "fx0", "fx1", cell, tol, "cx"), "fy0", "fy1", cell, tol, "cy")


def _seg_cells(segs: DataFrame, cell: float, tol: float) -> DataFrame:
    return _cells(_cells(segs, "x1", "x2", cell, tol, "cx"), "y1", "y2", cell, tol, "cy")


def candidate_pairs(segs: DataFrame, faces: DataFrame, cell: float, tol: float, small_segs: bool = False) -> DataFrame:
    """(segment, face) pairs of one village whose boxes come within ``tol``, each exactly once.

    Both sides are exploded to the grid cells their grown boxes cover and meet
    in one equi-join carrying all their columns.  A pair sharing several cells is
    kept only in its reference cell, the lowest cell both ranges cover, so no
    distinct and no re-join of either side is needed.  With ``small_segs`` each task
    keeps its segments in memory instead of sorting both sides.
    """
    fc = _face_cells(faces, cell, tol).withColumn("_fx", F.floor((F.col("fx0") - tol) / cell)).withColumn(
        "_fy", F.floor((F.col("fy0") - tol) / cell)
    )
    sc = (
        _seg_cells(segs, cell, tol)
        .withColumn("_sx", F.floor((F.least("x1", "x2") - tol) / cell))
        .withColumn("_sy", F.floor((F.least("y1", "y2") - tol) / cell))
    )
    ref = (F.col("cx") == F.greatest("_fx", "_sx")) & (F.col("cy") == F.greatest("_fy", "_sy"))
    return (
        (sc.hint("shuffle_hash") if small_segs else sc).join(fc, ["village", "cx", "cy"])
        .filter(ref)
        .drop("cx", "cy", "_fx", "_fy", "_sx", "_sy")
        .filter(
            (F.least("x1", "x2") <= F.col("fx1") + tol)
            & (F.greatest("x1", "x2") >= F.col("fx0") - tol)
            & (F.least("y1", "y2") <= F.col("fy1") + tol)
            & (F.greatest("y1", "y2") >= F.col("fy0") - tol)
        )
    )


def covered_intervals(segs: DataFrame, seg_key: list[str], faces: DataFrame, cell: float, tol: float, measure: str) -> DataFrame:
    """Per (segment, face): measure intervals of the segment lying within ``tol`` of the face.

    ``segs`` rows carry ``seg_key``, village, x1..y2, len and the start measure
    ``measure``; returns the segment key, face columns, lo, hi (measures) and the
    points at lo and hi.
    """
    j = (
        candidate_pairs(segs, faces, cell, tol)
        .withColumn("px", F.col("x1"))
        .withColumn("py", F.col("y1"))
        .withColumn("ddx", F.col("x2") - F.col("x1"))
        .withColumn("ddy", F.col("y2") - F.col("y1"))
    )
    iv = j.select(
        *seg_key, "village", "face_id", "survey_no", "x1", "y1", "ddx", "ddy", "len", measure,
        F.explode_outer(F.expr(clip_sql(tol))).alias("iv"),
    ).filter(F.col("iv.hi") > F.col("iv.lo"))
    return iv.select(
        *seg_key,
        "village",
        "face_id",
        "survey_no",
        (F.col(measure) + F.col("iv.lo") * F.col("len")).alias("lo"),
        (F.col(measure) + F.col("iv.hi") * F.col("len")).alias("hi"),
        (F.col("x1") + F.col("iv.lo") * F.col("ddx")).alias("lo_x"),
        (F.col("y1") + F.col("iv.lo") * F.col("ddy")).alias("lo_y"),
        (F.col("x1") + F.col("iv.hi") * F.col("ddx")).alias("hi_x"),
        (F.col("y1") + F.col("iv.hi") * F.col("ddy")).alias("hi_y"),
    )


_FACE_EDGES = (
    "transform(sequence(0, size(fv) - 1), i -> named_struct('ex1', fv[i].x, 'ey1', fv[i].y, "
    "'ex2', fv[(i + 1) % size(fv)].x, 'ey2', fv[(i + 1) % size(fv)].y))"
)


def boundary_surveys(faces: DataFrame, orig_segs: DataFrame, cell: float, tol: float, n_tasks: int) -> DataFrame:
    """Faces, with their rings, that come within ``tol`` of an original ring of the same village.

    Faces and ring segments are dealt to ``n_tasks`` tasks by village, once, and meet
    there on the grid cells of their boxes.  The few pairs whose boxes touch are tested
    by the exact distance of the segment from each side of the face.  The segments are
    the small side, so each task looks them up in memory and the faces aren't sorted.
    """
    segs = orig_segs.select("village", "x1", "y1", "x2", "y2").repartition(n_tasks, "village")
    met = candidate_pairs(segs, faces.repartition(n_tasks, "village"), cell, tol, small_segs=True)
    edges = met.select(*faces.columns, "x1", "y1", "x2", "y2", F.explode_outer(F.expr(_FACE_EDGES)).alias("e"))
    near = segment_distance(*[F.col(c) for c in ("e.ex1", "e.ey1", "e.ex2", "e.ey2", "x1", "y1", "x2", "y2")]) <= tol
    return edges.filter(near).select(*faces.columns).dropDuplicates(["village", "face_id"])


def narrow_faces(faces: DataFrame) -> DataFrame:
    """Faces that are roads or streams by the exact survey-number test."""
    return faces.filter(is_narrow("survey_no"))


def narrow_strings(matched: DataFrame, piece_segs: DataFrame, narrow: DataFrame, ring_len: DataFrame, cell: float, tol: float) -> DataFrame:
    """First stretch of each matched kept piece lying within ``tol`` of each narrow face of its village."""
    from borderweave.operators.chains import PAIR_CHAIN
    from borderweave.operators.pieces import PIECE

    used = piece_segs.join(matched.select(*PIECE).distinct(), PIECE, "left_semi")
    iv = covered_intervals(used, [*PIECE, "pseq"], narrow, cell, tol, "pm0")
    isl = merge_intervals(iv, [*PIECE, "face_id", "survey_no"], carry_ends=True)
    w = Window.partitionBy(*PIECE, "face_id").orderBy("lo")
    first = isl.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    rl = ring_len.select("boundary_id", "village", "ring_len")

    def wrap(c):
        return F.when(c >= F.col("ring_len"), c - F.col("ring_len")).otherwise(c)

    first = first.join(rl, ["boundary_id", "village"]).select(
        *PIECE,
        "face_id",
        "survey_no",
        wrap(F.col("from_m") + F.col("lo")).alias("lo_m"),
        wrap(F.col("from_m") + F.col("hi")).alias("hi_m"),
        (F.col("hi") - F.col("lo")).alias("length_m"),
        "lo_x", "lo_y", "hi_x", "hi_y",
    ).filter(F.col("length_m") > 0)
    return matched.select(*PAIR_CHAIN, *PIECE).join(first, PIECE)


def original_narrow_spans(orig_segs: DataFrame, narrow: DataFrame, cell: float, tol: float) -> DataFrame:
    """All maximal stretches of each original ring within ``tol`` of each narrow face of its village."""
    segs = orig_segs.select("boundary_id", "seq", "village", "x1", "y1", "x2", "y2", "len", "m0")
    iv = covered_intervals(segs, ["boundary_id", "seq"], narrow, cell, tol, "m0")
    isl = merge_intervals(iv, ["boundary_id", "village", "face_id", "survey_no"])
    return isl.select(
        "boundary_id", "village", "face_id", "survey_no", F.col("lo").alias("m_lo"), F.col("hi").alias("m_hi")
    ).filter(F.col("m_hi") > F.col("m_lo"))

"""Intersection areas of ring sets against an exact vertical-slab brute force.

Between two consecutive x positions of vertices or edge crossings, the length of
the vertical cross-section of A ∩ B changes linearly, so its value at the slab's
middle times the slab width is exact.  All shapes are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from borderweave.functions.rings import with_clean_ring
from borderweave.operators.overlay import box_overlap_pairs, intersection_area, ring_boxes
from borderweave.operators.segments import ring_segments


def _cuts(rings, x):
    ys = []
    for p in rings:
        for i in range(len(p)):
            (x1, y1), (x2, y2) = p[i], p[(i + 1) % len(p)]
            if (x1 > x) != (x2 > x):
                ys.append(y1 + (x - x1) * (y2 - y1) / (x2 - x1))
    ys.sort()
    return [(ys[i], ys[i + 1]) for i in range(0, len(ys) - 1, 2)]


def _common(a, b):
    i = j = 0
    tot = 0.0
    while i < len(a) and j < len(b):
        tot += max(0.0, min(a[i][1], b[j][1]) - max(a[i][0], b[j][0]))
        if a[i][1] < b[j][1]:
            i += 1
        else:
            j += 1
    return tot


def _ring_edges(rings):
    return [(p[i], p[(i + 1) % len(p)]) for p in rings for i in range(len(p))]


def slab_area(rings_a, rings_b):
    xs = {x for p in rings_a + rings_b for x, _ in p}
    for p1, p2 in _ring_edges(rings_a):
        for q1, q2 in _ring_edges(rings_b):
            d1 = (p2[0] - p1[0], p2[1] - p1[1])
            d2 = (q2[0] - q1[0], q2[1] - q1[1])
            den = d1[0] * d2[1] - d1[1] * d2[0]
            if den:
                t = ((q1[0] - p1[0]) * d2[1] - (q1[1] - p1[1]) * d2[0]) / den
                u = ((q1[0] - p1[0]) * d1[1] - (q1[1] - p1[1]) * d1[0]) / den
                if 0 <= t <= 1 and 0 <= u <= 1:
                    xs.add(p1[0] + t * d1[0])
    xs = sorted(xs)
    return sum((x1 - x0) * _common(_cuts(rings_a, (x0 + x1) / 2), _cuts(rings_b, (x0 + x1) / 2)) for x0, x1 in zip(xs, xs[1:]))


# Invented groups of rings, far from the coordinate origin like projected metres.
X0, Y0 = 500_000.0, 2_000_000.0
L_SHAPE = [(0, 0), (40, 0), (40, 10), (10, 10), (10, 40), (0, 40)]
GROUPS = {
    "square": [[(0, 0), (30, 0), (30, 30), (0, 30)]],
    "l_shape": [L_SHAPE],
    "inner": [[(2, 2), (6, 2), (6, 6), (2, 6)]],
    "touching": [[(30, 0), (60, 0), (60, 30), (30, 30)]],
    "two_parts": [[(5, 5), (15, 5), (15, 15), (5, 15)], [(25, 25), (45, 25), (45, 45), (25, 45)]],
    "far": [[(100, 100), (110, 100), (110, 110)]],
    "skew": [[(-5, 12), (20, -3), (35, 20), (8, 33), (15, 18)]],
    "clockwise": [[(3, 3), (3, 8), (35, 8), (35, 3)]],
}


def _rows():
    rows, rid = [], 0
    for g, rings in GROUPS.items():
        for ring in rings:
            rid += 1
            pts = [{"x": X0 + x, "y": Y0 + y} for x, y in ring]
            rows.append((g, rid, pts + [pts[0]]))
    return rows


@pytest.fixture(scope="module")
def segs(spark):
    df = spark.createDataFrame(_rows(), "g string, rid long, ring array<struct<x:double,y:double>>")
    clean = with_clean_ring(df)
    return clean, ring_segments(clean, "rid", ["g"])


def test_intersection_area_matches_slabs(spark, segs):
    _, s = segs
    names = sorted(GROUPS)
    pairs = spark.createDataFrame(
        [(a, b, X0, Y0) for a in names for b in names if a < b], "ka string, kb string, ox double, oy double"
    )

    def side(k):
        return s.select(F.col("g").alias(k), F.col("rid").alias("ring"), "seq", "x1", "y1", "x2", "y2")

    got = {(r.ka, r.kb): r.area for r in intersection_area(side("ka"), side("kb"), pairs, tol=0.01, cell=20.0).collect()}
    assert len(got) == len(names) * (len(names) - 1) // 2
    for (a, b), area in got.items():
        want = slab_area(GROUPS[a], GROUPS[b])
        assert area == pytest.approx(want, abs=1e-6), (a, b)
    assert got[("l_shape", "square")] == pytest.approx(500.0)
    assert got[("square", "touching")] == pytest.approx(0.0, abs=1e-9)
    assert got[("inner", "square")] == pytest.approx(16.0)


def test_box_pairs_only_for_overlapping_boxes(spark, segs):
    clean, _ = segs
    boxes = ring_boxes(clean, "rid", ["g"])
    got = {(r.ka, r.kb) for r in box_overlap_pairs(boxes, "rid", cell=25.0).collect()}
    b = {r.rid: (r.minx, r.miny, r.maxx, r.maxy) for r in boxes.collect()}
    want = {
        (i, j)
        for i in b
        for j in b
        if i < j and max(b[i][0], b[j][0]) < min(b[i][2], b[j][2]) and max(b[i][1], b[j][1]) < min(b[i][3], b[j][3])
    }
    assert got == want


def _write_inputs(spark, folder, parts):
    """Write a made-up coverage (and its copy as originals) as the four input tables in ``folder``."""
    from tests.helpers import inputs

    i = inputs(spark, parts)
    i.coverage.write.parquet(f"{folder}/midline_coverage.parquet")
    i.originals.write.parquet(f"{folder}/original_boundaries.parquet")
    i.faces.write.parquet(f"{folder}/survey_faces.parquet")
    i.village_list.write.parquet(f"{folder}/village_list.parquet")


def test_coverage_overlaps_query(spark, tmp_path):
    from tests.helpers import rect
    from borderweave.plans import catalog

    # Invented parts: a and b share a border; c overlaps a by 2 x 10 m²; d repeats a's ring under another id.
    parts = [
        (1, "a", rect(0, 0, 10, 10)),
        (2, "b", rect(10, 0, 20, 10, extra=[(15, 0)])),
        (3, "c", rect(8, 0, 18, 10)),
        (4, "d", rect(0, 0, 10, 10)),
        (1, "a", rect(0, 0, 10, 10)),
    ]
    _write_inputs(spark, str(tmp_path), parts)
    got = {(r.shape_a, r.shape_b, r.village_a, r.village_b): round(r.overlap_sqm, 6) for r in catalog.coverage_overlaps(spark, str(tmp_path)).collect()}
    assert got == {(1, 3, "a", "c"): 20.0, (1, 4, "a", "d"): 100.0, (2, 3, "b", "c"): 80.0, (3, 4, "c", "d"): 20.0}


def test_coverage_of_tables_has_no_overlaps(spark, data_dir):
    import os

    from borderweave.plans import catalog

    assert catalog.coverage_overlaps(spark, os.path.join(data_dir, "sf0.001")).count() == 0

"""Point insertion into face edges against a brute force over every (foot, edge) pair."""

from __future__ import annotations

import math
import random

from borderweave.operators.repair import repaired_face_edges


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


def test_feet_reuse_vertices_or_split_the_nearest_edge(spark):
    rnd = random.Random(11)
    edges, feet = [], []
    for v in ("p", "q"):
        for _ in range(12):
            ax, ay = round(rnd.uniform(0, 120), 3), round(rnd.uniform(0, 120), 3)
            bx, by = round(ax + rnd.uniform(-30, 30), 3), round(ay + rnd.uniform(-30, 30), 3)
            edges.append((v, ax, ay, bx, by))
        own = [e for e in edges if e[0] == v]
        for _ in range(30):
            _, ax, ay, bx, by = rnd.choice(own)
            f = rnd.choice([0.0, 1.0, rnd.random()])
            # made-up feet: on an edge end, near one, or anywhere along it, pushed off by up to 1.5 m
            x = ax + f * (bx - ax) + rnd.choice([0.0, rnd.uniform(-1.5, 1.5)])
            feet += [(v, x, ay + f * (by - ay) + rnd.uniform(-0.02, 0.02)) for _ in range(2)]
    tol = 0.05
    want = {}
    for v in ("p", "q"):
        own = [e[1:] for e in edges if e[0] == v]
        vertices = [p for ax, ay, bx, by in own for p in ((ax, ay), (bx, by))]
        for fx, fy in sorted({f[1:] for f in feet if f[0] == v}):
            new = all(math.hypot(fx - x, fy - y) > tol for x, y in vertices)
            if new:
                vertices.append((fx, fy))
            near = min((_seg_dist(fx, fy, *e), e) for e in own)
            edge = near[1] if near[0] <= tol else (None,) * 4
            n_new, n_reused = want.get((v, *edge), (0, 0))
            want[(v, *edge)] = (n_new + new, n_reused + (not new))
    fe = spark.createDataFrame(edges, "village string, ax double, ay double, bx double, by double")
    nodes = spark.createDataFrame(feet, "village string, foot_x double, foot_y double")
    rows = repaired_face_edges(nodes, fe, tol=tol, cell=25.0).collect()
    assert {(r.village, r.ax, r.ay, r.bx, r.by): (r.n_new, r.n_reused) for r in rows} == want
    assert any(r.ax is None for r in rows) and any(r.n_reused for r in rows)

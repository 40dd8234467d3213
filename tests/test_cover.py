"""Areas shared by regions of overlapping rings against an exact slab sum; all shapes are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from borderweave.functions.areas import REGIONS, RING, cut_into_tiles, land_within

X0, Y0 = 500_000.0, 2_000_000.0
# Rings of one region overlap, repeat, touch and nest; layers share borders and partly run along one another.
OLD = {
    "a": [[(0, 0), (30, 0), (30, 30), (0, 30)], [(20, 10), (50, 10), (50, 20), (20, 20)]],
    "b": [[(30, 0), (60, 0), (60, 30), (30, 30)]],
    "c": [[(25, 25), (45, 25), (45, 45), (25, 45)], [(25, 25), (45, 25), (45, 45), (25, 45)], [(30, 30), (35, 30), (35, 35), (30, 35)]],
    "far": [[(200, 200), (210, 200), (210, 210)]],
}
NEW = {
    "a": [[(0, 0), (28.5, 0), (31, 30), (0, 30)]],
    "b": [[(28.5, 0), (60, 0), (60, 12), (60, 30), (31, 30)]],
    "d": [[(0, 30), (31, 30), (31, 50), (0, 50)], [(-5, 12), (20, -3), (35, 20), (8, 33), (15, 18)]],
}


def crossings(rings, x):
    """Heights where the union of ``rings`` begins and ends on a vertical line."""
    spans = []
    for p in rings:
        ys = []
        for (x1, y1), (x2, y2) in zip(p, p[1:] + p[:1], strict=True):
            if (x1 > x) != (x2 > x):
                ys.append(y1 + (x - x1) * (y2 - y1) / (x2 - x1))
        ys.sort()
        spans += list(zip(ys[::2], ys[1::2], strict=True))
    merged = []
    for low, high in sorted(spans):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged


def common_area(a, b):
    """Exact: between two x positions where edges begin, end or cross, lengths change linearly."""
    edges = [(p[i - 1], p[i]) for p in a + b for i in range(len(p))]
    xs = {x for edge in edges for x, _ in edge}
    for i, ((ax, ay), (bx, by)) in enumerate(edges):
        for (cx, cy), (dx, dy) in edges[:i]:
            den = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
            if den:
                xs.add(ax + ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / den * (bx - ax))
    xs, total = sorted(xs), 0.0
    for low, high in zip(xs, xs[1:], strict=False):
        x = (low + high) / 2
        both = [min(p[1], q[1]) - max(p[0], q[0]) for p in crossings(a, x) for q in crossings(b, x)]
        total += (high - low) * sum(d for d in both if d > 0)
    return total


def want(a, b):
    every_a, every_b = [p for rings in a.values() for p in rings], [p for rings in b.values() for p in rings]
    areas = {(i, j): common_area(p, q) for i, p in a.items() for j, q in b.items()}
    areas |= {(None, j): common_area(q, q) - common_area(every_a, q) for j, q in b.items()}
    areas |= {(i, None): common_area(p, p) - common_area(p, every_b) for i, p in a.items()}
    return {k: pytest.approx(v, abs=1e-4) for k, v in areas.items() if v > 1e-3}


def test_land_within_rings(spark):
    every = [("old", g, p) for g, rings in OLD.items() for p in rings] + [("new", g, p) for g, rings in NEW.items() for p in rings]
    bow = [(0, 0), (40, 30), (40, 0), (0, 30)]  # crosses itself
    around = [(f"{name} {g}", [(X0 + x, Y0 + y) for x, y in p]) for name, g, p in every]
    rows = [(i, [(X0 + x, Y0 + y) for x, y in p], around if i % 3 else None) for i, p in enumerate([*(p for _, _, p in every), bow])]
    table = spark.createDataFrame(rows, "i int, v array<struct<x:double,y:double>>, around array<struct<region:string,ring:array<struct<x:double,y:double>>>>")
    assert table.schema["v"].dataType == RING and table.schema["around"].dataType == REGIONS
    for r in table.select("i", land_within("v", "around").alias("lands")).collect():
        own = [*(p for _, _, p in every), bow][r.i]
        regions = {f"{name} {g}": [p for n, k, p in every if (n, k) == (name, g)] for name, g, _ in every} if r.i % 3 else {}
        expected = {g: common_area([own], rings) for g, rings in regions.items()}
        expected[None] = common_area([own], [own]) - common_area([own], [p for _, _, p in every] if regions else [])
        assert {k.region: k.sqm for k in r.lands} == {k: pytest.approx(v, abs=1e-6) for k, v in expected.items()}
    tiles = table.select("i", F.explode(cut_into_tiles("v", F.lit(7.0))).alias("t")).select("i", F.explode(land_within("t.v", F.lit(None).cast(REGIONS))).alias("a"))
    whole = {i: common_area([p], [p]) for i, p in enumerate([*(p for _, _, p in every), bow])}
    assert dict(tiles.groupBy("i").agg(F.sum("a.sqm")).collect()) == {i: pytest.approx(a, abs=1e-5) for i, a in whole.items()}

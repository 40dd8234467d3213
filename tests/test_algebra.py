"""Interval algebra, the face clip and the two-sided overlay checked against brute force."""

import math
import random

import pytest

from borderweave.operators.intervals import complement, merge_intervals
from borderweave.operators.labels import labelled_midlines
from borderweave.operators.narrow import clip_sql
from borderweave.operators.repair import insert_points


def _covered(ivs, t):
    return any(lo <= t <= hi for lo, hi in ivs)


def test_merge_and_complement_match_grid(spark):
    rnd = random.Random(5)
    rows, ranges = [], []
    for g in range(30):
        ranges.append((g, 0.0, 100.0))
        for _ in range(rnd.randint(0, 6)):
            a = rnd.uniform(-10, 105)
            rows.append((g, a, a + rnd.uniform(0.5, 20)))
    df = spark.createDataFrame(rows, "g int, lo double, hi double")
    rg = spark.createDataFrame(ranges, "g int, r_lo double, r_hi double")
    isl = merge_intervals(df, ["g"])
    gaps = complement(isl, rg, ["g"]).collect()
    islands = isl.collect()
    for g in range(30):
        mine = [(r.lo, r.hi) for r in islands if r.g == g]
        src = [(lo, hi) for gg, lo, hi in rows if gg == g]
        gp = [(r.lo, r.hi) for r in gaps if r.g == g]
        # islands are disjoint and cover exactly the source intervals
        mine.sort()
        assert all(a[1] < b[0] for a, b in zip(mine, mine[1:]))
        for k in range(0, 1000):
            t = k / 10 + 0.05
            assert _covered(mine, t) == _covered(src, t)
            if 0 < t < 100:
                assert _covered(gp, t) == (not _covered(src, t))


def _brute_clip(p, q, poly, r, n=4000):
    def inside(x, y):
        c = False
        for i in range(len(poly)):
            (ax, ay), (bx, by) = poly[i], poly[(i + 1) % len(poly)]
            if (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax:
                c = not c
        return c

    def dseg(x, y, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        t = max(0, min(1, ((x - a[0]) * dx + (y - a[1]) * dy) / (dx * dx + dy * dy)))
        return math.hypot(x - a[0] - t * dx, y - a[1] - t * dy)

    out = []
    for k in range(n + 1):
        t = k / n
        x, y = p[0] + t * (q[0] - p[0]), p[1] + t * (q[1] - p[1])
        out.append(inside(x, y) or min(dseg(x, y, poly[i], poly[(i + 1) % len(poly)]) for i in range(len(poly))) <= r)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_clip_matches_sampling(spark, seed):
    rnd = random.Random(seed)
    rows, cases = [], []
    for i in range(25):
        cx, cy = rnd.uniform(0, 10), rnd.uniform(0, 10)
        # a random quadrilateral (possibly non-convex) around (cx, cy), counter-clockwise
        angs = sorted(rnd.uniform(0, 2 * math.pi) for _ in range(4))
        poly = [(cx + rnd.uniform(1, 4) * math.cos(a), cy + rnd.uniform(1, 4) * math.sin(a)) for a in angs]
        p = (rnd.uniform(-2, 12), rnd.uniform(-2, 12))
        q = (rnd.uniform(-2, 12), rnd.uniform(-2, 12))
        r = rnd.choice([0.01, 0.3])
        cases.append((p, q, poly, r))
        rows.append((i, p[0], p[1], q[0] - p[0], q[1] - p[1], [{"x": x, "y": y} for x, y in poly], r))
    df = spark.createDataFrame(rows, "i int, px double, py double, ddx double, ddy double, fv array<struct<x:double,y:double>>, r double")
    got = {}
    for r_val in (0.01, 0.3):
        for row in df.filter(df.r == r_val).selectExpr("i", f"{clip_sql(r_val)} AS iv").collect():
            got[row.i] = [(z.lo, z.hi) for z in row.iv]
    n = 4000
    for i, (p, q, poly, r) in enumerate(cases):
        brute = _brute_clip(p, q, poly, r, n)
        ivs = got[i]
        for k in range(n + 1):
            t = k / n
            mine = any(lo - 1e-9 <= t <= hi + 1e-9 for lo, hi in ivs)
            if mine != brute[k]:
                # only allowed right at an interval end (sampling resolution)
                assert any(abs(t - e) < 2.0 / n for lo, hi in ivs for e in (lo, hi)), (i, t)


def test_overlay_matches_pointwise_labels(spark):
    rnd = random.Random(9)
    rows = []
    for c in range(20):
        for side in ("a", "b"):
            pos = 0.0
            while pos < 100:
                ln = rnd.uniform(1, 15)
                kind = rnd.choice(["plot", "S1", "रस्ता"])
                rows.append(("a", "b", 0.0, 0.0, float(c), 0.0, side, kind, pos, min(100.0, pos + ln)))
                pos += ln + rnd.choice([0.0, 0.0, 0.5])
    cols = "village1 string, village2 string, from_x double, from_y double, to_x double, to_y double, village string, survey_no string, m_lo double, m_hi double"
    df = spark.createDataFrame(rows, cols)
    out = labelled_midlines(df).collect()
    for c in range(20):
        mine = sorted((r.m_lo, r.m_hi, r.label) for r in out if r.to_x == c)
        assert all(a[1] <= b[0] for a, b in zip(mine, mine[1:]))
        assert all(not (a[1] == b[0] and a[2] == b[2]) for a, b in zip(mine, mine[1:]))
        for k in range(2000):
            t = k / 20 + 0.025
            s1 = [r for r in rows if r[4] == c and r[6] == "a" and r[8] < t < r[9]]
            s2 = [r for r in rows if r[4] == c and r[6] == "b" and r[8] < t < r[9]]
            lab = [lb for lo, hi, lb in mine if lo < t < hi]
            if not s1 or not s2:
                assert lab == []
                continue
            n1 = any(r[7] != "plot" for r in s1)
            n2 = any(r[7] != "plot" for r in s2)
            want = "r-r" if n1 and n2 else ("s-s" if not n1 and not n2 else "r-s")
            if lab:
                assert lab == [want], (c, t)


def test_insert_points_greedy(spark):
    rnd = random.Random(3)
    feet, verts, expect = [], [], {}
    for line in range(10):
        vx = [(float(k), 0.0) for k in range(0, 11, 2)]
        verts += [(line, x, y) for x, y in vx]
        pts = sorted(rnd.uniform(0, 10) for _ in range(12))
        placed = []
        for i, m in enumerate(pts):
            near = min(abs(m - x) for x, _ in vx) <= 0.3 or any(abs(m - p) <= 0.3 for p in placed)
            if not near:
                placed.append(m)
            expect[(line, i)] = not near
            feet.append((line, i, m, 0.0, m))
    f = spark.createDataFrame(feet, "line int, pid int, foot_x double, foot_y double, foot_m double")
    v = spark.createDataFrame(verts, "line int, x double, y double")
    got = {(r.line, r.pid): r.is_new for r in insert_points(f, v, ["line"], ["pid"], 0.3).collect()}
    assert got == expect

"""Nearest borders and inserted points against plain searches over every pair, on made-up lines."""

from __future__ import annotations

import math
import random

import pytest

from borderweave.operators.chains import PAIR_CHAIN
from borderweave.operators.matching import matched_boundary, midline_samples
from borderweave.operators.pieces import perpendicular_base_points
from borderweave.operators.projection import closest_points
from borderweave.operators.repair import insert_points

SEGS = "village string, boundary_id long, from_m double, x1 double, y1 double, x2 double, y2 double, len double, m0 double"


def foot(px, py, x1, y1, x2, y2):
    """Nearest point of a segment: its distance, position and fraction."""
    dx, dy = x2 - x1, y2 - y1
    l2 = dx * dx + dy * dy
    t = max(0.0, min(1.0, ((px - x1) * dx + (py - y1) * dy) / l2)) if l2 else 0.0
    x, y = x1 + t * dx, y1 + t * dy
    return math.hypot(px - x, py - y), x, y, t


def lines(rnd, villages, n_lines, n_segs, spread):
    """Random walks: rows of segments with running measure, one line for each boundary_id."""
    rows = []
    for v in villages:
        for b in range(n_lines):
            x, y, m = rnd.uniform(0, spread), rnd.uniform(0, spread), 0.0
            for _ in range(n_segs):
                x2, y2 = x + rnd.uniform(-60, 60), y + rnd.uniform(-60, 60)
                length = math.hypot(x2 - x, y2 - y)
                rows.append((v, b, 0.0, x, y, x2, y2, length, m))
                x, y, m = x2, y2, m + length
    return rows


@pytest.mark.parametrize("reaches", [(), (20.0,), (5.0, 80.0)])
def test_closest_points_are_the_same_for_any_reach(spark, reaches):
    rnd = random.Random(5)
    segs = lines(rnd, "ab", 3, 12, 900)
    pts = [(v, i, rnd.uniform(-200, 1100), rnd.uniform(-200, 1100)) for v in "abc" for i in range(60)]
    pts += [("a", 100 + i, s[3], s[4]) for i, s in enumerate(segs[:5])]  # on a vertex, where two segments tie
    got = closest_points(
        spark.createDataFrame(pts, "village string, i int, px double, py double"),
        spark.createDataFrame(segs, SEGS), ["village"], ["i"], carry=["boundary_id"], tie=["boundary_id"], reaches=reaches,
    ).collect()
    want = {}
    for v, i, px, py in pts:
        for sv, b, _, x1, y1, x2, y2, length, m0 in segs:
            if sv == v:
                d, _, _, t = foot(px, py, x1, y1, x2, y2)
                want[v, i] = min(want.get((v, i), (math.inf,)), (d, b, m0 + t * length))
    assert len(got) == len(want)  # village c has no border, so its points have no feet
    for r in got:
        assert (r.distance, r.boundary_id, r.foot_m) == pytest.approx(want[r.village, r.i], abs=1e-6)


def test_a_triple_point_has_a_foot_on_each_village_with_an_original(spark):
    tps = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    owners = spark.createDataFrame(
        [(-5.0, 0.0, 0.0, 0.0, "p", "q", 5.0), (0.0, 0.0, 5.0, 0.0, "q", "void", 5.0), (0.0, 0.0, 0.0, 5.0, "p", "void", 5.0)],
        "ax double, ay double, bx double, by double, owner1 string, owner2 string, len double",
    )
    segs = spark.createDataFrame(
        [("p", 2, 0.0, -10.0, 3.0, 10.0, 3.0, 20.0, 0.0), ("p", 1, 0.0, -10.0, -3.0, 10.0, -3.0, 20.0, 0.0), ("r", 3, 0.0, 0.0, 0.0, 1.0, 0.0, 1.0, 0.0)],
        SEGS,
    )
    rows = perpendicular_base_points(tps, owners, segs).collect()
    # Both lines of p are 3 m away: the smaller boundary_id has the foot.  q has no original, r does not meet here.
    assert [(r.village, r.boundary_id, r.foot_x, r.foot_y, r.distance, r.foot_m) for r in rows] == [("p", 1, 0.0, -3.0, 3.0, 10.0)]


def test_samples_stand_at_quarters_of_the_midline(spark):
    ends = (0.0, 0.0, 30.0, 10.0)
    key = "village1 string, village2 string, from_x double, from_y double, to_x double, to_y double"
    chains = spark.createDataFrame([("p", "q", *ends, 40.0)], key + ", length_m double")
    segs = spark.createDataFrame(
        [("p", "q", *ends, 0.0, 0.0, 30.0, 0.0, 30.0, 0.0), ("p", "q", *ends, 30.0, 0.0, 30.0, 10.0, 10.0, 30.0)],
        key + ", x1 double, y1 double, x2 double, y2 double, len double, m0 double",
    )
    rows = midline_samples(chains, segs).orderBy("q").collect()
    assert [(r.x, r.y) for r in rows] == [(0.0, 0.0), (10.0, 0.0), (20.0, 0.0), (30.0, 0.0), (30.0, 10.0)]


@pytest.mark.parametrize("reach", [1.0, 150.0, 5000.0])
def test_matched_pieces_have_the_least_sum_of_sample_distances(spark, reach):
    rnd = random.Random(8)
    segs = lines(rnd, "pq", 5, 8, 700)
    segs += [("p", 77, *s[2:]) for s in segs if s[0] == "p" and s[1] == 0]  # a second copy of a line: both tie
    samples = []
    for c in range(12):
        line = [s for s in segs if s[0] == "p" and s[1] == c % 5]
        for q, s in zip((0.0, 0.25, 0.5, 0.75, 1.0), line, strict=False):
            samples.append(("p", "q", float(c), 0.0, 0.0, 0.0, q, s[3] + rnd.uniform(-9, 9) * c, s[4] + rnd.uniform(-9, 9)))
    want = set()
    for c in range(12):
        own = [s[-2:] for s in samples if s[2] == c]
        for v in "pq":
            score = {
                b: sum(min(foot(x, y, *s[3:7])[0] for s in segs if s[:2] == (v, b)) for x, y in own)
                for b in {s[1] for s in segs if s[0] == v}
            }
            want |= {(float(c), v, b) for b, d in score.items() if d == min(score.values())}
    df = spark.createDataFrame(samples, ", ".join(f"{c} {'string' if c[0] == 'v' else 'double'}" for c in [*PAIR_CHAIN, "q", "x", "y"]))
    got = matched_boundary(df, spark.createDataFrame(segs, SEGS), reach=reach).collect()
    assert sorted((r[PAIR_CHAIN[2]], r.village, r.boundary_id) for r in got) == sorted(want)
    assert any(b == 77 for _, _, b in want)


def test_points_are_inserted_in_order_unless_a_vertex_is_near(spark):
    rnd = random.Random(3)
    tol = 0.5
    vertices = [(line, rnd.uniform(0, 12), rnd.uniform(0, 12)) for line in "ab" for _ in range(15)]
    feet = [(line, i, rnd.uniform(0, 12), rnd.uniform(0, 12), rnd.uniform(0, 99)) for line in "ab" for i in range(150)]
    want = {}
    for line in "ab":
        known = [v[1:] for v in vertices if v[0] == line]
        for _, i, x, y, _ in sorted((f for f in feet if f[0] == line), key=lambda f: f[4]):
            want[line, i] = all(math.hypot(x - a, y - b) > tol for a, b in known)
            if want[line, i]:
                known.append((x, y))
    got = insert_points(
        spark.createDataFrame(feet, "line string, i int, foot_x double, foot_y double, foot_m double"),
        spark.createDataFrame(vertices, "line string, x double, y double"), ["line"], ["i"], tol,
    ).collect()
    assert len(got) == len(feet) and {(r.line, r.i): r.is_new for r in got} == want
    assert len(set(want.values())) == 2

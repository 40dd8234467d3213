"""Rings and lines with special cases: touching holes, cuts at a ring's start, inserted vertices (all made up)."""

from __future__ import annotations
from borderweave.operators.pieces import cut_rings
from borderweave.operators.repair import insert_points, repaired_lines
from tests.helpers import inputs


def test_cuts_on_both_sides_of_the_ring_start_are_one(spark):
    cuts = spark.createDataFrame([(1, 0.003), (1, 50.0), (1, 99.996)], "k int, m double")
    rings = spark.createDataFrame([(1, 100.0)], "k int, ring_len double")
    got = sorted((r.from_m, r.to_m, round(r.length_m, 6)) for r in cut_rings(cuts, rings, ["k"]).collect())
    assert got == [(0.003, 50.0, 49.997), (50.0, 0.003, 50.003)]


def test_new_vertices_stand_at_their_place_in_the_line(spark):
    line = spark.createDataFrame([(1, 0.0, 0.0, 0.0), (1, 10.0, 0.0, 10.0), (1, 10.0, 5.0, 15.0)], "k int, x double, y double, at double")
    feet = spark.createDataFrame(
        [(1, 1, 4.0, 0.0, 4.0), (1, 2, 4.03, 0.0, 4.03), (1, 3, 10.0, 0.02, 10.02), (1, 4, 10.0, 3.0, 13.0)],
        "k int, p int, foot_x double, foot_y double, foot_m double",
    )
    decisions = insert_points(feet, line, ["k"], ["p"], 0.05)
    rows = repaired_lines(line, feet.withColumn("at", feet.foot_m), decisions, ["k"], ["at"]).orderBy("seq").collect()
    assert [(r.seq, r.x, r.y, r.inserted) for r in rows] == [
        (0, 0.0, 0.0, False), (1, 4.0, 0.0, True), (2, 10.0, 0.0, False), (3, 10.0, 3.0, True), (4, 10.0, 5.0, False),
    ]

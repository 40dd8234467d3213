"""Lines for maps: made-up chains, and the laws of the layers on the tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from borderweave.operators.layers import clipped_lines, joined_lines
from borderweave.plans import catalog


def points(line):
    return [(p["x"], p["y"]) for p in line]


def test_clipped_lines(spark):
    segs = [("a", 0, 0.0, 0.0, 3.0, 0.0, 3.0, 0.0), ("a", 1, 3.0, 0.0, 3.0, 4.0, 4.0, 3.0), ("a", 2, 3.0, 4.0, 0.0, 0.0, 5.0, 7.0)]
    segs = spark.createDataFrame(segs, "k string, seq int, x1 double, y1 double, x2 double, y2 double, len double, m0 double")
    spans = spark.createDataFrame([("a", 1.0, 7.0), ("a", 1.0, 7.0), ("a", 3.5, 3.75), ("a", 0.0, 12.0)], "k string, m_lo double, m_hi double")
    got = sorted(points(r.line) for r in clipped_lines(spans, segs, ["k"]).collect())
    assert got == [
        [(0, 0), (3, 0), (3, 4), (0, 0)],
        [(1, 0), (3, 0), (3, 4)],
        [(1, 0), (3, 0), (3, 4)],
        [(3, 0.5), (3, 0.75)],
    ]
    assert [points(r.line) for r in joined_lines(segs, ["k"], "seq").collect()] == [[(0, 0), (3, 0), (3, 4), (0, 0)]]


def test_layers_hold_every_line_of_their_source(spark, data_dir):
    m = catalog.model(spark, os.path.join(data_dir, "sf0.001"))
    length = F.expr(
        "aggregate(sequence(1, size(line) - 1), CAST(0 AS DOUBLE), "
        "(n, i) -> n + hypot(line[i].x - line[i - 1].x, line[i].y - line[i - 1].y))"
    )
    found = {k: v.select(F.count(F.lit(1)), F.sum(length), F.count("line")).first() for k, v in catalog.map_layers(m).items()}
    labels = m.label_length_summary.agg(F.sum("n_stretches"), F.sum("length_m")).first()
    want = {
        "original_piece": m.ring_pieces.agg(F.count(F.lit(1)), F.sum("kept_m")).first(),
        "midline": m.pair_midlines.agg(F.count(F.lit(1)), F.sum("length_m")).first(),
        "labelled": labels,
        "repaired_midline": m.pair_chains.agg(F.count(F.lit(1)), F.sum("length_m")).first(),
    }
    for name, (rows, metres) in want.items():
        assert found[name][0] == found[name][2] == rows > 0, name
        assert abs(found[name][1] - metres) < 1e-5 * metres + 0.01, name

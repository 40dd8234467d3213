import pytest
from pyspark.sql import functions as F

from borderweave.functions.rings import with_clean_ring, with_centroid
from borderweave.sources.tables import RING


def _clean(spark, ring):
    df = spark.createDataFrame([(ring,)], f"ring {RING.simpleString()}")
    return with_centroid(with_clean_ring(df)).collect()[0]


def pts(*xy):
    return [{"x": float(x), "y": float(y)} for x, y in xy]


def test_clean_closes_orients_and_rotates(spark):
    # clockwise, unclosed, one repeated vertex, start not at the smallest vertex
    r = _clean(spark, pts((2, 2), (2, 0), (2, 0), (0, 0), (0, 2)))
    assert [(p.x, p.y) for p in r.v] == [(0, 0), (2, 0), (2, 2), (0, 2)]
    assert r.n_vertices == 4
    assert r.area_sqm == pytest.approx(4.0)
    assert r.perimeter_m == pytest.approx(8.0)
    assert r.valid
    assert (r.cx, r.cy) == (pytest.approx(1.0), pytest.approx(1.0))


def test_clean_rejects_degenerate(spark):
    assert not _clean(spark, pts((0, 0), (1, 1), (0, 0))).valid
    assert not _clean(spark, pts((0, 0), (1, 1), (2, 2), (0, 0))).valid


def test_clean_keeps_collinear_vertices(spark):
    r = _clean(spark, pts((0, 0), (1, 0), (2, 0), (2, 1), (0, 1), (0, 0)))
    assert r.n_vertices == 5
    assert r.area_sqm == pytest.approx(2.0)


def test_segments_measure(spark):
    from borderweave.operators.segments import ring_segments

    df = spark.createDataFrame([(7, "a", pts((0, 0), (3, 0), (3, 4), (0, 0)))], f"id long, village string, ring {RING.simpleString()}")
    segs = ring_segments(with_clean_ring(df), "id", ["village"]).orderBy("seq").collect()
    assert [s.seq for s in segs] == [0, 1, 2]
    assert [s.m0 for s in segs] == pytest.approx([0.0, 3.0, 7.0])
    assert sum(s.len for s in segs) == pytest.approx(12.0)
    assert (segs[-1].x2, segs[-1].y2) == (0.0, 0.0)
    assert F is not None

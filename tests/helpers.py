"""Small hand-built inputs for tests (all invented for the tests)."""

from __future__ import annotations

import datetime as dt

from borderweave.sources.tables import COVERAGE_SCHEMA, FACES_SCHEMA, ORIGINAL_SCHEMA, VILLAGE_LIST_SCHEMA, Inputs

T0 = dt.datetime(2020, 1, 1)
D0 = dt.date(2020, 1, 1)


def rect(x0, y0, x1, y1, extra=()):
    """Closed counter-clockwise rectangle ring, optional extra vertices inserted on the bottom side."""
    pts = [(x0, y0), *extra, (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def inputs(spark, parts, originals=None, faces=None, names=None):
    """``parts``: list of (shape_id, village, ring); originals default to the same rings."""
    cov = spark.createDataFrame([(sid, v, 1, ring, T0) for sid, v, ring in parts], COVERAGE_SCHEMA)
    orig_rows = originals if originals is not None else parts
    org = spark.createDataFrame([(sid, v, 1, ring, D0) for sid, v, ring in orig_rows], ORIGINAL_SCHEMA)
    fc = spark.createDataFrame([(fid, v, s, ring, None, T0) for fid, v, s, ring in (faces or [])], FACES_SCHEMA)
    vl = spark.createDataFrame([(n,) for n in (names or sorted({v for _, v, _ in parts}))], VILLAGE_LIST_SCHEMA)
    return Inputs(cov, org, fc, vl)

"""Adjacency file round trip, coverage merge, graph jobs."""

import uuid

import pytest
from pyspark.sql import functions as F

from borderweave.operators.graph import bfs_hops, connected_components
from borderweave.plans.jobs import merge_coverage
from tests.helpers import T0, rect


def test_merge_is_idempotent_and_order_free(spark):
    from borderweave.sources.tables import COVERAGE_SCHEMA
    import datetime as dt

    rows = [
        (1, "a", 1, rect(0, 0, 1, 1), T0),
        (1, "a", 1, rect(0, 0, 2, 2), T0 + dt.timedelta(days=1)),
        (2, "b", 1, rect(0, 0, 1, 1), T0),
        (2, "c", 1, rect(0, 0, 1, 1), T0),
        (2, "b", 1, rect(0, 0, 1, 1), T0),
    ]
    df = spark.createDataFrame(rows, COVERAGE_SCHEMA)
    empty = spark.createDataFrame([], COVERAGE_SCHEMA)
    one = merge_coverage(empty, df).collect()
    two = merge_coverage(merge_coverage(empty, df.filter("shape_id = 2")), df.filter("shape_id = 1")).collect()
    again = merge_coverage(merge_coverage(empty, df), df).collect()

    def key(rs):
        return sorted((r.shape_id, r.village, r.digitized_at, len(r.ring)) for r in rs)

    assert key(one) == key(two) == key(again)
    assert key(one) == [(1, "a", T0 + dt.timedelta(days=1), 5), (2, "c", T0, 5)]


def test_components_and_hops(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("x", "y")]
    nodes = spark.createDataFrame([(n,) for n in "abcdxyz"], "node string")
    e = spark.createDataFrame(edges, "src string, dst string")
    comp = {r.node: r.component for r in connected_components(nodes, e).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "x": "x", "y": "x", "z": "z"}
    hops = {r.node: r.hops for r in bfs_hops(e, "b").collect()}
    assert hops == {"b": 0, "a": 1, "c": 1, "d": 2}
    assert F is not None

"""Outline of the coverage union: void half-edges traced into rings.

Every segment between a village and void is taken in its ring's direction, so
the union lies on its left.  A half-edge is followed by the one that bounds the
same void region at its end node.  Successors form a permutation, whose cycles
are connected components of the half-edge graph.  A border that passes a node
twice is then split there, by turning along the covered side instead.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.operators.cover import layer, regions_at
from borderweave.operators.graph import connected_components
from borderweave.operators.noding import with_canonical
from borderweave.operators.topology import EDGE, VOID


def void_half_edges(directed: DataFrame, owners: DataFrame) -> DataFrame:
    v = owners.filter((F.col("owner1") == VOID) | (F.col("owner2") == VOID)).select(*EDGE)
    h = with_canonical(directed).join(v, EDGE, "left_semi").select("village", "x1", "y1", "x2", "y2", "len").distinct()
    return h.withColumn("hid", F.monotonically_increasing_id()).checkpoint(eager=True)


def _trace(half: DataFrame, key: list[str], clockwise: bool) -> DataFrame:
    """Join half-edges (within ``key``) into cycles, turning to the first way out from the way back."""
    inc = half.select(
        *key, F.col("hid").alias("src"), F.col("x2").alias("nx"), F.col("y2").alias("ny"),
        F.atan2(F.col("y1") - F.col("y2"), F.col("x1") - F.col("x2")).alias("back"),
    )
    out = half.select(
        *key, F.col("hid").alias("dst"), F.col("x1").alias("nx"), F.col("y1").alias("ny"),
        F.atan2(F.col("y2") - F.col("y1"), F.col("x2") - F.col("x1")).alias("ang"),
    )
    two_pi = 2 * math.pi
    turn = F.pmod(F.col("back") - F.col("ang") if clockwise else F.col("ang") - F.col("back"), F.lit(two_pi))
    turn = F.when(turn <= 0, F.lit(two_pi)).otherwise(turn)
    succ = inc.join(out, [*key, "nx", "ny"]).withColumn("turn", turn).groupBy("src").agg(F.min_by("dst", "turn").alias("dst"))
    comp = connected_components(half.select(F.col("hid").alias("node")), succ)
    return half.drop("ring_id").join(comp.select(F.col("node").alias("hid"), F.col("component").alias("ring_id")), "hid")


def trace_void_borders(half: DataFrame) -> DataFrame:
    """Assign ``ring_id`` to every void half-edge: one closed border for each void region it bounds.

    Void regions that touch at a node stay apart; a border may pass a node twice.
    """
    return _trace(half, [], clockwise=False)


def trace_rings(half: DataFrame) -> DataFrame:
    """Assign ``ring_id`` to every void half-edge so that no ring passes a node twice."""
    borders = trace_void_borders(half).checkpoint(eager=True)
    pinched = borders.groupBy("ring_id", "x1", "y1").count().filter("count > 1").select("ring_id").distinct()
    simple = borders.join(pinched, "ring_id", "left_anti")
    return simple.unionByName(_trace(borders.join(pinched, "ring_id", "left_semi"), ["ring_id"], clockwise=True))


def outline_rings(traced: DataFrame) -> DataFrame:
    """One row per traced ring: length, absolute area, hole flag (clockwise) and distinct nodes."""
    o = traced.groupBy("ring_id").agg(F.min("x1").alias("_ox"), F.min("y1").alias("_oy"))
    t = traced.join(o, "ring_id")
    cr = (F.col("x1") - F.col("_ox")) * (F.col("y2") - F.col("_oy")) - (F.col("x2") - F.col("_ox")) * (F.col("y1") - F.col("_oy"))
    g = t.groupBy("ring_id").agg(
        F.sum("len").alias("length_m"),
        (F.sum(cr) / 2).alias("_signed"),
        F.countDistinct("x1", "y1").alias("n_vertices"),
        F.countDistinct("village").alias("n_villages"),
    )
    return g.select(
        "ring_id", "length_m", F.abs("_signed").alias("area_sqm"), (F.col("_signed") < 0).alias("is_hole"), "n_vertices", "n_villages"
    )


def gaps(traced: DataFrame, cell: float) -> DataFrame:
    """The bounded void regions: area, length of the whole border and the number of villages on it.

    ``traced``: half-edges of :func:`trace_void_borders`.  An outline that lies in a hole
    is an island: it belongs to the smallest hole around it, whose area ends there.
    """
    traced = traced.checkpoint(eager=True)
    rings = outline_rings(traced).checkpoint(eager=True)
    holes = rings.filter("is_hole").select("ring_id", F.col("area_sqm").alias("hole_sqm"))
    rims = traced.join(holes, "ring_id", "left_semi")
    # The middle of an edge is on no other ring, even where rings touch at a node.
    edge = F.max_by(F.struct(((F.col("x1") + F.col("x2")) / 2).alias("x"), ((F.col("y1") + F.col("y2")) / 2).alias("y")), "len")
    outer = traced.join(rings.filter("not is_hole"), "ring_id", "left_semi").groupBy("ring_id").agg(edge.alias("at")).select("ring_id", "at.*")
    around = regions_at(outer, layer(rims, "hole", "ring_id", "ring_id", F.col("hid")), cell)
    island = (
        around.select("ring_id", F.explode(F.col("regions").cast("array<long>")).alias("hole_id"))
        .join(holes.withColumnRenamed("ring_id", "hole_id"), "hole_id")
        .groupBy("ring_id")
        .agg(F.min_by("hole_id", "hole_sqm").alias("hole_id"))
    )
    of_hole = island.unionByName(holes.select("ring_id", F.col("ring_id").alias("hole_id")))
    areas = (
        rings.join(of_hole, "ring_id")
        .groupBy("hole_id")
        .agg(F.sum(F.when(F.col("is_hole"), F.col("area_sqm")).otherwise(-F.col("area_sqm"))).alias("area_sqm"), F.sum("length_m").alias("perimeter_m"))
    )
    owners = traced.join(of_hole, "ring_id").groupBy("hole_id").agg(F.countDistinct("village").alias("n_villages"))
    return areas.join(owners, "hole_id").select("hole_id", "area_sqm", "perimeter_m", "n_villages")

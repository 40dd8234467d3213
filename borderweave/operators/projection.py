"""Closest point on a set of line segments: the batch form of a point projection.

Points and segments meet on an equi-join key (a village, a chain, a matched
piece), distances are computed row-wise in the JVM and the arg-min is a grouped
``min_by`` with an explicit tie order, so the result is deterministic.  Where a
key can hold long borders, points first meet the segments of their grid cell
alone, and only those with nothing in reach look further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.functions.geometry import lerp, project_fraction
from borderweave.operators.noding import _cells


def join_in_reach(points: DataFrame, segs: DataFrame, on: list[str], reach: float, how: str = "inner") -> DataFrame:
    """Points (``px``, ``py``) with segments of the same ``on``: all within ``reach``, and some that are farther.

    Each point lies in one grid cell; a segment lies in every cell that its box,
    grown by ``reach``, touches.
    """
    cell = 4 * reach
    margin = reach + 0.001
    spread = _cells(_cells(segs, "x1", "x2", cell, margin, "_cx"), "y1", "y2", cell, margin, "_cy")
    placed = points.withColumn("_cx", F.floor(F.col("px") / cell)).withColumn("_cy", F.floor(F.col("py") / cell))
    return placed.join(spread, [*on, "_cx", "_cy"], how).drop("_cx", "_cy")


def closest_points(
    points: DataFrame,
    segs: DataFrame,
    on: list[str],
    point_key: list[str],
    carry: list[str] | None = None,
    tie: list[str] | None = None,
    measure: str = "m0",
    reaches: tuple[float, ...] = (),
) -> DataFrame:
    """For each point (``on + point_key`` with ``px``, ``py``) the closest point of ``segs`` sharing ``on``.

    ``segs`` rows: ``on + carry`` plus x1, y1, x2, y2, len and the start measure
    ``measure``.  Returns ``on + point_key`` plus ``carry``, foot_x, foot_y,
    distance and foot_m (= measure + fraction * len).  Ties go to the smaller
    ``tie`` columns, then the smaller foot_m.

    ``reaches`` are growing search distances.  A foot found within one of them is
    certain, as every segment that near was looked at; the other points go on to
    the next distance and at last to all segments of their key.  The result is
    the same for any ``reaches``.
    """
    point = [*on, *point_key]
    found = ["foot_x", "foot_y", "distance", "foot_m"]
    f = project_fraction(F.col("px"), F.col("py"), F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    best = F.min_by(F.struct(*(carry or []), *found), F.struct("distance", *(tie or []), "foot_m"))

    def nearest(met: DataFrame, *more: str) -> DataFrame:
        feet = (
            met.withColumn("_f", f)
            .withColumn("foot_x", lerp(F.col("x1"), F.col("x2"), F.col("_f")))
            .withColumn("foot_y", lerp(F.col("y1"), F.col("y2"), F.col("_f")))
            .withColumn("distance", F.hypot(F.col("px") - F.col("foot_x"), F.col("py") - F.col("foot_y")))
            .withColumn("foot_m", F.col(measure) + F.col("_f") * F.col("len"))
        )
        return feet.groupBy(*point, *more).agg(best.alias("_b"))

    certain = []
    for reach in reaches:
        near = nearest(join_in_reach(points, segs, on, reach, "left"), "px", "py")
        sure = F.coalesce(F.col("_b.distance") <= reach, F.lit(False))
        certain.append(near.filter(sure).select(*point, "_b.*"))
        points = near.filter(~sure).select(*point, "px", "py")
    out = nearest(points.join(segs, on)).select(*point, "_b.*")
    for rows in certain:
        out = rows.unionByName(out)
    return out

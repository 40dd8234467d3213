"""Results as lines that can be drawn: segments put together into arrays of points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borderweave.functions.geometry import lerp

LINE = "array<struct<x:double,y:double>>"


def _point(x: str | Column, y: str | Column) -> Column:
    """To the millimetre, as the inputs are."""
    return F.struct(F.round(x, 3).alias("x"), F.round(y, 3).alias("y"))


def joined_lines(segs: DataFrame, key: list[str], order: str) -> DataFrame:
    """``key, line``: the points of each line's segments (``x1, y1, x2, y2``), first to last; a closed line ends where it began."""
    ends = F.struct(F.col(order).alias("at"), _point("x1", "y1").alias("begin"), _point("x2", "y2").alias("end"))
    return (
        segs.groupBy(*key)
        .agg(F.array_sort(F.collect_list(ends)).alias("_s"))
        .select(*key, F.concat(F.array(F.col("_s")[0]["begin"]), F.col("_s.end")).cast(LINE).alias("line"))
    )


def joined_points(points: DataFrame, key: list[str]) -> DataFrame:
    """``key, line`` from a line's points: ``seq, x, y``."""
    lines = points.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct("seq", _point("x", "y").alias("p")))).alias("_p"))
    return lines.select(*key, F.col("_p.p").cast(LINE).alias("line"))


def clipped_lines(spans: DataFrame, segs: DataFrame, key: list[str]) -> DataFrame:
    """Add ``line`` to every row of ``spans``: its line's part from ``m_lo`` to ``m_hi``.

    ``segs`` has ``key``, the line's segments with their length and the measure ``m0`` at which each begins.
    Equal rows of ``spans`` each keep their line.
    """
    spans = spans.withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    low = F.greatest(F.lit(0.0), (F.col("m_lo") - F.col("m0")) / F.col("len"))
    high = F.least(F.lit(1.0), (F.col("m_hi") - F.col("m0")) / F.col("len"))
    inside = (
        spans.select("_id", *key, "m_lo", "m_hi")
        .join(segs.select(*key, "m0", "len", "x1", "y1", "x2", "y2"), key)
        .filter((F.col("len") > 0) & (F.col("m0") < F.col("m_hi")) & (F.col("m0") + F.col("len") > F.col("m_lo")))
        .select(
            "_id", "m0",
            *[lerp(F.col(f"{c}1"), F.col(f"{c}2"), at) for at in (low, high) for c in "xy"],
        )
        .toDF("_id", "m0", "x1", "y1", "x2", "y2")
    )
    return spans.join(joined_lines(inside, ["_id"], "m0"), "_id", "left").drop("_id")

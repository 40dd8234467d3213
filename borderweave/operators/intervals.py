"""Interval algebra on linear measures: union (gaps and islands) and complement.

Buffers and differences along a line become operations on [lo, hi] intervals of
its measure.  Every window is partitioned by the line key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(df: DataFrame, key: list[str], lo: str = "lo", hi: str = "hi", eps: float = 1e-9, carry_ends: bool = False) -> DataFrame:
    """Union of intervals per ``key``: maximal islands (lo, hi); touching within ``eps`` merges.

    With ``carry_ends`` the rows' ``lo_x, lo_y`` and ``hi_x, hi_y`` point columns
    are carried to the island's ends.
    """
    w = Window.partitionBy(*key).orderBy(lo, hi)
    wrun = w.rowsBetween(Window.unboundedPreceding, -1)
    d = (
        df.withColumn("_reach", F.max(hi).over(wrun))
        .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col(lo) > F.col("_reach") + eps), 1).otherwise(0))
        .withColumn("_isl", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    aggs = [F.min(lo).alias(lo), F.max(hi).alias(hi)]
    if carry_ends:
        aggs += [
            F.min_by(F.struct(F.col("lo_x").alias("x"), F.col("lo_y").alias("y")), F.col(lo)).alias("_s"),
            F.max_by(F.struct(F.col("hi_x").alias("x"), F.col("hi_y").alias("y")), F.col(hi)).alias("_e"),
        ]
    g = d.groupBy(*key, "_isl").agg(*aggs)
    if carry_ends:
        g = g.select(
            *key, "_isl", lo, hi,
            F.col("_s.x").alias("lo_x"), F.col("_s.y").alias("lo_y"), F.col("_e.x").alias("hi_x"), F.col("_e.y").alias("hi_y"),
        )
    return g


def complement(islands: DataFrame, ranges: DataFrame, key: list[str], lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Parts of each range [r_lo, r_hi] (rows of ``ranges``: key, r_lo, r_hi) not covered by ``islands``.

    Islands must be disjoint per key (output of :func:`merge_intervals`).
    Returns key, lo, hi for every gap of positive length.
    """
    j = ranges.join(islands.select(*key, lo, hi), key, "left")
    w = Window.partitionBy(*key).orderBy(lo)
    g = j.withColumn("_prev", F.lag(hi).over(w)).withColumn("_last", F.max(hi).over(Window.partitionBy(*key)))
    inner = g.select(
        *key,
        F.greatest(F.coalesce("_prev", "r_lo"), F.col("r_lo")).alias(lo),
        F.least(F.coalesce(F.col(lo), F.col("r_hi")), F.col("r_hi")).alias(hi),
    )
    tail = (
        g.filter(F.col(lo).isNotNull())
        .select(*key, "r_lo", "r_hi", "_last")
        .distinct()
        .select(*key, F.greatest("_last", "r_lo").alias(lo), F.col("r_hi").alias(hi))
    )
    return inner.unionByName(tail).filter(F.col(hi) > F.col(lo)).distinct()

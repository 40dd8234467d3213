"""Explode cleaned rings into ordered segment rows carrying a running length measure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SEGS = (
    "transform(sequence(0, size(v) - 1), i -> named_struct('seq', i, 'x1', v[i].x, 'y1', v[i].y, "
    "'x2', v[(i + 1) % size(v)].x, 'y2', v[(i + 1) % size(v)].y))"
)


def ring_segments(clean: DataFrame, key: str, carry: list[str] | None = None, measure: bool = True) -> DataFrame:
    """One row per segment of each valid cleaned ring ``v``: seq, x1, y1, x2, y2, len, m0.

    ``m0`` is the summed length of the earlier segments; the window is partitioned
    by the ring key, so it shuffles by ring and never builds one global order.
    """
    carry = carry or []
    segs = (
        clean.filter("valid")
        .select(key, *carry, F.explode_outer(F.expr(_SEGS)).alias("s"))
        .select(key, *carry, "s.*")
        .withColumn("len", F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1")))
    )
    if not measure:
        return segs
    w = Window.partitionBy(key).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return segs.withColumn("m0", F.coalesce(F.sum("len").over(w), F.lit(0.0)))


def with_measure(segs: DataFrame, key, order: list[str], out: str = "m0") -> DataFrame:
    """Add the running measure ``out`` over rows of one line ordered by ``order``."""
    keys = key if isinstance(key, list) else [key]
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return segs.withColumn(out, F.coalesce(F.sum("len").over(w), F.lit(0.0)))

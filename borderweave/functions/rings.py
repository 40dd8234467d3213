"""Ring cleaning and ring measures as Spark SQL higher-order expressions.

A ring is ``array<struct<x double, y double>>``.  The cleaned form holds each
distinct vertex once, without the closing point, runs counter-clockwise and
starts at the vertex smallest by x then y.  All functions return Columns that
evaluate inside the JVM; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Twice the signed area of a ring given without its closing point, computed
# relative to its first vertex to keep the products small.
_SIGNED_AREA2 = (
    "IF(size({v}) < 3, CAST(0 AS DOUBLE), aggregate(sequence(0, size({v}) - 1), CAST(0 AS DOUBLE), "
    "(acc, i) -> acc + (({v}[i].x - {v}[0].x) * ({v}[(i + 1) % size({v})].y - {v}[0].y) "
    "- ({v}[(i + 1) % size({v})].x - {v}[0].x) * ({v}[i].y - {v}[0].y))))"
)

_PERIMETER = (
    "IF(size({v}) < 2, CAST(0 AS DOUBLE), aggregate(sequence(0, size({v}) - 1), CAST(0 AS DOUBLE), "
    "(acc, i) -> acc + hypot({v}[(i + 1) % size({v})].x - {v}[i].x, {v}[(i + 1) % size({v})].y - {v}[i].y)))"
)

# Sums of (x_i + x_j) * cross_ij and (y_i + y_j) * cross_ij, relative to the first vertex.
_CENTROID_SUM = (
    "IF(size({v}) < 3, CAST(0 AS DOUBLE), aggregate(sequence(0, size({v}) - 1), CAST(0 AS DOUBLE), "
    "(acc, i) -> acc + (({v}[i].{c} - {v}[0].{c}) + ({v}[(i + 1) % size({v})].{c} - {v}[0].{c})) * "
    "(({v}[i].x - {v}[0].x) * ({v}[(i + 1) % size({v})].y - {v}[0].y) "
    "- ({v}[(i + 1) % size({v})].x - {v}[0].x) * ({v}[i].y - {v}[0].y))))"
)


def signed_area2(v: str) -> Column:
    """Twice the signed area (positive when counter-clockwise) of an open ring column."""
    return F.expr(_SIGNED_AREA2.format(v=v))


def perimeter(v: str) -> Column:
    """Length of the closed ring through the vertices of an open ring column."""
    return F.expr(_PERIMETER.format(v=v))


def centroid_moment(v: str, c: str) -> Column:
    """Area moment sum used for the centroid along coordinate ``c`` ('x' or 'y')."""
    return F.expr(_CENTROID_SUM.format(v=v, c=c))


def let(value: str, var: str, body: str) -> str:
    """SQL that evaluates ``value`` once, binds it to lambda variable ``var`` and returns ``body``.

    Binding through a lambda keeps the expression tree linear: the optimizer
    cannot inline a lambda variable, so a value used many times is computed once.
    """
    return f"element_at(transform(array({value}), {var} -> {body}), 1)"


def clean_ring_sql(ring: str) -> str:
    """SQL of a struct (v, n_vertices, area2, perimeter_m) for the cleaned form of ring column ``ring``."""
    merged = f"filter({ring}, (p, i) -> i = 0 OR NOT (p <=> {ring}[i - 1]))"
    opened = "IF(size(_m) > 1 AND _m[size(_m) - 1] <=> _m[0], slice(_m, 1, size(_m) - 1), _m)"
    oriented = f"IF({_SIGNED_AREA2.format(v='_o')} < 0, reverse(_o), _o)"
    start = "IF(size(_r) = 0, 1, array_position(_r, array_min(_r)))"
    rotated = "concat(slice(_r, CAST(_k AS INT), size(_r) - CAST(_k AS INT) + 1), slice(_r, 1, CAST(_k AS INT) - 1))"
    result = (
        "named_struct('v', _v, 'n_vertices', CAST(size(array_distinct(_v)) AS INT), "
        f"'area2', {_SIGNED_AREA2.format(v='_v')}, 'perimeter_m', {_PERIMETER.format(v='_v')})"
    )
    return let(merged, "_m", let(opened, "_o", let(oriented, "_r", let(start, "_k", let(rotated, "_v", result)))))


def with_clean_ring(df: DataFrame, ring: str = "ring", out: str = "v") -> DataFrame:
    """Add the cleaned open ring ``out`` plus ``n_vertices``, ``area_sqm``, ``perimeter_m``, ``valid``.

    Cleaning: merge consecutive equal vertices, drop the closing point, orient
    counter-clockwise, start at the vertex smallest by (x, y).  A ring is valid
    with at least 3 distinct vertices and a non-zero area.  The struct is
    unpacked by a generator so it is evaluated once per row.
    """
    cols = [c for c in df.columns]
    return (
        df.select(*cols, F.inline(F.array(F.expr(clean_ring_sql(ring)))))
        .withColumnRenamed("v", out)
        .withColumn("area_sqm", F.abs(F.col("area2")) / 2.0)
        .withColumn("valid", (F.col("n_vertices") >= 3) & (F.col("area2") != 0))
        .drop("area2")
    )


def with_centroid(df: DataFrame, v: str = "v") -> DataFrame:
    """Add ``cx``, ``cy`` (area centroid) of the cleaned open ring ``v``; needs ``area_sqm``."""
    a2 = signed_area2(v)
    return df.withColumn("cx", F.expr(f"{v}[0].x") + F.try_divide(centroid_moment(v, "x"), 3.0 * a2)).withColumn(
        "cy", F.expr(f"{v}[0].y") + F.try_divide(centroid_moment(v, "y"), 3.0 * a2)
    )

"""Planar point/segment expressions on segment rows (x1, y1, x2, y2)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def project_fraction(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Fraction in [0, 1] of the point of segment (x1,y1)-(x2,y2) closest to (px, py)."""
    dx = x2 - x1
    dy = y2 - y1
    l2 = dx * dx + dy * dy
    raw = ((px - x1) * dx + (py - y1) * dy) / l2
    return F.when(l2 <= 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), raw)))


def lerp(a: Column, b: Column, f: Column) -> Column:
    return a + f * (b - a)


def cross(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return ax * by - ay * bx


def point_key_order(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """True when (x1, y1) is smaller than (x2, y2) by x then y."""
    return (x1 < x2) | ((x1 == x2) & (y1 < y2))


def point_segment_distance(px: Column, py: Column, x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Distance from (px, py) to the closed segment (x1,y1)-(x2,y2)."""
    f = project_fraction(px, py, x1, y1, x2, y2)
    return F.hypot(px - lerp(x1, x2, f), py - lerp(y1, y2, f))


def segment_distance(ax1, ay1, ax2, ay2, bx1, by1, bx2, by2) -> Column:
    """Distance between two closed segments: 0 when they cross, else the nearest end to the other segment."""
    o1 = cross(ax2 - ax1, ay2 - ay1, bx1 - ax1, by1 - ay1)
    o2 = cross(ax2 - ax1, ay2 - ay1, bx2 - ax1, by2 - ay1)
    o3 = cross(bx2 - bx1, by2 - by1, ax1 - bx1, ay1 - by1)
    o4 = cross(bx2 - bx1, by2 - by1, ax2 - bx1, ay2 - by1)
    ends = F.least(
        point_segment_distance(ax1, ay1, bx1, by1, bx2, by2),
        point_segment_distance(ax2, ay2, bx1, by1, bx2, by2),
        point_segment_distance(bx1, by1, ax1, ay1, ax2, ay2),
        point_segment_distance(bx2, by2, ax1, ay1, ax2, ay2),
    )
    return F.when((o1 * o2 < 0) & (o3 * o4 < 0), F.lit(0.0)).otherwise(ends)

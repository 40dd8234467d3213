"""Exact areas that small rings share, for many rings at once.

Between two x positions where edges begin, end or cross, the height that rings
share on a vertical line changes linearly.  So the sum over these strips of width times
height at the middle is the area.  A point is in a ring if the line below it crosses the ring
an odd number of times, as for rings that cross themselves.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf, udf

RING = T.ArrayType(T.StructType().add("x", "double").add("y", "double"))
#: Rings with the region that each belongs to.
REGIONS = T.ArrayType(T.StructType().add("region", "string").add("ring", RING))
LANDS = T.ArrayType(T.StructType().add("region", "string").add("sqm", "double"))
TILES = T.ArrayType(T.StructType().add("cx", "long").add("cy", "long").add("v", RING))
#: Numbers that one array of a step may hold.
ROOM = 4_000_000


def _edges(rings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The edges (x1, y1, x2, y2) of open rings, and the ring that each belongs to."""
    points = rings.flatten()
    at = np.column_stack([points.field(c).to_numpy(zero_copy_only=False) for c in "xy"])
    sizes = rings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ring = np.repeat(np.arange(len(rings)), sizes)
    after = np.arange(1, len(at) + 1)
    ends = np.cumsum(sizes)[sizes > 0]
    after[ends - 1] = ends - sizes[sizes > 0]
    return np.hstack([at, at[after]]), ring


def _strips(e: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every place, the strips from ``low`` to ``high`` in which its edges ``e`` (places x edges x 4) don't cross: place, middle, width."""
    i, j = np.triu_indices(e.shape[1], 1)
    d = e[..., 2:] - e[..., :2]
    between = e[:, j, :2] - e[:, i, :2]
    den = d[:, i, 0] * d[:, j, 1] - d[:, i, 1] * d[:, j, 0]
    t = (between[..., 0] * d[:, j, 1] - between[..., 1] * d[:, j, 0]) / den
    crossing = np.where((t > 0) & (t < 1), e[:, i, 0] + t * d[:, i, 0], np.nan)
    x = np.hstack([e[..., 0], e[..., 2], crossing, low[:, None], high[:, None]])
    x = np.sort(np.where((x >= low[:, None]) & (x <= high[:, None]), x, np.nan), axis=1)
    width = np.diff(x, axis=1)
    place, k = np.nonzero(width > 0)
    return place, x[place, k] + width[place, k] / 2, width[place, k]


def _areas(e: np.ndarray, ring: np.ndarray, region: np.ndarray, n_regions: int) -> np.ndarray:
    """Area of each place's ring 0 in each of its regions, and last in none: places x (regions + 1).

    ``ring``: places x edges, the ring of each edge; ``region``: places x rings, the region of each further ring.
    """
    own = np.where(ring == 0, e[..., 0], np.nan)
    place, x, width = _strips(e, np.nanmin(own, axis=1), np.nanmax(own, axis=1))
    out = np.zeros((len(e), n_regions + 1))
    step = max(1, ROOM // (e.shape[1] * (n_regions + 1)))
    for k in range(0, len(place), step):
        p, at, w = place[k : k + step], x[k : k + step, None], width[k : k + step]
        x1, y1, x2, y2 = np.moveaxis(e[p], 2, 0)
        y = np.where((x1 > at) != (x2 > at), y1 + (at - x1) * (y2 - y1) / (x2 - x1), np.inf)
        order = np.argsort(y, axis=1)
        y = np.take_along_axis(y, order, axis=1)
        of = np.where(np.isfinite(y), np.take_along_axis(ring[p], order, axis=1), -1)
        height = np.where(np.isfinite(y[:, 1:]), y[:, 1:], 0) - np.where(np.isfinite(y[:, 1:]), y[:, :-1], 0)

        def inside(r: int, of: np.ndarray = of) -> np.ndarray:
            return np.cumsum(of == r, axis=1)[:, :-1] % 2 == 1

        covered = np.zeros((len(p), n_regions + 1, height.shape[1]), dtype=bool)
        for r in range(1, region.shape[1] + 1):
            covered[np.arange(len(p)), region[p, r - 1]] |= inside(r)
        covered[:, -1] = ~covered[:, :-1].any(axis=1)
        shared = np.einsum("se,sge->sg", height * inside(0), covered) * w[:, None]
        np.add.at(out, p, shared)
    return out


@arrow_udf(LANDS)
def land_within(rings: pa.Array, around: pa.Array) -> pa.Array:
    """How much of each ring lies in each region ``around`` it, and in none (``region`` null).

    ``around``: array of (region, ring); a region is the union of its rings.
    """
    n = len(rings)
    own, own_place = _edges(rings)
    others = around.flatten()
    other_place = np.repeat(np.arange(n), around.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    edges, of = _edges(others.field("ring"))
    first = np.searchsorted(other_place, np.arange(n))
    names = others.field("region").dictionary_encode()
    code = names.indices.to_numpy(zero_copy_only=False)
    regions, region = np.unique(other_place * (len(names.dictionary) + 1) + code, return_inverse=True)
    region_place = regions // (len(names.dictionary) + 1)
    first_region = np.searchsorted(region_place, np.arange(n + 1))

    # Edges beside or above a ring's box have no part in what lies below the points of the ring.
    box = np.full((n, 3), np.nan)
    starts = np.flatnonzero(np.diff(own_place, prepend=-1))
    box[own_place[starts]] = np.column_stack(
        [np.minimum.reduceat(own[:, 0], starts), np.maximum.reduceat(own[:, 0], starts), np.maximum.reduceat(own[:, 1], starts)]
    )
    b = box[other_place[of]]
    near = (np.maximum(edges[:, 0], edges[:, 2]) > b[:, 0]) & (np.minimum(edges[:, 0], edges[:, 2]) < b[:, 1])
    near &= np.minimum(edges[:, 1], edges[:, 3]) < b[:, 2]
    edges, of = edges[near], of[near]

    e = np.vstack([own, edges])
    place = np.concatenate([own_place, other_place[of]])
    ring = np.concatenate([np.zeros(len(own), dtype=int), of - first[other_place[of]] + 1])
    order = np.argsort(place, kind="stable")
    e, place, ring = e[order], place[order], ring[order]
    e = e - np.tile(own[starts][np.searchsorted(own_place[starts], place), :2], 2)  # near 0, where numbers are finest
    begin = np.searchsorted(place, np.arange(n + 1))
    size, n_rings, n_regions = np.diff(begin), np.diff(np.append(first, len(other_place))), np.diff(first_region)

    found = [[] for _ in range(n)]
    known = names.dictionary.to_pylist()
    wide = np.ceil(np.log2(np.maximum(size, 1)) * 2)  # places with about as many edges are worked on together
    for group in np.unique(wide[size > 0]):
        members = np.flatnonzero((wide == group) & (size > 0))
        width = size[members].max()
        step = max(1, ROOM // width**2)
        for k in range(0, len(members), step):
            m = members[k : k + step]
            at = begin[m][:, None] + np.arange(width)
            real = np.arange(width) < size[m][:, None]
            at = np.where(real, at, 0)
            r = np.arange(n_rings[m].max())
            has = r < n_rings[m][:, None]
            of_ring = np.where(has, region[np.where(has, first[m][:, None] + r, 0)] - first_region[m][:, None], 0) if len(r) else np.zeros((len(m), 0), int)
            with np.errstate(divide="ignore", invalid="ignore"):
                sqm = _areas(np.where(real[..., None], e[at], np.nan), np.where(real, ring[at], -1), of_ring, n_regions[m].max())
            for i, areas in zip(m.tolist(), sqm.tolist(), strict=True):
                names_here = [known[c] for c in regions[first_region[i] : first_region[i + 1]] % (len(known) + 1)]
                found[i] = [{"region": g, "sqm": a} for g, a in zip([*names_here, None], [*areas[: len(names_here)], areas[-1]], strict=True)]
    return pa.array(found, pa.list_(pa.struct([("region", pa.string()), ("sqm", pa.float64())])))


def _cut(ring: list, axis: int, at: float) -> tuple[list, list]:
    """The parts of an open ring below and above the line where coordinate ``axis`` is ``at``."""
    below, above = [], []
    for p, q in zip(ring[-1:] + ring[:-1], ring, strict=True):
        if (p[axis] < at) != (q[axis] < at):
            t = (at - p[axis]) / (q[axis] - p[axis])
            other = p[1 - axis] + t * (q[1 - axis] - p[1 - axis])
            point = (at, other) if axis == 0 else (other, at)
            below.append(point)
            above.append(point)
        (below if q[axis] < at else above).append(q)
    return below, above


def _slices(ring: list, axis: int, cell: float) -> list[tuple[int, list]]:
    """Parts of a ring in the strips of width ``cell`` across ``axis``, by strip number."""
    low, high = (int(f(p[axis] for p in ring) // cell) for f in (min, max))
    out = []
    for k in range(low, high):
        part, ring = _cut(ring, axis, (k + 1) * cell)
        out.append((k, part))
    return [(k, part) for k, part in [*out, (high, ring)] if len(part) > 2]


@udf(TILES, useArrow=False)
def cut_into_tiles(ring: list, cell: float) -> list:
    """The parts of an open ring in the square tiles of a grid; parts of one tile may hang together by its edge."""
    points = [(p["x"], p["y"]) for p in ring]
    return [(cx, cy, part) for cx, strip in _slices(points, 0, cell) for cy, part in _slices(strip, 1, cell)]

"""Vector codes against a brute-force version in plain integers; all vectors are made up for the tests."""

import math
import random
from collections import defaultdict

import numpy as np

from borderweave.llm.vector_codes import NearestEntry, encode_vectors, train_codebooks, with_group_error

NAN, INF = float("nan"), float("inf")


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), i) for i, entry in enumerate(book))


def brute(rows, parts, entries, rounds):
    rows = [(i, [math.floor(1024 * x) for x in v], g) for i, v, g in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    size = len(rows[0][1]) // parts
    cut = [(i, [v[p * size : (p + 1) * size] for p in range(parts)], g) for i, v, g in rows]
    first = sorted(cut, key=lambda r: (r[0] is None, r[0] or 0))[:entries]
    books = [[r[1][p] for r in first] for p in range(parts)]
    for _ in range(rounds):
        for p in range(parts):
            near = defaultdict(list)
            for _, v, _ in cut:
                near[nearest(v[p], books[p])[1]].append(v[p])
            books[p] = [[sum(c) // len(near[e]) for c in zip(*near[e], strict=True)] if near[e] else b for e, b in enumerate(books[p])]
    coded = [(i, [nearest(v[p], books[p]) for p in range(parts)], g) for i, v, g in cut]
    by_group = defaultdict(int)
    for _, found, g in coded:
        by_group[g] += sum(d for d, _ in found)
    return books, [(i, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f), by_group[g]) for i, f, g in coded]


def test_codes_equal_brute_force(spark):
    rng = random.Random(2)
    # Half the vectors lie near a few centres, so that cells repeat and some entries can be left out.
    centres = [[rng.choice([-2.0, 0.0, 2.0]) for _ in range(8)] for _ in range(4)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in centres[i % 4]] if i % 2 else [round(rng.gauss(0, 1), 1) for _ in range(8)], i % 3 or None) for i in range(90)]
    rows += [(100 + i, v, 1) for i, v in enumerate([None, [], [None] * 8, [NAN] * 8, [INF] + [0.0] * 7, [0.0] * 8, [0.0] * 8, rows[1][1]])]
    rows += [(None, [1.0] * 8, 2), rows[5]]
    rng.shuffle(rows)
    data = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, code string").repartition(4)
    exact = [tuple(r) for r in data.select("vec_id", "embedding", "label").collect()]
    books, want = brute(exact, 4, 16, 4)
    got = train_codebooks(data, entries=16)
    assert got.tolist() == books
    coded = with_group_error(encode_vectors(data, got)).select("vec_id", "code", "error", "label_error").collect()
    assert sorted(map(tuple, coded), key=str) == sorted(want, key=str)
    none = data.filter("false")
    assert encode_vectors(none, train_codebooks(none)).count() == 0


def test_cells_leave_out_only_entries_that_cannot_be_nearest():
    rng = np.random.default_rng(1)
    book = rng.integers(-3000, 3000, (60, 2))
    points = rng.integers(-3000, 3000, (5000, 2)).astype(float)
    search = NearestEntry(book)
    index, distance = search.find(points)
    exact = ((points[:, None] - book) ** 2).sum(axis=2)
    assert (index == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert np.mean([len(e) for e in search.known.values()]) < 12

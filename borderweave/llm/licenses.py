"""License notices in texts, found by patience alignment.

A text is aligned with each notice: words that are unique in both are anchors,
the longest run of anchors in the same order in both holds, and the gaps between
them are aligned in the same way.  A notice is there if enough of its words are aligned,
and with them those that tell it from other versions.  Notices are whole license texts
(in the folder ``license_texts``), the headers that licenses ask for, and short statements.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from borderweave.llm.columns import add_text_columns
from borderweave.llm.words import NOT_ALPHANUMERIC, find_words, text_chunks

TEXTS_AT_ONCE = 500

#: Words by which a license's text differs from those of its other versions and relatives.
TEXT_MARKS = {
    "0BSD": (),
    "Apache-2.0": (),
    "BSD-2-Clause": (),
    "BSD-3-Clause": ("endorse or promote products",),
    "BSD-4-Clause": ("advertising materials", "endorse or promote products"),
    "BSL-1.0": (),
    "CC0-1.0": (),
    "GFDL-1.2": ("Version 1.2",),
    "GFDL-1.3": ("Version 1.3",),
    "GPL-1.0": ("Version 1",),
    "GPL-2.0": ("Version 2",),
    "GPL-3.0": ("GNU General Public License Version 3",),
    "ISC": ("appear in all copies",),
    "LGPL-2.0": ("Library General Public License Version 2",),
    "LGPL-2.1": ("Lesser General Public License Version 2.1",),
    "LGPL-3.0": ("Lesser General Public License Version 3",),
    "MIT": ("shall be included in all copies",),
    "MIT-0": (),
    "MPL-1.1": ("Version 1.1",),
    "MPL-2.0": ("Version 2.0",),
    "NCSA": ("endorse or promote products",),
    "OFL-1.1": ("Version 1.1",),
    "Unlicense": (),
    "WTFPL": (),
    "Zlib": (),
}


def _license_texts() -> tuple[tuple[str, ...], ...]:
    folder = files("borderweave.llm") / "license_texts"
    return tuple((name, (folder / f"{name}.txt").read_text("utf-8"), *marks) for name, marks in TEXT_MARKS.items())


def _gnu_notices() -> tuple[tuple[str, ...], ...]:
    """Headers of the GNU licenses in their usual wordings, and the short statement."""
    found = []
    for name, kind, version in (
        ("GPL-1.0", "", "1"),
        ("GPL-2.0", "", "2"),
        ("GPL-3.0", "", "3"),
        ("LGPL-2.0", "Library ", "2"),
        ("LGPL-2.1", "Lesser ", "2.1"),
        ("LGPL-3.0", "Lesser ", "3"),
        ("AGPL-3.0", "Affero ", "3"),
    ):
        title = f"GNU {kind}General Public License"
        for thing in ("program", "library"):
            start = f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
            for version_words in (f"either version {version} of the License", f"version {version} of the License", f"version {version}"):
                found.append((name, f"{start}, {version_words}", title, version_words))
        found.append((name, f"licensed under the {title}, version {version}", f"{title} version {version}"))
    return tuple(found)


#: Usual notices: the license's SPDX identifier, the notice, and the words in it that have to be there without a gap.
NOTICES = (
    *_license_texts(),
    *_gnu_notices(),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction", "deal in the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1", "Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "v. 2.0"),
    *((f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0", f"CC {kind} 4.0") for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    ("reserved", "All rights reserved"),
)


def align(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of places where ``a`` and ``b`` hold the same word, ascending in both, by patience alignment."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        at = {w: i for i, w in enumerate(b[b0:b1], b0) if once_b[w] == 1 and once_a[w] == 1}
        anchors = [(i, at[w]) for i, w in enumerate(a[a0:a1], a0) if w in at]
        tops: list[int] = []
        piles: list[int] = []
        before = [-1] * len(anchors)
        for n, (_, j) in enumerate(anchors):
            pile = bisect_left(tops, j)
            before[n] = piles[pile - 1] if pile else -1
            tops[pile : pile + 1], piles[pile : pile + 1] = [j], [n]
        run, n = [], piles[-1] if piles else -1
        while n >= 0:
            run.append(anchors[n])
            n = before[n]
        if run:
            pairs += run
            edges = [(a0 - 1, b0 - 1), *reversed(run), (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges[:-1], edges[1:], strict=True)]
    return sorted(pairs)


def _notice_words(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), NOT_ALPHANUMERIC, lower=True).hashes


def _marked(notice: np.ndarray, marks: tuple[str, ...]) -> list[range]:
    """Places of the marks' words in the notice."""
    found = []
    for mark in marks:
        words = _notice_words(mark)
        at = next(i for i in range(len(notice)) if np.array_equal(notice[i : i + len(words)], words))
        found.append(range(at, at + len(words)))
    return found


def _most_common(words: np.ndarray, notice: np.ndarray, reach: int) -> np.ndarray:
    """For each word of a text, how many words the ``reach`` words from there have in common with the notice, in any order."""
    known, times = np.unique(notice, return_counts=True)
    at = np.flatnonzero(np.isin(words, known))
    which = np.searchsorted(known, words[at])
    order = np.argsort(which, kind="stable")
    at, which = at[order], which[order]
    # A word counts unless the notice's number of it is reached before.
    earlier = np.arange(len(at)) - times[which]
    same = (earlier >= 0) & (which[np.maximum(earlier, 0)] == which)
    begin = np.maximum(at - reach + 1, np.where(same, at[np.maximum(earlier, 0)] + 1, 0))
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin[begin <= at], 1)
    np.add.at(change, at[begin <= at] + 1, -1)
    return np.cumsum(change)[:-1]


def find_notice(
    words: np.ndarray, notice: np.ndarray, marked: list[range], min_coverage: float
) -> list[tuple[float, int, int, int]]:
    """All places of ``notice`` in a text: share of its words aligned, first and last word there, words aligned.

    Stretches of one and a half times the notice's length are aligned, where enough words are
    the notice's; each copy lies in several of them as a whole.
    """
    reach = len(notice) + len(notice) // 2
    starts = np.flatnonzero((_most_common(words, notice, reach) >= min_coverage * len(notice)) & np.isin(words, notice))
    found, after = [], 0
    for start in starts.tolist():
        if start < after:
            continue
        pairs = align(words[start : start + reach].tolist(), notice.tolist())
        place = {j: i for i, j in pairs}
        whole = all(mark[0] in place and all(place.get(j) == place[mark[0]] + j - mark[0] for j in mark) for mark in marked)
        if len(pairs) >= min_coverage * len(notice) and whole:
            found.append((len(pairs) / len(notice), start + pairs[0][0], start + pairs[-1][0], len(pairs)))
            after = start + pairs[-1][0] + 1
        else:
            after = start + max(1, len(notice) // 16)
    return found


def _longest_apart(found: list[tuple[str, float, int, int, int]]) -> dict[str, tuple[float, int, int]]:
    """Of notices whose places overlap, the one with most words aligned; of each license, the best place."""
    kept: list[tuple[str, float, int, int]] = []
    for name, coverage, first, last, _ in sorted(found, key=lambda x: (-x[4], -x[1], x[0], x[2])):
        if all(last < other[2] or first > other[3] for other in kept):
            kept.append((name, coverage, first, last))
    return {name: place for name, *place in sorted(kept, key=lambda x: (x[1], -x[2]))}


def scan_licenses(
    docs: DataFrame, notices: tuple[tuple[str, ...], ...] = NOTICES, min_coverage: float = 0.9, keep_text: bool = True
) -> DataFrame:
    """Add ``licenses`` to each document: (license, coverage, first_word, last_word) of each notice found.

    Words are runs of letters and digits, A-Z taken as a-z, numbered from 0.  A
    license that several notices name is listed once, with the best coverage; of
    notices that overlap, the longest counts.  A null or empty text has none.
    """
    known = [(name, words := _notice_words(text), _marked(words, marks)) for name, text, *marks in notices]
    vocabulary = np.unique(np.concatenate([notice for _, notice, _ in known]))
    times = np.stack([np.bincount(np.searchsorted(vocabulary, n), minlength=len(vocabulary)) for _, n, _ in known]).astype(np.float32)
    least = np.array([min_coverage * len(notice) for _, notice, _ in known])
    found_type = pa.list_(
        pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
    )

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            rows = []
            for _, _, data, offsets in text_chunks(texts):
                words = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
                found: list[list] = [[] for _ in words.counts]
                which = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[which] == words.hashes)
                owner = np.repeat(np.arange(len(found)), words.counts)[hit]
                for begin in range(0, len(found), TEXTS_AT_ONCE):
                    part = slice(*np.searchsorted(owner, [begin, begin + TEXTS_AT_ONCE]))
                    has = np.zeros((min(TEXTS_AT_ONCE, len(found) - begin), len(vocabulary)), np.float32)
                    has[owner[part] - begin, which[hit[part]]] = 1
                    for i, k in np.argwhere(has @ times.T >= least).tolist():
                        name, notice, marked = known[k]
                        text = words.hashes[words.first[begin + i] : words.first[begin + i + 1]]
                        found[begin + i] += [(name, *place) for place in find_notice(text, notice, marked, min_coverage)]
                found = [_longest_apart(x) for x in found]
                keys = ("license", "coverage", "first_word", "last_word")
                rows += [[dict(zip(keys, (n, *f), strict=True)) for n, f in sorted(x.items())] for x in found]
            return [pa.array(rows, found_type)]

        return compute

    columns = "licenses array<struct<license:string,coverage:double,first_word:int,last_word:int>>"
    return add_text_columns(docs, columns, start, keep_text=keep_text)

"""Spelling variants against a brute-force version; all texts are made up for the tests."""

import random
import re
from collections import Counter

from borderweave.llm import spelling
from borderweave.llm.spelling import near_words, spelling_variants


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def brute(texts, min_count, factor):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    n = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 6)
    n = {w: k for w, k in n.items() if k >= min_count}
    rows = {}
    for word, k in n.items():
        others = sorted((-n[o], o) for o in n if near(word, o))
        form = others[0][1] if others and -others[0][0] >= factor * k else None
        rows[word] = (form, k, len(others), n[form] if form else None)
    found = set()
    for word, (form, *rest) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        found.add((word, form, root, *rest))
    return found


def test_variants_equal_brute_force(spark, monkeypatch):
    rng = random.Random(7)
    words = []
    for _ in range(60):
        word = "".join(rng.choices("abécØ", k=rng.randint(5, 9)))
        for k in (200, 30, 5):
            words += [word] * k
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "b", "ÿ", word[at] * 2]) + word[at + 1 :]
    words += ["Missal"] * 5 + ["missel"] * 25 + ["kitten"] * 25 + ["kittens"] * 5 + ["sittens"] * 5 + ["aaaaaaaa"] * 5 + ["aaaaaaa"] * 30
    words += ["long" * 400] * 30 + ["long" * 399 + "lon"] * 5
    rng.shuffle(words)
    texts = [rng.choice([" ", "1", ".\n"]).join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", " - "]
    docs = spark.createDataFrame([(t, 1, "x") for t in [*texts, texts[0]]], "text string, n int, word string").repartition(3)
    want = brute([*texts, texts[0]], 5, 5)
    assert any(w[1] != w[2] and w[1] for w in want)
    got = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(got) == len(want) and set(got) == want
    monkeypatch.setattr(spelling, "WINDOW_BLOCKS", 3000)
    assert set(map(tuple, spelling_variants(docs).collect())) == want
    assert spelling_variants(docs.filter("false")).count() == 0


def test_near_words_are_listed_once_each_way(spark):
    words = spark.createDataFrame([("aabbcc", 9), ("aabcc", 5), ("aabbdc", 7), ("zzzzzz", 1)], "word string, n long")
    got = sorted(map(tuple, near_words(words).collect()))
    assert got == [("aabbcc", "aabbdc", 7), ("aabbcc", "aabcc", 5), ("aabbdc", "aabbcc", 9), ("aabcc", "aabbcc", 9)]

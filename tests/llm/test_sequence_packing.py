"""Packing against plain encoding and by its own laws; all texts are made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from borderweave.llm.sequence_packing import Places, pack_documents, pack_lengths


def test_packs_hold_every_piece_once():
    rng = np.random.default_rng(3)
    for size, most in ((16, 5), (64, 1000), (64, 1)):
        counts = rng.integers(0, most + 1, size + 1)
        counts[0] = 0
        packs = pack_lengths(counts, size)
        held = np.zeros(size + 1, int)
        for lengths, n in packs:
            assert sum(lengths) <= size
            np.add.at(held, list(lengths), n)
        assert (held == counts).all()
        length = np.repeat(np.arange(size + 1), counts)
        rank = np.concatenate([np.arange(n) for n in counts])
        sequence, offset = Places(packs, size).find(length, rank)
        taken = {(s, o + i) for s, o, n in zip(sequence, offset, length, strict=True) for i in range(n)}
        assert len(taken) == length.sum() and sequence.max() + 1 == sum(n for _, n in packs)
    assert pack_lengths(np.array([0, 2, 1, 1]), 3) == [((3,), 1), ((2, 1), 1), ((1,), 1)]


def test_sequences_hold_the_plain_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["It's", "one,", "two", "é  x", "\n\n 12.5"], k=k)) for k in (0, 1, 7, 30, 200, 5000)]
    texts += [None, texts[3], texts[3], "a<|endoftext|> b", " \t ", "don't  stop!　 　now"]
    rows = [(None if i == 4 else i, t, 9, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[2]], "doc_id long, text string, offset int, ids string")
    got = pack_documents(docs, path, end_id=0, size=64).toPandas()
    encoder = Tokenizer.from_file(path)
    want = {i: [*encoder.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows}
    for row in got.itertuples():
        ids = want[None if np.isnan(row.doc_id) else row.doc_id]
        assert row.doc_tokens == len(ids)
        assert row.ids == np.array(ids[row.start : row.start + row.length], "<u4").tobytes()
    assert got.length.sum() == sum(map(len, want.values())) + len(want[2])
    got = got.sort_values(["sequence_id", "offset"])
    ends = got.groupby("sequence_id").length.cumsum()
    assert (got.offset == ends - got.length).all() and ends.max() <= 64
    assert pack_documents(docs.filter("false"), path, end_id=0).count() == 0

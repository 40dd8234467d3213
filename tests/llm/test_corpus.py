"""Corpus operators against brute force, exact round trips and hand-made rows; all texts are made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from borderweave.llm.decontamination import find_benchmark, is_contaminated
from borderweave.llm.licenses import NOTICES, TEXT_MARKS, align, scan_licenses
from borderweave.llm.line_templates import template_lines, without_lines
from borderweave.llm.mixing import draw_mix, mixed_documents, permuted, word_count
from borderweave.llm.passages import repeated_passages
from borderweave.llm.quality import LineModel, fit_lines, rate_documents, read_lines
from borderweave.llm.sharding import assign_shards
from borderweave.llm.similarity_join import first_of_each_group, similar_documents
from borderweave.llm.token_files import Coder, read_token_file, scaled_frequencies, write_token_file
from borderweave.llm.toxicity import score_documents, train_classifier
from borderweave.session import new_run_dir

SCHEMA = "doc_id long, text string, source string, shard string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = [prose(rng, rng.choice([1, 4, 12, 60, 200])) for _ in range(40)]
    near = []
    for text in base[:25]:
        words = text.split()
        words[rng.randrange(len(words))] = "Changed"
        near.append(" ".join(words))
    return [*base, *near, base[7], base[7], "", " \n\t ", None, None, prose(rng, 9000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Odd rows too: null ids and sources, a repeated row, and a column that clashes with a result's."""
    rows = [(i if i % 11 else None, t, None if i % 7 == 0 else f"s{i % 3}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(5).checkpoint()


def test_shards_are_balanced_and_gapless(spark, docs):
    sized = docs.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)) + 8)
    rows = assign_shards(sized, 4, "size").collect()
    assert len(rows) == docs.count()
    for s in range(4):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(sum(r["shard"] == s for r in rows)))
    assert assign_shards(sized.filter("false"), 4, "size").count() == 0
    even = assign_shards(spark.range(1000).withColumn("size", F.lit(3)), 8, "size").groupBy("shard").count().collect()
    assert {r["count"] for r in even} == {125}


def test_permutation_is_one_to_one(spark):
    moved = spark.range(777).select(permuted(F.col("id"), F.lit(777), F.lit(3)).alias("x")).collect()
    assert sorted(r["x"] for r in moved) == list(range(777))


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, rng.randint(0, 300)), s) for i, s in enumerate(["a"] * 30 + ["b"] * 150 + [None] * 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("text_hash"))
    mix = draw_mix(sized, (5, 2, 1), block_words=16).toPandas()
    assert len(mix) == len(rows) and (mix.taken <= 3 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert np.allclose(by_source.taken, by_source.target, rtol=0.03)
    assert by_source.target["a"] == 3 * by_source.source_size["a"]
    again = draw_mix(sized.repartition(7), (5, 2, 1), block_words=16).toPandas()
    assert mix.set_index("doc_id").taken.sort_index().equals(again.set_index("doc_id").taken.sort_index())
    cut = mixed_documents(docs, (5, 2, 1), block_words=16).withColumn("n", word_count(F.col("text")))
    assert cut.agg(F.sum("n")).first()[0] == mix.taken.sum()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_documents_match_brute_force(spark, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = {i: (len(s), min(j for j, g in enumerate(group) if g == group[i])) for i, s in enumerate(sets)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs).collect()}
    assert got == want
    kept = {r["doc_id"] for r in first_of_each_group(docs).collect()}
    assert kept == {first for _, first in want.values()}


def test_repeated_row_stays_once(spark, docs):
    kept = first_of_each_group(docs).filter("doc_id = 3").count()
    assert kept == 1


def test_benchmark_search_matches_brute_force(spark, texts):
    pattern = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = [pattern.findall((t or "").lower().encode()) for t in texts]
    rng = random.Random(2)
    items = [(1, " ".join(texts[30].split()[:40])), (2, "two words"), (3, None), (None, texts[4]), (5, prose(rng, 30))]
    docs = [*texts, "here are Two, words and more", "two word s"]
    words += [pattern.findall(t.lower().encode()) for t in docs[-2:]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    for max_words in (10**6, 100):  # the second searches in several blocks
        found = find_benchmark(table, benchmark, max_words=max_words).withColumn("bad", is_contaminated()).collect()
        for row in found:
            own, hit, ids = words[row["doc_id"]], set(), set()
            for item, text in items:
                w = pattern.findall((text or "").lower().encode())
                n = min(13, len(w))
                for k in range(len(w) - n + 1 if n else 0):
                    for i in range(len(own) - n + 1):
                        if own[i : i + n] == w[k : k + n]:
                            hit |= set(range(i, i + n))
                            ids |= {str(item)} if item else set()
            assert (row["n_words"], row["hit_words"], row["item_ids"]) == (len(own), sorted(hit), sorted(ids))
            assert row["bad"] == (20 * len(hit) >= len(own) and bool(hit))


def test_line_model_learns_and_decodes():
    text = b"\n".join([b"Plain words make up this line."] * 3 + [b"A | B | C |"] * 3)
    lines = read_lines(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    labels = np.array([1, 1, 1, 0, 0, 0], np.int8)
    model = fit_lines(lines.features, lines.first, labels)
    assert model.decode(lines.features, lines.first).tolist() == labels.tolist()


def test_rated_counts(spark):
    repeated = " ".join("one two three four five six seven eight".split() * 3)
    rows = [(1, "a #b\na #b\n \n"), (2, repeated), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = LineModel(np.eye(12)[0], np.zeros((2, 2)))
    got = {r["doc_id"]: r for r in rate_documents(docs, model).collect()}
    assert [got[1][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [4, 6, 2, 1, 0]
    assert got[2]["n_repeat_words"] == 24 and got[2]["base_failed"]
    assert not got[3]["kept"] and not got[4]["kept"]


def test_toxic_texts_are_found_when_held_out(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 40) + (" you grumbot " if i % 4 == 0 else " ") + prose(rng, 20), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 300], "doc_id long, toxic int")
    scores = {r["doc_id"]: r["score"] for r in score_documents(docs, train_classifier(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in rows[300:])
    assert scores[900] < 0.5
    assert train_classifier(docs, labels.filter("false")).base < 0


def test_coder_round_trip():
    rng = np.random.default_rng(4)
    for n in (1, 300, 70_000):
        ids = np.minimum(rng.geometric(0.01, n), 5000).astype(np.uint32)
        known, counts = np.unique(ids, return_counts=True)
        coder = Coder(known.astype(np.int64), scaled_frequencies(counts))
        _, states, words = coder.encode(ids)
        assert np.array_equal(coder.decode(n, states, words), ids)


def test_token_file_holds_the_tokenizer_s_ids(spark, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*texts, "It's a TEST, isn't it?! (a.b) x9. é. 'Tis.", "<|endoftext|> end.", "a <|startoftext|> b", "<|ENDOFTEXT|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    folder = new_run_dir(spark, "token-test")
    write_token_file(docs, folder, path, end_id=1)
    tokenizer, start = Tokenizer.from_file(path), 0
    for row in sorted(read_token_file(spark, folder).collect(), key=lambda r: r["doc_id"]):
        ids = np.array([*tokenizer.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids, 1], "<u4")
        assert row["start"] == start and row["ids"] == ids.tobytes() and row["ids_crc32"] == zlib.crc32(ids.tobytes())
        start += len(ids)


def test_repeated_passages(spark):
    rng = random.Random(6)
    passage, other = prose(rng, 60), prose(rng, 60)
    near = passage.replace(passage.split()[30], "other", 1)
    rows = [(1, f"x\n{passage}"), (2, f"{near}\ny"), (3, other), (None, passage), (5, None), (6, "")]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["removed"]) for r in got} == {(1, 1, False), (2, 0, True), (None, 0, True)}


def test_passages_inside_lines_and_over_line_breaks(spark):
    rng = random.Random(8)
    shared = [prose(rng, 50) for _ in range(2)]
    wrapped = "\n".join(" ".join(shared[1].split()[i : i + 9]) for i in range(0, 50, 9))
    rows = [
        (1, f"{prose(rng, 90)} {shared[0]} {prose(rng, 70)}"),
        (2, f"{prose(rng, 40)}\n{prose(rng, 80)} {shared[0]} {prose(rng, 90)}"),
        (3, f"{prose(rng, 30)}\n{wrapped}\n{prose(rng, 5)}"),
        (4, f"{prose(rng, 60)} {shared[1]}"),
        (5, "again " * 60),
    ]
    got = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["first_doc_id"], r["removed"]) for r in got} == {(1, 1, False), (2, 1, True), (3, 3, False), (4, 3, True)}
    begin = {1: 90, 2: 120, 3: 30, 4: 60}
    for r in got:
        assert begin[r["doc_id"]] <= r["first_word"] <= begin[r["doc_id"]] + 7
        assert begin[r["doc_id"]] + 43 <= r["first_word"] + r["n_words"] <= begin[r["doc_id"]] + 50


def test_template_lines(spark):
    rows = [(i, f"own line {chr(97 + i) * 3} {i}\nPage 1{i} of the big report") for i in range(12)] + [(20, None), (21, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = template_lines(docs)
    lines = found.filter("line = 1").collect()
    assert {r["template"] for r in lines} == {"Page <*> of the big report"} and len(lines) == 12
    left = without_lines(docs, found.filter("line = 1")).filter("doc_id = 4").first()["text"]
    assert left == "own line eee 4"


def test_template_lines_that_begin_alike(spark):
    rng = random.Random(9)
    rows = [(i, "Click here to read more\nClick here to subscribe now") for i in range(12)]
    rows += [(100 + i, f"Click here to {prose(rng, 2)}") for i in range(60)]
    rows += [(200 + i, f"{prose(rng, 1)} wrote this on a Monday") for i in range(12)]
    found = template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["template"], r["n_docs"]) for r in found} == {
        ("Click here to read more", 12),
        ("Click here to subscribe now", 12),
        ("<*> wrote this on a Monday", 12),
    }
    assert len(found) == 36


def test_licenses(spark):
    assert align([1, 2, 3, 4], [9, 2, 4]) == [(1, 1), (3, 2)]
    rows = [(1, "Text.\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."), (3, "the license"), (4, None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in found} == {1: ["MIT"], 2: ["CC-BY-NC-4.0"], 3: [], 4: []}


def test_license_versions_are_told_apart(spark):
    header = (
        "This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public "
        "License as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version."
    )
    want = {header.format("program", "", v): f"GPL-{v}.0" for v in "23"}
    want[header.format("library", "Lesser ", "2.1")] = "LGPL-2.1"
    want |= {f"Some code.\n{text}\nMore code.": name for name, text, *_ in NOTICES[: len(TEXT_MARKS)]}
    docs = spark.createDataFrame(list(enumerate(want)), "doc_id long, text string")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in scan_licenses(docs).collect()}
    assert found == {i: [name] for i, name in enumerate(want.values())}


def test_pipeline_keeps_clean_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    result = corpus_pipeline.run(spark, base)
    assert {"shard", "slot"} < set(result.columns) and result.count() > 100


def test_lines_of_documents_without_an_id_are_told_apart(spark):
    rows = [(i, f"Read more about this here\n{chr(97 + i)}") for i in range(12)] + [(None, "own\nRead more about this here"), (None, "first\nsecond")]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string")
    left = without_lines(docs, template_lines(docs)).collect()
    assert sorted(r["text"] for r in left) == sorted(["first\nsecond", "own", "a", *"abcdefghijkl"])
    assert template_lines(docs.filter("false")).count() == 0


def test_passages_of_repeated_rows_and_other_partitions(spark):
    rng = random.Random(3)
    shared = [prose(rng, 45) for _ in range(6)]
    rows = [(i, " ".join(prose(rng, rng.randint(3, 40)) + " " + s for s in rng.sample(shared, 2))) for i in range(12)]
    rows += [(50, shared[0]), (50, shared[0]), (51, prose(rng, 12)), (52, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [sorted(map(tuple, repeated_passages(docs.repartition(n)).collect())) for n in (1, 5)]
    assert found[0] == found[1] and found[0]
    whole = [r for r in found[0] if r[0] == 50 and r[3] == 45]
    assert sorted(r[-1] for r in whole) in ([False, True], [True, True])
    assert repeated_passages(docs.filter("false")).count() == 0

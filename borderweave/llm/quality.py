"""Line labelling by a conditional random field: is a line content or boilerplate?

A linear-chain conditional random field labels the lines of a document together;
the share of words in content lines decides whether the document is kept.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.llm.columns import add_text_columns
from borderweave.llm.words import find_words, per_text, seen_before, span_hashes, spread, text_chunks, windows

NEWLINE = 10
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
EXCLAIMED = np.isin(np.arange(256), list(b"!?"))
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
SENTENCE_END = np.isin(np.arange(256), list(b".!?:;\"')"))
REPEAT_WINDOW = 8

LINE_FEATURES = (
    "always 1",
    "symbols per character",
    "upper-case letters per character",
    "digits per character",
    "exclamation and question marks per word",
    "other punctuation per word",
    "words of a single symbol",
    "mean word length",
    "number of words, as a logarithm",
    "ends like a sentence",
    "words equal to the word before",
    "equals an earlier line",
)


@dataclass
class Lines:
    """Lines with a word, text by text: features, word counts, each text's first line, and counts for each text."""

    features: np.ndarray
    words: np.ndarray
    first: np.ndarray
    counts: dict[str, np.ndarray]


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Lines and counts of the texts that lie end to end in ``data``."""
    words = find_words(data, offsets)
    n_words = words.counts
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)

    line_starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == NEWLINE) + 1)
    line_starts = line_starts[line_starts < len(data)]
    line_of_word = np.searchsorted(line_starts, words.starts, "right") - 1
    used, first_word, line_words = np.unique(line_of_word, return_index=True, return_counts=True)
    starts = line_starts[used]
    ends = np.append(line_starts, len(data))[used + 1]
    ends = ends - ((ends > starts) & (data[np.maximum(ends, 1) - 1] == NEWLINE))
    text_of_line = text_of_word[first_word]
    repeated_line, _ = seen_before(span_hashes(data, starts, ends) + spread(text_of_line))

    hashes, first = windows(words.hashes, words.first, REPEAT_WINDOW)
    per = np.diff(first)
    text_of_window = np.repeat(np.arange(len(per)), per)
    _, repeated = seen_before(hashes + spread(text_of_window))
    at = (np.arange(len(hashes)) - first[text_of_window] + words.first[text_of_window])[repeated]
    cover = np.zeros(len(words.hashes) + REPEAT_WINDOW + 1, np.int64)
    cover[at] += 1
    cover[at + REPEAT_WINDOW] -= 1
    in_repeat = np.cumsum(cover)[: len(words.hashes)] > 0

    def total(mask: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate((np.zeros(1, np.int64), np.cumsum(mask, dtype=np.int64)))
        return sums[b] - sums[a]

    doubled = np.zeros(len(words.hashes), bool)
    doubled[1:] = words.hashes[1:] == words.hashes[:-1]
    end_word = first_word + line_words
    lengths = words.ends - words.starts
    characters = np.maximum(total(data > 32, starts, ends), 1)
    last = data[words.ends[end_word - 1] - 1] if len(used) else np.zeros(0, np.uint8)
    single = SYMBOLS[data[words.starts]] & (lengths == 1)
    features = np.column_stack(
        [
            np.ones(len(used)),
            np.minimum(total(SYMBOLS[data], starts, ends) / characters * 5, 1),
            total(UPPER[data], starts, ends) / characters,
            np.minimum(total(DIGIT[data], starts, ends) / characters * 3, 1),
            np.minimum(total(EXCLAIMED[data], starts, ends) / line_words, 1),
            np.minimum(total(PUNCTUATION[data] & ~EXCLAIMED[data], starts, ends) / line_words, 1),
            total(single, first_word, end_word) / line_words,
            np.minimum(characters / line_words / 12, 2),
            np.log1p(line_words) / 5,
            SENTENCE_END[last],
            total(doubled, first_word, end_word) / line_words,
            repeated_line,
        ]
    ).astype(np.float64)

    white = (data == 32) | ((data >= 9) & (data <= 13))
    counts = {
        "n_words": n_words,
        "word_chars": per_text(~white & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": per_text(SYMBOLS[data], offsets),
        "n_dup_lines": np.bincount(text_of_line[repeated_line], minlength=len(n_words)),
        "n_repeat_words": per_text(in_repeat, words.first),
    }
    return Lines(features, line_words, np.searchsorted(text_of_line, np.arange(len(n_words) + 1)), counts)


@dataclass
class LineModel:
    """A chain model of two labels, 0 boilerplate and 1 content.

    ``weights`` scores content against boilerplate from a line's features;
    ``moves[a, b]`` scores label b after label a.
    """

    weights: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most probable labels of each text's lines (Viterbi), all texts side by side."""
        content = features @ self.weights
        counts = np.diff(first)
        order = np.argsort(-counts, kind="stable")
        counts, begin = counts[order], first[:-1][order]
        labels = np.zeros(len(content), np.int8)
        back = np.zeros((len(content), 2), np.int8)
        if not len(content):
            return labels
        best = np.zeros((len(counts), 2))
        for t in range(counts[0]):
            n = np.searchsorted(-counts, -t, "left")  # texts with a line number t
            if t:
                paths = best[:n, :, None] + self.moves
                back[begin[:n] + t] = paths.argmax(1)
                best[:n] = paths.max(1)
            best[:n, 1] += content[begin[:n] + t]
        label = best.argmax(1).astype(np.int8)
        for t in range(counts[0] - 1, -1, -1):
            n = np.searchsorted(-counts, -t, "left")
            at = begin[:n] + t
            labels[at] = label[:n]
            label[:n] = back[at, label[:n]]
        return labels


def _expectations(model: LineModel, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content for each line, and the expected number of each move (forward-backward)."""
    content = features @ model.weights
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    counts, begin = counts[order], first[:-1][order]
    emit = np.column_stack((np.zeros(len(content)), content))
    emit = np.exp(emit - emit.max(1, keepdims=True))
    moves = np.exp(model.moves)
    forward = np.zeros((len(content), 2))
    for t in range(counts[0]):
        n = np.searchsorted(-counts, -t, "left")
        at = begin[:n] + t
        now = emit[at] if t == 0 else (forward[at - 1] @ moves) * emit[at]
        forward[at] = now / now.sum(1, keepdims=True)
    backward = np.ones((len(content), 2))
    expected = np.zeros((2, 2))
    for t in range(counts[0] - 1, 0, -1):
        n = np.searchsorted(-counts, -t, "left")
        at = begin[:n] + t
        after = emit[at] * backward[at]
        pair = forward[at - 1][:, :, None] * moves * after[:, None, :]
        expected += (pair / pair.sum((1, 2), keepdims=True)).sum(0)
        now = after @ moves.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def fit_lines(features: np.ndarray, first: np.ndarray, labels: np.ndarray, steps: int = 150) -> LineModel:
    """Fit the model to labelled lines by gradient ascent on the penalised conditional likelihood."""
    model = LineModel(np.zeros(features.shape[1]), np.zeros((2, 2)))
    follows = np.ones(len(labels), bool)
    follows[first[:-1][np.diff(first) > 0]] = False
    later = np.flatnonzero(follows)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[later - 1], labels[later]), 1)
    speed = np.zeros(features.shape[1] + 4)
    size = np.zeros_like(speed)
    for step in range(1, steps + 1):
        content, expected = _expectations(model, features, first)
        slope = np.concatenate((features.T @ (labels - content), (seen - expected).ravel())) / len(labels)
        slope -= 1e-3 * np.concatenate((model.weights, model.moves.ravel()))
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        change = 0.2 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        model = LineModel(model.weights + change[:-4], model.moves + change[-4:].reshape(2, 2))
    return model


def _line_columns(texts: pa.Array) -> list[pa.Array]:
    """Each text's line features, row by row, as one list."""
    lists = []
    for _, _, data, offsets in text_chunks(texts):
        lines = read_lines(data, offsets)
        cuts = (lines.first * len(LINE_FEATURES)).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(cuts, pa.array(lines.features.ravel())))
    return [pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.float64()))]


def train_line_model(docs: DataFrame, labels: DataFrame, max_docs: int = 4000, rounds: int = 3) -> LineModel:
    """Train the line model from labels of whole documents (``doc_id``, ``quality`` 0 or 1).

    At first every line has its document's label.  Then lines of poor documents
    that the model takes for content are relabelled so and the model is fitted
    again, since such documents hold good lines too.  At most ``max_docs``
    labelled documents, half of either label and chosen by a hash of their id,
    are used.  Without labels of both kinds every line counts as content.
    """
    known = labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    chosen = [
        known.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for q in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    rows = add_text_columns(sample, "line_features array<double>", lambda: _line_columns, keep_text=False).collect()
    rows = [r for r in sorted(rows, key=lambda r: (r["doc_id"], len(r["line_features"]))) if r["line_features"]]
    if len({r["quality"] for r in rows}) < 2:
        return LineModel(np.eye(len(LINE_FEATURES))[0], np.zeros((2, 2)))
    tables = [np.array(r["line_features"]).reshape(-1, len(LINE_FEATURES)) for r in rows]
    first = np.concatenate(([0], np.cumsum([len(t) for t in tables])))
    features = np.concatenate(tables)
    good = np.repeat([r["quality"] for r in rows], np.diff(first)).astype(np.int8)
    line_labels = good
    for _ in range(rounds):
        model = fit_lines(features, first, line_labels)
        line_labels = np.maximum(good, model.decode(features, first))
    return model


def rate_documents(docs: DataFrame, model: LineModel, min_content: float = 0.5, keep_text: bool = True) -> DataFrame:
    """Add counts and a verdict to every document.

    Words are runs of anything but white space, lines end at a line feed.  Adds
    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (characters
    of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in 8-word windows that are there twice or
    more), ``content_words`` (words in lines labelled content), ``base_failed``
    (under 20 words, or over 30 % of them repeated) and ``kept``: not
    ``base_failed``, and at least ``min_content`` of the words are content.

    A null or empty text has no words and is not kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def compute(texts: pa.Array) -> list[pa.Array]:
            parts = [[np.zeros(0, np.int64)] for _ in range(6)]
            for _, _, data, offsets in text_chunks(texts):
                lines = read_lines(data, offsets)
                content = per_text(lines.words * model.decode(lines.features, lines.first), lines.first)
                for part, values in zip(parts, [*lines.counts.values(), content], strict=True):
                    part.append(values.astype(np.int64))
            return [pa.array(np.concatenate(part)) for part in parts]

        return compute

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_words long"
    rated = add_text_columns(docs, counts, start, keep_text=keep_text)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("content_words") >= min_content * F.col("n_words"))
    )

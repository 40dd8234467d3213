"""Toxicity scores by weak supervision.

Many weak voters, words and word beginnings that mark toxic texts, each vote on
a document.  A generative model of the votes estimates how accurate each voter
is and how far voters repeat one another, and gives every training document a
probability of being toxic.  A linear classifier learns these probabilities and
scores whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borderweave.llm.columns import add_text_columns
from borderweave.llm.words import NOT_ALPHANUMERIC, U64, find_words, mix, seen_before, span_hashes, spread, text_chunks
from borderweave.session import work_dir

#: Lengths in bytes of the word beginnings that count as features, besides whole words.
BEGINNINGS = (4, 5, 6)


def text_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct feature hashes of runs of texts, text by text, and each text's first one."""
    for _, _, data, offsets in text_chunks(texts):
        words = find_words(data, offsets, NOT_ALPHANUMERIC, lower=True)
        text_no = np.repeat(np.arange(len(words.first) - 1), words.counts)
        features, owners = [words.hashes], [text_no]
        for length in BEGINNINGS:
            long = words.ends - words.starts >= length
            starts = words.starts[long]
            features.append(mix(span_hashes(data, starts, starts + length, lower=True) + U64(length)))
            owners.append(text_no[long])
        features, owners = np.concatenate(features), np.concatenate(owners)
        earlier, _ = seen_before(features + spread(owners))
        features, owners = features[~earlier], owners[~earlier]
        order = np.argsort(owners, kind="stable")
        yield features[order], np.searchsorted(owners[order], np.arange(len(words.first)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def label_probabilities(votes: np.ndarray, given: np.ndarray, weight: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of label 1 for each row of ``votes`` (rows by voters, 0 or 1), by expectation maximisation.

    The ``given`` labels start the model and stay as one more voter, right in 19
    cases of 20.  The others are taken as independent given the label, but each
    counts less the more its votes go along with those of others beyond what the
    label explains.
    """
    chance = np.where(given == 1, 0.95, 0.05)
    as_given = np.log(chance / (1 - chance))
    for _ in range(rounds):
        on, off = weight * chance, weight * (1 - chance)
        rate_on = (on @ votes + 0.5) / (on.sum() + 1)
        rate_off = (off @ votes + 0.5) / (off.sum() + 1)
        rest = (votes - np.outer(chance, rate_on) - np.outer(1 - chance, rate_off)) * np.sqrt(weight)[:, None]
        spread_ = np.sqrt((rest**2).sum(0)) + 1e-9
        together = np.clip((rest.T @ rest) / np.outer(spread_, spread_), 0, 1) ** 2
        share = 1 / np.maximum(together.sum(1), 1)
        odds = np.log(on.sum() / off.sum()) + as_given
        odds = odds + votes @ (share * np.log(rate_on / rate_off))
        odds += (1 - votes) @ (share * np.log((1 - rate_on) / (1 - rate_off)))
        chance = _sigmoid(odds)
    return chance


@dataclass
class TextClassifier:
    """A linear model over feature hashes, sorted, with a weight for each."""

    features: np.ndarray
    weights: np.ndarray
    base: float

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        total = np.full(len(first) - 1, self.base)
        if len(self.features):
            row = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
            known = self.features[row] == features
            owner = np.repeat(np.arange(len(total)), np.diff(first))
            total += np.bincount(owner[known], self.weights[row[known]], minlength=len(total))
        return _sigmoid(total)


def _fit_linear(table: np.ndarray, target: np.ndarray, weight: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, with a penalty on the weights."""
    weights, base = np.zeros(table.shape[1]), 0.0
    speed = size = np.zeros(table.shape[1] + 1)
    for step in range(1, steps + 1):
        error = weight * (target - _sigmoid(table @ weights + base))
        slope = np.append(error @ table / weight.sum() - 1e-4 * weights, error.sum() / weight.sum())
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        change = 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
        weights, base = weights + change[:-1], base + change[-1]
    return weights, float(base)


def train_classifier(docs: DataFrame, labels: DataFrame, max_docs: int = 6000, min_evidence: float = 12.0) -> TextClassifier:
    """Train on the documents that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    At most ``max_docs`` labelled documents, half of either label and chosen by
    a hash of their id, are used, weighted so that both labels keep their share.
    A voter is a feature that toxic documents have more often, with a
    log-likelihood ratio of at least ``min_evidence``.  Features that mark the
    same documents count as one voter; each of them gets its part of the weight.
    Without documents of both labels, or without any, no text can be told from
    another and all get one score.
    """
    work_dir(docs.sparkSession)
    known = labels.filter("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").checkpoint()
    totals = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return TextClassifier(np.zeros(0, U64), np.zeros(0), 5.0 if 1 in totals else -5.0)
    chosen = [
        known.filter(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs // 2) for t in (0, 1)
    ]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            packed = []
            for features, first in text_features(texts):
                packed += [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            return [pa.array(packed, pa.binary())]

        return compute

    rows = add_text_columns(sample, "features binary", start, keep_text=False).collect()
    rows.sort(key=lambda r: (r["doc_id"], len(r["features"])))
    toxic = np.array([r["toxic"] for r in rows])
    if len(set(toxic)) < 2:
        return TextClassifier(np.zeros(0, U64), np.zeros(0), -5.0)
    n = np.array([(toxic == 0).sum(), (toxic == 1).sum()])
    weight = np.where(toxic == 1, totals[1] / n[1], totals[0] / n[0]) * len(rows) / (totals[0] + totals[1])

    found = [np.frombuffer(r["features"], U64) for r in rows]
    owner = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    names, column = np.unique(np.concatenate(found), return_inverse=True)
    seen = np.column_stack([np.bincount(column[toxic[owner] == t], minlength=len(names)) for t in (0, 1)])
    both = seen.sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        evidence = 2 * np.nansum(seen * np.log(seen / (both[:, None] * n / n.sum())), axis=1)
    marks = np.flatnonzero((seen[:, 1] / n[1] > seen[:, 0] / n[0]) & (evidence >= min_evidence))
    place = np.full(len(names), -1)
    place[marks] = np.arange(len(marks))
    hit = place[column] >= 0
    # Features of the same documents have the same sum of document hashes.
    same = np.zeros(len(marks), U64)
    np.add.at(same, place[column[hit]], spread(owner[hit]))
    sums, voter = np.unique(same, return_inverse=True)
    votes = np.zeros((len(rows), len(sums)))
    votes[owner[hit], voter[place[column[hit]]]] = 1
    weights, base = _fit_linear(votes, label_probabilities(votes, toxic, weight), weight)
    return TextClassifier(names[marks], (weights / np.bincount(voter, minlength=len(sums)))[voter], base)


def score_documents(docs: DataFrame, classifier: TextClassifier, keep_text: bool = True) -> DataFrame:
    """Add ``score``, from 0 to 1 and higher for toxic texts, to every document.

    A null or empty text has no features and gets the classifier's base score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def start():
        def compute(texts: pa.Array) -> list[pa.Array]:
            scores = [shared.value.score(features, first) for features, first in text_features(texts)]
            return [pa.array(np.concatenate([np.zeros(0), *scores]))]

        return compute

    return add_text_columns(docs, "score double", start, keep_text=keep_text)

"""Toxicity by a chain of linear classifiers over the words of a text.

The categories are predicted in order.  Each model sees which known words and
word beginnings the text has (beginnings tie inflected forms together), and the
probabilities of the categories before it.  In training these
probabilities are out-of-fold, from models that did not see the document, so
that later models learn to trust them as far as they deserve.

The chain is fitted on a bounded sample of labelled documents.  An L1 penalty
leaves few words with weight, so long texts don't add up to a verdict by their
length.  Scoring reads every text whole.

Null texts count as empty and get the probabilities of a text without known
words.  A null label leaves a document out of that category's training.  A
category whose sample has one class only gets that class's share as its
constant probability; one without labels gets zero.  Repeated rows are scored alike.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.texts import map_texts
from inspectra.session import materialize

WORD = re.compile(r"[^\W\d_]+")
FOLDS = 3
#: From this probability on a document counts as toxic.
TOXIC = 0.4
#: Lengths of the word beginnings that count as features beside whole words.
BEGINNINGS = range(3, 9)


def words(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


def features(found: set[str]) -> set[str]:
    """Whole words as they are, beginnings with a hyphen after them."""
    return found | {f"{w[:n]}-" for w in found for n in BEGINNINGS if n < len(w)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Linear:
    """Logistic regression on sets of word numbers and a few dense columns, by accelerated proximal descent."""

    def __init__(self, penalty: float = 3e-4, steps: int = 200):
        self.penalty, self.steps = penalty, steps

    def fit(self, rows: list[np.ndarray], dense: np.ndarray, y: np.ndarray, n_words: int) -> Linear:
        sizes = np.array([len(r) for r in rows], dtype=int)
        at, cols = np.repeat(np.arange(len(rows)), sizes), np.concatenate([*rows, np.zeros(0, int)]).astype(int)
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 1e-9
        w, v, bias = np.zeros(n_words), np.zeros(dense.shape[1]), float(np.log(share / (1 - share)))
        if len(set(y.tolist())) < 2:
            self.w, self.v, self.bias = w, v, bias
            return self
        # Each word's step follows how often it occurs, so that rare words learn as fast as common ones.
        step = 2 / (np.bincount(cols, minlength=n_words) / len(y) * 4 + 0.02)
        old_w, old_v, t = w, v, 1.0
        for _ in range(self.steps):
            t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
            pw, pv = w + (t - 1) / t_next * (w - old_w), v + (t - 1) / t_next * (v - old_v)
            error = (sigmoid(np.bincount(at, pw[cols], len(y)) + dense @ pv + bias) - y) / len(y)
            old_w, old_v, t = w, v, t_next
            w = pw - step * np.bincount(cols, error[at], n_words)
            w = np.sign(w) * np.maximum(0, np.abs(w) - step * self.penalty)
            v = pv - error @ dense
            bias -= 2 * error.sum()
        self.w, self.v, self.bias = w, v, bias
        return self

    def predict(self, rows: list[np.ndarray], dense: np.ndarray) -> np.ndarray:
        return sigmoid(np.array([self.w[r].sum() for r in rows]) + dense @ self.v + self.bias)


class Chain:
    """One model per category, each fed with the probabilities of those before it."""

    def __init__(self, categories: Sequence[str], max_features: int = 1000):
        self.categories, self.max_features = list(categories), max_features
        self.known: dict[str, tuple[int, ...]] = {}

    def fit(self, rows: list[np.ndarray], names: list[str], labels: pd.DataFrame) -> Chain:
        """``rows`` hold the places in ``names`` of each document's features."""
        self.models, before = [], np.zeros((len(rows), 0))
        fold = np.arange(len(rows)) % FOLDS
        for category in self.categories:
            y = labels[category].to_numpy(float)
            known = ~np.isnan(y)
            telling = self._telling(rows, y, known, len(names))
            own = [r[telling[r]] for r in rows]
            train = lambda those: Linear().fit([own[i] for i in those], before[those], y[those], len(names))
            self.models.append(train(np.flatnonzero(known)))
            if category != self.categories[-1]:
                column = np.zeros(len(rows))
                for f in range(FOLDS):
                    out = np.flatnonzero(fold == f)
                    column[out] = train(np.flatnonzero(known & (fold != f))).predict([own[i] for i in out], before[out])
                before = np.column_stack([before, column])
        # Features without weight in any model are dropped: what workers get stays small.
        used = np.flatnonzero(sum((np.abs(m.w) for m in self.models), np.zeros(len(names))))
        self.number = {names[i]: n for n, i in enumerate(used)}
        for m in self.models:
            m.w = m.w[used]
        return self

    def _telling(self, rows: list[np.ndarray], y: np.ndarray, known: np.ndarray, n_features: int) -> np.ndarray:
        """The features whose shares of documents differ most between the classes, by their standard errors."""
        count = lambda those: np.bincount(np.concatenate([*(rows[i] for i in those), np.zeros(0, int)]), minlength=n_features)
        yes, no = np.flatnonzero(known & (y > 0)), np.flatnonzero(known & (y <= 0))
        telling = np.zeros(n_features, bool)
        if len(yes) and len(no):
            a, b = count(yes), count(no)
            share = (a + b) / (len(yes) + len(no))
            error = np.sqrt(share * (1 - share) * (1 / len(yes) + 1 / len(no))) + 1e-9
            telling[np.argsort(-np.abs(a / len(yes) - b / len(no)) / error, kind="stable")[: self.max_features]] = True
        return telling

    def _numbers(self, word: str) -> tuple[int, ...]:
        """The known features of one word; answers are kept for the words met lately."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 100_000:
                self.known.clear()
            found = self.known[word] = tuple(self.number[w] for w in features({word}) if w in self.number)
        return found

    def __call__(self, text: str | None) -> list[float]:
        """The probability of each category."""
        numbers = {n for w in words(text or "") for n in self._numbers(w)}
        row, before = [np.array(sorted(numbers), dtype=int)], np.zeros((1, 0))
        for model in self.models:
            before = np.column_stack([before, model.predict(row, before)])
        return before[0].tolist()


def fit_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("quality", "toxic"),
              max_rows: int = 6000, min_documents: int = 8) -> Chain:
    """A chain fitted on up to ``max_rows`` labelled documents, drawn evenly by the hash of their ids.

    Features that fewer than ``min_documents`` of them have are left out before anything reaches the driver.
    """
    ids = labels.select("doc_id", *categories).dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(ids.select("doc_id")), "doc_id", "left_semi")
    found = materialize(map_texts(sample, lambda doc_id, text: [(doc_id, sorted(features(words(text))))],
                                  "doc_id long, features array<string>").select("doc_id", F.explode_outer("features").alias("feature")),
                        "labelled-features")
    names = [r[0] for r in found.groupBy("feature").count().where(
        F.col("feature").isNotNull() & (F.col("count") >= min_documents)).select("feature").orderBy("feature").collect()]
    numbered = docs.sparkSession.createDataFrame(list(enumerate(names)), "number int, feature string")
    rows = {r[0]: np.array(sorted(set(r[1])), dtype=int) for r in found.join(F.broadcast(numbered), "feature", "left").groupBy(
        "doc_id").agg(F.collect_list("number")).collect()}
    known = sorted((r for r in ids.collect() if r["doc_id"] in rows), key=lambda r: r["doc_id"])
    table = pd.DataFrame([[r[c] for c in categories] for r in known], columns=list(categories), dtype=float)
    return Chain(categories).fit([rows[r["doc_id"]] for r in known], names, table)


def score_toxicity(docs: DataFrame, model: Chain) -> DataFrame:
    """(doc_id, one probability per category) of every document."""
    return map_texts(docs, lambda doc_id, text: [(doc_id, *model(text))],
                     "doc_id long, " + ", ".join(f"{c} double" for c in model.categories))


def probability(text: Column, model: Chain, category: str = "toxic") -> Column:
    n = model.categories.index(category)
    return F.pandas_udf(lambda texts: texts.map(lambda t: model(t)[n]).astype(float), "double")(text)

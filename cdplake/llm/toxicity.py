"""Predict toxicity with a chain of linear models over the words of a document.

Each model of the chain predicts one category and also sees the probabilities of
the categories before it.  In training those come from models that never saw the
row (out-of-fold), so later models learn from predictions as honest as in use.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.arrays import blocks, word_hashes
from cdplake.llm.common import table

BITS = 18  # words are hashed into this many bits
CHAIN = ("quality", "toxic")


@dataclass
class Chain:
    """Categories, the word hashes that count, and one weight vector (words, earlier categories, constant) for each."""

    categories: tuple[str, ...]
    features: np.ndarray
    weights: list[np.ndarray]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, one column for each category; ``x`` tells which features a document has."""
        out = np.zeros((len(x), 0), np.float32)
        for w in self.weights:
            out = np.column_stack([out, chance(np.column_stack([x, out]), w)])
        return out


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chance(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return logistic(x @ w[:-1] + w[-1]).astype(np.float32)


class Rows:
    """Which features each row has, as (row, feature) pairs, and dense columns after them."""

    def __init__(self, row: np.ndarray, feature: np.ndarray, features: int, dense: np.ndarray):
        self.row, self.feature, self.features, self.dense = row, feature, features, dense

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.feature], len(self.dense)) + self.dense @ w[self.features:]

    def back(self, error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(self.feature, error[self.row], self.features), error @ self.dense)

    def where(self, kept: np.ndarray) -> Rows:
        own = kept[self.row]
        return Rows((np.cumsum(kept) - 1)[self.row[own]], self.feature[own], self.features, self.dense[kept])

    def plus(self, column: np.ndarray) -> Rows:
        return Rows(self.row, self.feature, self.features, np.column_stack([self.dense, column]))


def fit(x: Rows, y: np.ndarray, penalty: float = 1e-5, steps: int = 800) -> np.ndarray:
    """Weights of a logistic regression, by accelerated gradient descent."""
    rate = np.clip(y.mean() if len(y) else 0.0, 1e-4, 1 - 1e-4)
    w = np.zeros(x.features + x.dense.shape[1] + 1)
    w[-1] = np.log(rate / (1 - rate))
    if not len(y):
        return w.astype(np.float32)
    v, last = np.ones(len(w) - 1), w.copy()
    for _ in range(8):  # the largest curvature bounds the step
        v = x.back(x.times(v))
        v /= max(np.linalg.norm(v), 1e-9)
    step = 4 / (np.linalg.norm(x.times(v)) ** 2 / len(y) + 2)
    for i in range(steps):
        ahead = w + i / (i + 3) * (w - last)
        error = logistic(x.times(ahead[:-1]) + ahead[-1]) - y
        slope = np.append(x.back(error) / len(y) + penalty * ahead[:-1], error.mean())
        last, w = w, ahead - step * slope
    return w.astype(np.float32)


def present(features: np.ndarray, hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Which of the (sorted) features each text of a block has."""
    x = np.zeros((len(words) - 1, len(features)), np.float32)
    if len(features):
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        known = np.flatnonzero(features[at] == hashes)
        x[np.searchsorted(words, known, "right") - 1, at[known]] = 1
    return x


def word_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, ends in blocks(batches):
        hashes, words = word_hashes(data, ends)
        hashes = (hashes >> np.uint64(64 - BITS)).astype(np.int32)
        sets = [np.unique(hashes[a:b]) for a, b in zip(words[:-1], words[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sets, pa.list_(pa.int32()))], ["doc_id", "words"])


def train(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CHAIN, most_rows: int = 10_000,
          features: int = 300, folds: int = 3) -> Chain:
    """Fit the chain on at most ``most_rows`` labelled documents, picked by a hash of their ids.

    For each category the ``features`` word hashes that differ most between its two
    classes are used.  Labels with a null are left out.
    """
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    sets = (docs.select("doc_id", "text").join(F.broadcast(known.select("doc_id")), "doc_id", "left_semi")
            .mapInArrow(word_sets, "doc_id long, words array<int>"))
    rows = sets.toPandas().drop_duplicates("doc_id").merge(known.toPandas(), on="doc_id").sort_values("doc_id")
    n, y = len(rows), {c: (rows[c].to_numpy() > 0).astype(np.float32) for c in categories}
    sizes = rows["words"].map(len).to_numpy(int) if n else np.zeros(0, int)
    words = np.concatenate([*rows["words"], np.zeros(0, np.int32)]).astype(np.int64)
    owner = np.repeat(np.arange(n), sizes)
    chosen = np.zeros(0, np.int64)
    for c in categories:
        ones, total = y[c].sum(), np.bincount(words, minlength=1 << BITS)
        own = np.bincount(words, y[c][owner], minlength=1 << BITS)
        expected = total * ones / max(n, 1)
        surprise = np.abs(own - expected) / np.sqrt(expected + 1)
        best = np.argsort(-surprise, kind="stable")[:features]
        chosen = np.union1d(chosen, best[surprise[best] > 0])
    known = np.isin(words, chosen)
    x = Rows(owner[known], np.searchsorted(chosen, words[known]), len(chosen), np.zeros((n, 0)))
    fold, weights = np.arange(n) % folds, []
    for c in categories:
        weights.append(fit(x, y[c]))
        unseen = np.zeros(n)
        for k in range(folds):
            w = fit(x.where(fold != k), y[c][fold != k]).astype(float)
            unseen[fold == k] = logistic(x.where(fold == k).times(w[:-1]) + w[-1])
        x = x.plus(unseen)
    return Chain(tuple(categories), chosen, weights)


def toxicity(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with one column ``p_<category>`` for each category of the chain.

    Every row is scored on its whole text; a null or empty text has no words and
    gets the chain's base rates.  Columns of ``docs`` with the new names are replaced.
    """
    names = [f"p_{c}" for c in chain.categories]
    docs = docs.drop(*names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in blocks(batches):
            hashes, words = word_hashes(data, ends)
            p = chain.predict(present(chain.features, (hashes >> np.uint64(64 - BITS)).astype(np.int64), words)).astype(float)
            yield pa.RecordBatch.from_arrays([*rows.columns, *[pa.array(c) for c in p.T]], [*rows.schema.names, *names])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema], *[f"{n} double" for n in names]])
    return docs.mapInArrow(run, schema)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probabilities and whether it is rejected as toxic."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity(docs, train(docs, table(spark, data_dir, "labels")))
    return scored.select("doc_id", "p_quality", "p_toxic", (F.col("p_toxic") > 0.5).alias("toxic"))

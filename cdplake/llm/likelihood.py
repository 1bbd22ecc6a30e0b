"""Score documents by how well a small network predicts each word from both sides.

The most frequent words have a class each, and the others share some.  The network
sees two words on each side of a masked one and predicts its class: first the group
of classes of about its frequency, then the class within the group, so that a word
costs two short softmax layers instead of one over all classes.  The corpus counts
then give the word within the class.  The summed log-probabilities are the document's
pseudo-likelihood.

Every word has its own count.  Tasks hold those of frequent words; the others stay
in a distributed table and are joined to the documents that hold them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.arrays import blocks, word_hashes
from cdplake.llm.common import settle, table

HELD = 1 << 16  # words whose counts each task holds, at most
OWN, SHARED = 224, 32  # classes of one frequent word each, and classes that the other words share
CLASSES = OWN + SHARED  # a byte tells them apart
GROUPS = 4  # of neighbouring classes
MEMBERS = CLASSES // GROUPS
SIDE = (-2, -1, 1, 2)  # where the words that the network sees stand
EMBED, HIDDEN = 16, 32
# Layers of the network; the last input of the output layers is always 1.
SHAPES = {"embed": (CLASSES + 1, EMBED), "inner": (len(SIDE) * EMBED, HIDDEN), "shift": (1, HIDDEN),
          "group": (HIDDEN + 1, GROUPS), "member": (GROUPS, HIDDEN + 1, MEMBERS)}
SIZES = {k: math.prod(s) for k, s in SHAPES.items()}
CELLS = np.arange((CLASSES + 1) * EMBED).reshape(SHAPES["embed"])
STEP = 4096  # words that are scored at once
PART_WORDS, PARTS = 1 << 19, 100_000  # a copy of the network is trained on about so many words, and on more where that makes too many copies


class Vocabulary(NamedTuple):
    """Words by hash, in order, with class and log-probability within it, and how often each class occurs."""

    words: np.ndarray
    kinds: np.ndarray
    within: np.ndarray
    totals: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Class of each word, its log-probability within it (0 if not held here), and whether it is held here."""
        kinds, within = OWN + (hashes & np.uint64(SHARED - 1)).astype(np.int64), np.zeros(len(hashes))
        if not len(self.words):
            return kinds, within, np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        held = self.words[at] == hashes
        return np.where(held, self.kinds[at], kinds), np.where(held, self.within[at], within), held


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs in all documents."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in blocks(batches):
            seen, n = np.unique(word_hashes(data, ends)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), pa.array(n)], ["word", "n"])

    return settle(docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(counts: DataFrame, most: int) -> Vocabulary:
    """The most frequent words, at most ``most``; words of about the same frequency are taken together or not at all."""
    level = F.floor(8 * F.log2("n"))
    least, room = None, most
    for r in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):  # some hundred levels
        room -= r["count"]
        if room < 0:
            break
        least = r["level"]
    rows = counts.where(F.lit(False) if least is None else level >= least).toPandas()
    words, n = rows["word"].to_numpy(np.int64).view(np.uint64), rows["n"].to_numpy(np.int64)
    order = np.argsort(words)
    words, n = words[order], n[order]
    kinds = OWN + (words & np.uint64(SHARED - 1)).astype(np.int64)
    totals = np.zeros(CLASSES, np.int64)
    for r in counts.groupBy(F.pmod("word", F.lit(SHARED)).alias("kind")).agg(F.sum("n").alias("n")).collect():
        totals[OWN + r["kind"]] = r["n"]
    own = np.argsort(-n, kind="stable")[:OWN]
    np.subtract.at(totals, kinds[own], n[own])
    kinds[own], totals[:len(own)] = np.arange(len(own)), n[own]
    return Vocabulary(words, kinds, np.log(n / totals[kinds]), totals)


def layers(weights: np.ndarray) -> dict[str, np.ndarray]:
    """The layers as views of all weights in a row."""
    out, at = {}, 0
    for k, size in SIZES.items():
        out[k] = weights[at:at + size].reshape(SHAPES[k])
        at += size
    return out


def start_network(totals: np.ndarray) -> np.ndarray:
    """Small random weights, and the classes' frequencies as a first guess."""
    r, inputs = np.random.default_rng(5), {"embed": 4, "inner": len(SIDE) * EMBED}
    weights = np.concatenate([r.standard_normal(size) / np.sqrt(inputs.get(k, HIDDEN)) for k, size in SIZES.items()]).astype(np.float32)
    net, often = layers(weights), (totals + 0.5).reshape(GROUPS, MEMBERS)
    net["shift"][:] = 0
    net["group"][-1] = np.log(often.sum(axis=1) / often.sum())
    net["member"][:, -1] = np.log(often / often.sum(axis=1, keepdims=True))
    return weights


def contexts(kinds: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Classes around each word of a block; ``CLASSES`` stands beyond the ends of its text."""
    text = np.repeat(np.arange(len(words) - 1), np.diff(words))
    out = np.full((len(kinds), len(SIDE)), CLASSES, np.int32)
    for column, by in enumerate(SIDE):
        a, b = (slice(None, by), slice(-by, None)) if by < 0 else (slice(by, None), slice(None, -by))
        same = text[a] == text[b]
        out[b, column][same] = kinds[a][same]
    return out


def softmax(z: np.ndarray) -> np.ndarray:
    """Turn each row into probabilities, in place."""
    if max(z.max(), -z.min()) > 60:  # the exponentials might overflow or vanish
        z -= z.max(axis=1, keepdims=True)
    np.exp(z, out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def by_group(kinds: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of the words that puts each group's together, and where each group that occurs then stands."""
    groups = (kinds // MEMBERS).astype(np.uint8)
    ends = np.cumsum(np.bincount(groups, minlength=GROUPS)).tolist()
    return np.argsort(groups, kind="stable"), [(g, slice(a, b)) for g, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]


def predict(net: dict[str, np.ndarray], x: np.ndarray, spans: list[tuple[int, slice]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hidden layer for its inputs ``x``, the probabilities of all groups, and those of the classes within each word's own group."""
    h, members = np.ones((len(x), HIDDEN + 1), np.float32), np.empty((len(x), MEMBERS), np.float32)
    h[:, :-1] = np.tanh(x)
    for g, span in spans:
        np.matmul(h[span], net["member"][g], out=members[span])
    return h, softmax(h @ net["group"]), softmax(members)


def log_probabilities(weights: np.ndarray, seen: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The log-probability of each masked word's class."""
    out, net = np.empty(len(kinds)), layers(weights)
    # what each class adds to the hidden layer from each place
    sides = [net["embed"] @ part for part in np.split(net["inner"], len(SIDE))]
    for at in range(0, len(kinds), STEP):
        order, spans = by_group(kinds[at:at + STEP])
        order += at
        part, own, rows = seen.take(order, axis=0), kinds[order], np.arange(len(order))
        _, groups, members = predict(net, sum((side.take(part[:, i], axis=0) for i, side in enumerate(sides)), net["shift"]), spans)
        out[order] = np.log(groups[rows, own // MEMBERS].astype(float) * members[rows, own % MEMBERS])
    return out


def learn(weights: np.ndarray, squares: np.ndarray, seen: np.ndarray, target: np.ndarray, rate: float = 0.03) -> None:
    """One gradient step (each weight's step shrinks with its past slopes)."""
    order, spans = by_group(target)
    seen, target, rows = seen.take(order, axis=0), target[order], np.arange(len(target))
    slope = np.zeros(len(weights), np.float32)
    net, slopes = layers(weights), layers(slope)
    x = net["embed"].take(seen, axis=0).reshape(len(seen), -1)
    h, groups, members = predict(net, x @ net["inner"] + net["shift"], spans)
    for error, place in (groups, target // MEMBERS), (members, target % MEMBERS):
        error[rows, place] -= 1
        error *= np.float32(1 / len(target))
    back = groups @ net["group"].T
    np.matmul(h.T, groups, out=slopes["group"])
    for g, span in spans:
        back[span] += members[span] @ net["member"][g].T
        np.matmul(h[span].T, members[span], out=slopes["member"][g])
    back = (back * (1 - h * h))[:, :-1]
    np.matmul(x.T, back, out=slopes["inner"])
    back.sum(0, keepdims=True, out=slopes["shift"])
    slopes["embed"][:] = np.bincount(CELLS.take(seen, axis=0).ravel(), (back @ net["inner"].T).ravel(), CELLS.size).reshape(CELLS.shape)
    squares += slope * slope
    slope /= np.sqrt(squares + np.float32(1e-8))
    slope *= np.float32(rate)
    weights -= slope


def class_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``key, kinds``: the classes of each text's words, a byte each."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in blocks(batches):
            hashes, words = word_hashes(data, ends)
            kinds = vocabulary.find(hashes)[0].astype(np.uint8)
            texts = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(words.astype(np.int32)), pa.py_buffer(kinds)])
            yield pa.RecordBatch.from_arrays([rows.column("key"), texts], ["key", "kinds"])

    return docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").mapInArrow(run, "key long, kinds binary")


def train(docs: DataFrame, vocabulary: Vocabulary, start: np.ndarray, batch: int = 512) -> np.ndarray:
    """Train copies of the network on parts of the documents, every word masked once, and average them, weighted by their words.

    The documents' content decides on their part and their order in it, so that
    the same rows give the same network however they are stored.
    """
    parts = min(PARTS, int(vocabulary.totals.sum()) // PART_WORDS + 1)
    texts = class_texts(docs, vocabulary).repartition(parts, "key").sortWithinPartitions("key", "kinds")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, squares, n = start.copy(), np.zeros(len(start), np.float32), 0
        for _, kinds, words in blocks(batches, "kinds"):
            seen, order = contexts(kinds, words), np.random.default_rng(len(kinds)).permutation(len(kinds))
            for at in range(0, len(order), batch):
                masked = order[at:at + batch]
                learn(weights, squares, seen.take(masked, axis=0), kinds.take(masked))
            n += len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights.astype(float) * n), pa.array(np.full(len(weights), n))], ["at", "x", "n"])

    rows = texts.select("kinds").mapInArrow(run, "at long, x double, n long").groupBy("at").agg(F.sum("x").alias("x"), F.sum("n").alias("n")).toPandas()
    if not len(rows) or not rows["n"].iloc[0]:
        return start
    return (rows["x"] / rows["n"]).to_numpy()[np.argsort(rows["at"].to_numpy())].astype(np.float32)


def by_text(hashes: np.ndarray, at: np.ndarray, words: np.ndarray) -> pa.Array:
    """For each text of a block, the distinct words among the places ``at`` and how often each stands there."""
    text, word = np.searchsorted(words, at, "right") - 1, hashes[at]
    order = np.lexsort((word, text))
    text, word = text[order], word[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (word[1:] != word[:-1]))[:len(at)])
    pairs = pa.StructArray.from_arrays([pa.array(word[first].view(np.int64)), pa.array(np.diff(np.append(first, len(at))))], ["word", "times"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(words))).astype(np.int32)), pairs)


def pseudo_likelihood(docs: DataFrame, held: int = HELD) -> DataFrame:
    """Train on all of ``docs`` and score each row: ``doc_id, n_words, log_prob, mean_log_prob``.

    ``log_prob`` sums over all words of the text, in natural logarithms, and does not
    depend on how the rows are stored, but for rounding.  A null or
    empty text has no words, a ``log_prob`` of 0 and a null mean.  Tasks hold the
    counts of at most ``held`` words.
    """
    counts = count_words(docs)
    vocabulary = frequent_words(counts, held)
    net = train(docs, vocabulary, start_network(vocabulary.totals))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in blocks(batches):
            hashes, words = word_hashes(data, ends)
            kinds, scores, known = vocabulary.find(hashes)
            scores += log_probabilities(net, contexts(kinds, words), kinds)
            sums = np.append(0, np.cumsum(scores))[words]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(words)), pa.array(np.diff(sums)), by_text(hashes, np.flatnonzero(~known), words)],
                                             ["doc_id", "n_words", "score", "rare"])

    found = settle(docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, score double, rare array<struct<word:long,times:long>>")
                   .withColumn("row", F.monotonically_increasing_id()))
    totals = F.array(*[F.lit(float(n)) for n in vocabulary.totals[OWN:]])
    within = F.log(F.col("n") / F.get(totals, F.pmod("word", F.lit(SHARED)).cast("int")))
    rare = (found.select("row", F.explode("rare").alias("rare")).select("row", "rare.*").join(counts, "word")
            .groupBy("row").agg(F.sum(F.col("times") * within).alias("more")))
    log_prob = F.col("score") + F.coalesce("more", F.lit(0.0))
    return found.join(rare, "row", "left").select("doc_id", "n_words", log_prob.alias("log_prob"),
                                                  F.when(F.col("n_words") > 0, log_prob / F.col("n_words")).alias("mean_log_prob"))


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-likelihood of every document."""
    return pseudo_likelihood(table(spark, data_dir, "documents"))

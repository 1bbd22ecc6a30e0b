"""Rank documents for short texts by the terms that they share.

The terms are dealt to a few owners, rare ones first, each with an equal part of
all occurrences in documents.  The texts travel in bundles from owner to owner and
carry the scores that documents have so far; every owner adds what its terms are
worth.  Frequent terms, which give nearly every document a score, come last, so
that few scores travel.  Documents are dealt to groups of bounded size, and each
group ends with its own best, from which the final ones are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdplake.llm.arrays import blocks, word_hashes
from cdplake.llm.common import table
from cdplake.session import run_dir
from cdplake.sources.tables import stage

ITEMS = 4096  # texts ranked at a time; more take several passes over the documents
BUNDLE = 256  # texts that travel together
GROUP = 8192  # documents of a group, on average
SCORES = "bundle int, `group` int, row long, doc_id long, items array<int>, scores array<long>"
POSTINGS = "bundle int, `group` int, row long, doc_id long, length long, terms array<int>, counts array<int>"


class Items(NamedTuple):
    """Sorted term hashes, and of each (text, term) pair the text, the term's place among them and its repeats, in order of terms."""

    terms: np.ndarray
    item: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


def lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """``values`` cut into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)), pa.array(values, kind))


def item_terms(items: pa.Table) -> Items:
    found, at = [np.zeros((2, 0), np.uint64)], 0
    for rows, data, ends in blocks(items.to_batches()):
        hashes, before = word_hashes(data, ends)
        found.append(np.stack([hashes, at + np.repeat(np.arange(len(rows)), np.diff(before)).astype(np.uint64)]))
        at += len(rows)
    pairs, repeats = np.unique(np.concatenate(found, axis=1), axis=1, return_counts=True)
    terms, term = np.unique(pairs[0], return_inverse=True)
    return Items(terms, pairs[1].astype(np.int64), term, repeats)


def term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, length`` in terms, and how often each of the given terms occurs (``terms`` by place, ``counts``)."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in blocks(batches):
            hashes, before = word_hashes(data, ends)
            at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
            known = np.flatnonzero(terms[at] == hashes)
            doc = np.searchsorted(before, known, "right") - 1
            pairs, counts = np.unique(doc * len(terms) + at[known], return_counts=True)
            sizes = np.bincount(pairs // len(terms), minlength=len(rows))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(before)), lists(pairs % len(terms), sizes, pa.int32()),
                                              lists(counts, sizes, pa.int32())], ["doc_id", "length", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, length long, terms array<int>, counts array<int>")


def postings(counted: DataFrame, groups: int, wanted: np.ndarray) -> DataFrame:
    """What one owner knows: for each bundle (row of ``wanted``) the documents with any of its terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts").flatten()
            doc = np.repeat(np.arange(len(batch)), np.diff(terms.offsets.to_numpy()))
            terms = terms.flatten().to_numpy()
            for bundle, own in enumerate(wanted):
                kept = np.flatnonzero(own[terms])
                holders, sizes = np.unique(doc[kept], return_counts=True)
                some = batch.take(pa.array(holders))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(some), bundle, np.int32)), *[some.column(c) for c in ("group", "row", "doc_id", "length")],
                                                  lists(terms[kept], sizes, pa.int32()), lists(counts.to_numpy()[kept], sizes, pa.int32())],
                                                 ["bundle", "group", "row", "doc_id", "length", "terms", "counts"])

    group = F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group")
    return counted.where(F.size("terms") > 0).select(group, "row", "doc_id", "length", "terms", "counts").mapInArrow(run, POSTINGS)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores above 0, ties to the smaller id."""
    some = np.flatnonzero(scores > 0)
    if len(some) > k:
        some = some[scores[some] >= np.partition(scores[some], -k)[-k]]
    return some[np.lexsort((ids[some], -scores[some]))[:k]]


def rank_items(docs: DataFrame, items: DataFrame, k: int = 20, owners: int = 4) -> DataFrame:
    """The ``k`` documents of highest score for each item: ``item_id, rank, doc_id, score``.

    A term is a run of letters and digits, A-Z in lower case.  Only scores above 0
    count, equal ones are ordered by ``doc_id`` (null first).  Every row of ``docs``
    counts as a document, repeated ones too; rows of ``items`` that repeat id and
    text count once.  Null and empty texts have no terms.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    passes = max(1, math.ceil(items.count() / ITEMS))
    parts = [rank_some(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part), k, owners) for part in range(passes)]
    if passes > 1:
        parts = [stage(part, run_dir(spark, "ranked")) for part in parts]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def rank_some(docs: DataFrame, items: DataFrame, k: int, owners: int) -> DataFrame:
    spark, asked = docs.sparkSession, items.toArrow()
    own = item_terms(asked)
    if not len(own.terms):
        return items.selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score").limit(0)
    counted = stage(term_counts(docs, own.terms).withColumn("row", F.monotonically_increasing_id()), run_dir(spark, "terms"))
    rows, n, total = counted.agg(F.count(F.lit(1)), F.count_if(F.col("length") > 0), F.sum("length")).first()
    holders = np.zeros(len(own.terms), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms at most
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holders.tolist()])
    order = np.argsort(holders, kind="stable")
    owner = np.empty(len(order), np.int64)
    owner[order] = (np.cumsum(holders[order]) - holders[order]) * owners // max(holders.sum(), 1)
    bundles, groups = -(-len(asked) // BUNDLE), max(1, -(-rows // GROUP))
    ends = np.searchsorted(own.term, np.arange(len(own.terms) + 1))

    def add(last: bool):
        def run(key: tuple, carried: pa.Table, met: pa.Table) -> pa.Table:
            bundle, group = (part.as_py() for part in key)
            both = pa.concat_tables([carried.select(["row", "doc_id"]), met.select(["row", "doc_id"])]).combine_chunks()
            doc_rows, first, place = np.unique(both["row"].to_numpy(), return_index=True, return_inverse=True)
            ids = both["doc_id"].take(pa.array(first))
            scores = np.zeros((len(doc_rows), BUNDLE), np.int64)
            sizes = pc.list_value_length(carried["items"]).to_numpy()
            scores[np.repeat(place[:len(carried)], sizes), pc.list_flatten(carried["items"]).to_numpy()] = pc.list_flatten(carried["scores"]).to_numpy()
            sizes = pc.list_value_length(met["terms"]).to_numpy()
            doc, length = np.repeat(place[len(carried):], sizes), np.repeat(met["length"].to_numpy(), sizes)
            terms, counts = (pc.list_flatten(met[c]).to_numpy().astype(np.int64) for c in ("terms", "counts"))
            worth = 1_000_000_000 * counts // (1000 * counts + 12 * (75 + 25 * length * n // total))
            by_term = np.argsort(terms, kind="stable")
            for some in np.split(by_term, np.flatnonzero(np.diff(terms[by_term])) + 1) if len(terms) else []:
                term = terms[some[0]]
                pairs = slice(ends[term], ends[term + 1])
                here = own.item[pairs] // BUNDLE == bundle
                scores[np.ix_(doc[some], own.item[pairs][here] % BUNDLE)] += np.outer(worth[some], weights[term] * own.repeats[pairs][here])
            if last:  # the group's best; each document's list holds the items for which it is one
                order = pc.fill_null(ids, -(1 << 63)).to_numpy()
                chosen = np.zeros(scores.shape, bool)
                for item in range(BUNDLE):
                    chosen[best(scores[:, item], order, k), item] = True
                scores *= chosen
            doc, item = np.nonzero(scores)
            sizes = np.bincount(doc, minlength=len(doc_rows))
            out = pa.table([pa.array(np.full(len(ids), bundle, np.int32)), pa.array(np.full(len(ids), group, np.int32)), pa.array(doc_rows), ids,
                            lists(item, sizes, pa.int32()), lists(scores[doc, item], sizes, pa.int64())], ["bundle", "group", "row", "doc_id", "items", "scores"])
            return out.filter(pa.array(sizes > 0))

        return run

    held = np.zeros((bundles, len(own.terms)), bool)
    held[own.item // BUNDLE, own.term] = True
    scored = spark.createDataFrame([], SCORES)
    for number in range(owners):
        known = postings(counted, groups, held & (owner == number))
        scored = scored.groupBy("bundle", "group").cogroup(known.groupBy("bundle", "group")).applyInArrow(add(number == owners - 1), SCORES)
    names = spark.createDataFrame(asked.select(["item_id"]).append_column("item", pa.array(np.arange(len(asked)))))
    each = scored.select("bundle", "doc_id", F.explode(F.arrays_zip("items", "scores")).alias("own"))
    each = each.select((F.col("bundle") * BUNDLE + F.col("own.items")).alias("item"), "doc_id", F.col("own.scores").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def item_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that come closest to each benchmark item."""
    return rank_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))

"""Exact search for the vectors with the largest inner products.

Vectors are rotated so that the first components carry most of their length, and
taken from long to short.  A partial product over those components plus the
Cauchy-Schwarz bound of the rest shows which vectors can't reach a query's best
scores; only the others are scored in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdplake.llm.common import settle, table
from cdplake.session import run_dir
from cdplake.sources.tables import stage

HEAD = 2000  # longest vectors, which give each query its first bound, and from which the rotation is fitted
QUERIES = 4000  # queries that one pass over the vectors answers
BATCH = 2048
ROUNDING = 1e-9  # more than doubles can be off, as a share of the product of two lengths


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id``, ``v`` (each component as a whole number) and ``norm``; without null, empty or unusable vectors."""
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return (vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", v.alias("v"))
            .withColumn("norm", F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))


def matrix(column: Iterable, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    out = np.zeros((len(column), width))
    for row, v in zip(out, column, strict=True):
        row[:len(v)] = v
    return out


def products(v: np.ndarray, q: np.ndarray, largest: float) -> list[int]:
    """Inner products as integers; ``largest`` bounds their magnitude."""
    if largest < 2.0**52:
        return (v @ q).astype(np.int64).tolist()
    whole = [int(x) for x in q]  # beyond that, doubles would round
    return [sum(int(x) * y for x, y in zip(row, whole, strict=True)) for row in v]


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, queries_per_pass: int = QUERIES) -> DataFrame:
    """For each query the ``k`` other vectors of highest inner product: ``query_id, rank, vec_id, score``.

    Both inputs hold ``vec_id``, ``v`` and ``norm``.  A query is never its own
    answer; ties go to the smaller id, and with fewer vectors all are returned.
    Scores are exact; one beyond 64 bits is given as the nearest number that fits.  A
    shorter vector counts as filled up with zeros.  Rows that repeat an id count as one
    vector.  Each pass writes its answers before the next begins, so the driver
    holds ``queries_per_pass`` queries at a time.
    """
    spark = vectors.sparkSession
    width = max(1, vectors.agg(F.max(F.size("v"))).first()[0] or 0)
    head = vectors.orderBy(F.desc("norm"), "vec_id").limit(HEAD).toPandas().drop_duplicates("vec_id")
    long, long_ids = matrix(head["v"], width), head["vec_id"].to_numpy()
    turn = np.linalg.svd(long, full_matrices=True)[2].T if len(long) else np.eye(width)
    first = max(1, width // 4)
    passes = max(1, -(-queries.count() // queries_per_pass))
    parts = []
    for part in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).dropDuplicates(["vec_id"]).toPandas()
        q, q_ids = matrix(asked["v"], width), asked["vec_id"].to_numpy()
        scores = q @ long.T
        scores[q_ids[:, None] == long_ids[None, :]] = -np.inf
        floor = np.sort(scores, axis=1)[:, -k] if len(long) > k else np.full(len(q), -np.inf)
        floor -= ROUNDING * np.linalg.norm(q, axis=1) * np.linalg.norm(long, axis=1).max(initial=0.0)
        shared = spark.sparkContext.broadcast((q, q_ids, floor, turn))  # at most queries_per_pass vectors

        def scan(batches: Iterable[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            q, q_ids, floor, turn = shared.value
            floor, turned, size = floor.copy(), q @ turn, np.linalg.norm(q, axis=1)
            rest = np.linalg.norm(turned[:, first:], axis=1)
            found: list[list[tuple]] = [[] for _ in q]
            for batch in batches:
                for at in range(0, len(batch), BATCH):
                    some = batch.iloc[at:at + BATCH]
                    norms = some["norm"].to_numpy()
                    margin = np.outer(size, ROUNDING * norms)
                    open_ = size * norms.max() * (1 + ROUNDING) >= floor  # a product never exceeds that of the lengths
                    if not open_.any():
                        continue  # nor do those of the vectors that follow, which are shorter
                    ids, v = some["vec_id"].to_numpy(), matrix(some["v"], width)
                    t = v @ turn
                    bound = turned[:, :first] @ t[:, :first].T + np.outer(rest, np.linalg.norm(t[:, first:], axis=1)) + margin
                    near = (bound >= floor[:, None]) & open_[:, None] & (q_ids[:, None] != ids[None, :])
                    for i in np.flatnonzero(near.any(axis=1)):
                        own = np.flatnonzero(near[i])
                        scores = products(v[own], q[i], size[i] * norms[own].max())
                        both = {*found[i], *((s, vec) for s, vec in zip(scores, ids[own].tolist(), strict=True) if s >= floor[i])}
                        found[i] = sorted(both, key=lambda x: (-x[0], x[1]))[:k]
                        if len(found[i]) == k:
                            least = float(found[i][-1][0])
                            floor[i] = max(floor[i], least - ROUNDING * abs(least))
            rows = [(q_ids[i], vec, min(max(score, -(1 << 63)), (1 << 63) - 1)) for i, own in enumerate(found) for score, vec in own]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

        answers = vectors.select("vec_id", "v", "norm").mapInPandas(scan, "query_id long, vec_id long, score long")
        parts.append(stage(answers, run_dir(spark, "products")))
        shared.destroy()
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest inner products of every hundredth embedding with all others."""
    vectors = whole_vectors(table(spark, data_dir, "embeddings"))
    by_length = settle(vectors.repartitionByRange(F.desc("norm"), "vec_id").sortWithinPartitions(F.desc("norm")))
    return top_products(by_length, by_length.where(F.col("vec_id") % 100 == 0))

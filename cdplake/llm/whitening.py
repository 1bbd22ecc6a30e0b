"""Whiten vectors: their leading components, uncorrelated and each of variance one.

Sums and covariances are added up where the vectors lie, so only matrices of the
vectors' own width reach the driver.  The components found there go back to all
tasks, which project their vectors on them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.arrays import matrices
from cdplake.llm.common import table
from cdplake.llm.eigen import leading

SCALE, SHIFT = 1024, 100_000  # a component c counts as the whole number floor(SCALE * c) + SHIFT
LEAST_SHARE = 1e-10  # directions with less of the variance are flat but for rounding


@dataclass
class Whitening:
    """What whitens a vector: number and sums of the fitted ones, and of each component its variance and unit direction."""

    count: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float  # variance of all dimensions together

    def apply(self, x: np.ndarray) -> np.ndarray:
        mean = np.array([s / self.count for s in self.sums])
        return (x - mean) @ self.directions / np.sqrt(self.variances)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors without null or non-finite entries.

    Entries of 2**52 or more go too, as their whole numbers would not fit.
    """
    return (vectors.where(F.col("embedding").isNotNull() & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < 2.0**52, F.lit(False))))
            .select("vec_id", "embedding"))


def whole(x: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * x).astype(np.int64) + SHIFT


def column_sums(x: np.ndarray) -> np.ndarray:
    """Number of rows and sums of the columns, as integers without bounds."""
    low = x & ((1 << 31) - 1)
    return np.append(len(x), (x >> 31).sum(axis=0).astype(object) * 2**31 + low.sum(axis=0).astype(object))


def summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """The entries of ``part``, an array for each block of vectors, added up over all blocks."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for _, x in matrices(batches, "embedding", width):
            total = part(x) + (total if len(total) else 0)
        values = [Decimal(v) for v in total] if kind != "double" else total
        form = pa.float64() if kind == "double" else pa.decimal128(38, 0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(values, form)], ["at", "total"])

    rows = vectors.mapInArrow(run, f"at int, total {kind}").groupBy("at").agg(F.sum("total").alias("total")).collect()
    return [r["total"] for r in sorted(rows)]


def covariance(vectors: DataFrame, width: int, turn: Callable[[np.ndarray], np.ndarray], count: int) -> np.ndarray:
    """Covariance over all vectors, each first turned into one of mean zero."""
    def part(x: np.ndarray) -> np.ndarray:
        centred = turn(x)
        return (centred.T @ centred).ravel()

    total = np.array(summed(vectors, width, part, "double"))
    side = int(len(total) ** 0.5)
    return total.reshape(side, side) / count


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """The leading components of all ``vectors``; fewer where the vectors vary in fewer directions, None without vectors.

    A shorter vector counts as filled up with zeros.
    """
    width = vectors.agg(F.max(F.size("embedding"))).first()[0]
    if width is None:
        return None
    # whole numbers are added as such, so that no order of tasks changes the sums
    count, *sums = map(int, summed(vectors, width, lambda x: column_sums(whole(x)), "decimal(38,0)"))
    mean = np.array([s / count for s in sums])
    spread = covariance(vectors, width, lambda x: whole(x) - mean, count) if width else np.zeros((0, 0))
    variances, directions = leading(spread, components)
    total = float(np.trace(spread))
    kept = variances > LEAST_SHARE * total
    return Whitening(count, sums, variances[kept], directions[:, kept], total)


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """``vec_id``, ``whitened`` (one entry for each component) and ``deviation`` of each vector.

    The deviation is the exact squared distance from the mean, both multiplied by the
    number of fitted vectors; it is null where it exceeds 64 bits.
    """
    width = len(fitted.sums)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array([s % 2**64 for s in fitted.sums], np.uint64).view(np.int64)
        for rows, x in matrices(batches, "embedding", width):
            x = whole(x)
            exact = ((fitted.count * x - sums) ** 2).sum(axis=1)  # right modulo 2**64
            rough = ((fitted.count * x.astype(float) - np.array(fitted.sums, float)) ** 2).sum(axis=1)
            z = fitted.apply(x)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(z) + 1, dtype=np.int32) * z.shape[1]), pa.array(z.ravel()))
            yield pa.RecordBatch.from_arrays([rows.column("vec_id"), lists, pa.array(exact, mask=rough >= 2.0**63)], ["vec_id", "whitened", "deviation"])

    return vectors.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, whitened array<double>, deviation long")


def whitened_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on its eight leading components, one row for each, with the share of the variance that it explains.

    ``identity_error`` tells how far the covariance of the result is from the identity.
    """
    vectors = usable(table(spark, data_dir, "embeddings"))
    fitted = fit(vectors)
    if fitted is None:
        fitted = Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    found = len(fitted.variances)
    error = float(np.abs(covariance(vectors, len(fitted.sums), lambda x: fitted.apply(whole(x)), fitted.count) - np.eye(found)).max()) if found else 0.0
    shares = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances]).cast("array<double>")
    return (whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))

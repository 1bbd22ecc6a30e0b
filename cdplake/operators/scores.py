"""Scores by rank over a whole table, without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def score_limits(df: DataFrame, column: str, scores: int = 5, parts: int = 200) -> list:
    """The least value of each score above 1, or None where no value reaches it.

    A value's score is ``1 + floor(scores * lower / all)``, where ``lower`` counts the
    rows with a lower value.  The distinct values are cut into ``parts`` ranges by
    approximate quantiles; each range is ranked by itself and the sizes of the ranges
    below are added, so the result is exact and equal values never take more than a row.
    """
    bounds = df.agg(F.percentile_approx(column, [i / parts for i in range(1, parts)], 10 * parts)).first()[0] or []
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < F.col(column))) if bounds else F.lit(0)
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).withColumn("part", part)
    sizes = dict(sorted(map(tuple, counts.groupBy("part").agg(F.sum("n")).collect())))  # at most one row for each range
    if not sizes:
        return [None] * (scores - 1)
    *below, total = accumulate(sizes.values(), initial=0)
    before = F.create_map(*[F.lit(x).cast("long") for pair in zip(sizes, below, strict=True) for x in pair])
    lower = F.sum("n").over(Window.partitionBy("part").orderBy(column)) - F.col("n") + F.element_at(before, F.col("part").cast("long"))
    ranked = counts.withColumn("lower", lower)
    return list(ranked.agg(*[F.min(F.when(F.col("lower") * scores >= total * s, F.col(column))).alias(f"s{s}") for s in range(1, scores)]).first())


def score(column: str, limits: list) -> Column:
    """The score of a value, from 1, by the limits above."""
    return sum(((F.col(column) >= F.lit(limit)).cast("int") for limit in limits if limit is not None), F.lit(1))

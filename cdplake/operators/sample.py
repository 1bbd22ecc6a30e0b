"""Exact selection of the n lowest-ranked rows without a global sort.

``orderBy(...).limit(n)`` funnels the n rows through one task when n is large.
Here the rank key's range is cut into buckets and only counts per bucket come
back to the driver; the bucket holding the n-th row is cut again until it is
small, and only that last bucket is sorted.  Every row below it is selected by
a plain filter, so the selection stays distributed whatever n is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdplake.functions.draws import draw
from cdplake.operators.merge import BROADCAST_BYTES, fits
from cdplake.operators.skew import balanced_join
from cdplake.session import run_dir
from cdplake.sources.tables import stage

BUCKETS = 4096
BOUNDARY_ROWS = 200_000


def lowest_n(df: DataFrame, key: str, n: int, tiebreak=None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df`` with the smallest ``key`` (an
    integral column), ties broken by ``tiebreak`` columns (default: all)."""
    stats = df.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
    total, low, high = stats[0], stats[1], stats[2]
    if n <= 0:
        return df.limit(0)
    if n >= total:
        return df
    need = n
    while True:
        width = max(1, -(-(high - low + 1) // BUCKETS))
        bucket = F.expr(f"(`{key}` - {low}L) div {width}L")
        counts = sorted(tuple(r) for r in df.where(F.col(key).between(low, high))
                        .groupBy(bucket.alias("b")).count().collect())
        before = 0
        for b, c in counts:
            if before + c >= need:
                break
            before += c
        need -= before
        low, high = low + b * width, min(high, low + (b + 1) * width - 1)
        if c <= BOUNDARY_ROWS or low == high:
            break
    order = [F.col(key)] + [F.col(c) for c in (tiebreak or df.columns)]
    boundary = df.where(F.col(key).between(low, high))
    if c <= BOUNDARY_ROWS:
        edge = boundary.orderBy(*order).limit(need)
    else:
        # one key value holds more rows than one task should sort
        edge = lowest_in_group(boundary, need, tiebreak or df.columns)
    return df.where(F.col(key) < F.lit(low)).unionByName(edge)


def lowest_in_group(group: DataFrame, n: int, order_cols) -> DataFrame:
    """The first ``n`` rows of ``group`` by ``order_cols``, without one task that holds them all.

    Copies of a row are counted, not moved.  The distinct rows are cut into ranges
    of the order and staged with their range's number; all ranges before the n-th
    row are taken whole, and only the range that holds it is counted through.
    """
    spark = group.sparkSession
    distinct = group.groupBy(*group.columns).agg(F.count(F.lit(1)).alias("__n"))
    ranged = distinct.repartitionByRange(*order_cols).withColumn("__range", F.spark_partition_id())
    staged = stage(ranged, run_dir(spark, "sample-boundary"))
    before = 0
    for number, rows in sorted(tuple(r) for r in staged.groupBy("__range").agg(F.sum("__n")).collect()):
        if before + rows >= n:
            break
        before += rows
    others = [c for c in group.columns if c not in order_cols]
    earlier = F.sum("__n").over(Window.orderBy(*order_cols, *others).rowsBetween(Window.unboundedPreceding, -1))
    last = (staged.where(F.col("__range") == number)
            .withColumn("__n", F.least(F.col("__n"), F.lit(n - before) - F.coalesce(earlier, F.lit(0)))))
    taken = staged.where(F.col("__range") < number).unionByName(last).where(F.col("__n") > 0)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n")))).select(group.columns)


def sample_exact(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows at random, without replacement, repeatable for
    ``seed`` whatever the partitioning.

    The choice is made on 128-bit hashes of the rows' content and the number of
    their copies, so that every copy has its own chance.  Whole rows are read only
    at the end; they stay where they are while the chosen hashes fit into a broadcast.
    """
    # a null leaves a hash as it is, so which columns are filled is hashed too
    filled = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in df.columns])
    marks = {"__a": F.xxhash64(F.lit(seed), filled, *df.columns), "__b": F.xxhash64(filled, F.lit(seed), *df.columns)}
    spark = df.sparkSession
    root = run_dir(spark, "sample")
    copies = df.select(*[c.alias(name) for name, c in marks.items()]).groupBy("__a", "__b").agg(F.count(F.lit(1)).alias("__held"))
    each = stage(copies, f"{root}/copies").withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__held"))))
    ranked = each.withColumn("__rank", F.xxhash64("__a", "__b", "__copy").bitwiseAND(F.lit(0x3FFFFFFFFFFFFFFF)))
    chosen = stage(lowest_n(ranked, "__rank", n, ["__a", "__b", "__copy"]).groupBy(F.col("__a").alias("__a2"), F.col("__b").alias("__b2"))
                   .agg(F.count(F.lit(1)).alias("__taken"), F.first("__held").alias("__held")), f"{root}/chosen")

    def rows_of(some: DataFrame) -> DataFrame:
        marked = df.withColumns(marks)
        if fits(some, BROADCAST_BYTES):
            return marked.join(F.broadcast(some), (F.col("__a") == F.col("__a2")) & (F.col("__b") == F.col("__b2")))
        return balanced_join(marked, some, ["__a", "__b"], ["__a2", "__b2"], "inner")

    whole = rows_of(chosen.where("__taken = __held")).select(df.columns)
    partly = chosen.where("__taken < __held")
    if partly.isEmpty():
        return whole
    # copies are alike: one stands for all, as often as it was chosen
    one = rows_of(partly).groupBy("__a", "__b").agg(F.first(F.struct(*df.columns)).alias("__row"), F.first("__taken").alias("__taken"))
    return whole.unionByName(one.select("__row", F.explode(F.sequence(F.lit(1), F.col("__taken")))).select("__row.*"))


def hash_rank(seed: int, name: str, c: Column) -> Column:
    """A seeded pseudo-random rank for the value of ``c``."""
    return draw(seed, name, c)

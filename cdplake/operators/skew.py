"""Joins that stay balanced when one key holds a large share of the rows.

A hash-partitioned join sends every row of a key to one task, so a key holding
a third of the rows makes one task do a third of the work.  ``hot_keys`` finds
the keys that hold more rows than an average shuffle partition, with a partial
aggregate over the key column alone.  ``balanced_join`` spreads the rows of
those keys over many tasks and gives each task a copy of their matches; the
remaining rows go through a plain join.  Results equal the plain join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, keys, min_rows: int | None = None, partitions: int | None = None) -> list[tuple]:
    """Key values holding more than ``min_rows`` rows, by default more than an
    average one of ``partitions`` shuffle partitions, most rows first.

    Fewer than ``partitions`` keys can exceed that average, so the list that
    reaches the driver is short whatever the size of ``df``.
    """
    partitions = partitions or shuffle_partitions(df)
    min_rows = df.count() / partitions if min_rows is None else min_rows
    counts = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    top = counts.where(F.col("__n") > F.lit(min_rows)).orderBy(F.col("__n").desc()).limit(partitions)
    return [tuple(r[:len(keys)]) for r in top.collect()]


def key_in(keys, values) -> F.Column:
    """True when the row's key equals one of ``values`` (tuples of non-null parts)."""
    if len(keys) == 1:
        return F.col(keys[0]).isin([v[0] for v in values])
    return reduce(lambda a, b: a | b,
                  [reduce(lambda a, b: a & b, [F.col(k) == F.lit(x) for k, x in zip(keys, v)]) for v in values])


def balanced_join(left: DataFrame, right: DataFrame, left_keys, right_keys, how: str = "left",
                  min_rows: int | None = None, hot: list[tuple] | None = None,
                  null_safe: bool = False) -> DataFrame:
    """``left.join(right, left_keys == right_keys, how)`` for how in inner, left,
    left_semi and left_anti, with the rows of hot left keys spread over all tasks.
    With ``null_safe`` a null key part matches null."""
    hot = hot_keys(left, left_keys, min_rows) if hot is None else hot

    def joined(l, r, *more):
        same = [l[a].eqNullSafe(r[b]) if null_safe else l[a] == r[b] for a, b in zip(left_keys, right_keys)]
        return l.join(r, reduce(lambda x, y: x & y, [*same, *more]), how)

    if not hot:
        return joined(left, right)
    is_hot = key_in(left_keys, hot)
    cold = joined(left.where(F.coalesce(~is_hot, F.lit(True))), right)
    # A row's share follows from its input partition, so that a task run again sends it to the same place.
    shares = shuffle_partitions(left)
    spread = left.where(is_hot).withColumn("__share", F.spark_partition_id() % shares)
    copies = right.where(key_in(right_keys, hot)).withColumn("__copy", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    warm = joined(spread, copies, spread["__share"] == copies["__copy"]).drop("__share", "__copy")
    return cold.unionByName(warm)

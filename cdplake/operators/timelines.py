"""What came before: running maxima along each profile's events, without one task per profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000  # microseconds


def with_greatest_before(rows: DataFrame, value: str, name: str, key: str = "_profile_id", at: str = "at") -> DataFrame:
    """Attach as ``name`` the greatest ``value`` among the rows of the same ``key`` with a lower ``at``.

    ``at`` counts microseconds and ``key`` is never null.  Time is cut into days: a
    window sorts the rows of one key and day, and what earlier days hold comes from one
    row for each day, so the events of a busy profile spread over many tasks.
    """
    cut = rows.withColumn("_day", F.floor(F.col(at) / DAY))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = cut.groupBy(key, "_day").agg(F.max(value).alias("_most")).select(key, "_day", F.max("_most").over(earlier).alias("_earlier"))
    same_day = Window.partitionBy(key, "_day").orderBy(at).rangeBetween(Window.unboundedPreceding, -1)
    return (cut.join(days, [key, "_day"]).withColumn(name, F.greatest(F.max(value).over(same_day), F.col("_earlier")))
            .drop("_day", "_earlier"))

"""Wide-column cells for a key-value store's bulk loader.

A cell is (row key, family, qualifier, value), all bytes.  Bulk loaders want
files that are each sorted by row key and do not overlap, so the export range-
partitions by row key (Spark samples the key distribution to pick the bounds)
and sorts within each partition: a distributed sort with no single-task step.
A row key never spans two files, as a region of the store never splits a row.
Binary columns sort as unsigned bytes, the loader's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import to_bytes


def cells(df: DataFrame, row_key: Column, family: str, qualifier: Column, value: Column, *more: Column) -> DataFrame:
    """Rows of ``df`` as cells, after the columns ``more``; text parts become UTF-8 bytes."""
    return df.select(*more, to_bytes(row_key).alias("row_key"), to_bytes(F.lit(family)).alias("family"),
                     to_bytes(qualifier).alias("qualifier"), to_bytes(value).alias("value"))


def write_cells(spark: SparkSession, cell_df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write cells range-partitioned and sorted by row key; return them read back."""
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (cell_df.repartitionByRange(n, "row_key")
     .sortWithinPartitions("row_key", "family", "qualifier")
     .write.mode("overwrite").parquet(path))
    return spark.read.schema(cell_df.schema).parquet(path)

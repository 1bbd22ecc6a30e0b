"""Record lineage of rows read from a loaded table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdplake.functions.columns import partition_path, record_key
from cdplake.schemas import TableSpec


def with_lineage(df: DataFrame, spec: TableSpec, commit_time: str) -> DataFrame:
    """Record lineage of rows read from a loaded table: commit time, record key,
    partition path and the data file that holds the row."""
    return df.select(F.lit(commit_time).alias("_commit_time"), record_key(spec.keys).alias("_record_key"),
                     partition_path(spec.partition_by).alias("_partition_path"),
                     F.col("_metadata.file_name").alias("_file_name"), *spec.columns)

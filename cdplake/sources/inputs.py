"""Reading the stored inputs with their declared schemas (never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdplake.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read dataset ``name`` (e.g. ``profile_base``) from ``data_dir`` with its declared schema."""
    schema = INPUT_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet").select(schema.fieldNames())


def register_inputs(spark: SparkSession, data_dir: str, names=None) -> list[str]:
    """Expose the stored inputs to SQL as temporary views under their own names."""
    names = list(names or INPUT_SCHEMAS)
    for n in names:
        read_input(spark, data_dir, n).createOrReplaceTempView(n)
    return names

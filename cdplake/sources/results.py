"""The shared result table: every report run appends its rows, in six text
slots, under the folder of its task id (a copy-on-write table partitioned by
``task_id``; a run never touches another task's folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.schemas import RESULT_SPEC


def save_result(spark: SparkSession, stamped: DataFrame, root: str, task_id: str) -> DataFrame:
    """Append ``stamped`` (the six slots, run time and task id) to the result table
    at ``root`` and return the rows of the task's folder."""
    base = f"{root.rstrip('/')}/base"
    stamped.select(RESULT_SPEC.columns).write.partitionBy("task_id").mode("append").parquet(base)
    return read_task(spark, root, task_id)


def read_task(spark: SparkSession, root: str, task_id: str) -> DataFrame:
    """Rows of one task's folder, read with the declared schema."""
    base = f"{root.rstrip('/')}/base"
    return (spark.read.schema(RESULT_SPEC.schema).parquet(base).where(F.col("task_id") == F.lit(task_id))
            .select(RESULT_SPEC.columns))

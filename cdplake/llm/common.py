"""Column helpers that the corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.session import scratch_root

# a word of a lower-cased text: a run of ASCII letters, digits and anything beyond ASCII;
# listing what belongs to it matches many times faster than excluding the rest
WORD = "[a-z0-9\u0080-\U0010ffff]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored input table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other letter as it is."""
    # lower() has a fast path for plain ASCII, where both mean the same
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The lower-cased words of a text; a null text has none."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def document_key() -> Column:
    """What tells documents apart: id and text, so that a null or repeated id does no harm."""
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def settle(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and go on from there."""
    scratch_root(df.sparkSession)
    return df.checkpoint()

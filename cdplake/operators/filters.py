"""Row filters and per-batch edits used by the feeds and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdplake.functions.columns import blank, bump_version as _bump, integer_id

# Lineage columns a table format attaches to stored rows; removed before a row is
# rewritten or published.
LINEAGE_COLUMNS = ("_commit_time", "_commit_seqno", "_record_key", "_partition_path", "_file_name",
                   "_commit", "_seq")


def key_range(df: DataFrame, column: str, low: int, high: int) -> DataFrame:
    """Rows whose id, read as an integer, lies strictly between ``low`` and ``high``.

    Text that is not an integer never matches and never raises.
    """
    k = integer_id(column)
    return df.where((k > F.lit(low)) & (k < F.lit(high)))


def slice_number(column: str, width: int, slices: int) -> Column:
    """Slice ``i`` in 1..slices with ``i*width < id < (i+1)*width`` (exclusive), else null.

    One scan assigns every slice, instead of one filtered scan per slice.
    """
    k = integer_id(column)
    i = F.call_function("div", k, F.lit(width))  # whole numbers, as doubles would round long ids
    ok = k.isNotNull() & (k % F.lit(width) != 0) & (i >= 1) & (i <= slices)
    return F.when(ok, i.cast("int"))


def with_traits(tags: DataFrame, trait_ids) -> DataFrame:
    """Tag rows of the given traits (exact text), pruned to their partition folders."""
    ids = [trait_ids] if isinstance(trait_ids, str) else list(trait_ids)
    return tags.where(F.col("_trait_id").isin(ids))


def non_blank(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value is neither null nor empty (not trimmed)."""
    return df.where(~blank(column))


def time_range(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows with ``start <= column <= end`` (both ends inclusive; nulls excluded)."""
    return df.where(F.col(column).between(F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")))


def set_columns(df: DataFrame, values: dict) -> DataFrame:
    """Overwrite columns with one constant each, keeping the other columns and their order."""
    return df.withColumns({k: (v if isinstance(v, Column) else F.lit(v)).cast(df.schema[k].dataType)
                           for k, v in values.items()})


def bump_version(df: DataFrame, column: str = "_date_created", hours: int = 2) -> DataFrame:
    """Move the version forward so that the edited row wins its upsert."""
    return df.withColumn(column, _bump(column, hours))


def drop_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in LINEAGE_COLUMNS if c in df.columns])


def row_count(df: DataFrame) -> int:
    """Size of a batch before it is written."""
    return df.count()

"""Column-level building blocks.  All are built-in Spark expressions, so they
stay inside whole-stage code generation and never leave the JVM."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdplake.schemas import CUSTOM_COLUMNS, PROFILE_FIXED

# ISO-8601 with all six fractional digits and a zone offset ('Z' for UTC), so a
# timestamp written as JSON decodes to the same microsecond.
JSON_TIMESTAMP_WRITE = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JSON_TIMESTAMP_READ = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"

REPORT_TZ = "Asia/Shanghai"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day(ts: str | Column, tz: str = REPORT_TZ) -> Column:
    """Calendar date (``yyyy-MM-dd`` text) of an instant in time zone ``tz``.

    ``convert_timezone`` turns the instant into the wall-clock time of ``tz``
    whatever the session time zone is, so the day never shifts twice.
    """
    return F.convert_timezone(None, F.lit(tz), col(ts)).cast("date").cast("string")


def local_month(ts: str | Column, tz: str = "UTC") -> Column:
    """Calendar month (``yyyy-MM`` text) of an instant in time zone ``tz``."""
    return F.date_format(F.convert_timezone(None, F.lit(tz), col(ts)), "yyyy-MM")


def blank(c: str | Column) -> Column:
    """Null or empty text (not trimmed)."""
    c = col(c)
    return c.isNull() | (c.cast("string") == "")


def all_blank(cols) -> Column:
    return reduce(lambda a, b: a & b, [blank(c) for c in cols])


def null_safe_match(left: DataFrame, right: DataFrame, pairs) -> Column:
    """Join condition where null matches null, for (left column, right column) pairs."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


def custom_attributes() -> Column:
    """Non-null custom attributes as (name, value) pairs in slot order, numbers as text."""
    def pair_or_none(name):
        pair = F.struct(F.lit(name).alias("name"), F.col(name).cast("string").alias("value"))
        return F.array_repeat(pair, F.col(name).isNotNull().cast("int"))
    # compiled with the rest of the row, which a filter with a lambda is not
    return F.flatten(F.array(*[pair_or_none(n) for n, _ in CUSTOM_COLUMNS]))


def profile_view(df: DataFrame, *extra: str) -> DataFrame:
    """The 14 fixed profile columns plus ``custom`` (and any ``extra`` columns)."""
    return df.select(*[n for n, _ in PROFILE_FIXED], custom_attributes().alias("custom"), *extra)


def record_key(keys) -> Column:
    """Record key text: the bare value for one key, ``k1:v1,k2:v2`` for several;
    a null part is written ``__null__`` and an empty one ``__empty__``."""
    def part(k):
        v = F.col(k).cast("string")
        return F.when(v.isNull(), F.lit("__null__")).when(v == "", F.lit("__empty__")).otherwise(v)
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.concat_ws(",", *[F.concat(F.lit(f"{k}:"), part(k)) for k in keys])


def partition_path(partition_by) -> Column:
    """``col=value`` folder path of a row, or ``""`` for an unpartitioned table."""
    if not partition_by:
        return F.lit("")
    return F.concat_ws("/", *[F.concat(F.lit(f"{p}="), F.col(p).cast("string")) for p in partition_by])


def bump_version(c: str | Column, hours: int = 2) -> Column:
    """Move a version forward so that the change wins (microseconds are kept)."""
    return col(c) + F.make_dt_interval(hours=F.lit(hours))


def to_bytes(c: str | Column) -> Column:
    """UTF-8 bytes of a text column."""
    return F.encode(col(c).cast("string"), "UTF-8")


def encode_row(columns) -> Column:
    """One JSON object per row: every non-null column by its name, timestamps
    with microseconds and a zone offset, numbers as JSON numbers."""
    return F.to_json(F.struct(*[col(c) for c in columns]),
                     {"timestampFormat": JSON_TIMESTAMP_WRITE, "ignoreNullFields": "true", "timeZone": "UTC"})


def integer_id(c: str | Column) -> Column:
    """A text id read as a whole number; text that is not an integer (signs other than
    a leading minus, spaces, decimals, exponents, overflow) gives null, never an error."""
    c = col(c)
    text = c.cast("string")
    return F.when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("long"))

"""Seeded, repeatable random draws for data generation.

A draw is a pure function of (seed, name, row index): the first 60 bits of
``md5("seed:name:index")``.  Rows therefore do not depend on how the work is
split into partitions, and any SQL engine with ``md5`` can reproduce them.
Columns that must share one draw use the same name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generated timestamps: whole seconds from 2023-12-31 16:00:00 UTC over a 730-day span.
SPAN_START_SECONDS = 1704038400
SPAN_SECONDS = 63072000

EMAIL_DOMAIN = "email.com"


def _hex(seed: int, name: str, i: Column) -> Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), i.cast("string")))


def draw(seed: int, name: str, i: Column) -> Column:
    """A non-negative 60-bit integer drawn for row ``i``."""
    return F.conv(F.substring(_hex(seed, name, i), 1, 15), 16, 10).cast("long")


def below(seed: int, name: str, i: Column, n: int) -> Column:
    """Uniform integer in 0..n-1."""
    return (draw(seed, name, i) % F.lit(n)).cast("int")


def pick(seed: int, name: str, i: Column, values: list[str]) -> Column:
    """Uniform choice from ``values``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), below(seed, name, i, len(values)) + 1)


def uuid_text(seed: int, name: str, i: Column) -> Column:
    """A lowercase 36-character UUID-shaped token."""
    h = _hex(seed, name, i)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def timestamp_in_span(seed: int, name: str, i: Column) -> Column:
    """Uniform whole second in the generated data span."""
    return F.timestamp_seconds(F.lit(SPAN_START_SECONDS) + draw(seed, name, i) % F.lit(SPAN_SECONDS))

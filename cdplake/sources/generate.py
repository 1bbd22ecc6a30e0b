"""Repeatable synthetic rows for load and upsert jobs.

``generate`` fills every column of a schema by a rule chosen from the column's
name, with ``spark.range`` (or any frame of row indexes) as the source, so the
rows are built inside Spark's tasks as column expressions and the result does
not depend on how the range is split.  Each row draws one UUID, one timestamp
and one channel, which all of its columns share.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdplake.functions import draws as D
from cdplake.functions.columns import local_month
from cdplake.schemas import EVENT, IDENTITY, PROFILE, TAG

UUID_COLUMNS = {"_last_updated_batch_id", "_img", "_last_updater_id", "_value"}
TIME_COLUMNS = {"_date_created", "_last_updated", "_birthday", "_order_date", "_value_date"}
CHANNEL_COLUMNS = {"_import_method", "_create_from"}
NAME_COLUMNS = {"_name", "_creator_id"}
CUSTOM = re.compile(r"(attr|str|num)\d+")

# Ids above these thresholds map to one profile per 3 and per 10 rows, so high
# event ids give several events per profile.
PROFILE_THRESHOLDS = (100_000_000, 300_000_000)


def profile_for(i: Column, low: int = PROFILE_THRESHOLDS[0], high: int = PROFILE_THRESHOLDS[1]) -> Column:
    """Profile id text for row index ``i``: ``i div 10`` above ``high``, ``i div 3`` above ``low``, else ``i``."""
    return (F.when(i > F.lit(high), F.floor(i / 10)).when(i > F.lit(low), F.floor(i / 3)).otherwise(i)
            .cast("long").cast("string"))


def shared_draws(i: Column, seed: int, channels: Sequence[str]) -> dict[str, Column]:
    """The UUID, channel and timestamp that the columns of row ``i`` share."""
    return {"__uuid": D.uuid_text(seed, "uuid", i), "__channel": D.pick(seed, "channel", i, channels),
            "__time": D.timestamp_in_span(seed, "ts", i)}


def column_rule(name: str, i: Column, seed: int, *, trait_id: str = "", event_type: str = "",
                identity_type: str = "", domain: str = D.EMAIL_DOMAIN, event_types: Sequence[str] = ("event",),
                brands: Sequence[str] = ("brand",), thresholds: tuple[int, int] = PROFILE_THRESHOLDS) -> Column:
    """The generated value of column ``name`` for row index ``i``, on rows that hold their ``shared_draws``.

    Event types and brand texts are picked from the given lists."""
    u, h, t = F.col("__uuid"), F.col("__channel"), F.col("__time")
    if name == "_id":
        return i.cast("string")
    if name == "_external_id":
        return i.cast("long")
    if name == "_profile_id":
        return profile_for(i, *thresholds)
    if name in UUID_COLUMNS:
        return u
    if name in TIME_COLUMNS:
        return t
    if name in CHANNEL_COLUMNS:
        return h
    if name == "_type":
        return F.lit(identity_type) if identity_type else h
    if name == "_event_type":
        return F.lit(event_type) if event_type else D.pick(seed, "event_type", i, event_types)
    if name == "_gender":
        return F.lit("0")
    if name in NAME_COLUMNS:
        return F.substring(u, 1, 6)
    if name == "_email":
        return F.concat(F.substring(u, 1, 6), F.lit("@" + domain))
    if name == "partition":
        return local_month(t, "UTC")
    if name == "_trait_id":
        return F.lit(trait_id)
    if name == "_value_num":
        return D.below(seed, "value_num", i, 10)
    if name == "_value_text":
        return D.pick(seed, "value_text", i, brands)
    m = CUSTOM.fullmatch(name)
    if m:
        # numN is a 32-bit column: an index beyond its range leaves it null
        return i.try_cast("int") if m.group(1) == "num" else F.concat(F.lit(m.group(1)), i.cast("string"))
    return F.concat(F.lit("unknown-"), i.cast("string"))


def generate_from(indexes: DataFrame, schema: T.StructType, seed: int, index: str = "id",
                  keep: tuple[str, ...] = (), channels: Sequence[str] = ("channel",), **rules) -> DataFrame:
    """One generated row per row of ``indexes`` (its ``index`` column is the row
    index); columns named in ``keep`` take their value from ``indexes`` instead."""
    i = F.col(index)
    return indexes.withColumns(shared_draws(i, seed, channels)).select(*[(F.col(f.name) if f.name in keep else column_rule(f.name, i, seed, **rules))
                            .cast(f.dataType).alias(f.name) for f in schema.fields])


def generate(spark: SparkSession, schema: T.StructType, start: int, end: int, step: int = 1, seed: int = 0,
             num_partitions: int | None = None, **rules) -> DataFrame:
    """Rows for indexes ``start, start+step, ...`` below ``end``."""
    return generate_from(spark.range(start, end, step, num_partitions), schema, seed, **rules)


def generate_profiles(spark: SparkSession, start: int, end: int, step: int = 1, seed: int = 0,
                      domain: str = D.EMAIL_DOMAIN, schema: T.StructType = PROFILE, **rules) -> DataFrame:
    return generate(spark, schema, start, end, step, seed, domain=domain, **rules)


def generate_events(spark: SparkSession, n: int, seed: int = 0, event_type: str = "",
                    schema: T.StructType = EVENT, **rules) -> DataFrame:
    return generate(spark, schema, 0, n, 1, seed, event_type=event_type, **rules)


def generate_identities(spark: SparkSession, n: int, seed: int = 0, identity_type: str = "",
                        schema: T.StructType = IDENTITY, **rules) -> DataFrame:
    return generate(spark, schema, 0, n, 1, seed, identity_type=identity_type, **rules)


def generate_tags(spark: SparkSession, n: int, trait_id: str, seed: int = 0, schema: T.StructType = TAG,
                  **rules) -> DataFrame:
    return generate(spark, schema, 0, n, 1, seed, trait_id=trait_id, **rules)

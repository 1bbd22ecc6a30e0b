"""Change messages: encoding rows as JSON, decoding and quarantining them, and
directory topics that stand in for a message broker.

A message carries one whole row of its topic's entity as a JSON object (UTF-8);
null fields are left out and timestamps keep their microseconds.  A *directory
topic* is a folder of Parquet files in the broker's record layout (topic,
partition, offset, timestamp, key, value), so batch jobs, file streams and a
Kafka source all hand the same ``value`` column to the same decoder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdplake.functions.columns import all_blank, blank
from cdplake.schemas import MESSAGE, TOPICS, TableSpec
from cdplake.sources.tables import exists

CORRUPT = "__corrupt"
REASONS = ("null", "encoding", "syntax", "type", "key")
# Topic partitions a published feed is spread over by message key.
DEFAULT_PARTITIONS = 6
# Messages in one file of a published feed; a stream takes ten files at a time.
MAX_PER_FILE = 10_000


def message_text(value: str | Column = "value") -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("string")


def parse_row(text: Column, spec: TableSpec) -> Column:
    """JSON text to a struct of the entity's columns plus a corrupt-record field.

    Unknown fields are ignored and missing fields are null; a field whose value
    does not fit its column's type fills the corrupt-record field.  Timestamp
    fields are kept as text here and typed by ``typed_field``, so that only
    ISO-8601 text (with microseconds and a zone offset) counts as a timestamp,
    never a bare number.
    """
    fields = [T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType, True)
              for f in spec.schema.fields]
    schema = T.StructType(fields + [T.StructField(CORRUPT, T.StringType(), True)])
    return F.from_json(text, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "allowSingleQuotes": "false"})


# a whole instant: date, time to the second or finer, and a zone
INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:?\d\d)\z"


def typed_field(parsed: Column, field: T.StructField) -> Column:
    """One decoded column with its declared type."""
    v = parsed[field.name]
    return F.when(v.rlike(INSTANT), v.try_cast("timestamp")) if isinstance(field.dataType, T.TimestampType) else v


def one_object(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT"), F.lit(False)) & (
        F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))), F.lit(0)) == 1)


def nested_text(text: Column, parsed: Column, spec: TableSpec) -> Column:
    """Whether a text field holds an object or an array instead of text."""
    names = [f.name for f in spec.schema.fields if isinstance(f.dataType, T.StringType)]
    like = F.lit(False)
    for name in names:
        like = like | F.coalesce(parsed[name].rlike(r"^[{\[]"), F.lit(False))
    # only such values need a look at the types as written
    return F.when(like, F.schema_of_variant(F.try_parse_json(text)).rlike(rf"(OBJECT<|, )`?({'|'.join(names)})`?: (OBJECT|ARRAY)<")).otherwise(False)


def bad_field_type(parsed: Column, spec: TableSpec) -> Column:
    """A field of the wrong type: the parser's corrupt-record flag, or a timestamp text that does not parse."""
    bad = parsed[CORRUPT].isNotNull()
    for f in spec.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            bad = bad | (parsed[f.name].isNotNull() & typed_field(parsed, f).isNull())
    return bad


def reject_reason(value: Column, parsed: Column, spec: TableSpec) -> Column:
    """Why a message cannot become a row, or null when it can.  The first that
    applies of: null/empty, not UTF-8, not one JSON object, a field of the wrong
    type, a key entirely blank (or a required partition value blank)."""
    text = value.cast("string")
    bad_key = all_blank([parsed[k] for k in spec.keys])
    for c in spec.required:
        bad_key = bad_key | blank(parsed[c])
    # the row parser stops after the first object, so the whole text is looked at too
    syntax = parsed.isNull() | ~one_object(text)
    return (F.when(value.isNull() | (F.length(value) == 0), F.lit("null"))
            .when(~F.call_function("is_valid_utf8", text), F.lit("encoding"))
            .when(syntax, F.lit("syntax"))
            .when(bad_field_type(parsed, spec) | nested_text(text, parsed, spec), F.lit("type"))
            .when(bad_key, F.lit("key")))


def _parsed_once(parsed: Column) -> Column:
    """Hold a parsed struct in a generator's output so that filters on values
    derived from it are not pushed below it (which would parse the text again
    for every reference)."""
    return F.explode(F.array(parsed))


def decode(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Decode messages of one entity: the message position (``msg_topic``,
    ``msg_partition``, ``msg_offset``), ``reason`` (null when the message decodes)
    and the entity's columns.  Each message is parsed once."""
    parsed = messages.select(F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
                             F.col("offset").alias("msg_offset"), "value",
                             _parsed_once(parse_row(message_text(), spec)).alias("__row"))
    reason = reject_reason(F.col("value"), F.col("__row"), spec)
    return parsed.select("msg_topic", "msg_partition", "msg_offset", reason.alias("reason"),
                         *[typed_field(F.col("__row"), f).alias(f.name) for f in spec.schema.fields])


def rejects(decoded: DataFrame) -> DataFrame:
    """Positions and reasons of the messages that did not decode."""
    return decoded.where(F.col("reason").isNotNull()).select(
        F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"), "reason")


def decoded_changes(decoded: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of the messages that decode, ordered for an upsert: a later offset
    within a topic partition is a later commit (stored rows are commit 0)."""
    d = decoded.where(F.col("reason").isNull())
    return d.select(*spec.columns, (F.col("msg_offset") + 1).alias("_commit"),
                    F.col("msg_partition").cast("long").alias("_seq"))


def topic_messages(messages: DataFrame, topic: str) -> DataFrame:
    return messages.where(F.col("topic") == F.lit(topic))


def quarantine(messages: DataFrame) -> DataFrame:
    """Every message that cannot become a row of its topic's entity, with the reason.

    One scan of the log: each message is parsed only with its own topic's schema.
    """
    topic = F.col("topic")
    parsed = F.struct(*[F.when(topic == F.lit(t), parse_row(message_text(), spec)).alias(f"p{i}")
                        for i, (t, spec) in enumerate(TOPICS.items())])
    rows = messages.select("topic", "partition", "offset", "value", _parsed_once(parsed).alias("__p"))
    reason = F.lit(None).cast("string")
    for i, (t, spec) in enumerate(TOPICS.items()):
        reason = F.when(topic == F.lit(t), reject_reason(F.col("value"), F.col("__p")[f"p{i}"], spec)).otherwise(reason)
    out = rows.select("topic", "partition", "offset", reason.alias("reason"))
    return out.where(F.col("topic").isin(list(TOPICS)) & F.col("reason").isNotNull())


# ----------------------------------------------------------------------------- publishing
def publish(spark: SparkSession, messages: DataFrame, topic_dir: str, topic: str,
            partitions: int = DEFAULT_PARTITIONS, max_per_file: int = MAX_PER_FILE) -> None:
    """Append ``messages`` (``key``, ``value`` text) to a directory topic, in files of at most ``max_per_file``.

    A message goes to topic partition ``hash(key) mod partitions`` (all versions
    of one key share a partition; unkeyed messages spread by value).  Offsets
    continue after the topic's current end and rise in production order within
    every partition; like a compacted log they need not be contiguous.
    """
    start = 0
    if exists(spark, topic_dir):
        last = spark.read.schema(MESSAGE).parquet(topic_dir).where(F.col("topic") == F.lit(topic)) \
            .agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    route = F.coalesce(F.col("key"), F.col("value"))
    out = messages.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.xxhash64(route), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(start) + F.monotonically_increasing_id()).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.encode(F.col("key"), "UTF-8").alias("key"),
        F.encode(F.col("value"), "UTF-8").alias("value"))
    out.write.mode("append").option("maxRecordsPerFile", max_per_file).parquet(topic_dir)


def publish_kafka(messages: DataFrame, kafka_options: dict, topic: str) -> None:
    """Send ``messages`` (``key``, ``value`` text) to a Kafka topic; needs Spark's Kafka connector."""
    (messages.select(F.encode(F.col("key"), "UTF-8").alias("key"), F.encode(F.col("value"), "UTF-8").alias("value"))
     .write.format("kafka").options(**kafka_options).option("topic", topic).save())


def mirror_log(messages: DataFrame, topic_dir: str, max_per_file: int) -> None:
    """Copy records of a message log into a directory topic, keeping their
    partitions and offsets, in files of at most ``max_per_file`` records (so a
    stream that takes n files per trigger takes at most n * max_per_file)."""
    (messages.select(MESSAGE.fieldNames()).repartitionByRange("topic", "partition", "offset")
     .sortWithinPartitions("topic", "partition", "offset")
     .write.mode("append").option("maxRecordsPerFile", max_per_file).parquet(topic_dir))


"""Entity schemas and table specifications.

Every entity is a keyed, versioned table: a row's identity is its key columns
plus its partition columns, and ``_date_created`` is the row's version (the
newest version of an identity wins an upsert).  Schemas are declared here once
and every read uses them, so nothing is ever inferred: partition values such as
the trait ids ``"0042"`` or ``"1e10"`` stay text.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


# Profile attributes that hold custom values: attrN, strN, numN for N = 1..30.
CUSTOM_SLOTS = 30
CUSTOM_COLUMNS: list[tuple[str, T.DataType]] = [
    c for n in range(1, CUSTOM_SLOTS + 1) for c in ((f"attr{n}", S), (f"str{n}", S), (f"num{n}", I))
]

PROFILE_FIXED: list[tuple[str, T.DataType]] = [
    ("_id", S), ("_last_updated_batch_id", S), ("_email", S), ("_name", S), ("_img", S),
    ("_last_updater_id", S), ("_import_method", S), ("_create_from", S), ("_creator_id", S),
    ("_mobile", S), ("_gender", S), ("_date_created", TS), ("_last_updated", TS), ("_birthday", TS),
]
PROFILE = _fields(PROFILE_FIXED + CUSTOM_COLUMNS)

EVENT = _fields([
    ("_external_id", L), ("_profile_id", S), ("_last_updated_batch_id", S), ("_email", S), ("_name", S),
    ("_last_updater_id", S), ("_import_method", S), ("_create_from", S), ("_creator_id", S),
    ("_mobile", S), ("_gender", S), ("_date_created", TS), ("_last_updated", TS), ("_birthday", TS),
    ("_event_type", S), ("_order_date", TS), ("partition", S),
] + [(f"attr{n}", S) for n in range(1, 21)])

IDENTITY = _fields([("_id", S), ("_type", S), ("_value", S), ("_date_created", TS)])

TAG = _fields([
    ("_profile_id", S), ("_trait_id", S), ("_value_text", S), ("_value_num", I),
    ("_value_date", TS), ("_date_created", TS), ("_last_updated", TS),
])

QUERY_RESULT = _fields([
    ("t1", S), ("t2", S), ("t3", S), ("d1", S), ("d2", S), ("d3", S), ("_date_created", TS), ("task_id", S),
])

# A change message as it sits in a topic log (Kafka's record layout).
MESSAGE = _fields([
    ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS), ("key", T.BinaryType()),
    ("value", T.BinaryType()),
])

# What is left of a long-running topic log, and how far a reader of it has come.
RETAINED = T.StructType([T.StructField(f.name, L if f.name == "partition" else f.dataType, True) for f in MESSAGE.fields])
POSITIONS = _fields([("topic", S), ("partition", L), ("next_offset", L), ("end_offset", L)])

# A wide-column cell for a key-value store: every part is bytes.
CELL = _fields([(n, T.BinaryType()) for n in ("row_key", "family", "qualifier", "value")])


@dataclass(frozen=True)
class TableSpec:
    """How one keyed table is identified, laid out and ordered.

    ``keys`` and ``partition_by`` together form a row's identity; ``order_by``
    is the version column.  ``required`` lists columns that must be non-blank
    (a blank partition value cannot be written as a folder).
    """

    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    partition_by: tuple[str, ...] = ()
    order_by: str = "_date_created"
    required: tuple[str, ...] = field(default=())

    @property
    def identity(self) -> tuple[str, ...]:
        return self.keys + tuple(c for c in self.partition_by if c not in self.keys)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def change_schema(self, *extra: tuple[str, T.DataType]) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField(n, t, True) for n, t in extra])


PROFILE_SPEC = TableSpec("profile", PROFILE, keys=("_id",))
EVENT_SPEC = TableSpec("event", EVENT, keys=("_external_id", "_event_type"), partition_by=("partition",),
                       required=("partition",))
IDENTITY_SPEC = TableSpec("identity", IDENTITY, keys=("_id", "_type"))
TAG_SPEC = TableSpec("tag", TAG, keys=("_profile_id",), partition_by=("_trait_id",), required=("_trait_id",))
RESULT_SPEC = TableSpec("query_result", QUERY_RESULT, keys=("t1", "t2", "t3", "d1", "d2", "d3"),
                        partition_by=("task_id",))

SPECS = {s.name: s for s in (PROFILE_SPEC, EVENT_SPEC, IDENTITY_SPEC, TAG_SPEC, RESULT_SPEC)}

# Typed change batches carry their commit number (and, except for tags, the writer).
PROFILE_CHANGES = PROFILE_SPEC.change_schema(("commit_id", L), ("writer", S))
EVENT_CHANGES = EVENT_SPEC.change_schema(("commit_id", L), ("writer", S))
TAG_CHANGES = TAG_SPEC.change_schema(("commit_id", L))

# Stored inputs by dataset name, with the schema each is read with.
INPUT_SCHEMAS = {
    "profile_base": PROFILE,
    "profile_changes": PROFILE_CHANGES,
    "event_base": EVENT,
    "event_changes": EVENT_CHANGES,
    "tag_base": TAG,
    "tag_changes": TAG_CHANGES,
    "identity_base": IDENTITY,
    "change_messages": MESSAGE,
    "retained_messages": RETAINED,
    "stream_positions": POSITIONS,
}

# Topics of the change log and the entity each one carries.
TOPICS = {
    "cdp.profile": PROFILE_SPEC,
    "cdp.event": EVENT_SPEC,
    "cdp.identity": IDENTITY_SPEC,
    "cdp.tag": TAG_SPEC,
}

import datetime as dt
import json

import pytest
from cdplake.schemas import TOPICS

FOLDERS = ["sf0.001", "sf0.01", "sf0.1", "odd"]


def _classify(value, spec):
    """Brute-force reason a message is rejected (None when it decodes)."""
    if value is None or len(value) == 0:
        return "null"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "encoding"
    try:
        obj = json.loads(text)
    except ValueError:
        return "syntax"
    if not isinstance(obj, dict):
        return "syntax"
    types = {f.name: f.dataType.simpleString() for f in spec.schema.fields}
    for k, v in obj.items():
        t = types.get(k)
        if t is None or v is None:
            continue
        if t in ("int", "bigint"):
            lim = 2 ** 31 if t == "int" else 2 ** 63
            if not (isinstance(v, int) and not isinstance(v, bool) and -lim <= v < lim):
                return "type"
        elif t == "timestamp":
            try:
                dt.datetime.fromisoformat(v)
            except (TypeError, ValueError):
                return "type"
        elif t == "string" and isinstance(v, bool):
            continue
        elif t == "string" and isinstance(v, (dict, list)):
            continue
    blank = lambda x: x is None or x == ""
    if all(blank(obj.get(k)) for k in spec.keys) or any(blank(obj.get(c)) for c in spec.required):
        return "key"
    return None


def test_slices_are_exclusive_and_never_fail_on_text(spark):
    from cdplake.operators.filters import slice_number
    df = spark.createDataFrame([("100",), ("101",), ("199",), ("200",), ("15",), ("",), ("abc",), (None,), ("1100",),
                                ("1099",), (" 150",), ("150.0",), ("+150",), ("0150",)], "_id string")
    got = {r._id: r.s for r in df.select("_id", slice_number("_id", 100, 10).alias("s")).collect()}
    assert got == {"100": None, "101": 1, "199": 1, "200": None, "15": None, "": None, "abc": None, None: None,
                   "1100": None, "1099": 10, " 150": None, "150.0": None, "+150": None, "0150": 1}


def test_numbers_are_not_timestamps_and_bad_fields_are_typed(spark):
    from cdplake.schemas import TAG_SPEC
    from cdplake.sources.topics import decode
    # made-up messages for the test: good, numeric timestamp, text number, nested value
    vals = [b'{"_profile_id":"1","_trait_id":"t","_date_created":"2024-01-01T00:00:00.000001Z"}',
            b'{"_profile_id":"1","_trait_id":"t","_date_created":1704067200}',
            b'{"_profile_id":"1","_trait_id":"t","_value_num":"7"}',
            b'{"_profile_id":"1","_trait_id":"t","_value_num":{"a":1}}']
    msgs = spark.createDataFrame([("cdp.tag", 0, i, None, None, v) for i, v in enumerate(vals)],
                                 "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = {r.msg_offset: (r.reason, r._date_created) for r in decode(msgs, TAG_SPEC).collect()}
    assert got[0] == (None, dt.datetime(2024, 1, 1, 0, 0, 0, 1))
    assert [got[i][0] for i in (1, 2, 3)] == ["type", "type", "type"]


def test_syntax_reasons_for_non_objects(spark):
    from cdplake.schemas import TAG_SPEC
    from cdplake.sources.topics import decode
    # made-up broken messages for the test
    vals = [b"  ", b"5", b'"text"', b'{"_profile_id":', b"[]", b"null", b"{}", b"\xc3\x28"]
    msgs = spark.createDataFrame([("cdp.tag", 0, i, None, None, v) for i, v in enumerate(vals)],
                                 "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = [r.reason for r in decode(msgs, TAG_SPEC).orderBy("msg_offset").collect()]
    assert got == ["syntax"] * 6 + ["key", "encoding"]


def test_published_offsets_rise_within_partitions_across_publishes(spark, tmp_path):
    from cdplake.sources.topics import publish
    topic_dir = str(tmp_path / "topic")
    first = spark.createDataFrame([(str(i % 7), f'{{"n":{i}}}') for i in range(50)], "key string, value string")
    second = spark.createDataFrame([(str(i % 7), f'{{"n":{i}}}') for i in range(50, 80)], "key string, value string")
    publish(spark, first, topic_dir, "t", partitions=3)
    publish(spark, second, topic_dir, "t", partitions=3)
    rows = spark.read.parquet(topic_dir).collect()
    assert len(rows) == 80 and len({(r.partition, r.offset) for r in rows}) == 80
    # every key stays in one partition, and the second publish comes after the first
    assert all(len({r.partition for r in rows if r.key == k}) == 1 for k in {r.key for r in rows})
    import json
    n = lambda r: json.loads(r.value.decode())["n"]
    for p in {r.partition for r in rows}:
        part = [r for r in rows if r.partition == p]
        assert max(r.offset for r in part if n(r) < 50) < min(r.offset for r in part if n(r) >= 50)

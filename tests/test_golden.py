"""Small hand-built cases for each rule of the upsert and its boundaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdplake.functions.columns import local_day
from cdplake.operators.merge import latest_per_key, overlapping_keys, retain_versions, upsert, with_order
from cdplake.operators.reports import daily_event_report

T0 = dt.datetime(2024, 1, 1)


def v(h):
    return None if h is None else T0 + dt.timedelta(hours=h)


SCHEMA = "k string, p string, val string, _date_created timestamp"


def run(spark, stored, incoming, identity=("k",)):
    base = with_order(spark.createDataFrame(stored, SCHEMA), 0)
    ch = with_order(spark.createDataFrame([r[:4] for r in incoming], SCHEMA), F.lit(1))
    if incoming and len(incoming[0]) == 5:
        ch = with_order(spark.createDataFrame(incoming, SCHEMA + ", c long"), "c").drop("c")
    out = upsert(base, ch, list(identity)).orderBy("k", "p", "val").collect()
    return [(r.k, r.p, r.val, r._date_created) for r in out]


@pytest.mark.parametrize("stored,incoming,want", [
    ([("1", "x", "a", v(10))], [("1", "x", "b", v(11))], [("1", "x", "b", v(11))]),      # newer row
    ([("1", "x", "a", v(10))], [("1", "x", "b", v(9))], [("1", "x", "a", v(10))]),       # late row
    ([("1", "x", "a", v(10))], [("1", "x", "b", v(10))], [("1", "x", "b", v(10))]),      # tie: change wins
    ([], [("1", "x", "b", v(12)), ("1", "x", "c", v(11))], [("1", "x", "b", v(12))]),   # duplicates in a batch
    ([("1", "x", "a", v(10))], [("1", "x", None, v(11))], [("1", "x", None, v(11))]),   # whole-row replacement
    ([("1", "x", "a", v(10))], [("1", "x", "b", None)], [("1", "x", "a", v(10))]),      # null version loses
    ([("1", "x", "a", v(10)), ("1", "x", "a", v(10))], [], [("1", "x", "a", v(10))] * 2),  # bulk duplicates stay
])
def test_upsert_rules(spark, stored, incoming, want):
    assert run(spark, stored, incoming) == want


def test_bulk_duplicates_collapse_when_touched(spark):
    stored = [("1", "x", "a", v(10)), ("1", "x", "z", v(10))]
    assert run(spark, stored, [("1", "x", "b", v(5))]) == [("1", "x", "z", v(10))]


def test_partition_scope_and_partly_null_keys(spark):
    stored = [("1", "t1", "a", v(1))]
    incoming = [("1", "t2", "b", v(2)), (None, "t1", "c", v(3)), (None, "t1", "d", v(4))]
    got = run(spark, stored, incoming, identity=("k", "p"))
    assert got == [(None, "t1", "d", v(4)), ("1", "t1", "a", v(1)), ("1", "t2", "b", v(2))]


def test_later_commit_breaks_version_ties(spark):
    incoming = [("1", "x", "late", v(5), 3), ("1", "x", "early", v(5), 2)]
    assert run(spark, [], incoming) == [("1", "x", "late", v(5))]


def test_all_null_versions_keep_one_row(spark):
    df = spark.createDataFrame([("1", "x", "a", None), ("1", "x", "b", None)], SCHEMA)
    assert latest_per_key(df, ["k"]).count() == 1


def test_retention_keeps_rows_needed_by_last_commits(spark):
    rows = [("1", "x", f"c{c}", v(c), c) for c in (1, 2, 3, 4)] + [("2", "x", "only", v(1), 1)]
    hist = with_order(spark.createDataFrame(rows, SCHEMA + ", c long"), "c").drop("c")
    got = sorted((r.k, r.val) for r in retain_versions(hist, ["k"], 2).collect())
    assert got == [("1", "c3"), ("1", "c4"), ("2", "only")]


def test_overlap_is_null_safe(spark):
    a = spark.createDataFrame([("1", None), ("2", "t"), ("2", "t")], "k string, p string")
    b = spark.createDataFrame([("2", "t"), ("3", "t"), ("1", None)], "k string, p string")
    got = sorted(map(tuple, overlapping_keys(a, b, ["k", "p"]).collect()), key=repr)
    assert got == sorted([("1", None, 1, 1), ("2", "t", 2, 1)], key=repr)


def test_local_midnight_at_utc_plus_8(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 15, 59, 59),), (dt.datetime(2024, 1, 1, 16, 0, 0),)],
                               "t timestamp")
    assert [r[0] for r in df.select(local_day("t")).collect()] == ["2024-01-01", "2024-01-02"]


def test_event_without_customer_forms_null_channel_group(spark):
    ev = spark.createDataFrame([(1, "404", "view", dt.datetime(2024, 3, 1, 1), None)],
                               "_external_id long, _profile_id string, _event_type string, "
                               "_date_created timestamp, _order_date timestamp")
    cu = spark.createDataFrame([("1", "n", "web")], "_id string, _name string, _import_method string")
    r = daily_event_report(ev, cu).collect()
    assert [(x.channel, x.order_dates, x.id_sum, x.distinct_names) for x in r] == [(None, 0, 1, 0)]


def test_local_day_does_not_depend_on_the_session_zone(spark):
    df = spark.createDataFrame([(1704124799,), (1704124800,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert [r[0] for r in df.select(local_day("t")).collect()] == ["2024-01-01", "2024-01-02"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_key_range_bounds_are_exclusive(spark):
    from cdplake.operators.filters import key_range
    df = spark.createDataFrame([("100",), ("101",), ("199",), ("200",), ("15",), ("",), ("x",)], "_id string")
    assert sorted(r._id for r in key_range(df, "_id", 100, 200).collect()) == ["101", "199"]

"""Property checks of the upsert on small generated batches."""

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from brute import check_upsert, expected_upsert
from cdplake.operators.merge import upsert

COLS = ["k", "p", "val", "_date_created"]
SCHEMA = "k string, p string, val string, _date_created timestamp, _commit long, _seq long"
T0 = dt.datetime(2024, 1, 1)

row = st.tuples(st.sampled_from(["1", "2", "3", None, ""]), st.sampled_from(["a", "b"]),
                st.sampled_from(["x", "y", None]),
                st.one_of(st.none(), st.integers(0, 4).map(lambda h: T0 + dt.timedelta(hours=h))))
batch = st.lists(row, max_size=6)
SETTINGS = settings(max_examples=12, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, commit):
    return spark.createDataFrame([r + (commit, 0) for r in rows], SCHEMA)


def rows_of(df):
    return [tuple(r[c] for c in COLS) for r in df.collect()]


@SETTINGS
@given(base=batch, a=batch, b=batch)
def test_commits_applied_one_by_one_equal_all_at_once(spark, base, a, b):
    ident = ["k", "p"]
    stored = frame(spark, base, 0)
    stepwise = upsert(upsert(stored, frame(spark, a, 1), ident), frame(spark, b, 2), ident)
    at_once = upsert(stored, frame(spark, a, 1).unionByName(frame(spark, b, 2)), ident)
    assert Counter(rows_of(stepwise)) == Counter(rows_of(at_once))
    exp = expected_upsert([(r, 0) for r in base], [(r, 1) for r in a] + [(r, 2) for r in b], COLS, ident)
    check_upsert(rows_of(at_once), exp, COLS, ident)


@SETTINGS
@given(base=batch, a=batch)
def test_upserting_twice_equals_once(spark, base, a):
    ident = ["k"]
    once = upsert(frame(spark, base, 0), frame(spark, a, 1), ident)
    twice = upsert(once, frame(spark, a, 1), ident)
    assert Counter(rows_of(once)) == Counter(rows_of(twice))

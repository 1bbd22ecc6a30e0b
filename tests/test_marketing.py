"""Marketing jobs and the sync of tag cells against plain SQL and plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from oracle import assert_same, duck
from pyspark.sql import functions as F

from cdplake.operators.scores import score, score_limits
from cdplake.plans import exports, marketing as M
from cdplake.sources.inputs import read_input

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
@pytest.mark.parametrize("job, sql", [(M.score_buyers, M.SCORE_BUYERS_SQL), (M.attribute_orders, M.ATTRIBUTE_ORDERS_SQL)], ids=["buyers", "channels"])
def test_job_equals_its_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    got, want = job(spark, d), duck(sql, d)
    assert len(want)
    assert_same(got.withColumns({name: F.col(name).cast("double") for name, kind in got.dtypes if kind.startswith("decimal")}), want)


@FOLDERS
def test_funnel_equals_brute_force(spark, data_root, folder):
    d, span = f"{data_root}/{folder}", dt.timedelta(days=30)
    events, newest = defaultdict(set), {}
    for r in read_input(spark, d, "event_base").select("_profile_id", "_event_type", "_date_created").collect():
        if r[0] and r[1]:
            events[r[0]].add((r[2], r[1].lower()))
    for r in read_input(spark, d, "profile_base").select("_id", "_date_created", "_import_method").collect():
        rank = (-r[1].timestamp(), r[2] is None, r[2] or "")
        newest[r[0]] = min(newest.get(r[0], (rank, r[2])), (rank, r[2]), key=lambda x: x[0])
    want = defaultdict(lambda: [0] * len(M.FUNNEL))
    for profile, own in events.items():
        most = 0
        for first, kind in own:
            if kind != M.FUNNEL[0]:
                continue
            at, steps = first, 1
            for step in M.FUNNEL[1:]:  # from a given start, the earliest next event is the best
                later = [t for t, k in own if k == step and at < t <= first + span]
                if not later:
                    break
                at, steps = min(later), steps + 1
            most = max(most, steps)
        for step in range(most):
            want[newest.get(profile, (0, None))[1]][step] += 1
    got = M.conversion_funnel(spark, d).collect()
    assert want and {(r["channel"], r["step"], r["event_type"]): r["profiles"] for r in got} == {
        (c, i + 1, s): counts[i] for c, counts in want.items() for i, s in enumerate(M.FUNNEL)}
    assert len(got) == len(want) * len(M.FUNNEL)


@pytest.mark.parametrize("values", [[], [7], [1, 1, 1, 2], [3, 1, 2, 5, 4], [*range(1000), *[500] * 700]], ids=len)
def test_scores_by_rank(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    for parts in (2, 200):
        got = df.select("v", score("v", score_limits(df, "v", parts=parts))).collect()
        assert sorted(map(tuple, got)) == sorted((v, 1 + 5 * sum(x < v for x in values) // len(values)) for v in values)


@FOLDERS
def test_synced_cells_lead_from_one_state_to_the_other(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    rows = [(0, *r) for r in read_input(spark, d, "tag_base").select("_profile_id", "_trait_id", "_date_created", "_value_text").collect()]
    rows += [tuple(r) for r in read_input(spark, d, "tag_changes").select("commit_id", "_profile_id", "_trait_id", "_date_created", "_value_text").collect()]
    last = max(r[0] for r in rows)

    def state(commit):
        best = {}
        for c, profile, trait, at, text in rows:
            if c <= commit and profile:
                rank = (at is not None, at.timestamp() if at else 0, c, text is not None, (text or "").encode())
                best[profile, trait] = max(best.get((profile, trait), (rank, text)), (rank, text), key=lambda x: x[0])
        return {(p.encode(), b"tag", t.encode()): text.encode() for (p, t), (_, text) in best.items() if text is not None}

    for held, target in ((0, None), (1, last), (last, last)):
        cells = state(held)
        got = exports.sync_tag_cells(spark, d, held, target).collect()
        for op, *key, value in got:
            key = tuple(map(bytes, key))
            assert (op == "delete") == (value is None) and (key in cells or op == "put") and cells.get(key) != value
            if op == "put":
                cells[key] = bytes(value)
            else:
                del cells[key]
        assert cells == state(last) and bool(got) == (held < last)

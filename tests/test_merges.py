from collections import Counter

import pytest
from pyspark.sql import functions as F

from brute import check_upsert, expected_upsert, rows_of
from cdplake.operators.merge import latest_per_key, retain_versions, upsert, with_order
from cdplake.plans import merges as M
from cdplake.schemas import EVENT_SPEC, IDENTITY_SPEC, PROFILE_SPEC, TAG_SPEC
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable, list_files

FOLDERS = ["sf0.01", "odd"]
ENTITIES = [("profile_base", "profile_changes", PROFILE_SPEC), ("event_base", "event_changes", EVENT_SPEC),
            ("tag_base", "tag_changes", TAG_SPEC)]


def _pairs(pdf, cols, commit_col=None):
    commits = pdf[commit_col].tolist() if commit_col else [0] * len(pdf)
    return list(zip(rows_of(pdf, cols), commits))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("base_name,changes_name,spec", ENTITIES, ids=[e[2].name for e in ENTITIES])
def test_upsert_matches_brute_force(spark, data_root, folder, base_name, changes_name, spec):
    d = f"{data_root}/{folder}"
    base = read_input(spark, d, base_name)
    changes = read_input(spark, d, changes_name)
    cols = spec.columns
    got = upsert(with_order(base, 0), with_order(changes, "commit_id").select(*cols, "_commit", "_seq"),
                 spec.identity).select(cols)
    exp = expected_upsert(_pairs(base.toPandas(), cols), _pairs(changes.toPandas(), cols, "commit_id"), cols,
                          spec.identity)
    check_upsert(rows_of(got.toPandas(), cols), exp, cols, spec.identity)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,spec", [("profile_base", PROFILE_SPEC), ("event_base", EVENT_SPEC),
                                       ("identity_base", IDENTITY_SPEC), ("tag_base", TAG_SPEC)])
def test_latest_matches_brute_force(spark, data_root, folder, name, spec):
    d = f"{data_root}/{folder}"
    df = read_input(spark, d, name)
    cols = spec.columns
    got = latest_per_key(df, spec.identity)
    # reducing a batch is an upsert of the batch onto nothing, all rows in one commit
    exp = expected_upsert([], [(r, 1) for r in rows_of(df.toPandas(), cols)], cols, spec.identity)
    check_upsert(rows_of(got.toPandas(), cols), exp, cols, spec.identity)


def _multiset(df):
    return sorted(map(repr, df.collect()))


def test_upsert_job_equals_snapshot(spark, sf001):
    assert _multiset(M.upsert_profiles(spark, sf001)) == _multiset(M.profile_snapshot(spark, sf001))


def test_snapshot_at_commit_zero_is_stored_rows(spark, sf001):
    from cdplake.functions.columns import profile_view
    assert _multiset(M.profile_snapshot(spark, sf001, commit=0)) == _multiset(
        profile_view(read_input(spark, sf001, "profile_base")))


def test_compaction_keeps_snapshot_and_untouched_folders(spark, sf001, tmp_path):
    table = KeyedTable(spark, EVENT_SPEC, str(tmp_path / "event"))
    table.bulk_insert(read_input(spark, sf001, "event_base"))
    M.stage_change_batches(table, read_input(spark, sf001, "event_changes"))
    before = _multiset(table.snapshot())
    files_before = list_files(spark, table.base_path)
    touched = {r[0] for r in read_input(spark, sf001, "event_changes").select("partition").distinct().collect()}
    # an interrupted compaction leaves the snapshot unchanged, whichever step it stopped after
    table.compact(stop_after="stage")
    assert _multiset(table.snapshot()) == before
    table.compact(stop_after="overwrite")
    assert _multiset(table.snapshot()) == before
    table.compact()
    assert table.pending_batches() == []
    assert _multiset(table.read_base()) == before
    files_after = list_files(spark, table.base_path)
    for f, meta in files_before.items():
        if not any(f"partition={p}/" in f for p in touched):
            assert files_after.get(f) == meta, f
    assert _multiset(M.upsert_events(spark, sf001)) == before


def test_upsert_twice_equals_once(spark, sf001):
    base = with_order(read_input(spark, sf001, "tag_base"), 0)
    ch = with_order(read_input(spark, sf001, "tag_changes"), "commit_id").select(*base.columns)
    once = upsert(base, ch, TAG_SPEC.identity)
    twice = upsert(once, ch, TAG_SPEC.identity)
    assert _multiset(once) == _multiset(twice)


@pytest.mark.parametrize("folder", FOLDERS)
def test_retain_versions_matches_snapshots(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    base = with_order(read_input(spark, d, "profile_base"), 0)
    ch = with_order(read_input(spark, d, "profile_changes"), "commit_id").select(*base.columns)
    history = base.unionByName(ch)
    m = ch.agg(F.max("_commit")).first()[0]
    got = retain_versions(history, ["_id"], 2)
    # a row survives as many times as it appears in the snapshot that holds it most often
    want = Counter()
    for c in range(m - 1, m + 1):
        snap = upsert(base, ch.where(F.col("_commit") <= c), ["_id"])
        want |= Counter(map(repr, snap.collect()))
    assert Counter(map(repr, got.select(*base.columns).collect())) == want


def test_pending_profile_changes_brute_force(spark, sf001):
    got = {r["_id"]: r for r in M.pending_profile_changes(spark, sf001).collect()}
    stored = read_input(spark, sf001, "profile_base").collect()
    snap = M.profile_snapshot(spark, sf001).collect()
    from collections import defaultdict
    from cdplake.functions.columns import profile_view
    sv = defaultdict(set)
    for r in profile_view(read_input(spark, sf001, "profile_base")).collect():
        sv[r["_id"]].add(repr(r))
    nv = defaultdict(set)
    for r in snap:
        nv[r["_id"]].add(repr(r))
    want = {k for k in set(sv) | set(nv) if sv.get(k, set()) != nv.get(k, set())}
    assert set(got) == want
    counts = defaultdict(int)
    for r in stored:
        counts[r["_id"]] += 1
    for k, r in got.items():
        assert r["stored_rows"] == counts.get(k, 0)



def test_split_with_hot_identities_equals_plain_split(spark, sf001):
    import cdplake.operators.skew as SK
    from cdplake.operators.merge import split_by_keys
    base = read_input(spark, sf001, "event_base").select("_external_id", "_profile_id", "_event_type")
    # copies of one identity: a third of the rows share it
    hot = base.where("_profile_id = '38'").select(F.lit(1).cast("long").alias("_external_id"), "_profile_id",
                                                  F.lit("x").alias("_event_type"))
    base = base.unionByName(hot).unionByName(hot).unionByName(hot)
    keys = base.select("_external_id", "_event_type").distinct().where("_external_id % 2 = 1")
    ident = ["_external_id", "_event_type"]
    assert SK.hot_keys(base, ident)[0] == (1, "x")
    t1, u1 = split_by_keys(base, keys, ident, broadcast_bytes=None)
    t2, u2 = split_by_keys(base, keys, ident, broadcast_bytes=10 ** 9)
    assert Counter(t1.collect()) == Counter(t2.collect()) and Counter(u1.collect()) == Counter(u2.collect())
    assert t1.count() + u1.count() == base.count()


def test_event_and_tag_snapshots_equal_the_written_upserts(spark, sf001):
    assert _multiset(M.event_snapshot(spark, sf001)) == _multiset(M.upsert_events(spark, sf001))
    assert _multiset(M.tag_snapshot(spark, sf001)) == _multiset(M.upsert_tags(spark, sf001))
    assert _multiset(M.tag_snapshot(spark, sf001, commit=0)) == _multiset(read_input(spark, sf001, "tag_base"))

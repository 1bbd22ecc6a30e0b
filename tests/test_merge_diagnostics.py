import pytest

from cdplake.plans import merges as M
from oracle import assert_same, duck

CASES = [
    (M.bulk_duplicate_keys, M.BULK_DUPLICATE_KEYS_SQL),
    (M.new_profile_keys, M.NEW_PROFILE_KEYS_SQL),
    (M.change_batch_sizes, M.CHANGE_BATCH_SIZES_SQL),
    (M.event_partition_check, M.EVENT_PARTITION_CHECK_SQL),
    (M.overlapping_event_writes, M.OVERLAPPING_EVENT_WRITES_SQL),
    (M.stale_profile_changes, M.STALE_PROFILE_CHANGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_diagnostic_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(sql, d))


def test_hot_paths_give_the_same_results(spark, sf001, monkeypatch):
    """With every key treated as potentially hot, the balanced joins must not change results."""
    import cdplake.operators.skew as SK
    find = SK.hot_keys
    monkeypatch.setattr(SK, "hot_keys", lambda df, keys, min_rows=None: find(df, keys, min_rows=1))
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        assert_same(M.stale_profile_changes(spark, sf001), duck(M.STALE_PROFILE_CHANGES_SQL, sf001))
        from cdplake.plans import reports as RP
        assert_same(RP.event_report(spark, sf001), duck(RP.EVENT_REPORT_SQL, sf001))
        assert_same(RP.audience_events(spark, sf001), duck(RP.AUDIENCE_EVENTS_SQL, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")

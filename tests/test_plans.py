"""Plan checks: narrow reads, partition pruning, skew-safe reductions and no Python evaluation."""

import re

import pytest
from pyspark.sql import functions as F

from cdplake.operators.merge import upsert, with_order
from cdplake.plans import merges, reports
from cdplake.schemas import EVENT_SPEC, TAG_SPEC
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^ ]*>)", text)


@pytest.mark.parametrize("job", [reports.event_report, reports.tag_report, reports.enrich_events,
                                 reports.audience_events, merges.latest_events, merges.profile_snapshot,
                                 merges.stale_profile_changes
                                 ])
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert not any(n in text for n in PYTHON_NODES)


def test_event_report_reads_only_needed_columns(spark, sf001):
    text = plan(reports.event_report(spark, sf001))
    assert "struct<_id:string,_name:string,_import_method:string>" in read_schemas(text)
    scans = [line for line in text.splitlines() if "event_base" in line and "FileScan" in line]
    assert scans and all(c not in line for line in scans for c in ("attr1", "_email", "_last_updated_batch_id"))


def test_trait_filter_prunes_tag_folders(spark, sf001, tmp_path):
    table = KeyedTable(spark, TAG_SPEC, str(tmp_path / "tag"))
    table.bulk_insert(read_input(spark, sf001, "tag_base"))
    from cdplake.operators.reports import tag_distribution
    text = plan(tag_distribution(table.read_base(), read_input(spark, sf001, "profile_base"), "0042"))
    assert "PartitionFilters: [isnotnull(_trait_id" in text and "0042" in text


def test_upsert_reduces_partially_before_the_shuffle(spark, sf001):
    base = with_order(read_input(spark, sf001, "event_base"), 0)
    ch = with_order(read_input(spark, sf001, "event_changes"), "commit_id").select(*base.columns)
    text = plan(upsert(base, ch, EVENT_SPEC.identity))
    assert "partial_max" in text
    # the touched keys are proven small here, so the stored rows are split without a shuffle
    assert "LeftAnti" in text and "BroadcastHashJoin" in text


def test_large_key_sets_are_not_broadcast(spark, sf001):
    base = with_order(read_input(spark, sf001, "event_base"), 0)
    ch = with_order(read_input(spark, sf001, "event_changes"), "commit_id").select(*base.columns)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(upsert(base, ch, EVENT_SPEC.identity, broadcast_bytes=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in text


def test_large_key_sets_split_stored_rows_without_sorting_them(spark, sf001):
    base = with_order(read_input(spark, sf001, "event_base"), 0)
    ch = with_order(read_input(spark, sf001, "event_changes"), "commit_id").select(*base.columns)
    text = plan(upsert(base, ch, EVENT_SPEC.identity, broadcast_bytes=10))
    assert "ShuffledHashJoin" in text and "SortMergeJoin" not in text


def test_feed_slices_in_one_scan(spark, sf001, tmp_path):
    from cdplake.operators.filters import slice_number
    df = read_input(spark, sf001, "profile_base").withColumn("slice", slice_number("_id", 100, 10))
    assert plan(df.where(F.col("slice").isNotNull())).count("FileScan") == 1



@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_balanced_join_equals_plain_join(spark, sf001, how):
    from collections import Counter
    from cdplake.operators.skew import balanced_join, hot_keys
    events = read_input(spark, sf001, "event_base").select("_external_id", "_profile_id")
    prof = read_input(spark, sf001, "profile_base").select(F.col("_id").alias("pid"), "_name")
    hot = hot_keys(events, ["_profile_id"], min_rows=10, partitions=32)
    assert ("38",) in hot
    got = balanced_join(events, prof, ["_profile_id"], ["pid"], how, hot=hot)
    want = events.join(prof, events["_profile_id"] == prof["pid"], how)
    assert Counter(got.collect()) == Counter(want.collect())
    text = plan(got)
    assert "BroadcastHashJoin" in text


def test_balanced_null_safe_composite_join(spark, sf001):
    from collections import Counter
    from cdplake.operators.skew import balanced_join, hot_keys
    ev = read_input(spark, sf001, "event_base").select("_external_id", "_profile_id", "_event_type")
    per = ev.groupBy("_profile_id", "_event_type").count().select(
        F.col("_profile_id").alias("p"), F.col("_event_type").alias("t"), "count")
    keys = ["_profile_id", "_event_type"]
    hot = hot_keys(ev, keys, min_rows=10, partitions=64)
    assert hot
    got = balanced_join(ev, per, keys, ["p", "t"], "inner", hot=hot, null_safe=True)
    want = ev.join(per, ev["_profile_id"].eqNullSafe(per["p"]) & ev["_event_type"].eqNullSafe(per["t"]), "inner")
    assert Counter(got.collect()) == Counter(want.collect())

"""Writes that break off, run again or come in other than one piece."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cdplake.operators.merge import upsert, with_order
from cdplake.operators.sample import sample_exact
from cdplake.plans import merges as M
from cdplake.schemas import EVENT_SPEC, IDENTITY_SPEC, PROFILE_SPEC
from cdplake.sources import topics as TP
from cdplake.sources.inputs import read_input
from cdplake.sources.results import save_result
from cdplake.sources.tables import KeyedTable, fs_path, list_dirs, list_files


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("spec, name", [(EVENT_SPEC, "event_base"), (IDENTITY_SPEC, "identity_base")])
def test_overwrite_that_breaks_off_loses_nothing(spark, sf0001, tmp_path, monkeypatch, spec, name):
    stored = read_input(spark, sf0001, name)
    table = KeyedTable(spark, spec, str(tmp_path))
    table.bulk_insert(stored)
    change = with_order(stored.limit(3).withColumn("_date_created", F.lit(dt.datetime(2030, 1, 1))), 1)

    def breaks_off(self, stage):
        # what Spark has done by then: old files are gone, new ones not yet in place
        for values in self._touched(stage):
            fs, path = fs_path(spark, "/".join([self.base_path, *(f"{c}={v}" for c, v in zip(self.folders_by, values))]))
            assert fs.delete(path, True)
        raise OSError("disk full")

    with monkeypatch.context() as m:
        m.setattr(KeyedTable, "_copy_to_base", breaks_off)
        with pytest.raises(OSError):
            table.merge_into_base(change)
    whole = rows(table.read_base())
    assert sum("_date_created=datetime.datetime(2030" in r for r in whole) == change.select(*spec.identity).distinct().count()
    table.merge_into_base(change)  # finishes the first one, then changes nothing
    assert rows(table.read_base()) == whole and table._unfinished() == []


@pytest.mark.parametrize("spec, name", [(EVENT_SPEC, "event_base"), (IDENTITY_SPEC, "identity_base")])
def test_first_load_that_breaks_off_is_done_again(spark, sf0001, tmp_path, monkeypatch, spec, name):
    from cdplake.sources import tables
    stored = read_input(spark, sf0001, name)
    with monkeypatch.context() as m:
        m.setattr(tables, "_touch", lambda *_: (_ for _ in ()).throw(OSError("killed")))
        with pytest.raises(OSError):
            KeyedTable(spark, spec, str(tmp_path)).bulk_insert(stored.limit(7))
    assert KeyedTable(spark, spec, str(tmp_path)).read_base().count() == 0
    change = with_order(stored.limit(3), 1)
    table = M.apply_changes(spark, with_order(stored, 0), change, spec, str(tmp_path))
    assert rows(table.read_base()) == rows(upsert(with_order(stored, 0), change, spec.identity).select(spec.columns))


def test_later_merge_of_equal_version_wins(spark, sf0001, tmp_path):
    one = read_input(spark, sf0001, "identity_base").where("_type is not null").limit(1)
    table = KeyedTable(spark, IDENTITY_SPEC, str(tmp_path))
    table.bulk_insert(one)
    for value in ("b", "a", "c", "b"):
        table.merge_into_base(one.withColumn("_value", F.lit(value)))
        assert [r["_value"] for r in table.read_base().collect()] == [value]


def test_small_change_leaves_other_buckets_alone(spark, sf001, tmp_path):
    stored = read_input(spark, sf001, "profile_base")
    table = KeyedTable(spark, PROFILE_SPEC, str(tmp_path))
    table.bulk_insert(stored)
    before = list_files(spark, table.base_path)
    table.merge_into_base(stored.limit(2).withColumn("_img", F.lit("new")))
    after = list_files(spark, table.base_path)
    assert len({f.rsplit("/", 1)[0] for f in before}) >= 16
    assert 1 <= len({f.rsplit("/", 1)[0] for f in set(before) - set(after)}) <= 2
    assert all(after[f] == before[f] for f in set(before) & set(after))


def test_removed_rows_leave_other_folders_alone(spark, sf0001, tmp_path):
    stored = read_input(spark, sf0001, "event_base")
    table = KeyedTable(spark, EVENT_SPEC, str(tmp_path))
    table.bulk_insert(stored)
    month = stored.agg(F.min("partition")).first()[0]
    gone = stored.where(F.col("partition") == month).select("_external_id").distinct()
    kept = [r for r in rows(stored.join(gone, "_external_id", "left_anti").select(stored.columns))]
    before = list_files(spark, table.base_path)
    counts = {c[0]: c[1:] for c in table.remove(gone, "_external_id")}
    assert rows(table.read_base()) == kept and counts[month][1] == 0 < counts[month][0]
    after = list_files(spark, table.base_path)
    assert {f for f in before if counts[f.split("partition=")[1][:7]][0] == 0} == set(before) & set(after)
    assert all(removed == 0 for _, removed, _ in table.remove(gone, "_external_id"))


def test_rewritten_batch_counts_again_after_compaction(spark, sf0001, tmp_path):
    table = KeyedTable(spark, IDENTITY_SPEC, str(tmp_path))
    one = read_input(spark, sf0001, "identity_base").limit(1)
    for value in ("first", "second"):
        table.add_changes(one.withColumn("_value", F.lit(value)), "w", 0, commit=1 if value == "first" else 2)
        table.compact()
        assert [r["_value"] for r in table.read_base().collect()] == [value]


def test_small_batches_stay_pending_and_leave_nothing_behind(spark, sf0001, tmp_path):
    table = KeyedTable(spark, EVENT_SPEC, str(tmp_path))
    table.bulk_insert(read_input(spark, sf0001, "event_base"))
    table.add_changes(read_input(spark, sf0001, "event_base").limit(1), "w", 0, commit=1)
    assert 0 < table.pending_share() < 1
    whole = rows(table.snapshot())
    table.compact()
    assert rows(table.read_base()) == whole and table.pending_share() == 0
    assert list_dirs(spark, f"{tmp_path}/staging") == [] and table.all_batches() == []


def test_upsert_job_run_twice_changes_nothing(spark, sf0001, tmp_path):
    once = rows(M.upsert_tags(spark, sf0001, out_dir=str(tmp_path)))
    assert rows(M.upsert_tags(spark, sf0001, out_dir=str(tmp_path))) == once


def test_messages_must_be_one_object_with_fitting_fields(spark):
    good = '{"_profile_id":"1","_trait_id":"t","_value_text":"{braces} and [more]","_date_created":"2024-01-01T00:00:00.123456Z"}'
    bad = {good + " trailing": "syntax", good + good: "syntax", good + "," + good: "syntax", good.replace('"', "'"): "syntax",
           good.replace("2024-01-01T00:00:00.123456Z", "T12:30"): "type", good.replace("2024-01-01T00:00:00.123456Z", "2024"): "type",
           good.replace('"{braces} and [more]"', '{"a":1}'): "type", good.replace('"{braces} and [more]"', "[1]"): "type"}
    texts = [good, " " + good + "\n", *bad]
    log = spark.createDataFrame([("cdp.tag", 0, i, None, None, bytearray(t.encode())) for i, t in enumerate(texts)],
                                "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = [r["reason"] for r in TP.decode(log, TP.TOPICS["cdp.tag"]).orderBy("msg_offset").collect()]
    assert got == [None, None, *bad.values()]


def test_result_of_any_task_id_reads_back(spark, tmp_path):
    slots = spark.createDataFrame([("a",) * 6], "t1 string, t2 string, t3 string, d1 string, d2 string, d3 string")
    for task in ("2025-01-01T00:00", "0042", "a b/c=d"):
        stamped = slots.withColumns({"_date_created": F.current_timestamp(), "task_id": F.lit(task)})
        assert [r["task_id"] for r in save_result(spark, stamped, str(tmp_path), task).collect()] == [task]


def test_copies_are_sampled_like_other_rows(spark):
    df = spark.createDataFrame([(0,)] * 300 + [(i,) for i in range(1, 601)], "x int")
    taken = [sample_exact(df, 90, seed).where("x = 0").count() for seed in range(8)]
    assert 180 < sum(taken) < 300 and min(taken) > 10


def test_rows_that_differ_in_where_nulls_stand_are_sampled_apart(spark, monkeypatch):
    df = spark.createDataFrame([("a", None)] * 40 + [(None, "a")] * 40 + [(None, None)] * 40, "x string, y string")
    want = sorted(map(repr, df.collect()))
    assert sorted(map(repr, sample_exact(df, 120, 1).collect())) == want
    broadcast = sorted(map(repr, sample_exact(df, 70, 1).collect()))
    assert len(broadcast) == 70 and all(broadcast.count(row) <= 40 for row in set(broadcast)) and len(set(broadcast)) == 3
    monkeypatch.setattr("cdplake.operators.sample.BROADCAST_BYTES", 0)
    assert sorted(map(repr, sample_exact(df, 70, 1).collect())) == broadcast

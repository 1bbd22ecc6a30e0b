from collections import Counter

from pyspark.sql import functions as F

from cdplake.operators import reports as R
from cdplake.plans import exports as EX
from cdplake.plans import merges as MG
from cdplake.plans import reports as RP
from cdplake.schemas import CELL
from cdplake.sources.inputs import read_input


def _files_sorted_and_disjoint(spark, path):
    files = sorted(spark.read.schema(CELL).parquet(path).select(F.input_file_name()).distinct().collect())
    ranges = []
    for (f,) in files:
        keys = [bytes(r.row_key) for r in spark.read.schema(CELL).parquet(f).collect()]
        assert keys == sorted(keys), f
        if keys:
            ranges.append((keys[0], keys[-1]))
    ranges.sort()
    for (a_lo, a_hi), (b_lo, b_hi) in zip(ranges, ranges[1:]):
        assert a_hi < b_lo


def test_trait_cells(spark, sf001, tmp_path):
    out = EX.export_trait_cells(spark, sf001, "a3f1", out_dir=str(tmp_path))
    holders = {r[0] for r in read_input(spark, sf001, "tag_base").where("_trait_id = 'a3f1' AND _profile_id <> ''")
               .select("_profile_id").collect()}
    rows = out.collect()
    assert sorted(bytes(r.row_key).decode() for r in rows) == sorted(holders)
    assert {(bytes(r.family), bytes(r.qualifier), bytes(r.value)) for r in rows} == {(b"id", b"a3f1", b"a3f1")}
    _files_sorted_and_disjoint(spark, str(tmp_path))


def test_tag_value_cells_hold_newest_text(spark, sf001, tmp_path):
    out = EX.export_tag_value_cells(spark, sf001, out_dir=str(tmp_path))
    rows = [(bytes(r.row_key).decode(), bytes(r.qualifier).decode(), bytes(r.value).decode()) for r in out.collect()]
    assert len(rows) == len({(a, b) for a, b, _ in rows})
    assert all(bytes(r.family) == b"tag" for r in out.collect())
    _files_sorted_and_disjoint(spark, str(tmp_path))


def test_audience_cells(spark, sf001, tmp_path):
    out = EX.audience_cells_export(spark, sf001, ("a3f1", "9c07"), "vip", out_dir=str(tmp_path))
    members = {r._id for r in RP.trait_audience(spark, sf001, ("a3f1", "9c07")).collect()}
    assert {bytes(r.row_key).decode() for r in out.collect()} == members
    assert out.count() == len(members)


def test_event_report_result_slots(spark, sf001, tmp_path):
    out = RP.event_report_result(spark, sf001, task_id="t001", run_time="2025-01-01 00:00:00",
                                 out_dir=str(tmp_path))
    rep = RP.event_report(spark, sf001)
    want = Counter((r.day, str(r.distinct_names), "", str(r.order_dates), r.event_type, str(r.id_sum))
                   for r in rep.collect())
    got = Counter((r.t1, r.t2, r.t3, r.d1, r.d2, r.d3) for r in out.collect())
    assert got == want
    assert {(str(r._date_created), r.task_id) for r in out.collect()} == {("2025-01-01 00:00:00", "t001")}
    # a second run with another task id lands in its own folder
    RP.event_report_result(spark, sf001, task_id="t002", out_dir=str(tmp_path))
    assert out.count() == sum(want.values())


def test_tag_report_result_keeps_nulls(spark, sf001, tmp_path):
    out = RP.tag_report_result(spark, sf001, task_id="k", run_time="2025-01-01 00:00:00", out_dir=str(tmp_path))
    rep = RP.tag_report(spark, sf001)
    want = Counter((r.value_text, r.trait_id, "", None if r.value_num is None else str(r.value_num),
                    str(r.tag_rows), None if r.value_sum is None else str(r.value_sum)) for r in rep.collect())
    assert Counter((r.t1, r.t2, r.t3, r.d1, r.d2, r.d3) for r in out.collect()) == want


def test_preview_is_first_row_nulls_first(spark, sf001):
    rows = RP.event_report(spark, sf001).collect()
    key = lambda r: tuple((v is not None, v or "") for v in (r.channel, r.event_type, r.day))
    assert RP.event_report_preview(spark, sf001).collect() == [min(rows, key=key)]


def test_snapshot_reports_equal_plain_reports_over_snapshots(spark, sf001):
    tags = MG.upsert(MG.with_order(read_input(spark, sf001, "tag_base"), 0),
                    MG.with_order(read_input(spark, sf001, "tag_changes"), "commit_id")
                    .select(*read_input(spark, sf001, "tag_base").columns, "_commit", "_seq"), ["_profile_id", "_trait_id"])
    want = R.tag_distribution(tags.drop("_commit", "_seq"), read_input(spark, sf001, "profile_base"), "a3f1")
    assert Counter(RP.tag_report_on_snapshot(spark, sf001).collect()) == Counter(want.collect())
    want = R.daily_event_report(MG.event_snapshot(spark, sf001), MG.profile_snapshot(spark, sf001))
    assert Counter(RP.event_report_on_snapshot(spark, sf001).collect()) == Counter(want.collect())


def test_event_report_sums_another_measure(spark, sf001):
    events = read_input(spark, sf001, "event_base").withColumn("one", F.lit(1))
    people = read_input(spark, sf001, "profile_base")
    got = R.daily_event_report(events, people, measure="one").agg(F.sum("id_sum")).first()[0]
    assert got == events.join(people, events["_profile_id"] == people["_id"], "left").count()

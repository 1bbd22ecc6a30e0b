from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdplake.functions.columns import profile_view
from cdplake.operators.merge import with_order
from cdplake.plans import loads as LD
from cdplake.schemas import EVENT_SPEC, PROFILE_SPEC, TAG_SPEC
from cdplake.sources import tables
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable, list_dirs, list_files


def _ms(df):
    return Counter(map(repr, df.collect()))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loads_read_back_unchanged(spark, data_root, folder, tmp_path):
    d = f"{data_root}/{folder}"
    assert _ms(LD.load_profiles(spark, d, out_dir=str(tmp_path / "p"))) == _ms(
        profile_view(read_input(spark, d, "profile_base")))
    assert _ms(LD.load_events(spark, d, out_dir=str(tmp_path / "e"))) == _ms(read_input(spark, d, "event_base"))
    assert _ms(LD.load_tags(spark, d, out_dir=str(tmp_path / "t"))) == _ms(read_input(spark, d, "tag_base"))
    assert _ms(LD.load_identities(spark, d, out_dir=str(tmp_path / "i"))) == _ms(
        read_input(spark, d, "identity_base"))


def test_partition_values_stay_text(spark, sf001, tmp_path):
    tags = LD.load_tags(spark, sf001, out_dir=str(tmp_path / "t"))
    traits = {r[0] for r in tags.select("_trait_id").distinct().collect()}
    assert {"0042", "1e10"} <= traits
    assert sorted(list_dirs(spark, str(tmp_path / "t" / "base"))) == sorted(f"_trait_id={t}" for t in traits)


def test_load_trait_leaves_other_folders(spark, sf001, tmp_path):
    root = str(tmp_path / "tags")
    table = KeyedTable(spark, TAG_SPEC, root)
    table.bulk_insert(read_input(spark, sf001, "tag_base").where(F.col("_trait_id") != "0042"))
    before = list_files(spark, table.base_path)
    out = LD.load_trait(spark, sf001, "0042", out_dir=root)
    after = list_files(spark, table.base_path)
    assert all(after[f] == m for f, m in before.items())
    assert _ms(out) == _ms(read_input(spark, sf001, "tag_base").where(F.col("_trait_id") == "0042"))


@pytest.mark.parametrize("spec,row", [
    (PROFILE_SPEC, {"_id": ""}), (PROFILE_SPEC, {"_id": None}),
    (EVENT_SPEC, {"_external_id": None, "_event_type": "", "partition": "2024-01"}),
    (EVENT_SPEC, {"_external_id": 5, "_event_type": "x", "partition": ""}),
    (TAG_SPEC, {"_profile_id": "1", "_trait_id": None}),
])
def test_blank_key_fails_the_load_and_writes_nothing(spark, tmp_path, spec, row):
    good = {k: "1" for k in spec.keys}
    good.update({c: "v" for c in spec.required})
    if "_external_id" in good:
        good["_external_id"] = 1
    rows = [good, dict(good, **row)]
    df = spark.createDataFrame([tuple(r.get(c) for c in spec.columns) for r in rows], spec.schema)
    table = KeyedTable(spark, spec, str(tmp_path / "t"))
    with pytest.raises(Exception):
        table.bulk_insert(df)
    assert list_files(spark, table.base_path) == {}


def test_register_tables_counts_match_inputs(spark, sf001, tmp_path):
    got = {(r.table_name, r.partition_value): r.row_count
           for r in LD.register_tables(spark, sf001, out_dir=str(tmp_path), database="cdp_test").collect()}
    ev = {("event", r[0]): r[1] for r in read_input(spark, sf001, "event_base").groupBy("partition").count().collect()}
    tg = {("tag", r[0]): r[1] for r in read_input(spark, sf001, "tag_base").groupBy("_trait_id").count().collect()}
    want = {**ev, **tg, ("profile", None): read_input(spark, sf001, "profile_base").count(),
            ("identity", None): read_input(spark, sf001, "identity_base").count()}
    assert got == want
    assert spark.sql("SELECT count(*) FROM cdp_test.tag WHERE _trait_id = '0042'").first()[0] == want[("tag", "0042")]


def test_lineage_keys_and_paths(spark, sf001, tmp_path):
    ev = LD.event_lineage(spark, sf001, commit_time="20250101000000000", out_dir=str(tmp_path / "e"))
    stored = read_input(spark, sf001, "event_base")
    assert ev.count() == stored.count()
    for r in ev.select("_record_key", "_partition_path", "_file_name", "_external_id", "_event_type", "partition",
                       "_commit_time").collect():
        t = "__null__" if r._event_type is None else ("__empty__" if r._event_type == "" else r._event_type)
        assert r._record_key == f"_external_id:{r._external_id},_event_type:{t}"
        assert r._partition_path == f"partition={r.partition}"
        assert r._file_name.endswith(".parquet") and r._commit_time == "20250101000000000"
    tg = LD.tag_lineage(spark, sf001, commit_time="c1", out_dir=str(tmp_path / "t"))
    assert tg.where(F.col("_partition_path") != F.concat(F.lit("_trait_id="), F.col("_trait_id"))).count() == 0
    pr = LD.profile_lineage(spark, sf001, commit_time="c1", out_dir=str(tmp_path / "p"))
    assert pr.where((F.col("_record_key") != F.col("_id")) | (F.col("_partition_path") != "")).count() == 0
    assert pr.columns[:5] == ["_commit_time", "_record_key", "_partition_path", "_file_name", "_id"]


def test_upsert_with_a_blank_key_fails_and_keeps_the_table(spark, sf001, tmp_path):
    table = KeyedTable(spark, EVENT_SPEC, str(tmp_path / "ev"))
    table.bulk_insert(read_input(spark, sf001, "event_base"))
    before = list_files(spark, table.base_path)
    bad = read_input(spark, sf001, "event_base").limit(3).withColumn("_external_id", F.lit(None).cast("long")) \
        .withColumn("_event_type", F.lit(""))
    with pytest.raises(Exception):
        table.merge_into_base(bad)
    assert list_files(spark, table.base_path) == before


def test_large_folder_from_one_task_is_written_by_several(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 500)
    rows = spark.range(0, 4000, 1, 1).select(F.col("id").cast("string").alias("_profile_id"), F.lit("t1").alias("_trait_id"))
    for f in TAG_SPEC.schema.fields[2:]:
        rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    table = tables.KeyedTable(spark, TAG_SPEC, str(tmp_path))
    # sizes as small as the table, so that its parts are not put together again
    sizes = ["spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize"]
    before = {name: spark.conf.get(name) for name in sizes}
    try:
        for name in sizes:
            spark.conf.set(name, "1k")
        table.bulk_insert(rows)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tables.list_files(spark, table.base_path)) > 1
    assert table.read_base().count() == 4000


def test_large_change_batch_from_one_task_is_written_by_several(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TASK_ROWS", 500)
    session = spark.newSession()
    # sizes as small as the batch, so that its parts are not put together again
    for name in ("advisoryPartitionSizeInBytes", "coalescePartitions.minPartitionSize"):
        session.conf.set(f"spark.sql.adaptive.{name}", "1k")
    rows = session.range(0, 4000, 1, 1).select(F.col("id").cast("string").alias("_profile_id"), F.lit("t1").alias("_trait_id"))
    for f in TAG_SPEC.schema.fields[2:]:
        rows = rows.withColumn(f.name, F.lit(None).cast(f.dataType))
    table = KeyedTable(session, TAG_SPEC, str(tmp_path))
    assert table.add_batches(with_order(rows, 1).withColumns({"writer": F.lit("app"), "batch": F.lit(1)})) == [("app", 1)]
    assert len(list_files(session, table.changes_path)) > 1
    assert table.read_changes().select("_profile_id").distinct().count() == table.read_changes().count() == 4000

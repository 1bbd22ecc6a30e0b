from collections import Counter

import pytest
from pyspark.sql import functions as F

from cdplake.functions import draws as D
from cdplake.operators.sample import lowest_n, sample_exact
from cdplake.schemas import EVENT, PROFILE
from cdplake.sources import generate as G
from cdplake.sources.inputs import read_input
from oracle import duck


def _ms(df):
    return Counter(map(repr, df.collect()))


def test_generation_does_not_depend_on_partitioning(spark):
    a = G.generate(spark, EVENT, 0, 500, seed=3, num_partitions=1)
    b = G.generate(spark, EVENT, 0, 500, seed=3, num_partitions=7)
    assert _ms(a) == _ms(b)


def test_generated_rows_follow_the_rules(spark):
    rows = G.generate(spark, PROFILE, 10, 40, 3, seed=5, domain="x.org", channels=["web", "shop"]).collect()
    assert [r._id for r in rows] == [str(i) for i in range(10, 40, 3)]
    for r in rows:
        u = r._last_updated_batch_id
        assert len(u) == 36 and u == u.lower() and u == r._img == r._last_updater_id
        assert r._name == u[:6] == r._creator_id and r._email == u[:6] + "@x.org"
        assert r._import_method == r._create_from and r._import_method in ("web", "shop")
        assert r._date_created == r._last_updated == r._birthday
        assert r._gender == "0" and r._mobile == f"unknown-{r._id}"
        assert r.attr7 == f"attr{r._id}" and r.str30 == f"str{r._id}" and r.num2 == int(r._id)


def test_event_generation_profiles_months_and_span(spark):
    idx = spark.createDataFrame([(5,), (100_000_001,), (100_000_002,), (300_000_010,)], "id long")
    rows = {r._external_id: r for r in G.generate_from(idx, EVENT, 1).collect()}
    assert rows[5]._profile_id == "5" and rows[100_000_001]._profile_id == "33333333"
    assert rows[300_000_010]._profile_id == "30000001"
    ev = G.generate(spark, EVENT, 0, 2000, seed=9, event_types=["view", "order"])
    bad = ev.where(F.date_format(F.convert_timezone(None, F.lit("UTC"), "_date_created"), "yyyy-MM") != F.col("partition"))
    assert bad.count() == 0
    lo, hi = ev.agg(F.min(F.unix_seconds("_date_created")), F.max(F.unix_seconds("_date_created"))).first()
    assert D.SPAN_START_SECONDS <= lo and hi < D.SPAN_START_SECONDS + D.SPAN_SECONDS
    assert {r[0] for r in ev.select("_event_type").distinct().collect()} == {"view", "order"}


def test_draws_match_plain_sql(spark, sf001):
    got = [r[0] for r in spark.range(0, 20).select(D.draw(7, "ts", F.col("id"))).collect()]
    want = duck("SELECT CAST(('0x' || substr(md5('7:ts:' || i), 1, 15)) AS BIGINT) AS d FROM range(20) t(i)",
                sf001)["d"].tolist()
    assert got == want


@pytest.mark.parametrize("n", [0, 1, 37, 5000])
def test_lowest_n_is_exact(spark, n):
    df = spark.range(0, 3000).select(((F.col("id") * 7919) % 1000).alias("k"), F.col("id"))
    got = sorted((r.k, r.id) for r in lowest_n(df, "k", n).collect())
    want = sorted((r.k, r.id) for r in df.collect())[:n]
    assert got == want


def test_lowest_n_refines_large_boundaries(spark, monkeypatch):
    import cdplake.operators.sample as S
    monkeypatch.setattr(S, "BOUNDARY_ROWS", 10)
    monkeypatch.setattr(S, "BUCKETS", 4)
    df = spark.range(0, 2000).select((F.col("id") % 777).alias("k"), F.col("id"))
    got = sorted((r.k, r.id) for r in S.lowest_n(df, "k", 1234).collect())
    assert got == sorted((r.k, r.id) for r in df.collect())[:1234]


def test_sample_is_exact_repeatable_and_a_sub_multiset(spark, sf001):
    stored = read_input(spark, sf001, "profile_base")
    a = sample_exact(stored, 100, seed=1)
    b = sample_exact(stored.repartition(5), 100, seed=1)
    assert a.count() == 100 and _ms(a) == _ms(b)
    assert not (_ms(a) - _ms(stored))
    assert _ms(sample_exact(stored, 10 ** 6, seed=1)) == _ms(stored)


def test_sample_with_a_huge_group_of_copies(spark, monkeypatch):
    import cdplake.operators.sample as S
    monkeypatch.setattr(S, "BOUNDARY_ROWS", 50)
    # a third of the rows are copies of one row
    base = spark.range(0, 600).select(F.col("id").cast("string").alias("v"))
    copies = spark.range(0, 300).select(F.lit("same").alias("v")).repartition(7)
    df = base.unionByName(copies)
    for n in (100, 450, 700, 900):
        got = Counter(r.v for r in sample_exact(df, n, seed=3).collect())
        assert sum(got.values()) == min(n, 900)
        assert not (got - Counter(r.v for r in df.collect()))
        again = Counter(r.v for r in sample_exact(df.repartition(3), n, seed=3).collect())
        assert got == again


def test_ties_keep_their_order_in_a_huge_group(spark, monkeypatch):
    import cdplake.operators.sample as S
    monkeypatch.setattr(S, "BOUNDARY_ROWS", 10)
    # one key value; a third of its rows are copies
    df = spark.range(0, 900).select(F.lit(1).alias("k"), F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id")).cast("string").alias("v"))
    want = sorted(r.v for r in df.collect())
    for n in (1, 333, 600, 899):
        assert sorted(r.v for r in S.lowest_n(df, "k", n, ["v"]).collect()) == want[:n]

import pytest

from cdplake.plans import reports as P
from oracle import assert_same, duck

CASES = [
    (P.event_report, P.EVENT_REPORT_SQL),
    (P.event_report_order_window, P.EVENT_REPORT_ORDER_WINDOW_SQL),
    (P.tag_report, P.TAG_REPORT_SQL),
    (P.tag_distribution_all_traits, P.TAG_DISTRIBUTION_ALL_TRAITS_SQL),
    (P.enrich_events, P.ENRICH_EVENTS_SQL),
    (P.trait_audience, P.TRAIT_AUDIENCE_SQL),
    (P.audience_events, P.AUDIENCE_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, data_root, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same(job(spark, d), duck(sql, d))


def test_profiles_with_trait_keeps_stored_repeats_once_per_row(spark, data_root):
    from collections import Counter
    from cdplake.functions.columns import profile_view
    from cdplake.sources.inputs import read_input
    d = f"{data_root}/odd"
    prof, tags = read_input(spark, d, "profile_base"), read_input(spark, d, "tag_base")
    holders = {r._profile_id for r in tags.where("_trait_id = '0042'").collect()}
    want = Counter(repr(r) for r in profile_view(prof).collect() if r._id in holders)
    got = Counter(repr(r) for r in P.profiles_with_trait(spark, d, "0042").collect())
    assert got == want

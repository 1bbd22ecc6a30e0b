"""Report jobs: the daily event report, tag distributions, audiences and their
saved forms in the shared result table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import local_day, profile_view
from cdplake.operators import reports as R
from cdplake.operators.audiences import audience, busiest_traits, customers_with_trait
from cdplake.operators.merge import upsert, with_order
from cdplake.schemas import EVENT_SPEC, PROFILE_SPEC, TAG_SPEC
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.results import save_result

log = logging.getLogger(__name__)

# Without explicit traits, reports use the busiest trait (the two busiest for audiences).
TOP_TRAIT_SQL = "(SELECT _trait_id FROM tag_base GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
SECOND_TRAIT_SQL = "(SELECT _trait_id FROM tag_base GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1 OFFSET 1)"
# Default closed order-date window of the windowed event report.
DEFAULT_ORDER_WINDOW = ("2024-06-01T00:00:00Z", "2024-12-31T23:59:59Z")

EVENT_REPORT_COLUMNS = ["channel", "event_type", "day", "order_dates", "id_sum", "distinct_names"]

# The event report stated in plain SQL over the stored inputs.
EVENT_REPORT_SQL = """
SELECT p._import_method AS channel, e._event_type AS event_type,
       strftime(timezone('Asia/Shanghai', e._date_created), '%Y-%m-%d') AS day,
       count(e._order_date) AS order_dates, CAST(sum(e._external_id) AS BIGINT) AS id_sum,
       count(DISTINCT p._name) AS distinct_names
FROM event_base e LEFT JOIN profile_base p ON e._profile_id = p._id
GROUP BY 1, 2, 3
"""

EVENT_REPORT_ORDER_WINDOW_SQL = """
SELECT p._import_method AS channel, e._event_type AS event_type,
       strftime(timezone('Asia/Shanghai', e._date_created), '%Y-%m-%d') AS day,
       count(e._order_date) AS order_dates, CAST(sum(e._external_id) AS BIGINT) AS id_sum,
       count(DISTINCT p._name) AS distinct_names
FROM event_base e LEFT JOIN profile_base p ON e._profile_id = p._id
WHERE e._order_date BETWEEN TIMESTAMPTZ '2024-06-01 00:00:00+00' AND TIMESTAMPTZ '2024-12-31 23:59:59+00'
GROUP BY 1, 2, 3
"""

TAG_REPORT_SQL = """
SELECT _value_text AS value_text, _value_num AS value_num, _trait_id AS trait_id,
       count(*) AS tag_rows, CAST(sum(_value_num) AS BIGINT) AS value_sum
FROM tag_base
WHERE _trait_id = {top}
  AND _profile_id IN (SELECT _id FROM profile_base WHERE _id IS NOT NULL AND _id <> ''
                      AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = {top}))
GROUP BY 1, 2, 3
""".format(top=TOP_TRAIT_SQL, second=SECOND_TRAIT_SQL)

TAG_DISTRIBUTION_ALL_TRAITS_SQL = """
SELECT t._value_text AS value_text, t._value_num AS value_num, t._trait_id AS trait_id,
       count(*) AS tag_rows, CAST(sum(t._value_num) AS BIGINT) AS value_sum
FROM tag_base t
WHERE EXISTS (SELECT 1 FROM profile_base p WHERE p._id = t._profile_id AND p._id <> '')
GROUP BY 1, 2, 3
"""

ENRICH_EVENTS_SQL = """
SELECT e._external_id, e._event_type, e._date_created, e._order_date, e._profile_id,
       p._name AS profile_name, p._import_method AS profile_channel, p._creator_id AS profile_creator
FROM event_base e LEFT JOIN profile_base p ON e._profile_id = p._id
"""

TRAIT_AUDIENCE_SQL = """
SELECT DISTINCT _id FROM profile_base
WHERE _id IS NOT NULL AND _id <> ''
  AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = {top})
  AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = {second})
""".format(top=TOP_TRAIT_SQL, second=SECOND_TRAIT_SQL)

AUDIENCE_EVENTS_SQL = """
SELECT _event_type AS event_type, strftime(timezone('Asia/Shanghai', _date_created), '%Y-%m-%d') AS day,
       count(*) AS events, count(DISTINCT _profile_id) AS profiles, count(_order_date) AS order_dates
FROM event_base
WHERE _profile_id IN (SELECT DISTINCT _id FROM profile_base
                      WHERE _id IS NOT NULL AND _id <> ''
                        AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = {top})
                        AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = {second}))
GROUP BY 1, 2
""".format(top=TOP_TRAIT_SQL, second=SECOND_TRAIT_SQL)


def _inputs(spark, data_dir, *names):
    return [read_input(spark, data_dir, n) for n in names]


def event_report(spark: SparkSession, data_dir: str, tz: str = R.REPORT_TZ,
                 measure: str = "_external_id") -> DataFrame:
    """Daily event report over the stored events and profiles, with the sum of the events' ``measure``."""
    events, customers = _inputs(spark, data_dir, "event_base", "profile_base")
    return R.daily_event_report(events, customers, tz, measure=measure).select(EVENT_REPORT_COLUMNS)


def event_report_order_window(spark: SparkSession, data_dir: str, start=DEFAULT_ORDER_WINDOW[0],
                              end=DEFAULT_ORDER_WINDOW[1]) -> DataFrame:
    """Daily event report over events whose order date lies in [start, end] (UTC instants)."""
    events, customers = _inputs(spark, data_dir, "event_base", "profile_base")
    return R.daily_event_report(events, customers, start=start, end=end).select(EVENT_REPORT_COLUMNS)


def event_report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first row of the event report by channel, type and day (nulls first)."""
    return R.preview(event_report(spark, data_dir), ["channel", "event_type", "day"])


def _save_result(spark: SparkSession, slots: DataFrame, task_id: str, run_time, out_dir: str | None,
                 name: str) -> DataFrame:
    # the run time is fixed here, so that every row and the logged sample share it
    stamped = R.stamp(slots, task_id, run_time or spark.sql("SELECT current_timestamp()").first()[0])
    saved = save_result(spark, stamped, out_dir or run_dir(spark, name), task_id)
    log.warning("%s: sample row %s", name, R.preview(saved, ["t1", "t2", "d1", "d2", "d3"]).collect())
    return saved


def event_report_result(spark: SparkSession, data_dir: str, task_id: str | None = None, run_time=None,
                        out_dir: str | None = None, measure: str = "_external_id") -> DataFrame:
    """Run the event report and append it to the result table under ``task_id``."""
    task_id = task_id or uuid.uuid4().hex[:4]
    slots = R.event_report_slots(event_report(spark, data_dir, measure=measure))
    return _save_result(spark, slots, task_id, run_time, out_dir, "event_report_result")


def tag_report(spark: SparkSession, data_dir: str, trait_id: str | None = None,
               audience_traits=None) -> DataFrame:
    """Distribution of ``trait_id``'s values within the holders of ``audience_traits``."""
    tags, customers = _inputs(spark, data_dir, "tag_base", "profile_base")
    return R.tag_distribution(tags, customers, trait_id or busiest_traits(tags, 1)[0], audience_traits)


def tag_report_result(spark: SparkSession, data_dir: str, trait_id: str | None = None, audience_traits=None,
                      task_id: str | None = None, run_time=None, out_dir: str | None = None) -> DataFrame:
    """Run the tag report and append it to the result table under ``task_id``."""
    task_id = task_id or uuid.uuid4().hex[:4]
    slots = R.tag_report_slots(tag_report(spark, data_dir, trait_id, audience_traits))
    return _save_result(spark, slots, task_id, run_time, out_dir, "tag_report_result")


def tag_distribution_all_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag distribution of every trait within its own audience."""
    tags, customers = _inputs(spark, data_dir, "tag_base", "profile_base")
    return R.tag_distribution_all(tags, customers)


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with their profile's name, channel and creator (nulls when unmatched)."""
    events, customers = _inputs(spark, data_dir, "event_base", "profile_base")
    ev = events.select("_external_id", "_event_type", "_date_created", "_order_date", "_profile_id")
    return R.enrich_events(ev, customers)


def profiles_with_trait(spark: SparkSession, data_dir: str, trait_id: str | None = None) -> DataFrame:
    """Stored profile rows that hold ``trait_id``."""
    customers, tags = _inputs(spark, data_dir, "profile_base", "tag_base")
    return profile_view(customers_with_trait(customers, tags, trait_id or busiest_traits(tags, 1)[0]))


def trait_audience(spark: SparkSession, data_dir: str, trait_ids=None) -> DataFrame:
    """Profiles holding every trait in ``trait_ids``."""
    customers, tags = _inputs(spark, data_dir, "profile_base", "tag_base")
    return audience(customers, tags, trait_ids or busiest_traits(tags, 2))


def audience_events(spark: SparkSession, data_dir: str, trait_ids=None,
                    tz: str = R.REPORT_TZ) -> DataFrame:
    """Events of an audience's profiles, counted per type and local day."""
    events, customers, tags = _inputs(spark, data_dir, "event_base", "profile_base", "tag_base")
    members = audience(customers, tags, trait_ids or busiest_traits(tags, 2))
    # reduce events per (profile, type, day) before restricting them, so the
    # semi-join sees a few rows per profile however many events it owns
    per_profile = (events.groupBy("_profile_id", F.col("_event_type").alias("event_type"),
                                  local_day("_date_created", tz).alias("day"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count("_order_date").alias("od")))
    ev = per_profile.join(members, per_profile["_profile_id"] == members["_id"], "left_semi")
    return (ev.groupBy("event_type", "day")
            .agg(F.sum("n").cast("long").alias("events"), F.count_distinct("_profile_id").alias("profiles"),
                 F.sum("od").cast("long").alias("order_dates")))


def _snapshot(spark, data_dir, spec, base_name, changes_name, *columns):
    """``columns`` of a table's current rows; beside them, only what decides the newest version is read."""
    needed = dict.fromkeys([*spec.identity, spec.order_by, *columns])
    base = with_order(read_input(spark, data_dir, base_name).select(*needed), 0)
    changes = with_order(read_input(spark, data_dir, changes_name), "commit_id")
    return upsert(base, changes.select(base.columns), spec.identity, spec.order_by).select(*needed)


def event_report_on_snapshot(spark: SparkSession, data_dir: str, tz: str = R.REPORT_TZ) -> DataFrame:
    """Daily event report over the current snapshots of events and profiles."""
    events = _snapshot(spark, data_dir, EVENT_SPEC, "event_base", "event_changes", "_profile_id", "_order_date")
    customers = _snapshot(spark, data_dir, PROFILE_SPEC, "profile_base", "profile_changes", "_name", "_import_method")
    return R.daily_event_report(events, customers, tz).select(EVENT_REPORT_COLUMNS)


def tag_report_on_snapshot(spark: SparkSession, data_dir: str, trait_id: str | None = None,
                           audience_traits=None) -> DataFrame:
    """Tag distribution over the tag snapshot that includes pending changes."""
    tags = _snapshot(spark, data_dir, TAG_SPEC, "tag_base", "tag_changes", "_value_text", "_value_num")
    customers = read_input(spark, data_dir, "profile_base")
    trait_id = trait_id or busiest_traits(read_input(spark, data_dir, "tag_base"), 1)[0]
    return R.tag_distribution(tags, customers, trait_id, audience_traits)

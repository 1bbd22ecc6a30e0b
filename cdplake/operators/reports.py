"""The daily event report, the tag-value distribution and the shared result table.

The event report reduces events per profile, type and day before its join and
then aggregates; the tag report is a semi-join plus one aggregate.  Aggregates
run partially before their shuffle, and the single exact distinct count is
planned by Spark's distinct-aggregate rewrite (expand, partial, final), so a hot
profile or channel never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdplake.functions.columns import REPORT_TZ, local_day
from cdplake.operators.audiences import audience, in_audience
from cdplake.operators.filters import non_blank, time_range, with_traits
from cdplake.operators.skew import balanced_join

ENRICH_COLUMNS = {"_name": "profile_name", "_import_method": "profile_channel", "_creator_id": "profile_creator"}


def enrich_events(events: DataFrame, customers: DataFrame, columns: dict | None = None,
                  hot: list[tuple] | None = None) -> DataFrame:
    """Left-join profile attributes onto events; events without a profile keep nulls.

    A profile stored twice pairs twice, as a plain equi-join does.  The join
    shuffles both sides by profile id, except for hot profiles (a shared guest
    account can own a tenth of all events): their events are joined map-side
    against a broadcast of just their profile rows.  The profile side as a whole
    is never forced into a broadcast because it grows with the data.  ``hot``
    lists hot profile ids when the caller already knows them (for instance from
    the stored events under a snapshot); otherwise they are found in ``events``.
    """
    columns = columns or ENRICH_COLUMNS
    prof = customers.select(F.col("_id").alias("__pid"), *[F.col(c).alias(a) for c, a in columns.items()])
    return balanced_join(events, prof, ["_profile_id"], ["__pid"], "left", hot=hot).drop("__pid")


def daily_event_report(events: DataFrame, customers: DataFrame, tz: str = REPORT_TZ,
                       start=None, end=None, measure: str = "_external_id") -> DataFrame:
    """Per profile channel, event type and local day of the event: order dates
    counted, ``measure`` (the event id) summed as ``id_sum`` and distinct profile names counted.

    ``start``/``end`` optionally keep only events whose ``_order_date`` lies in the
    closed range; grouping still uses the day of ``_date_created``.

    Events are first reduced per (profile, type, day) with a partial aggregate, so
    the join sees at most one row per profile, type and day: a profile owning a
    tenth of all events adds only its days to the join.  Each reduced row then
    pairs with every stored row of its profile (or none), exactly as the events
    would, so counts and sums multiply by the number of pairs.
    """
    ev = events.select("_profile_id", "_event_type", "_date_created", "_order_date", F.col(measure).alias("measure"))
    if start is not None or end is not None:
        ev = time_range(ev, "_order_date", start, end)
    per_profile = (ev.groupBy("_profile_id", F.col("_event_type").alias("event_type"),
                              local_day("_date_created", tz).alias("day"))
                   .agg(F.count("_order_date").alias("od"), F.sum("measure").alias("ids")))
    prof = customers.select(F.col("_id").alias("__pid"), F.col("_name").alias("profile_name"),
                            F.col("_import_method").alias("channel"))
    pairs = per_profile.join(prof, per_profile["_profile_id"] == prof["__pid"], "left")
    return (pairs.groupBy("channel", "event_type", "day")
            .agg(F.sum("od").cast("long").alias("order_dates"),
                 F.sum("ids").alias("id_sum"),
                 F.count_distinct("profile_name").alias("distinct_names")))


def tag_distribution(tags: DataFrame, customers: DataFrame, trait_id: str, audience_traits=None) -> DataFrame:
    """Rows and value sum per (text, number, trait) of one trait's tags within an audience.

    The audience is the stored non-blank profiles holding ``audience_traits``
    (default: ``trait_id`` itself).
    """
    members = audience(customers, tags, audience_traits if audience_traits is not None else trait_id)
    rows = in_audience(with_traits(tags, trait_id), members, "_profile_id")
    return _distribution(rows)


def _distribution(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(F.col("_value_text").alias("value_text"), F.col("_value_num").alias("value_num"),
                         F.col("_trait_id").alias("trait_id"))
            .agg(F.count(F.lit(1)).alias("tag_rows"), F.sum("_value_num").cast("long").alias("value_sum")))


def tag_distribution_all(tags: DataFrame, customers: DataFrame) -> DataFrame:
    """The tag distribution of every trait at once, each within its own audience.

    A tag row's own trait is held by its profile, so the row is in its trait's
    audience exactly when its profile is stored with a non-blank id: one
    semi-join against the distinct stored ids covers every trait.
    """
    ids = non_blank(customers, "_id").select(F.col("_id").alias("_profile_id")).distinct()
    return _distribution(tags.join(ids, "_profile_id", "left_semi"))


def event_report_slots(report: DataFrame) -> DataFrame:
    """The event report in the result table's six text slots (the channel is not kept)."""
    return report.select(F.col("day").alias("t1"), F.col("distinct_names").cast("string").alias("t2"),
                         F.lit("").alias("t3"), F.col("order_dates").cast("string").alias("d1"),
                         F.col("event_type").alias("d2"), F.col("id_sum").cast("string").alias("d3"))


def tag_report_slots(report: DataFrame) -> DataFrame:
    """The tag report in the result table's six text slots."""
    return report.select(F.col("value_text").alias("t1"), F.col("trait_id").alias("t2"), F.lit("").alias("t3"),
                         F.col("value_num").cast("string").alias("d1"), F.col("tag_rows").cast("string").alias("d2"),
                         F.col("value_sum").cast("string").alias("d3"))


def stamp(slots: DataFrame, task_id: str, run_time=None) -> DataFrame:
    """One run time and one task id for every row of a report run."""
    ts = F.lit(run_time).cast("timestamp") if run_time is not None else F.current_timestamp()
    return slots.withColumns({"_date_created": ts, "task_id": F.lit(task_id)})


def preview(report: DataFrame, order_by, n: int = 1) -> DataFrame:
    """The first ``n`` rows in a fixed order (nulls first), so a preview repeats across runs.

    ``orderBy`` + ``limit`` plans as a per-partition top-n followed by a merge,
    so only n rows per task travel.
    """
    return report.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)

"""Sales jobs: order amounts by day and channel, traits derived from purchases, buyer scores and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdplake.functions.columns import REPORT_TZ, blank, local_day
from cdplake.operators.merge import latest_per_key
from cdplake.schemas import EVENT_SPEC, PROFILE_SPEC, TAG_SPEC
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable

ORDER_TRAIT = "ord1"


def amount(text: str) -> Column:
    """An amount written with up to 18 digits and two decimals; any other text is none."""
    return F.when(F.col(text).rlike(r"^-?[0-9]{1,18}(\.[0-9]{1,2})?\z"), F.col(text).cast("decimal(20,2)"))


def currency(text: str) -> Column:
    """A currency code in upper case without surrounding white space; null if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+\z", "")), F.lit(""))


def is_order() -> Column:
    return F.lower("_event_type") == "checkout"


def daily_sales(events: DataFrame, profiles: DataFrame, measure: str = "attr3", tz: str = REPORT_TZ) -> DataFrame:
    """Amounts in ``measure`` per profile channel, event type, local day and currency, every event and profile in its newest version."""
    needed = dict.fromkeys([*EVENT_SPEC.identity, "_date_created", "_profile_id", measure, "attr4"])
    current = latest_per_key(events.select(*needed), EVENT_SPEC.identity)
    # a busy profile joins as one row for each of its days
    per_profile = (current.select("_profile_id", F.col("_event_type").alias("event_type"), local_day("_date_created", tz).alias("day"),
                                  currency("attr4").alias("currency"), amount(measure).alias("amount"))
                   .where(F.col("amount").isNotNull()).groupBy("_profile_id", "event_type", "day", "currency")
                   .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount")))
    channels = latest_per_key(profiles.select("_id", "_date_created", "_import_method"), PROFILE_SPEC.identity)
    channels = channels.select(F.col("_id").alias("_profile_id"), F.col("_import_method").alias("channel"))
    return (per_profile.join(channels, "_profile_id", "left").groupBy("channel", "event_type", "day", "currency")
            .agg(F.sum("orders").alias("orders"), F.sum("amount").cast("decimal(38,2)").alias("amount")))


def daily_sales_report(spark: SparkSession, data_dir: str, measure: str = "attr3") -> DataFrame:
    """Order amounts per profile channel, event type, day in the report's time zone and currency."""
    return daily_sales(read_input(spark, data_dir, "event_base"), read_input(spark, data_dir, "profile_base"), measure)


def order_trait(events: DataFrame) -> DataFrame:
    """Favourite product, number of orders and last order of every profile with a purchase.

    Rows that repeat an order id are one order.  The favourite is the product in most
    orders, among equals the first by name.
    """
    orders = events.where(is_order() & ~blank("_profile_id"))
    counted = (orders.groupBy("_profile_id", "_external_id").agg(F.max("_date_created").alias("last"))
               .groupBy("_profile_id").agg(F.count(F.lit(1)).cast("int").alias("_value_num"), F.max("last").alias("_value_date")))
    products = orders.where(F.col("attr2").isNotNull()).select("_profile_id", "attr2", "_external_id").distinct()
    favourite = (products.groupBy("_profile_id", "attr2").agg(F.count(F.lit(1)).alias("n"))
                 .groupBy("_profile_id").agg(F.min(F.struct(-F.col("n"), F.col("attr2"))).alias("best"))
                 .select("_profile_id", F.col("best.attr2").alias("_value_text")))
    return counted.join(favourite, "_profile_id", "left")


def build_order_trait(spark: SparkSession, data_dir: str, trait_id: str = ORDER_TRAIT, run_time=None, out_dir: str | None = None) -> DataFrame:
    """Derive a trait from each profile's purchases and let it replace that trait's folder of the tag table.

    A new table in ``out_dir`` is first loaded with the stored tags.  Other traits keep their files.
    """
    table = KeyedTable(spark, TAG_SPEC, out_dir or run_dir(spark, "build_order_trait"))
    if table.is_new:
        table.bulk_insert(read_input(spark, data_dir, "tag_base"))
    at = F.lit(run_time or spark.sql("SELECT current_timestamp()").first()[0]).cast("timestamp")  # one time for all rows
    rows = order_trait(read_input(spark, data_dir, "event_base"))
    table.replace_folder((trait_id,), rows.withColumns({"_trait_id": F.lit(trait_id), "_date_created": at, "_last_updated": at}))
    return table.read_base().where(F.col("_trait_id") == F.lit(trait_id))


def event_sessions(spark: SparkSession, data_dir: str, pause_minutes: int = 30) -> DataFrame:
    """Each profile's events as sessions: runs without a pause of more than ``pause_minutes``.

    Every event counts in its newest version.  Events are first reduced to the
    distinct instants of a profile and cut by day, so that no task sorts all events
    of a busy profile; sessions that touch across midnight are joined afterwards.
    """
    events = read_input(spark, data_dir, "event_base")
    newest = F.min(F.struct(-F.unix_micros("_date_created"), F.col("_profile_id").isNull(), F.col("_profile_id").alias("id"), F.col("_date_created").alias("at")))
    current = events.groupBy(*EVENT_SPEC.identity).agg(newest.alias("n")).select(F.col("n.id").alias("_profile_id"), "n.at", is_order().alias("order"))
    instants = (current.where(~blank("_profile_id")).groupBy("_profile_id", "at")
                .agg(F.count(F.lit(1)).alias("events"), F.count_if("order").alias("orders")))
    parts = instants.select("_profile_id", F.to_date("at").alias("day"), F.col("at").alias("start"), F.col("at").alias("end"), "events", "orders")
    for group in (["_profile_id", "day"], ["_profile_id"]):  # the second round sees a few rows for each day
        before = Window.partitionBy(*group).orderBy("start")
        apart = F.coalesce(F.unix_micros("start") - F.unix_micros(F.lag("end").over(before)) > pause_minutes * 60_000_000, F.lit(True))
        parts = (parts.withColumn("apart", apart.cast("int")).withColumn("session", F.sum("apart").over(before))
                 .groupBy(*group, "session").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("events").alias("events"), F.sum("orders").alias("orders")))
    return parts.select("_profile_id", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "events", "orders")


DAILY_SALES_SQL = """
WITH e AS (
  SELECT * FROM event_base
  QUALIFY row_number() OVER (PARTITION BY _external_id, _event_type, partition ORDER BY _date_created DESC, _profile_id DESC NULLS LAST, attr3 DESC NULLS LAST, attr4 DESC NULLS LAST) = 1),
p AS (
  SELECT * FROM profile_base
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _date_created DESC, _import_method DESC NULLS LAST) = 1)
SELECT p._import_method AS channel, e._event_type AS event_type, strftime(timezone('Asia/Shanghai', e._date_created), '%Y-%m-%d') AS day,
       nullif(upper(trim(e.attr4)), '') AS currency, count(*) AS orders, sum(CAST(e.attr3 AS DECIMAL(20,2))) AS amount
FROM e LEFT JOIN p ON e._profile_id = p._id
WHERE regexp_full_match(e.attr3, '-?[0-9]{1,18}(\\.[0-9]{1,2})?')
GROUP BY 1, 2, 3, 4
"""

ORDER_TRAIT_SQL = """
WITH o AS (SELECT * FROM event_base WHERE lower(_event_type) = 'checkout' AND _profile_id <> ''),
f AS (
  SELECT _profile_id, attr2 FROM o WHERE attr2 IS NOT NULL GROUP BY 1, 2
  QUALIFY row_number() OVER (PARTITION BY _profile_id ORDER BY count(DISTINCT _external_id) DESC, attr2) = 1)
SELECT o._profile_id, any_value(f.attr2) AS _value_text, CAST(count(DISTINCT _external_id) AS INTEGER) AS _value_num, max(_date_created) AS _value_date
FROM o LEFT JOIN f USING (_profile_id) GROUP BY 1
"""

EVENT_SESSIONS_SQL = """
WITH e AS (
  SELECT _profile_id, _date_created AS t, lower(_event_type) = 'checkout' AS o FROM event_base
  QUALIFY row_number() OVER (PARTITION BY _external_id, _event_type, partition ORDER BY _date_created DESC, _profile_id NULLS LAST) = 1),
s AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY _profile_id ORDER BY t) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS apart
  FROM e WHERE _profile_id <> ''),
n AS (SELECT *, sum(apart) OVER (PARTITION BY _profile_id ORDER BY t, apart DESC ROWS UNBOUNDED PRECEDING) AS number FROM s)
SELECT _profile_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events, count(*) FILTER (o) AS orders
FROM n GROUP BY _profile_id, number
"""

"""Marketing jobs: which profiles buy, which channel led to an order, and where buyers drop out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import blank
from cdplake.operators.scores import score, score_limits
from cdplake.operators.timelines import DAY, with_greatest_before
from cdplake.plans.sales import amount, currency, is_order
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import stage

FUNNEL = ("page_visit", "item_view", "cart_add", "checkout")


def first_of_newest(*columns: str) -> Column:
    """Of the newest rows the first by ``columns``, nulls last."""
    return F.min(F.struct(-F.unix_micros("_date_created"), F.col("_date_created").alias("at"),
                          *[part for c in columns for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c).alias(c))]))


def current_orders(events: DataFrame, *columns: str) -> DataFrame:
    """One row for each order id, ``_external_id, at`` and ``columns``: the newest version of the order."""
    newest = events.where(is_order()).groupBy("_external_id").agg(first_of_newest(*columns).alias("o"))
    return newest.select("_external_id", "o.at", *[f"o.{c}" for c in columns])


def score_buyers(spark: SparkSession, data_dir: str, code: str = "CNY") -> DataFrame:
    """Every profile with an order, scored from 1 to 5 by its last order, its number of orders and their amount in currency ``code``."""
    orders = current_orders(read_input(spark, data_dir, "event_base"), "_profile_id", "attr3", "attr4").where(~blank("_profile_id"))
    paid = F.when(currency("attr4") == F.lit(code), amount("attr3"))
    buyers = orders.groupBy("_profile_id").agg(F.max("at").alias("last_order"), F.count(F.lit(1)).alias("orders"),
                                               F.coalesce(F.sum(paid), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    # read several times below
    buyers = stage(buyers.withColumn("last", F.unix_micros("last_order")), run_dir(spark, "buyers"))
    return buyers.select("_profile_id", "last_order", "orders", "amount", *[
        score(column, score_limits(buyers, column)).alias(name) for column, name in (("last", "recency"), ("orders", "frequency"), ("amount", "monetary"))])


def attribute_orders(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Every order with the channel and time of its profile's last visit in the ``days`` before it, null without one."""
    events = read_input(spark, data_dir, "event_base")
    orders = current_orders(events, "_profile_id").select("_external_id", "_profile_id", F.unix_micros("at").alias("at"), F.col("at").alias("order_time"))
    visits = (events.where(F.lower("_event_type").isin("page_visit", "item_view") & ~blank("_import_method") & ~blank("_profile_id"))
              .groupBy("_profile_id", F.unix_micros("_date_created").alias("at"), F.col("_date_created").alias("time"))
              .agg(F.min("_import_method").alias("channel"))
              .select("_profile_id", "at", F.struct("at", "time", "channel").alias("visit")))
    both = orders.where(~blank("_profile_id")).unionByName(visits, allowMissingColumns=True)
    found = with_greatest_before(both, "visit", "last").where(F.col("_external_id").isNotNull())
    recent = F.when(F.col("at") - F.col("last.at") <= days * DAY, F.col("last"))
    # orders of nobody have no visits and would all meet in one task
    nobody = orders.where(blank("_profile_id")).withColumn("last", F.lit(None).cast(found.schema["last"].dataType))
    return (found.select(nobody.columns).unionByName(nobody).withColumn("recent", recent)
            .select("_external_id", "_profile_id", "order_time", F.col("recent.channel").alias("channel"), F.col("recent.time").alias("visit_time")))


def conversion_funnel(spark: SparkSession, data_dir: str, steps=FUNNEL, days: int = 30) -> DataFrame:
    """Per profile channel, how many profiles pass through the first 1, 2, ... of the event types ``steps`` in this order within ``days``."""
    kind = F.lower("_event_type")
    rows = (read_input(spark, data_dir, "event_base").where(kind.isin([s.lower() for s in steps]) & ~blank("_profile_id"))
            .groupBy("_profile_id", F.unix_micros("_date_created").alias("at"))
            .agg(*[F.max(kind == s.lower()).alias(f"is{i}") for i, s in enumerate(steps)]))
    # for each event the latest start of a way through the steps that ends with it
    rows = rows.withColumn("start0", F.when(F.col("is0"), F.col("at")))
    for i in range(1, len(steps)):
        rows = with_greatest_before(stage(rows, run_dir(spark, "funnel")), f"start{i - 1}", "before")
        rows = rows.withColumn(f"start{i}", F.when(F.col(f"is{i}"), F.col("before"))).drop("before")
    reached = rows.groupBy("_profile_id").agg(F.max(F.greatest(F.lit(0), *[
        F.when(F.col("at") - F.col(f"start{i}") <= days * DAY, F.lit(i + 1)) for i in range(len(steps))])).alias("reached")).where("reached > 0")
    channels = (read_input(spark, data_dir, "profile_base").groupBy(F.col("_id").alias("_profile_id"))
                .agg(first_of_newest("_import_method").alias("p")).select("_profile_id", F.col("p._import_method").alias("channel")))
    counts = reached.join(channels, "_profile_id", "left").groupBy("channel").agg(F.array(*[
        F.struct(F.lit(i).alias("step"), F.lit(s).alias("event_type"), F.count_if(F.col("reached") >= i).alias("profiles"))
        for i, s in enumerate(steps, 1)]).alias("steps"))
    return counts.select("channel", F.inline("steps"))


ORDERS_CTE = """
o AS (
  SELECT * FROM event_base WHERE lower(_event_type) = 'checkout'
  QUALIFY row_number() OVER (PARTITION BY _external_id ORDER BY _date_created DESC, _profile_id NULLS LAST, attr3 NULLS LAST, attr4 NULLS LAST) = 1)"""

SCORE_BUYERS_SQL = f"""
WITH {ORDERS_CTE},
b AS (
  SELECT _profile_id, max(_date_created) AS last_order, count(*) AS orders,
         coalesce(sum(CASE WHEN upper(trim(attr4)) = 'CNY' AND regexp_full_match(attr3, '-?[0-9]{{1,18}}(\\.[0-9]{{1,2}})?')
                           THEN CAST(attr3 AS DECIMAL(20,2)) END), 0) AS amount
  FROM o WHERE _profile_id <> '' GROUP BY 1)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM b
"""

ATTRIBUTE_ORDERS_SQL = f"""
WITH {ORDERS_CTE},
v AS (
  SELECT _profile_id, _date_created, min(_import_method) AS channel FROM event_base
  WHERE lower(_event_type) IN ('page_visit', 'item_view') AND _import_method <> '' AND _profile_id <> '' GROUP BY 1, 2),
a AS (
  SELECT o._external_id, o._profile_id, o._date_created AS order_time, v.channel, v._date_created AS visit_time
  FROM o ASOF LEFT JOIN v ON o._profile_id = v._profile_id AND o._date_created > v._date_created)
SELECT _external_id, _profile_id, order_time,
       CASE WHEN order_time - visit_time <= INTERVAL 720 HOUR THEN channel END AS channel,
       CASE WHEN order_time - visit_time <= INTERVAL 720 HOUR THEN visit_time END AS visit_time
FROM a
"""

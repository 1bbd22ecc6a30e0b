"""Profile jobs: what is known of each profile, which profiles are one person, whom
a campaign can reach, and the removal of profiles that are no longer active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import blank
from cdplake.operators.audiences import audience
from cdplake.operators.links import linked_groups
from cdplake.operators.skew import balanced_join
from cdplake.schemas import EVENT_SPEC, IDENTITY_SPEC, PROFILE_SPEC, TAG_SPEC
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable, stage

CAMPAIGN_TRAITS = ("a3f1", "9c07")
INACTIVE_SINCE = "2025-07-01T00:00:00+08:00"


def profile_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each stored profile: newest name, number and span of its events, its traits and contact channels."""
    profiles, events, tags, identities = (read_input(spark, data_dir, f"{name}_base") for name in ("profile", "event", "tag", "identity"))
    # newest first, then a name before none, then the smallest name
    newest = F.min(F.struct(-F.unix_micros("_date_created"), F.col("_name").isNull(), F.col("_name").alias("name")))
    names = profiles.groupBy("_id").agg(newest.alias("n")).select("_id", "n.name")
    # every table is reduced to one row per profile before the join, so none multiplies another;
    # events are first reduced by their identity, which spreads those of a busy profile over all tasks
    each = (events.where(F.col("_profile_id").isNotNull()).groupBy("_profile_id", *EVENT_SPEC.identity)
            .agg(F.min("_date_created").alias("first"), F.max("_date_created").alias("last")))
    activity = each.groupBy(F.col("_profile_id").alias("_id")).agg(
        F.count(F.lit(1)).alias("events"), F.min("first").alias("first_event"), F.max("last").alias("last_event"))
    traits = tags.groupBy(F.col("_profile_id").alias("_id")).agg(F.array_sort(F.collect_set("_trait_id")).alias("traits"))
    channels = identities.where(~blank("_value")).groupBy("_id").agg(F.array_sort(F.collect_set("_type")).alias("channels"))
    none = F.array().cast("array<string>")
    return (names.join(activity, "_id", "left").join(traits, "_id", "left").join(channels, "_id", "left")
            .select("_id", "name", F.coalesce("events", F.lit(0)).alias("events"), "first_event", "last_event",
                    F.coalesce("traits", none).alias("traits"), F.coalesce("channels", none).alias("channels")))


def persons(ids: DataFrame, identities: DataFrame) -> DataFrame:
    """``_id, person_id, profiles``: each of the distinct ``ids`` with the least id of its person and the person's number of profiles.

    Profiles that hold the same identifier value are one person, and so are those that
    a chain of such pairs joins.  Null and empty values join nothing.
    """
    held = identities.where(~blank("_value")).select("_id", "_value").distinct()
    # a value's holders are linked with the least of them only, not with each other
    shared = held.groupBy(F.col("_value").alias("value")).agg(F.min("_id").alias("a"), F.max("_id").alias("last")).where("a < last")
    links = balanced_join(held, shared, ["_value"], ["value"], "inner").select("a", F.col("_id").alias("b"))
    groups = stage(linked_groups(links), run_dir(ids.sparkSession, "persons"))
    sizes = groups.groupBy(F.col("root").alias("person")).agg(F.min("node").alias("person_id"), F.count(F.lit(1)).alias("profiles"))
    linked = balanced_join(groups, sizes, ["root"], ["person"], "inner").select(F.col("node").alias("_id"), "person_id", "profiles")
    return ids.join(linked, "_id", "left").select("_id", F.coalesce("person_id", "_id").alias("person_id"), F.coalesce("profiles", F.lit(1)).alias("profiles"))


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each profile, found through the identifiers that profiles share."""
    identities = read_input(spark, data_dir, "identity_base")
    ids = read_input(spark, data_dir, "profile_base").select("_id").unionByName(identities.select("_id")).distinct()
    return persons(ids, identities)


def campaign_contacts(spark: SparkSession, data_dir: str, trait_ids=CAMPAIGN_TRAITS) -> DataFrame:
    """The current identifiers of the stored profiles that hold all of ``trait_ids``.

    The newest identifier of a type counts; where it is null or empty, the profile
    has withdrawn that channel.
    """
    members = audience(read_input(spark, data_dir, "profile_base"), read_input(spark, data_dir, "tag_base"), trait_ids)
    current = (read_input(spark, data_dir, "identity_base").groupBy(*IDENTITY_SPEC.identity)
               .agg(F.max(F.struct("_date_created", "_value")).alias("newest")).select("_id", "_type", "newest._value"))
    return current.where(~blank("_value")).join(members, "_id", "left_semi")


def inactive_profiles(profiles: DataFrame, events: DataFrame, cutoff: str) -> DataFrame:
    """Ids of stored profiles without a profile row or an event of their own since ``cutoff``."""
    since = F.col("_date_created") >= F.lit(cutoff).cast("timestamp")
    active = profiles.where(since).select("_id").unionByName(events.where(since).select(F.col("_profile_id").alias("_id")))
    return profiles.select("_id").distinct().join(active.distinct(), "_id", "left_anti")


def purge_inactive_profiles(spark: SparkSession, data_dir: str, cutoff: str = INACTIVE_SINCE, out_dir: str | None = None) -> DataFrame:
    """Remove all rows of profiles inactive since ``cutoff`` from the four tables; count what went and what stays in each folder.

    Tables that are new in ``out_dir`` are first loaded with the stored rows.  Folders
    that lose no row keep their files, and a second run removes nothing.
    """
    root, tables = out_dir or run_dir(spark, "purge_inactive_profiles"), {}
    for spec in (PROFILE_SPEC, EVENT_SPEC, IDENTITY_SPEC, TAG_SPEC):
        tables[spec.name] = KeyedTable(spark, spec, f"{root}/{spec.name}")
        if tables[spec.name].is_new:
            tables[spec.name].bulk_insert(read_input(spark, data_dir, f"{spec.name}_base"))
    gone = inactive_profiles(tables["profile"].read_base(), tables["event"].read_base(), cutoff)
    # kept apart, because the tables that it is read from change below; profiles go last, so that a run that breaks off can be repeated
    gone = stage(gone, run_dir(spark, "inactive"))
    counts = []
    for name, column in (("tag", "_profile_id"), ("identity", "_id"), ("event", "_profile_id"), ("profile", "_id")):
        folders = tables[name].remove(gone, column)
        counts += [(name, str(value) if tables[name].spec.partition_by else None, removed, kept) for value, removed, kept in folders]
    counted = spark.createDataFrame(counts, "table_name string, partition_value string, removed_rows long, kept_rows long")
    return counted.groupBy("table_name", "partition_value").agg(F.sum("removed_rows").alias("removed_rows"), F.sum("kept_rows").alias("kept_rows"))


PROFILE_OVERVIEW_SQL = """
WITH names AS (
  SELECT _id, _name AS name FROM profile_base
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY _date_created DESC, _name NULLS LAST) = 1),
activity AS (
  SELECT _profile_id AS _id, count(DISTINCT struct_pack(a := _external_id, b := _event_type, c := partition)) AS events,
         min(_date_created) AS first_event, max(_date_created) AS last_event
  FROM event_base GROUP BY 1),
traits AS (SELECT _profile_id AS _id, list_sort(list(DISTINCT _trait_id)) AS traits FROM tag_base GROUP BY 1),
channels AS (
  SELECT _id, list_sort(list(DISTINCT _type) FILTER (_type IS NOT NULL)) AS channels
  FROM identity_base WHERE _value <> '' GROUP BY 1)
SELECT _id, name, coalesce(events, 0) AS events, first_event, last_event,
       coalesce(traits, []::VARCHAR[]) AS traits, coalesce(channels, []::VARCHAR[]) AS channels
FROM names LEFT JOIN activity USING (_id) LEFT JOIN traits USING (_id) LEFT JOIN channels USING (_id)
"""

RESOLVE_IDENTITIES_SQL = """
WITH RECURSIVE pairs AS (
  SELECT DISTINCT a._id AS a, b._id AS b FROM identity_base a JOIN identity_base b USING (_value)
  WHERE _value <> '' AND a._id <> b._id),
reached AS (
  SELECT _id, _id AS other FROM (SELECT _id FROM profile_base UNION SELECT _id FROM identity_base)
  UNION
  SELECT _id, b FROM reached JOIN pairs ON other = a)
SELECT _id, min(other) AS person_id, count(*) AS profiles FROM reached GROUP BY _id
"""

CAMPAIGN_CONTACTS_SQL = """
SELECT _id, _type, _value FROM (
  SELECT _id, _type, _value FROM identity_base
  QUALIFY row_number() OVER (PARTITION BY _id, _type ORDER BY _date_created DESC, _value DESC NULLS LAST) = 1)
WHERE _value <> '' AND _id <> '' AND _id IN (SELECT _id FROM profile_base)
  AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = 'a3f1')
  AND _id IN (SELECT _profile_id FROM tag_base WHERE _trait_id = '9c07')
"""

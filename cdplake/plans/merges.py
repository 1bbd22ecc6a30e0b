"""Merge jobs: newest-version-wins reductions and upserts of the keyed tables,
snapshots, compaction, version retention and change-batch diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import local_month, profile_view
from cdplake.operators.merge import (latest_per_key, overlapping_keys, retain_versions, split_by_keys,
                                     stale_rows, upsert, with_order)
from cdplake.operators.skew import balanced_join
from cdplake.schemas import EVENT_SPEC, IDENTITY_SPEC, PROFILE_SPEC, TAG_SPEC, TableSpec
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable

DEFAULT_TAG_COMMIT = 3
CONCURRENT_COMMIT = 1
CONCURRENT_WRITERS = ("backfill_east", "backfill_west")


def _stored(spark, data_dir, name):
    return with_order(read_input(spark, data_dir, name), 0)


def _changes(spark, data_dir, name, spec: TableSpec):
    df = read_input(spark, data_dir, name)
    return with_order(df, "commit_id").select(*spec.columns, "_commit", "_seq")


# --------------------------------------------------------------------- reductions
def latest_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored row per profile id; bulk-load duplicates collapse."""
    return profile_view(latest_per_key(read_input(spark, data_dir, "profile_base"), PROFILE_SPEC.identity))


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored row per event identity within its month folder."""
    return latest_per_key(read_input(spark, data_dir, "event_base"), EVENT_SPEC.identity)


def latest_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored row per (id, type); a null type is one identity."""
    return latest_per_key(read_input(spark, data_dir, "identity_base"), IDENTITY_SPEC.identity)


def latest_tag_changes(spark: SparkSession, data_dir: str, commit: int = DEFAULT_TAG_COMMIT) -> DataFrame:
    """One commit's tag changes reduced to the newest row per (profile, trait)."""
    rows = read_input(spark, data_dir, "tag_changes").where(F.col("commit_id") == F.lit(commit))
    return latest_per_key(rows.select(TAG_SPEC.columns), TAG_SPEC.identity)


# --------------------------------------------------------------------- upserts written to tables
def apply_changes(spark: SparkSession, base: DataFrame, changes: DataFrame, spec: TableSpec,
                  root: str) -> KeyedTable:
    """Upsert ``changes`` into the table at ``root``, rewriting only the partitions
    they touch.  A new table is first loaded with ``base``; running again changes nothing."""
    table = KeyedTable(spark, spec, root)
    if table.is_new:
        table.bulk_insert(base)
    table.merge_into_base(changes)
    return table


def upsert_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every profile change commit to the stored profiles and write the table."""
    table = apply_changes(spark, _stored(spark, data_dir, "profile_base"),
                          _changes(spark, data_dir, "profile_changes", PROFILE_SPEC), PROFILE_SPEC,
                          out_dir or run_dir(spark, "upsert_profiles"))
    return profile_view(table.read_base())


def upsert_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every event change commit by identity and month folder; only touched folders are rewritten."""
    table = apply_changes(spark, _stored(spark, data_dir, "event_base"),
                          _changes(spark, data_dir, "event_changes", EVENT_SPEC), EVENT_SPEC,
                          out_dir or run_dir(spark, "upsert_events"))
    return table.read_base()


def upsert_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every tag change commit, one row per profile and trait; only touched trait folders are rewritten."""
    table = apply_changes(spark, _stored(spark, data_dir, "tag_base"),
                          _changes(spark, data_dir, "tag_changes", TAG_SPEC), TAG_SPEC,
                          out_dir or run_dir(spark, "upsert_tags"))
    return table.read_base()


def add_event_type(spark: SparkSession, data_dir: str, commit: int = CONCURRENT_COMMIT,
                   writers=CONCURRENT_WRITERS, out_dir: str | None = None) -> DataFrame:
    """Upsert two concurrent writers' new-type event batches onto the stored events.

    Identities both writers changed are reported (written next to the table as
    ``overlaps/``) before the merge, as optimistic concurrency would see them.
    """
    root = out_dir or run_dir(spark, "add_event_type")
    changes = read_input(spark, data_dir, "event_changes").where(
        (F.col("commit_id") == F.lit(commit)) & F.col("writer").isin(list(writers)))
    a, b = (changes.where(F.col("writer") == F.lit(w)) for w in writers)
    overlapping_keys(a, b, EVENT_SPEC.identity).write.mode("overwrite").parquet(f"{root}/overlaps")
    ordered = with_order(changes, "commit_id").select(*EVENT_SPEC.columns, "_commit", "_seq")
    table = apply_changes(spark, _stored(spark, data_dir, "event_base"), ordered, EVENT_SPEC, root)
    return table.read_base()


# --------------------------------------------------------------------- snapshots and compaction
def profile_snapshot(spark: SparkSession, data_dir: str, commit: int | None = None) -> DataFrame:
    """Profile table as of ``commit`` (default: the latest), from stored rows and
    pending changes, without rewriting anything."""
    changes = _changes(spark, data_dir, "profile_changes", PROFILE_SPEC)
    if commit is not None:
        changes = changes.where(F.col("_commit") <= F.lit(commit))
    merged = upsert(_stored(spark, data_dir, "profile_base"), changes, PROFILE_SPEC.identity)
    return profile_view(merged)


def stage_change_batches(table: KeyedTable, changes: DataFrame) -> list[tuple[str, int]]:
    """Write each (writer, commit) of a typed change set as its own pending batch."""
    named = changes.withColumns({"writer": F.coalesce("writer", F.lit("none")), "batch": F.col("commit_id")})
    return table.add_batches(with_order(named, "commit_id"))


def compact_event_changes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold pending event change commits into the stored table, rewriting only touched month folders."""
    table = KeyedTable(spark, EVENT_SPEC, out_dir or run_dir(spark, "compact_event_changes"))
    if table.is_new:
        table.bulk_insert(read_input(spark, data_dir, "event_base"))
    stage_change_batches(table, read_input(spark, data_dir, "event_changes"))
    table.compact()
    return table.read_base()


def retain_profile_versions(spark: SparkSession, data_dir: str, commits: int = 2) -> DataFrame:
    """Row versions that a read of any of the last ``commits`` commits still needs, with their commit."""
    history = _stored(spark, data_dir, "profile_base").unionByName(
        _changes(spark, data_dir, "profile_changes", PROFILE_SPEC))
    kept = retain_versions(history, PROFILE_SPEC.identity, commits)
    return profile_view(kept, "_commit").withColumnRenamed("_commit", "commit_id")


# --------------------------------------------------------------------- diagnostics
def overlapping_event_writes(spark: SparkSession, data_dir: str, commit: int = CONCURRENT_COMMIT,
                             writers=CONCURRENT_WRITERS) -> DataFrame:
    """Event identities that two writers both changed in one commit."""
    ch = read_input(spark, data_dir, "event_changes").where(F.col("commit_id") == F.lit(commit))
    a, b = (ch.where(F.col("writer") == F.lit(w)) for w in writers)
    return overlapping_keys(a, b, EVENT_SPEC.identity)


def bulk_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids stored more than once, with their row, distinct-row and version counts."""
    base = read_input(spark, data_dir, "profile_base")
    repeated = base.groupBy("_id").count().where(F.col("count") >= 2).select("_id")
    # only the rows of repeated ids are compared as a whole
    return (split_by_keys(base, repeated, ["_id"])[0].groupBy("_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*base.columns)).alias("distinct_rows"),
                 F.count_distinct("_date_created").alias("distinct_versions"), F.max("_date_created").alias("newest")))


def new_profile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids the change batches would insert, with first commit and change-row count."""
    changes = read_input(spark, data_dir, "profile_changes").select("_id", "commit_id")
    stored = read_input(spark, data_dir, "profile_base").select(F.col("_id").alias("__sid"))
    return (balanced_join(changes, stored, ["_id"], ["__sid"], "left_anti").groupBy("_id")
            .agg(F.min("commit_id").alias("first_commit"), F.count(F.lit(1)).alias("change_rows")))


def stale_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile change rows an upsert discards, with the winning version of their id."""
    stored = with_order(read_input(spark, data_dir, "profile_base"), 0).withColumn("writer", F.lit(None).cast("string"))
    changes = with_order(read_input(spark, data_dir, "profile_changes"), "commit_id").drop("commit_id")
    cols = ["_id", "_date_created", "_commit", "_seq", "writer"]
    stale = stale_rows(stored.select(cols).unionByName(changes.select(cols)), PROFILE_SPEC.identity)
    return stale.where(F.col("_commit") > 0).select(
        "_id", F.col("_commit").alias("commit_id"), "writer", "_date_created", "winning_version")


def pending_profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ids whose stored rows differ from their snapshot row, because pending commits alter them."""
    stored = _stored(spark, data_dir, "profile_base")
    changes = _changes(spark, data_dir, "profile_changes", PROFILE_SPEC)
    best = latest_per_key(changes, PROFILE_SPEC.identity)
    touched, _ = split_by_keys(stored, best.select("_id"), PROFILE_SPEC.identity)
    winners = latest_per_key(touched.unionByName(best), PROFILE_SPEC.identity)
    data = PROFILE_SPEC.columns
    rows = touched.withColumn("__stored", F.lit(1)).unionByName(winners.withColumn("__stored", F.lit(0)))
    per_id = rows.groupBy("_id").agg(
        F.sum("__stored").cast("long").alias("stored_rows"),
        F.max(F.when(F.col("__stored") == 1, F.col("_date_created"))).alias("stored_version"),
        F.max(F.when(F.col("__stored") == 0, F.col("_date_created"))).alias("snapshot_version"),
        F.count_distinct(F.struct(*data)).alias("__distinct"))
    return per_id.where((F.col("stored_rows") == 0) | (F.col("__distinct") > 1)).drop("__distinct")


def change_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct identities of each change batch, per table, commit and writer."""
    def sizes(name, identity, has_writer=True):
        df = read_input(spark, data_dir, name)
        writer = F.col("writer") if has_writer else F.lit(None).cast("string")
        return (df.groupBy(F.lit(name).alias("table_name"), "commit_id", writer.alias("writer"))
                .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*identity)).alias("keys")))
    return (sizes("profile_changes", PROFILE_SPEC.identity)
            .unionByName(sizes("event_changes", EVENT_SPEC.identity))
            .unionByName(sizes("tag_changes", TAG_SPEC.identity, has_writer=False)))


def event_partition_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month folder: rows whose version falls outside the folder's month at UTC+8 and at UTC."""
    ev = read_input(spark, data_dir, "event_base").select("partition", "_date_created")
    outside = lambda tz: F.sum((local_month("_date_created", tz) != F.col("partition")).cast("long"))
    return (ev.groupBy("partition")
            .agg(F.count(F.lit(1)).alias("rows"), outside("+08:00").alias("outside_utc8"),
                 outside("UTC").alias("outside_utc"), F.min("_date_created").alias("min_version"),
                 F.max("_date_created").alias("max_version")))


# Plain-SQL statements of the diagnostics above, over the stored inputs.
BULK_DUPLICATE_KEYS_SQL = """
SELECT _id, count(*) AS rows, count(DISTINCT p) AS distinct_rows,
       count(DISTINCT _date_created) AS distinct_versions, max(_date_created) AS newest
FROM profile_base p GROUP BY _id HAVING count(*) >= 2
"""

NEW_PROFILE_KEYS_SQL = """
SELECT _id, min(commit_id) AS first_commit, count(*) AS change_rows
FROM profile_changes c
WHERE NOT EXISTS (SELECT 1 FROM profile_base b WHERE b._id = c._id)
GROUP BY _id
"""

CHANGE_BATCH_SIZES_SQL = """
SELECT 'profile_changes' AS table_name, commit_id, writer, count(*) AS rows, count(DISTINCT _id) AS keys
FROM profile_changes GROUP BY 1, 2, 3
UNION ALL
SELECT 'event_changes', commit_id, writer, count(*),
       count(DISTINCT struct_pack(a := _external_id, b := _event_type, c := partition))
FROM event_changes GROUP BY 1, 2, 3
UNION ALL
SELECT 'tag_changes', commit_id, CAST(NULL AS VARCHAR), count(*),
       count(DISTINCT struct_pack(a := _profile_id, b := _trait_id))
FROM tag_changes GROUP BY 1, 2, 3
"""

EVENT_PARTITION_CHECK_SQL = """
SELECT partition, count(*) AS rows,
       CAST(sum(CASE WHEN strftime(timezone('UTC', _date_created) + INTERVAL 8 HOUR, '%Y-%m') <> partition
                THEN 1 ELSE 0 END) AS BIGINT) AS outside_utc8,
       CAST(sum(CASE WHEN strftime(timezone('UTC', _date_created), '%Y-%m') <> partition
                THEN 1 ELSE 0 END) AS BIGINT) AS outside_utc,
       min(_date_created) AS min_version, max(_date_created) AS max_version
FROM event_base GROUP BY partition
"""

OVERLAPPING_EVENT_WRITES_SQL = """
SELECT a._external_id, a._event_type, a.partition, a.rows_a, b.rows_b
FROM (SELECT _external_id, _event_type, partition, count(*) AS rows_a FROM event_changes
      WHERE commit_id = 1 AND writer = 'backfill_east' GROUP BY 1, 2, 3) a
JOIN (SELECT _external_id, _event_type, partition, count(*) AS rows_b FROM event_changes
      WHERE commit_id = 1 AND writer = 'backfill_west' GROUP BY 1, 2, 3) b
  ON a._external_id IS NOT DISTINCT FROM b._external_id AND a._event_type IS NOT DISTINCT FROM b._event_type
 AND a.partition IS NOT DISTINCT FROM b.partition
"""

STALE_PROFILE_CHANGES_SQL = """
WITH allrows AS (
  SELECT _id, _date_created, 0 AS c, CAST(NULL AS VARCHAR) AS writer FROM profile_base
  UNION ALL SELECT _id, _date_created, commit_id, writer FROM profile_changes)
SELECT r._id, r.c AS commit_id, r.writer, r._date_created,
       (SELECT max(_date_created) FROM allrows m WHERE m._id = r._id) AS winning_version
FROM allrows r
WHERE r.c > 0 AND EXISTS (
  SELECT 1 FROM allrows o WHERE o._id = r._id AND (
    (o._date_created IS NOT NULL AND r._date_created IS NULL)
    OR o._date_created > r._date_created
    OR (o._date_created IS NOT DISTINCT FROM r._date_created AND o.c > r.c)))
"""


def event_snapshot(spark: SparkSession, data_dir: str, commit: int | None = None) -> DataFrame:
    """Event table as of ``commit`` (default: the latest) from stored rows and pending
    changes, by identity and month folder, without rewriting anything."""
    changes = _changes(spark, data_dir, "event_changes", EVENT_SPEC)
    if commit is not None:
        changes = changes.where(F.col("_commit") <= F.lit(commit))
    return upsert(_stored(spark, data_dir, "event_base"), changes, EVENT_SPEC.identity).select(EVENT_SPEC.columns)


def tag_snapshot(spark: SparkSession, data_dir: str, commit: int | None = None) -> DataFrame:
    """Tag table as of ``commit`` (default: the latest) from stored rows and pending changes."""
    changes = _changes(spark, data_dir, "tag_changes", TAG_SPEC)
    if commit is not None:
        changes = changes.where(F.col("_commit") <= F.lit(commit))
    return upsert(_stored(spark, data_dir, "tag_base"), changes, TAG_SPEC.identity).select(TAG_SPEC.columns)

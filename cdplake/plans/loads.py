"""Load jobs: bulk-load stored rows into keyed tables, register them for SQL
and attach record lineage."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import profile_view
from cdplake.operators.lineage import with_lineage
from cdplake.operators.audiences import busiest_traits
from cdplake.schemas import EVENT_SPEC, IDENTITY_SPEC, PROFILE_SPEC, TAG_SPEC, TableSpec
from cdplake.session import run_dir
from cdplake.sources.inputs import read_input
from cdplake.sources.tables import KeyedTable



def load_table(spark: SparkSession, rows: DataFrame, spec: TableSpec, root: str) -> KeyedTable:
    """Bulk-insert ``rows`` (no key lookup, duplicates kept) into the table at ``root``."""
    table = KeyedTable(spark, spec, root)
    table.bulk_insert(rows)
    return table


def _load(spark, data_dir, name, spec, out_dir, job):
    root = out_dir or run_dir(spark, job)
    return load_table(spark, read_input(spark, data_dir, name), spec, root)


def load_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  database: str = "cdp") -> DataFrame:
    """Load the stored profiles, register the table and read it back."""
    table = _load(spark, data_dir, "profile_base", PROFILE_SPEC, out_dir, "load_profiles")
    table.register(database)
    return profile_view(table.read_base())


def load_events(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str = "cdp") -> DataFrame:
    """Load the stored events into month folders, register table and partitions, read back."""
    table = _load(spark, data_dir, "event_base", EVENT_SPEC, out_dir, "load_events")
    table.register(database)
    return table.read_base()


def load_identities(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    database: str = "cdp") -> DataFrame:
    """Load the stored identifiers (composite key, unpartitioned) and read them back."""
    table = _load(spark, data_dir, "identity_base", IDENTITY_SPEC, out_dir, "load_identities")
    table.register(database)
    return table.read_base()


def load_tags(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: str = "cdp") -> DataFrame:
    """Load all stored tags, one folder per trait, and read them back."""
    table = _load(spark, data_dir, "tag_base", TAG_SPEC, out_dir, "load_tags")
    table.register(database)
    return table.read_base()


def load_trait(spark: SparkSession, data_dir: str, trait_id: str | None = None,
               out_dir: str | None = None, database: str = "cdp") -> DataFrame:
    """Append one trait's rows into its own folder of the tag table.

    The input is pruned to the trait at the scan, and the write touches only the
    folder ``_trait_id=<trait>``: other traits' files stay as they are.
    """
    root = out_dir or run_dir(spark, "load_trait")
    table = KeyedTable(spark, TAG_SPEC, root)
    stored = read_input(spark, data_dir, "tag_base")
    trait_id = trait_id or busiest_traits(stored, 1)[0]
    rows = stored.where(F.col("_trait_id") == F.lit(trait_id))
    table.bulk_insert(rows)
    table.register(database)
    return table.read_base().where(F.col("_trait_id") == F.lit(trait_id))


def register_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    database: str = "cdp") -> DataFrame:
    """Load the four entity tables, register them in ``database`` and count rows
    per table and partition through SQL."""
    root = out_dir or run_dir(spark, "register_tables")
    parts = []
    for name, spec in (("profile_base", PROFILE_SPEC), ("event_base", EVENT_SPEC),
                       ("tag_base", TAG_SPEC), ("identity_base", IDENTITY_SPEC)):
        table = load_table(spark, read_input(spark, data_dir, name), spec, f"{root}/{spec.name}")
        qualified = table.register(database)
        pcol = f"CAST(`{spec.partition_by[0]}` AS STRING)" if spec.partition_by else "CAST(NULL AS STRING)"
        parts.append(f"SELECT '{spec.name}' AS table_name, {pcol} AS partition_value, COUNT(*) AS row_count "
                     f"FROM {qualified} GROUP BY 2")
    return spark.sql(" UNION ALL ".join(parts))


def _now_commit() -> str:
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")[:17]


def _loaded_with_lineage(spark, data_dir, name, spec, commit_time, out_dir, job):
    table = _load(spark, data_dir, name, spec, out_dir, job)
    stored = spark.read.schema(table.base_schema).parquet(table.base_path)
    return with_lineage(stored, spec, commit_time or _now_commit())


def profile_lineage(spark: SparkSession, data_dir: str, commit_time: str | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Loaded profile rows with their lineage: record key ``_id``, no partition path, commit time and data file."""
    df = _loaded_with_lineage(spark, data_dir, "profile_base", PROFILE_SPEC, commit_time, out_dir, "profile_lineage")
    return profile_view(df, "_commit_time", "_record_key", "_partition_path", "_file_name").select(
        "_commit_time", "_record_key", "_partition_path", "_file_name", *profile_view(df).columns)


def event_lineage(spark: SparkSession, data_dir: str, commit_time: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Loaded event rows with their lineage: composite record key, ``partition=<month>`` path, commit time and file."""
    return _loaded_with_lineage(spark, data_dir, "event_base", EVENT_SPEC, commit_time, out_dir, "event_lineage")


def tag_lineage(spark: SparkSession, data_dir: str, commit_time: str | None = None,
                out_dir: str | None = None) -> DataFrame:
    """Loaded tag rows with their lineage: record key the profile id, ``_trait_id=<trait>`` path, commit time and file."""
    return _loaded_with_lineage(spark, data_dir, "tag_base", TAG_SPEC, commit_time, out_dir, "tag_lineage")

"""Export jobs: trait membership and current tag values as key-value cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.functions.columns import blank
from cdplake.operators.audiences import audience, busiest_traits
from cdplake.operators.merge import latest_per_key, with_order
from cdplake.schemas import TAG_SPEC
from cdplake.session import run_dir
from cdplake.sources.cells import cells, write_cells
from cdplake.sources.inputs import read_input


def export_trait_cells(spark: SparkSession, data_dir: str, trait_id: str | None = None,
                       out_dir: str | None = None) -> DataFrame:
    """One cell per profile holding ``trait_id`` (default: the busiest trait): family
    ``id``, qualifier and value the trait id."""
    stored = read_input(spark, data_dir, "tag_base")
    trait_id = trait_id or busiest_traits(stored, 1)[0]
    tags = stored.where((F.col("_trait_id") == F.lit(trait_id)) & ~blank("_profile_id"))
    members = tags.select("_profile_id").distinct()
    c = cells(members, F.col("_profile_id"), "id", F.lit(trait_id), F.lit(trait_id))
    return write_cells(spark, c, out_dir or run_dir(spark, "export_trait_cells"))


def export_tag_value_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every profile's current tag values as cells: family ``tag``, one qualifier per trait,
    the newest text value (stored rows and pending changes together)."""
    base = with_order(read_input(spark, data_dir, "tag_base"), 0)
    changes = with_order(read_input(spark, data_dir, "tag_changes"), "commit_id").select(*base.columns)
    current = latest_per_key(base.unionByName(changes), TAG_SPEC.identity)
    current = current.where(F.col("_value_text").isNotNull() & ~blank("_profile_id"))
    c = cells(current, F.col("_profile_id"), "tag", F.col("_trait_id"), F.col("_value_text"))
    return write_cells(spark, c, out_dir or run_dir(spark, "export_tag_value_cells"))


def audience_cells_export(spark: SparkSession, data_dir: str, trait_ids=None,
                          name: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Members of a multi-trait audience as cells: family ``aud``, qualifier the audience name, value ``1``."""
    tags = read_input(spark, data_dir, "tag_base")
    trait_ids = trait_ids or busiest_traits(tags, 2)
    name = name or "_and_".join(trait_ids)
    members = audience(read_input(spark, data_dir, "profile_base"), tags, trait_ids)
    c = cells(members, F.col("_id"), "aud", F.lit(name), F.lit("1"))
    return write_cells(spark, c, out_dir or run_dir(spark, "audience_cells_export"))


def sync_tag_cells(spark: SparkSession, data_dir: str, held: int = 0, target: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The tag cells by which a store that holds the state of commit ``held`` reaches that of ``target`` (default: the last commit).

    New and changed cells are ``put``, withdrawn ones ``delete`` with a null value.
    """
    changes = read_input(spark, data_dir, "tag_changes")
    columns = ["_profile_id", "_trait_id", "_date_created", "_value_text", "commit"]
    rows = (read_input(spark, data_dir, "tag_base").withColumn("commit", F.lit(0).cast("long")).select(columns)
            .unionByName(changes.withColumn("commit", F.col("commit_id").cast("long")).select(columns))).where(~blank("_profile_id"))
    version = F.struct("_date_created", "commit", "_value_text")

    def text_at(commit: int | None) -> Column:
        return F.max(version if commit is None else F.when(F.col("commit") <= commit, version))["_value_text"]

    # both states in one pass
    states = rows.groupBy("_profile_id", "_trait_id").agg(text_at(held).alias("old"), text_at(target).alias("new")).where("not old <=> new")
    c = cells(states, F.col("_profile_id"), "tag", F.col("_trait_id"), F.col("new"), F.when(F.col("new").isNull(), "delete").otherwise("put").alias("op"))
    return write_cells(spark, c, out_dir or run_dir(spark, "sync_tag_cells"))

"""Audiences: sets of stored profiles selected by the traits they hold.

Every step is a semi-join, so a profile stored twice or holding many tag rows
never multiplies rows, and the customer table is scanned once per audience.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdplake.operators.filters import non_blank, with_traits
from cdplake.operators.skew import balanced_join


def trait_holders(tags: DataFrame, trait_id: str) -> DataFrame:
    """Distinct profile ids with at least one tag row of ``trait_id``."""
    return with_traits(tags, trait_id).select(F.col("_profile_id").alias("_id"))


def customers_with_trait(customers: DataFrame, tags: DataFrame, trait_id: str) -> DataFrame:
    """Stored profile rows (repeats kept) that hold ``trait_id``."""
    holders = trait_holders(tags, trait_id).select(F.col("_id").alias("__holder"))
    return balanced_join(customers, holders, ["_id"], ["__holder"], "left_semi")


def audience(customers: DataFrame, tags: DataFrame, trait_ids) -> DataFrame:
    """Distinct non-blank profile ids that hold every trait in ``trait_ids``.

    The intersection is a chain of semi-joins over the distinct ids; tag rows
    of profiles that are not stored never qualify.
    """
    ids = [trait_ids] if isinstance(trait_ids, str) else list(trait_ids)
    if not ids:
        raise ValueError("an audience needs at least one trait")
    members = non_blank(customers, "_id").select("_id").distinct()
    for t in ids:
        members = members.join(trait_holders(tags, t), "_id", "left_semi")
    return members


def in_audience(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` is an audience member (an uncorrelated IN).
    Hot values of ``column`` (a shared profile owning many events) are matched
    map-side so that no single task holds them."""
    m = members.select(F.col("_id").alias("__member"))
    return balanced_join(df, m, [column], ["__member"], "left_semi")



def busiest_traits(tags: DataFrame, k: int) -> list[str]:
    """The ``k`` traits with the most tag rows (ties by trait id): a small aggregate
    used to pick default traits from the data instead of assuming ids."""
    top = (tags.where(F.col("_trait_id").isNotNull()).groupBy("_trait_id").count()
           .orderBy(F.col("count").desc(), F.col("_trait_id")).limit(k).collect())
    return [r[0] for r in top]

"""Groups of rows that links join, directly or through others.

Each round every node picks one of its neighbours or itself, the one that comes
first in an order drawn anew for the round, and nodes with the same pick become
one.  A fair share of the remaining nodes goes in each round, in long chains as
in stars, so the number of rounds grows with the logarithm of the graph only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdplake.operators.skew import balanced_join, hot_keys
from cdplake.session import run_dir
from cdplake.sources.tables import stage


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root``: for every node of the links ``a, b`` one node of its group, the same for all of them.

    Null ends and links of a node with itself are left out.  Every round is written
    to the shared scratch folder, and nodes with very many links are spread over all tasks.
    """
    root = run_dir(links.sparkSession, "links")
    one_way = links.where("a <> b").select("a", "b")
    edges = stage(one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), f"{root}/edges")
    picks = []
    while not edges.isEmpty():
        def drawn(c):
            return F.struct(F.xxhash64(F.lit(len(picks)), F.col(c)).alias("rank"), F.col(c).alias("node"))

        first = edges.groupBy("a").agg(F.min(drawn("b")).alias("best")).select(F.col("a").alias("node"), F.least(drawn("a"), "best")["node"].alias("pick"))
        picks.append(stage(first, f"{root}/picks-{len(picks)}"))
        # links are held both ways, so the same nodes are hot at either end
        hot = hot_keys(edges, ["a"])
        for end in ("a", "b"):
            edges = balanced_join(edges, picks[-1], [end], ["node"], "inner", hot=hot).drop("node", end).withColumnRenamed("pick", end)
        edges = stage(edges.where("a <> b").select("a", "b").distinct(), f"{root}/edges-{len(picks)}")
    if not picks:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = picks.pop()
    while picks:  # what a node picked may have picked another later
        later = found.select(F.col("node").alias("at"), F.col("pick").alias("later"))
        found = stage(balanced_join(picks.pop(), later, ["pick"], ["at"]).select("node", F.coalesce("later", "pick").alias("pick")), f"{root}/roots-{len(picks)}")
    return found.select("node", F.col("pick").alias("root"))

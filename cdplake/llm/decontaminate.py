"""Find benchmark passages in training documents.

Every run of ten words of a benchmark item is a window.  Documents are scanned
against a broadcast table of the windows' hashes, and a hit counts only when
the words themselves are equal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.common import table, words

# windows that one broadcast holds, about 200 bytes each; more are scanned for in several passes
WINDOWS_PER_PASS = 1_000_000


def benchmark_windows(benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The distinct word windows of a benchmark with the items that hold them.

    An item shorter than ``window`` words is one window as a whole; an item
    without words (or with a null text) has none.  An item without an id still
    gives windows but is never named.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w"))
    items = items.where(F.size("w") > 0).withColumn("length", F.least(F.size("w"), F.lit(window)))
    at = items.select("item_id", "w", "length", F.explode(F.sequence(F.lit(1), F.size("w") - F.col("length") + 1)).alias("at"))
    return (at.select("item_id", "length", F.slice("w", F.col("at"), F.col("length")).alias("window_words"))
            .groupBy("length", "window_words").agg(F.collect_set("item_id").alias("items"))
            .withColumn("window_hash", F.xxhash64("window_words")))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                  windows_per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Benchmark words within each document.

    Returns one row per row of ``docs``, repeated rows and null ids included:
    ``doc_id``, ``n_words``, ``hits`` (start and length of each window found,
    counted in words) and ``items`` (ids of the items found, as sorted text).
    A document without words has no hits.  Other columns are ignored.
    """
    grams = benchmark_windows(benchmark, window)
    counts = {r["length"]: r["count"] for r in grams.groupBy("length").count().collect()}  # at most `window` rows
    passes = max(1, math.ceil(sum(counts.values()) / windows_per_pass))
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words(F.col("text")).alias("w"))
    texts = texts.withColumn("n_words", F.size("w"))
    places = texts.select("*", F.explode_outer(
        F.when(F.col("n_words") > 0, F.sequence(F.lit(0), F.col("n_words") - 1))).alias("at"))

    def scan(part: int) -> DataFrame:
        found, hits = places, []
        for length in sorted(counts):
            side = grams.where((F.col("length") == length) & (F.pmod("window_hash", F.lit(passes)) == part)).select(
                F.col("window_hash").alias(f"hash{length}"), F.col("window_words").alias(f"words{length}"),
                F.col("items").alias(f"items{length}"))
            here = F.xxhash64(*[F.get("w", F.col("at") + i) for i in range(length)])
            found = found.join(F.broadcast(side), (here == F.col(f"hash{length}")) & (
                F.slice("w", F.col("at") + 1, F.lit(length)) == F.col(f"words{length}")), "left")
            hits.append(F.when(F.col(f"items{length}").isNotNull(), F.struct(
                F.col("at"), F.lit(length).alias("length"), F.col(f"items{length}").alias("items"))))
        hit = F.array_compact(F.array(*hits)) if hits else F.array().cast(
            "array<struct<at:int,length:int,items:array<string>>>")
        # the first place stays in any case, so that every document has a row
        wanted = F.coalesce("at", F.lit(0)) == 0
        for length in counts:
            wanted = wanted | F.col(f"hash{length}").isNotNull()
        return found.where(wanted).select("row", "doc_id", "n_words", hit.alias("hit"))

    found = scan(0)
    for part in range(1, passes):
        found = found.unionByName(scan(part))
    hit = F.flatten(F.collect_list("hit"))
    return found.groupBy("row", "doc_id", "n_words").agg(hit.alias("hit")).select(
        "doc_id", F.col("n_words").cast("long").alias("n_words"),
        F.array_sort(F.transform("hit", lambda h: F.struct(h["at"].alias("at"), h["length"].alias("length")))).alias("hits"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("hit", lambda h: h["items"])))).alias("items"))


def covered(hits: Column) -> Column:
    """How many words the hits cover, each word counted once."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state, hit):
        end = F.greatest(state["end"], hit["at"] + hit["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], hit["at"])).alias("n"))

    return F.aggregate(hits, start, add, lambda state: state["n"])


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it holds."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    n = covered(F.col("hits"))
    return found.select("doc_id", "n_words", n.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n > 0).alias("contaminated"))

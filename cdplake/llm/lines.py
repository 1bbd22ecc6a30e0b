"""Remove runs of lines that an earlier document already has.

A window slides over the lines, each time over the fewest that make a run long
enough.  The least line hash of each window is its fingerprint.  Equal windows have equal
fingerprints, so only those whose fingerprint stands in several places can repeat.
Each such window is looked up as a whole, and a match grows both ways as long as
the windows next to it repeat too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdplake.llm.common import document_key, settle, table


def line_table(docs: DataFrame) -> DataFrame:
    """Every line that holds words: its document, place, hash and length in words.

    ``at`` counts all lines of the text; ``next`` is the place of the next line that
    holds words, ``start`` and ``end`` the number of words before and after the line.
    """
    line = F.col("line")
    lines = docs.select(document_key().alias("doc"), F.posexplode(F.split("text", "\n")).alias("at", "line")).where(F.trim(line) != "")
    lines = lines.select("doc", "at", F.xxhash64(line).alias("hash"),
                         (F.char_length(line) - F.char_length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("n"))
    own = Window.partitionBy("doc").orderBy("at")
    return (lines.repartition("doc").dropDuplicates(["doc", "at"])
            .withColumn("next", F.coalesce(F.lead("at").over(own), F.col("at") + 1))
            .withColumn("end", F.sum("n").over(own)).withColumn("start", F.col("end") - F.col("n")))


def windows(lines: DataFrame, least_words: int) -> DataFrame:
    """The shortest stretches of at least ``least_words`` words from each line on and back from it.

    ``hash`` is that of all their lines and ``mark`` the least of a single one, with its
    place.  ``first`` and ``last`` are their ends, and ``next`` is the place of the line that follows.
    """
    on = Window.partitionBy("doc").orderBy("start").rangeBetween(0, least_words - 1)
    back = Window.partitionBy("doc").orderBy("end").rangeBetween(1 - least_words, 0)

    def stretch(own: Window) -> Column:
        return F.struct(F.xxhash64(F.collect_list("hash").over(own)).alias("hash"), F.min(F.struct("hash", "at")).over(own).alias("mark"), F.min("at").over(own).alias("first"),
                        F.max("at").over(own).alias("last"), F.max("next").over(own).alias("next"), F.sum("n").over(own).alias("words"))

    both = lines.select("doc", "n", stretch(on).alias("on"), stretch(back).alias("back"))
    # a stretch back that needs its last line is also one from its first line on
    wanted = F.array_compact(F.array(F.when(F.col("on.words") >= least_words, F.col("on")),
                                     F.when(F.col("back.words") - F.col("n") >= least_words, F.col("back"))))
    return both.select("doc", F.explode(wanted).alias("w")).select("doc", "w.hash", "w.mark", "w.first", "w.last", "w.next")


def repeated_windows(docs: DataFrame, least_words: int = 25) -> DataFrame:
    """Windows that stand in an earlier place too: ``doc, first, last, next`` and ``source``, the document of their first copy.

    Earlier means a smaller id, or further up in the same document.
    """
    found = settle(windows(line_table(docs), least_words))
    marks = found.select("doc", "mark").distinct().groupBy("mark.hash").count().where("count > 1").select(F.col("hash").alias("print"))
    likely = found.join(marks, F.col("mark.hash") == F.col("print"), "left_semi")
    place = F.struct("doc", "first")
    source = (likely.groupBy("hash").agg(F.min(place).alias("source"), F.count(F.lit(1)).alias("copies"))
              .where("copies > 1").select("hash", "source"))
    return likely.join(source, "hash").where(place > F.col("source")).select("doc", "first", "last", "next", F.col("source.doc").alias("source"))


def joined_runs(later: DataFrame) -> DataFrame:
    """Repeated windows that meet, as runs: ``doc`` and ``runs`` (first and last line, counting from 0)."""
    before = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("first") > F.col("reached"), F.lit(True)).cast("int")
    return (later.withColumn("reached", F.max("next").over(before)).withColumn("apart", apart).withColumn("run", F.sum("apart").over(upto))
            .groupBy("doc", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
            .groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("runs")))


def likely_copies(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc, source`` where half of a document's lines repeat one earlier document of about its length."""
    counts = repeated.where("doc <> source").groupBy("doc", "source").count()
    main = counts.groupBy("doc").agg(F.max(F.struct("count", "source"))["source"].alias("source"))
    shared = joined_runs(repeated.join(main, ["doc", "source"])).select(
        "doc", F.aggregate("runs", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1).alias("shared"))
    sizes = docs.select(document_key().alias("doc"), F.size(F.split("text", "\n")).alias("lines")).distinct()
    pairs = (main.join(shared, "doc").join(sizes, "doc")
             .join(sizes.select(F.col("doc").alias("source"), F.col("lines").alias("source_lines")), "source"))
    return pairs.where("2 * shared >= lines and 4 * least(lines, source_lines) >= 3 * greatest(lines, source_lines)").select("doc", "source")


def drop_repeated_lines(docs: DataFrame, least_words: int = 25, repeated: DataFrame | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier run, plus ``removed_lines``.

    Runs of fewer than ``least_words`` words (counted by spaces) are left alone.
    ``repeated`` gives the windows to remove, by default all ``repeated_windows``.  The
    first copy of every line stays.  Rows that repeat both id and text count
    as one document and are cut alike; rows without a text stay as they are, and
    a text that repeats in full becomes empty.  All columns of ``docs`` are kept, but for
    an earlier ``removed_lines``.
    """
    runs = joined_runs(repeated_windows(docs, least_words) if repeated is None else repeated)
    keyed = docs.select(document_key().alias("doc"), F.struct(*docs.columns).alias("row")).join(runs, "doc", "left")

    def again(line: Column, at: Column) -> Column:
        return ~F.exists("runs", lambda run: at.between(run["first"], run["last"]))

    text, cut = F.col("row.text"), F.col("runs").isNotNull()
    lines = F.split(text, "\n")
    kept = F.when(cut, F.filter(lines, again)).otherwise(lines)
    return keyed.select(F.struct(*[F.col("row")[c].alias(c) if c != "text" else F.when(cut, F.array_join(kept, "\n")).otherwise(text).alias("text")
                          for c in docs.columns if c != "removed_lines"],
                        F.coalesce(F.size(lines) - F.size(kept), F.lit(0)).cast("long").alias("removed_lines")).alias("out")).select("out.*")


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines, and how many went."""
    return drop_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")

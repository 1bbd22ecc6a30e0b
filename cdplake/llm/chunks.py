"""Remove passages that an earlier document already has, whatever stands around them.

A gear hash rolls over the bytes, and where it falls below a bound a chunk ends.
The cuts depend on nearby bytes only, so an insertion shifts the text but not
the chunks after it.  From every chunk on, as many whole chunks as make up a
passage get one digest, and equal digests tell repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdplake.llm.arrays import blocks, slice_hashes
from cdplake.llm.common import document_key, settle, table

WINDOW = 16  # bytes that the rolling hash sees: one for each bit
_gear = np.random.default_rng(11).integers(0, 1 << WINDOW, 256, np.uint16)


def cuts(data: np.ndarray, rate: int = 16) -> np.ndarray:
    """Where chunks may end: one place in ``rate``, and at least ``WINDOW`` bytes after the one before."""
    h = _gear[data]
    span = 1
    while span < WINDOW:  # h becomes the sum of gear[data[i - j]] << j over j below span
        h[span:] += h[:-span].copy() << np.uint16(span)
        span *= 2
    start = (data & 0xC0) != 0x80  # a character is never split
    at = np.flatnonzero((h < (1 << WINDOW) // rate)[:-1] & start[1:]) + 1
    return at[np.diff(at, prepend=-WINDOW) >= WINDOW]


def passage_rows(batches: Iterable[pa.RecordBatch], least_chars: int) -> Iterator[pa.RecordBatch]:
    """``id, text_hash, start, end, digest`` of every passage; start and end in characters.

    A passage starts with a chunk and takes the fewest whole chunks that have ``least_chars``.
    The last one of a text is also given with all that follows it.
    """
    for rows, data, ends in blocks(batches):
        at = cuts(data)
        # the first bytes of a text still see those of the text before it
        inside = at - ends[np.searchsorted(ends, at, "right") - 1] >= WINDOW
        full = np.flatnonzero(np.diff(ends))
        edges = np.union1d(at[inside], np.append(ends[full], len(data))) if len(full) else np.zeros(1, np.int64)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        start = edges[:-1]
        stop = np.searchsorted(chars[edges], chars[start] + least_chars)
        end = edges[np.minimum(stop, len(edges) - 1)]
        doc = np.searchsorted(ends, start, "right") - 1
        whole = (stop < len(edges)) & (end <= ends[doc + 1])
        start, end, doc = start[whole], end[whole], doc[whole]
        last = np.flatnonzero(np.append(doc[1:] != doc[:-1], True)[:len(doc)])
        last = last[end[last] < ends[doc[last] + 1]]
        start, end, doc = np.append(start, start[last]), np.append(end, ends[doc[last] + 1]), np.append(doc, doc[last])
        yield pa.RecordBatch.from_arrays([
            rows.column("id").take(pa.array(doc)), rows.column("text_hash").take(pa.array(doc)),
            pa.array((chars[start] - chars[ends[doc]]).astype(np.int32)), pa.array((chars[end] - chars[ends[doc]]).astype(np.int32)),
            pa.array(slice_hashes(data, start, end).view(np.int64))], ["id", "text_hash", "start", "end", "digest"])


def repeated_passages(docs: DataFrame, least_chars: int = 150) -> DataFrame:
    """Passages that stand in an earlier place too: ``doc`` and ``runs`` (start and end in characters), each of which stands there as a whole."""
    texts = docs.select(document_key().alias("doc"), "text").select(F.col("doc.id").cast("long").alias("id"), F.col("doc.text").alias("text_hash"), "text")
    passages = texts.mapInArrow(lambda batches: passage_rows(batches, least_chars), "id long, text_hash long, start int, end int, digest long")
    copied = passages.groupBy("digest").count().where("count > 1").select("digest")
    copies = settle(passages.join(copied, "digest").select(F.struct(F.col("id"), F.col("text_hash").alias("text")).alias("doc"), "start", "end", "digest"))
    first = copies.groupBy("digest").agg(F.min(F.struct("doc", "start", "end")).alias("first"))
    # where a passage overlaps its own first copy, the copy stays whole
    free = F.when(F.col("doc") == F.col("first.doc"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    source = F.struct(F.col("first.doc").alias("doc"), (F.col("first.start") - F.col("start")).alias("shift"))
    later = (copies.join(first, "digest").where(F.struct("doc", "start") > F.struct("first.doc", "first.start"))
             .select("doc", free.alias("start"), "end", source.alias("source")).distinct())
    in_order = Window.partitionBy("doc").orderBy("start", "end", "source")
    covered = F.coalesce(F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    new = later.withColumn("covered", covered).where("end > covered")
    # passages in a row are one run as long as they follow each other in the earlier place too
    same = F.col("source").eqNullSafe(F.lag("source").over(in_order)) & (F.col("start") <= F.col("covered"))
    runs = new.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("run", F.sum("starts").over(in_order))
    return (runs.groupBy("doc", "run").agg(F.min(F.greatest("start", "covered")).alias("start"), F.max("end").alias("end"))
            .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs")))


def drop_repeated_passages(docs: DataFrame, least_chars: int = 150) -> DataFrame:
    """``docs`` without passages that repeat earlier text, plus ``removed_chars`` and ``removed`` (start and end of each).

    Earlier means a smaller id, or further up in the same document; the first copy
    stays.  Shorter repeats than ``least_chars`` stay too.  Every removed piece stands
    in one earlier place as a whole; pieces from different places are listed apart.  Rows that repeat both
    id and text count as one document and are cut alike; a null text stays null.
    Columns of ``docs`` with the new names are replaced.
    """
    span = "array<struct<start:int,end:int>>"
    runs = repeated_passages(docs, least_chars).select("doc", F.col("runs").cast(span).alias("runs"))
    keyed = docs.select(document_key().alias("doc"), F.struct(*docs.columns).alias("row")).join(runs, "doc", "left")
    text, cut = F.col("row.text"), F.coalesce("runs", F.array().cast(span))
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda run: run["end"]))
    stops = F.concat(F.transform(cut, lambda run: run["start"]), F.array(F.char_length(text)))
    pieces = F.zip_with(starts, stops, lambda a, b: F.substring(text, a + 1, b - a))
    left = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(pieces, ""))
    gone = F.aggregate(cut, F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"])
    return keyed.select(F.struct(*[F.col("row")[c].alias(c) if c != "text" else left.alias("text") for c in docs.columns if c not in ("removed_chars", "removed")],
                        gone.alias("removed_chars"), cut.alias("removed")).alias("out")).select("out.*")


def passage_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated passages, and where they stood."""
    return drop_repeated_passages(table(spark, data_dir, "documents")).select("doc_id", "text", "removed_chars", "removed")

"""Prepare a text corpus for training: filter, remove repeats and benchmark text, and pack.

Every stage takes and returns the columns of the documents table; only the last
returns pieces of packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm import decontaminate, lines, packing, similarity, toxicity
from cdplake.llm.common import document_key, settle, table
from cdplake.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain, trained on the labelled ones, calls toxic."""
    chain = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return toxicity.toxicity(docs, chain).where("p_toxic <= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has, and drop documents of which nothing is left.

    A document that looks like an edited copy of an earlier one keeps the lines that both
    have.  Cut, it would be a scrap that the next stage no longer knows; whole, it is
    dropped there if it is a near-duplicate.
    """
    found = settle(lines.repeated_windows(docs))
    cut = lines.drop_repeated_lines(docs, repeated=found.join(lines.likely_copies(docs, found), ["doc", "source"], "left_anti"))
    changed = F.col("removed_lines") > 0
    return (cut.where(~changed | (F.trim(F.replace("text", F.lit("\n"), F.lit(""))) != ""))
            .withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return similarity.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = docs.withColumn("_doc", document_key())
    found = decontaminate.contamination(keyed.select(F.col("_doc").alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return keyed.join(found.where(F.size("hits") > 0).select(F.col("doc_id").alias("_doc")), "_doc", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 2048."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of ``sf_dir``; each stage's result is kept as Parquet in the run's folder."""
    docs, folder = table(spark, sf_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

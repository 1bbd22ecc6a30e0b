"""Find licence notices in documents through a positional index of rare licence words.

The index holds, for each template, where its words of highest inverse document
frequency stand.  A document's places of these words each point to a start of the
template; starts that several words agree on are compared word by word.  Enough words
are indexed that no notice with the least share of its words can be missed.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.common import WORD, ascii_lower, table, words
from cdplake.llm.license_texts import TEMPLATES

# phrase: label; a phrase counts wherever its words stand consecutively
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def word_weights(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency over all documents of each word of a small vocabulary."""
    vocabulary = sorted(set(vocabulary))
    known = F.array(*[F.lit(w) for w in vocabulary])
    counts = (docs.select(F.explode(F.concat(F.array(F.lit("")), F.array_intersect(words(F.col("text")), known))).alias("word"))
              .groupBy("word").count().collect())  # one row per word of the vocabulary; "" counts the documents
    seen = {r["word"]: r["count"] for r in counts}
    return {w: math.log((1 + seen.get("", 0)) / (1 + seen.get(w, 0))) for w in vocabulary}


def phrase_starts(w: Column, text: Column, phrase: str) -> Column:
    """Positions in the words ``w`` where a phrase starts; ``text`` is the lower-cased text they come from."""
    parts = phrase.split()
    present = text.contains(parts[0])
    for part in parts[1:]:
        present = present & text.contains(part)

    def here(at: Column) -> Column:
        same = F.get(w, at) == parts[0]
        for i, part in enumerate(parts[1:], 1):
            same = same & F.coalesce(F.get(w, at + i) == part, F.lit(False))
        return same

    return F.when(present & (F.size(w) >= len(parts)), F.filter(F.sequence(F.lit(0), F.size(w) - 1), here)).otherwise(
        F.array().cast("array<int>"))


def key_places(notice: list[str], key: str) -> list[tuple[int, str]]:
    """The words of a template's key phrase with their places in the template."""
    parts = key.split()
    first = next(i for i in range(len(notice)) if notice[i:i + len(parts)] == parts)
    return list(enumerate(parts, first))


def struct_array(rows: list[tuple], **kinds: str) -> Column:
    """Constant rows as an array of structs."""
    return F.array(*[F.struct(*[F.lit(v).cast(kind).alias(name) for v, (name, kind) in zip(row, kinds.items(), strict=True)]) for row in rows])


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, tuple[str, ...]]] | None = None, least_share: float = 0.6) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns one row per row of ``docs``, repeated rows and null ids included:
    ``doc_id``, ``n_words``, ``places`` (label and start of each phrase of
    ``PHRASES``, in words) and ``notices`` (template, start and share of the
    template's words that stand in place).  All notices are found that hold their
    key phrases and at least ``least_share`` of the template's words in place.  A text
    that begins or ends within a notice can hold one too; its start may then be
    negative.  Null and empty texts have no words.  Other columns are ignored.
    """
    templates = TEMPLATES if templates is None else templates
    text = ascii_lower(F.coalesce(F.col("text"), F.lit("")))
    base = docs.select("doc_id", text.alias("t"), words(F.col("text")).alias("w"))

    def labelled(phrase: str, label: str) -> Column:
        return F.transform(phrase_starts(F.col("w"), F.col("t"), phrase), lambda at: F.struct(F.lit(label).alias("label"), at.alias("at")))

    places = F.concat(*[labelled(phrase, label) for phrase, label in PHRASES.items()])
    none = F.array().cast("array<struct<template:string,at:int,share:double>>")
    if not templates:
        return base.select("doc_id", F.size("w").cast("long").alias("n_words"), places.alias("places"), none.alias("notices"))

    labels = sorted(templates)
    notices = [re.findall(WORD, templates[label][0].lower()) for label in labels]
    keys = [[place for key in templates[label][1] for place in key_places(notice, key)] for label, notice in zip(labels, notices, strict=True)]
    weights = word_weights(docs, [w for notice in notices for w in notice])
    postings, known, likely = [], [], []
    for number, (label, notice, key) in enumerate(zip(labels, notices, keys, strict=True)):
        least = max(1, math.ceil(least_share * len(notice) - 1e-9))
        agreeing = min(2, least)
        # a notice lacks at most len - least words, so of this many at least ``agreeing`` stand in place
        rarest = sorted(range(len(notice)), key=lambda i: (-weights[notice[i]], notice[i], i))[:len(notice) - least + agreeing]
        postings += [(notice[i], number, i, agreeing) for i in rarest]
        known.append(F.struct(F.lit(label).alias("label"), F.lit(notice).alias("words"), struct_array(key, at="int", word="string").alias("key"), F.lit(least).alias("least")))
        present = F.lit(True)
        for word in sorted({w for _, w in key}, key=lambda w: (-weights[w], w)):
            present = present & F.col("t").contains(word)
        likely.append(F.when(present, F.lit(number)))

    index = struct_array(postings, word="string", template="int", at="int", agreeing="int")
    here = F.filter(index, lambda e: F.array_contains("likely", e["template"]))
    base = base.withColumn("likely", F.array_compact(F.array(*likely))).withColumn("index", F.when(F.size("likely") > 0, here))
    base = base.withColumn("rare", F.array_intersect(F.transform("index", lambda e: e["word"]), F.col("w")))
    where = F.filter(F.transform("w", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: F.array_contains("rare", h["word"]))
    # template and start in one number, which sorts and compares fast
    several = len(labels)
    starts = F.sort_array(F.flatten(F.transform(where, lambda h: F.transform(
        F.filter("index", lambda e: e["word"] == h["word"]),
        lambda e: (h["at"] - e["at"]).cast("long") * several + e["template"]))))
    alone = F.array(*[F.lit(n) for n in sorted({n for _, n, _, agreeing in postings if agreeing == 1})]).cast("array<int>")
    base = base.withColumn("starts", F.when(F.size("rare") > 0, starts))
    agreed = F.array_distinct(F.filter("starts", lambda s, i: (s == F.get("starts", i + 1)) | F.array_contains(alone, F.pmod(s, F.lit(several)).cast("int"))))

    def compared(start: Column) -> Column:
        """The template at a start, with the number of its words in place, or 0 without its key phrases."""
        number = F.pmod(start, F.lit(several)).cast("int")
        at, own = F.floor((start - number) / several).cast("int"), F.get(F.array(*known), number)
        whole = F.forall(own["key"], lambda k: F.coalesce(F.get("w", at + k["at"]) == k["word"], F.lit(False)))
        same = F.size(F.filter(own["words"], lambda w, i: F.get("w", at + i) == w))
        return F.struct(own["label"].alias("template"), at.alias("at"), F.when(whole & (same >= own["least"]), same / F.size(own["words"])).alias("share"))

    found = F.filter(F.transform(agreed, compared), lambda n: n["share"].isNotNull())
    return base.select("doc_id", F.size("w").cast("long").alias("n_words"), places.alias("places"), F.coalesce(found, none).alias("notices"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels per document, with the extent of the phrases and a score from 0 to 1."""
    found = find_licenses(table(spark, data_dir, "documents"))
    at = F.transform("places", lambda p: p["at"].cast("long"))
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    more = F.transform("notices", lambda n: n["template"])
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min(at).alias("first_word"), F.array_max(at).alias("last_word"),
                        F.array_join(base, ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
                        F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0)).alias("score"))

"""Find credentials in documents and tell live-looking ones from copied examples.

Patterns name the candidates.  How many owners and repositories hold the same
value then decides: an example from a manual turns up everywhere, a working
credential stays with one owner, in few places.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.common import settle, table

VALUE = "[A-Za-z0-9+/_.=-]"
# kind: (pattern, group that holds the secret, its least length); the order of kinds breaks ties between spans
KINDS = {
    "assign": (rf"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?({VALUE}+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    # long values that mix digits and both cases, as generated keys do
    "mixed": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}", 0, 24),
}
BASE = ["assign", "access", "hex"]
ORDER = [*KINDS, "live"]
TOGETHER = 256  # matches that are listed together


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def matches(text: Column, kind: str) -> Column:
    """Where a kind's pattern matches: start, end (exclusive) and a hash of the secret, in code points."""
    pattern, group, least = KINDS[kind]
    found, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    spans = "array<struct<kind:string,start:int,end:int,value:bigint>>"
    none = F.array().cast(spans)

    def add(state: Column, pair: Column) -> Column:
        at = state["at"] + F.char_length(pair["gap"])
        end = at + F.char_length(pair["match"])
        secret = F.regexp_extract(pair["match"], pattern, group) if group else pair["match"]
        span = F.struct(F.lit(kind).alias("kind"), at.alias("start"), end.alias("end"), F.xxhash64(secret).alias("value"))
        kept = F.when(F.char_length(secret) >= least, F.array(span)).otherwise(none)
        return F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans"))

    # adding to a list copies it, so long lists are made of short ones
    first = F.array(F.struct(F.lit(0).alias("at"), none.alias("spans")))

    def listed(both: Column) -> Column:
        pairs = F.zip_with(F.slice(both["gaps"], 1, F.size(both["found"])), both["found"], lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
        blocks = once(pairs, lambda all_: F.transform(F.sequence(F.lit(1), F.greatest(F.size(all_), F.lit(1)), F.lit(TOGETHER)), lambda at: F.slice(all_, at, TOGETHER)))
        return F.flatten(F.transform(F.aggregate(blocks, first, lambda done, block: F.concat(done, F.array(
            F.aggregate(block, F.struct(F.element_at(done, -1)["at"].alias("at"), none.alias("spans")), add)))), lambda block: block["spans"]))

    return F.when(text.rlike(pattern), once(F.struct(found.alias("found"), gaps.alias("gaps")), listed)).otherwise(none)


def ownership(candidates: DataFrame) -> DataFrame:
    """How many distinct owners and repositories hold each value (``value, owner, repository`` rows)."""
    return (candidates.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
            .groupBy("value", "owner").agg(F.count("one").alias("repositories"))
            .groupBy("value").agg(F.count(F.lit(1)).alias("owners"), F.sum("repositories").alias("repositories")))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id", most_owners: int = 1,
                 most_repositories: int = 10) -> DataFrame:
    """Credential spans of every document.

    Returns one row per row of ``docs``, repeated rows included: ``doc_id`` and
    ``spans`` (kind, start, end), sorted by start and kind.  Besides the kinds of
    ``KINDS``, a span of kind ``live`` marks a value that at most ``most_owners``
    owners hold, in at most ``most_repositories`` repositories.  ``mixed`` values alone are too weak a sign and appear only as
    ``live``.  A null text has no spans; a null owner or repository counts as one
    more owner or repository.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = settle(docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id",
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.concat(*[matches(text, kind) for kind in KINDS]).alias("spans")))
    each = found.select("row", "owner", "repository", F.explode("spans").alias("span")).select(
        "row", "owner", "repository", "span.*")
    specific = ownership(each).where((F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories)).select("value")
    live = (each.join(specific, "value").groupBy("row")
            .agg(F.collect_set(F.struct(F.lit("live").alias("kind"), "start", "end")).alias("live")))
    base = F.transform(F.filter("spans", lambda s: s["kind"].isin(BASE)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    rank = F.array(*[F.lit(kind) for kind in ORDER])
    spans = F.transform(F.array_sort(F.transform(
        F.concat(base, F.coalesce("live", F.array().cast("array<struct<kind:string,start:int,end:int>>"))),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.join(live, "row", "left").select("doc_id", spans.alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials per document: counts by kind, a digest of the pattern matches, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *[count(kind) for kind in BASE], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))

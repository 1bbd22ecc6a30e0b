"""Newest-version-wins merging of keyed tables.

Rows carry two ordering columns besides their data: ``_commit`` (0 for stored
rows, the commit number for changes, a topic offset for messages) and ``_seq``
(a tie-break inside a commit).  Among the rows of one identity the winner is the
greatest ``(_date_created is not null, _date_created, _commit, _seq)``; rows
equal in all four are compared by content, so the choice is repeatable.

Reductions use ``max`` over a struct, which Spark aggregates partially before
the shuffle: a hot identity holding a third of all rows still sends at most one
row per map task across the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdplake.functions.columns import null_safe_match
from cdplake.operators.skew import balanced_join, hot_keys, key_in

ORDER_COLUMNS = ("_commit", "_seq")

# Most bytes of touched identities that are broadcast to split a table without
# shuffling it; above it the split is a shuffled hash join.
BROADCAST_BYTES = 100 << 20


def with_order(df: DataFrame, commit: Column | int | str = 0, seq: Column | int | str = 0) -> DataFrame:
    """Attach the ordering columns (a column name, a Column or a constant each)."""
    def as_col(v):
        if isinstance(v, Column):
            return v
        if isinstance(v, str):
            return F.col(v)
        return F.lit(v)
    return df.withColumns({"_commit": as_col(commit).cast("long"), "_seq": as_col(seq).cast("long")})


def _rank(order_by: str, df_columns) -> Column:
    parts = [F.col(order_by).isNotNull().alias("has_version"), F.col(order_by).alias("version")]
    parts += [F.col(c) for c in ORDER_COLUMNS if c in df_columns]
    return F.struct(*parts)


def latest_per_key(df: DataFrame, identity, order_by: str = "_date_created") -> DataFrame:
    """Reduce ``df`` to one row per identity: the greatest version (null lowest),
    then the greatest commit.  Null key parts group together (null-safe)."""
    cols = df.columns
    best = F.max(F.struct(_rank(order_by, cols).alias("r"), F.struct(*cols).alias("row")))
    return df.groupBy(*identity).agg(best.alias("__best")).select("__best.row.*")


def fits(keys: DataFrame, max_bytes: int) -> bool:
    """True when ``keys`` takes at most ``max_bytes`` in a hash table: its values as text and 64 bytes a row."""
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in keys.columns), F.lit(64))
    return (keys.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def split_by_keys(base: DataFrame, keys: DataFrame, identity, broadcast_bytes: int | None = BROADCAST_BYTES,
                  bound: DataFrame | None = None):
    """Split ``base`` into the rows whose identity is in ``keys`` and the rest.

    ``keys`` holds one row per identity.  When it is proven small it is
    broadcast, so the (large) base is split map-side without a shuffle; the
    proof measures ``bound`` (a frame with at least as many rows as ``keys``,
    cheaper to read, such as the raw changes) or else ``keys`` itself.
    """
    renamed = keys.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(identity)])
    knames = [f"__k{i}" for i in range(len(identity))]

    def split(rows, ks):
        cond = null_safe_match(rows, ks, list(zip(identity, knames)))
        return rows.join(ks, cond, "left_semi"), rows.join(ks, cond, "left_anti")

    if broadcast_bytes and fits(bound if bound is not None else renamed, broadcast_bytes):
        return split(base, F.broadcast(renamed))
    # Shuffled split.  Each task keeps its share of the narrow keys in a hash table
    # and never sorts the wide rows.  An identity stored many times over (copies can
    # hold a third of the table) would load one task, so such hot identities are
    # split map-side against a broadcast of just their own keys.
    hot = hot_keys(base, list(identity))
    hashed = renamed.hint("shuffle_hash")
    if not hot:
        return split(base, hashed)
    is_hot = key_in(list(identity), hot)
    cold_touched, cold_untouched = split(base.where(F.coalesce(~is_hot, F.lit(True))), hashed)
    hot_touched, hot_untouched = split(base.where(is_hot), F.broadcast(renamed.where(key_in(knames, hot))))
    return cold_touched.unionByName(hot_touched), cold_untouched.unionByName(hot_untouched)


def upsert(base: DataFrame, changes: DataFrame, identity, order_by: str = "_date_created",
           broadcast_bytes: int | None = BROADCAST_BYTES) -> DataFrame:
    """Apply ``changes`` to ``base``.

    Identities no change touches keep all their stored rows, repeats included.
    A touched identity ends with exactly one row, the winner over its stored rows
    and its changes, which replaces the whole row (nulls included).  Both inputs
    need the ordering columns.
    """
    keys = changes.select(*identity).distinct()
    touched, untouched = split_by_keys(base, keys, identity, broadcast_bytes, bound=changes.select(*identity))
    # one reduction over the touched stored rows and all changes; its partial
    # step collapses repeated changes of an identity before the shuffle
    winners = latest_per_key(touched.unionByName(changes), identity, order_by)
    return untouched.unionByName(winners)


def stale_rows(rows: DataFrame, identity, order_by: str = "_date_created") -> DataFrame:
    """Rows that lose to another row of their identity, with ``winning_version``.

    A row is stale when some other row of its identity ranks strictly higher.
    The ranks are compared through a per-identity maximum (a partial aggregate)
    joined back on the identity (hot identities map-side), so no identity is
    sorted or joined in one task.
    """
    ranked = rows.withColumn("__rank", _rank(order_by, rows.columns))
    top = ranked.groupBy(*identity).agg(F.max("__rank").alias("__top"),
                                        F.max(order_by).alias("winning_version"))
    top = top.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(identity)], "__top", "winning_version")
    joined = balanced_join(ranked, top, list(identity), [f"__k{i}" for i in range(len(identity))], "inner",
                           null_safe=True)
    return joined.where(F.col("__rank") < F.col("__top")).drop("__rank", "__top",
                                                                 *[f"__k{i}" for i in range(len(identity))])


def retain_versions(history: DataFrame, identity, commits: int = 2, order_by: str = "_date_created") -> DataFrame:
    """Rows that survive in the snapshot as of at least one of the last ``commits`` commits.

    The snapshot as of commit c keeps, per identity, all rows of commit 0 when no
    change up to c touches it, otherwise the single winner among its rows up to c.
    One aggregate finds the winners at every commit of the window, so ``commits``
    is meant to be small.  A winner is kept at the window's first commit, or at
    the later commit that brought it.
    """
    last = history.agg(F.max("_commit")).first()[0] or 0
    first = max(last - commits + 1, 0)
    changed = history.where(F.col("_commit") > 0).select(*identity, "_commit")
    early, ever = changed.where(F.col("_commit") <= first).select(*identity), changed.select(*identity)
    untouched = split_by_keys(history.where(F.col("_commit") == 0), early.distinct(), identity, bound=early)[1]
    touched = split_by_keys(history, ever.distinct(), identity, bound=ever)[0]
    row = F.struct(_rank(order_by, history.columns).alias("r"), F.struct(*history.columns).alias("row"))
    window = range(first, last + 1)
    winners = touched.groupBy(*identity).agg(
        F.min(F.when(F.col("_commit") > 0, F.col("_commit"))).alias("__since"),
        *[F.max(F.when(F.col("_commit") <= c, row)).alias(f"__at{c}") for c in window])
    kept = [F.when(F.col("__since") <= first, F.col(f"__at{first}.row"))]
    kept += [F.when(F.col(f"__at{c}.row._commit") == c, F.col(f"__at{c}.row")) for c in window[1:]]
    rows = winners.select(F.explode(F.array(*kept)).alias("__row")).where(F.col("__row").isNotNull())
    return untouched.unionByName(rows.select("__row.*"))


def overlapping_keys(a: DataFrame, b: DataFrame, identity) -> DataFrame:
    """Identities present in both batches (null-safe), with the row count of each side."""
    ca = a.groupBy(*identity).agg(F.count(F.lit(1)).alias("rows_a"))
    cb = b.groupBy(*identity).agg(F.count(F.lit(1)).alias("rows_b"))
    cb = cb.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(identity)], "rows_b")
    cond = null_safe_match(ca, cb, [(k, f"__k{i}") for i, k in enumerate(identity)])
    return ca.join(cb, cond, "inner").select(*identity, "rows_a", "rows_b")

"""Group documents whose sets of word shingles are nearly equal, exactly.

Index lists hold only each set's rarest shingles, so unrelated documents rarely
meet.  Within a list one set, the hub, is compared with all others, but for those
whose positions in the list rule a link out.  Sets that match the hub are linked
through it and need no comparison with each other: their answers follow from the hub's.  Only sets that miss the hub are compared
with the rest of its group, block by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm.arrays import VISIBLE, blocks, mix, powers, word_hashes
from cdplake.llm.common import document_key, settle, table
from cdplake.llm.components import components

WORDS = 5
PERCENT = 75  # least share that two sets have in common, of all that either holds
BLOCK = 200  # sets on either side of one comparison task
BITMAP = 26  # 2**26 places, 8 MB
HELD = 1 << 21  # probes that a task packs at a time
HALF = np.uint64(0xFFFFFFFF)


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block; a shorter text is one shingle."""
    hashes, words = word_hashes(data, ends, VISIBLE)
    factors = powers(0xD6E8FEB86659FD93, WORDS + 1)[1:]
    padded = np.append(hashes, np.zeros(WORDS, np.uint64))
    rolled = mix(sum(padded[i:i + len(hashes)] * factors[i] for i in range(WORDS)))
    out = []
    for a, b in zip(words[:-1], words[1:], strict=True):
        if 0 < b - a < WORDS:
            out.append(mix((hashes[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.unique(rolled[a:max(a, b - WORDS + 1)]))
    return out


def least_common(n: int) -> int:
    """Shingles that a set of ``n`` has in common with any set it links to, at least."""
    return -(-PERCENT * n // 100)


def describe(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each set."""
    n = np.array([len(s) for s in sets], np.uint64)
    return n, mix(np.array([s.sum() for s in sets], np.uint64) + n)


def place(rows: pa.RecordBatch, node: np.ndarray) -> np.ndarray:
    """Where each document stands in the bitmap of documents to fetch."""
    ids = rows.column("doc_id").cast(pa.int64()).fill_null(-1).to_numpy(zero_copy_only=False).view(np.uint64)
    return (mix(node ^ mix(ids)) >> np.uint64(64 - BITMAP)).astype(np.int64)


def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and hash of each text's set; ``tag`` is half of the hash, ``least`` the probes that a linked set has too."""
    for rows, data, ends in blocks(batches):
        n, node = describe(shingle_sets(data, ends))
        least = [1 + least_common(int(k)) // 12 for k in n]
        yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(n.astype(np.int32)), pa.array(node.view(np.int64)), pa.array((node & HALF).astype(np.int64)),
                                          pa.array(place(rows, node)), pa.array(least, pa.int32())], ["doc_id", "n", "node", "tag", "place", "least"]).append_column("text", rows.column("hash"))


def binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``values`` between two bounds."""
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def probes(parts: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set's least shingle hashes, dealt to ``parts`` and packed: ``part, t, tag, known``.

    A hash that several sets of a batch hold goes out once; ``known`` has the tags of all of them.
    """
    def pack(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        t, tag = map(np.concatenate, zip(*held, strict=True))
        order = np.argsort(t)
        t, tag = t[order], tag[order]
        again = np.append(False, t[1:] == t[:-1])
        known = tag[again | np.append(again[1:], False)]
        t, tag = t[~again], tag[~again]
        part = t % np.uint64(parts)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
        return pa.RecordBatch.from_arrays([pa.array(np.arange(parts, dtype=np.int32)), binaries(((t[order] // np.uint64(parts)) & HALF).astype(np.uint32), bounds),
                                           binaries(tag[order], bounds), binaries(known, np.arange(parts + 1) * len(known) // parts)], ["part", "t", "tag", "known"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, data, ends in blocks(batches):
            sets = shingle_sets(data, ends)
            _, node = describe(sets)
            least = [s[:len(s) - least_common(len(s)) + 1 + len(s) // 12] for s in sets]
            held.append((np.concatenate(least), np.repeat((node & HALF).astype(np.uint32), [len(s) for s in least])))
            size += len(held[-1][0])
            if size >= HELD:
                yield pack(held)
                held, size = [], 0
        if size:
            yield pack(held)
    return run


def shared_probes(rows: pa.Table) -> pa.Table:
    """``tag, hits``: how many probes of one part the sets with this tag share with others.

    Hashes are cut to half their bits here, so a rare hit too many is possible, but none is missed.
    """
    t, tag, known = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32) for c in ("t", "tag", "known"))
    order = np.argsort(t)
    same = t[order][1:] == t[order][:-1]
    found = tag[order][np.append(same, False) | np.append(False, same)[:len(t)]] if len(t) else tag
    tags, hits = np.unique(np.concatenate([found, known]), return_counts=True)
    return pa.table({"tag": tags.astype(np.int64), "hits": hits})


def whole_sets(bitmap: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``n, node, shingles`` of each text whose place in the bitmap is set."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in blocks(batches):
            sets = shingle_sets(data, ends)
            n, node = describe(sets)
            at = place(rows, node)
            take = np.flatnonzero((n > 0) & (bitmap.value[at >> 3] >> (at & 7) & 1 > 0))
            yield pa.RecordBatch.from_arrays([pa.array(n[take].astype(np.int32)), pa.array(node[take].view(np.int64)),
                                              pa.array([sets[i].view(np.int64) for i in take], pa.list_(pa.int64()))], ["n", "node", "shingles"])
    return run


def candidates(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, n, shingles`` of the sets that may link to another, each once.

    Only the probes of all documents are shuffled, and the sets of likely ones.  The
    likely ones are marked in a bitmap of fixed size: with ever more of them it lets
    others through, which costs space but changes no result.
    """
    spark = docs.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    hits = (docs.select("text").mapInArrow(probes(parts), "part int, t binary, tag binary, known binary")
            .groupBy("part").applyInArrow(shared_probes, "tag long, hits long").groupBy("tag").agg(F.sum("hits").alias("hits")))
    likely = sets.where("n > 0").join(hits, "tag").where("hits >= least").groupBy("node").agg((F.min("place") + 1).alias("place"))  # of equal sets one is enough
    bitmap = np.zeros(1 << BITMAP - 3, np.uint8)
    for stretch, bits in likely.groupBy(F.bitmap_bucket_number("place")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).collect():
        bitmap[(stretch - 1) * 4096:stretch * 4096] = np.frombuffer(bits, np.uint8)
    return settle(docs.select("doc_id", "text").mapInArrow(whole_sets(spark.sparkContext.broadcast(bitmap)), "n int, node long, shingles array<long>").dropDuplicates(["node"]))


def crowd(t: np.ndarray) -> np.ndarray:
    """The counter that each shingle shares with others."""
    return (t.view(np.uint64) >> np.uint64(44)).astype(np.int64)


def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets hold the shingles of each of 2**20 counters, in 1024 stretches."""
    counts = np.zeros(1 << 20, np.int32)
    for batch in batches:
        np.add.at(counts, crowd(batch.column("shingles").flatten().to_numpy()), 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(1024, dtype=np.int32)), binaries(counts, np.arange(1025) * 1024)], ["part", "counts"])


def total(rows: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in rows.column("counts"))
    return pa.table({"part": rows.column("part")[:1], "counts": [counts.tobytes()]})


def postings(counts: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``t, node, n, at``: the shingles by which a set is listed, rarest first, and their positions in that order.

    Any linked set is listed by one of them too.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = [np.zeros(0, np.int64)]
            for s in batch.column("shingles"):
                t = s.values.to_numpy()
                first.append(t[np.lexsort((t, counts.value[crowd(t)]))[:len(t) - least_common(len(t)) + 1]])
            size = [len(t) for t in first[1:]]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(first)), *(pa.array(np.repeat(batch.column(c).to_numpy(), size)) for c in ("node", "n")),
                                              pa.array(np.concatenate([np.zeros(0, np.int32), *(np.arange(k, dtype=np.int32) for k in size)]))], ["t", "node", "n", "at"])
    return run


def alike(common: Column, n: Column, m: Column) -> Column:
    return 100 * common >= PERCENT * (n + m - common)


def parities(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``node, n, bits``: whether an even or odd number of a set's shingles fall on each of two to four times as many bits."""
    for batch in batches:
        bits = []
        for s in batch.column("shingles"):
            size = 1 << max(6, (2 * len(s) - 1).bit_length())
            bits.append(np.packbits(np.bincount(s.values.to_numpy() & (size - 1), minlength=size) & 1).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("n"), pa.array(bits, pa.binary())], ["node", "n", "bits"])


def distances(own: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """In how many bits each of one side differs from each of the other side, all of equal length."""
    out = np.zeros((len(own), len(other)), np.int64)
    for at in range(0, len(own[0]), 2048):
        a, b = (1 - 2 * np.unpackbits(np.stack([x[at:at + 2048] for x in side]), axis=1).astype(np.float32) for side in (own, other))
        out += ((a.shape[1] - a @ b.T) / 2).astype(np.int64)
    return out


def plausible(rows: pd.DataFrame) -> pd.DataFrame:
    """The sets of one block that may link to one of the other side.

    Two sets differ in at least as many shingles as their parities differ in bits.
    The longer parities are folded to the length of the shorter ones.
    """
    rows = rows.assign(size=rows["bits"].str.len())
    own, other = rows[rows["missed"]], rows[~rows["missed"]]
    keep = []
    for size, a in own.groupby("size"):
        for wide, b in other[other["size"].isin([size // 2, size, 2 * size])].groupby("size"):
            folded = [[x if len(x) == min(size, wide) else x[:len(x) // 2] ^ x[len(x) // 2:] for x in (np.frombuffer(y, np.uint8) for y in side["bits"])] for side in (a, b)]
            n, m = a["n"].to_numpy(np.int64)[:, None], b["n"].to_numpy(np.int64)[None, :]
            apart = distances(*folded)
            near = (100 * (n + m - apart) >= PERCENT * (n + m + apart)) & (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m))
            near &= a["root"].to_numpy()[:, None] != b["root"].to_numpy()[None, :]
            keep += [a.index[near.any(axis=1)], b.index[near.any(axis=0)]]
    return rows.loc[np.unique(np.concatenate([np.zeros(0, np.int64), *keep])), ["hub", "i", "j", "node", "root", "missed"]]


def compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the sets of one block that missed their hub (``missed``) and the others, enough to connect all that link."""
    own, other = rows[rows["missed"]], rows[~rows["missed"]]
    values = np.unique(np.concatenate([np.zeros(0, np.int64), *own["shingles"]]))
    n, m = own["n"].to_numpy()[:, None], other["n"].to_numpy()[None, :]
    root = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            x = root[x] = root[root[x]]
        return x

    links = []
    near = (100 * np.minimum(n, m) >= PERCENT * np.maximum(n, m)) & (own["root"].to_numpy()[:, None] != other["root"].to_numpy()[None, :])
    if near.any():
        common = np.zeros(near.shape, np.float32)
        for at in range(0, len(values), 8192):  # a stretch of the shingles at a time keeps the tables small
            part = values[at:at + 8192]
            a, b = (np.array([np.isin(part, s, assume_unique=True) for s in side["shingles"]], np.float32) for side in (own, other))
            common += a @ b.T
        for i, j in zip(*np.nonzero(near & (100 * common >= PERCENT * (n + m - common))), strict=True):
            a, b = find(int(own["root"].iat[i])), find(int(other["root"].iat[j]))
            if a != b:
                root[a] = b
                links.append((int(own["node"].iat[i]), int(other["node"].iat[j])))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def link_sets(sets: DataFrame) -> DataFrame:
    """``node, root`` of all candidate sets that link to another."""
    spark = sets.sparkSession
    counts = sets.select("shingles").mapInArrow(tally, "part int, counts binary").groupBy("part").applyInArrow(total, "part int, counts binary").collect()
    counts = np.frombuffer(b"".join(c for _, c in sorted(map(tuple, counts))) or bytes(8 << 20), np.int64)
    posts = sets.mapInArrow(postings(spark.sparkContext.broadcast(counts)), "t long, node long, n int, at int")
    hubs = posts.groupBy("t").agg(F.max(F.struct("node", "n", "at")).alias("hub"), F.count(F.lit(1)).alias("sets")).where("sets > 1")
    pairs = settle(posts.join(hubs, "t").groupBy("node", "n", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n"))
                   .agg(F.min("at").alias("at"), F.min("hub.at").alias("hub_at")))
    # before the first shingle in common there is none, so positions bound how many can follow
    most = F.least(F.col("n") - F.col("at"), F.col("hub_n") - F.col("hub_at"))
    near = (F.col("node") != F.col("hub")) & alike(most, F.col("n"), F.col("hub_n"))
    whole = sets.select("node", "shingles")
    tested = (pairs.where(near).alias("p").join(whole.alias("x"), F.col("p.node") == F.col("x.node")).join(whole.alias("y"), F.col("p.hub") == F.col("y.node"))
              .select("p.hub", "p.node", alike(F.size(F.array_intersect("x.shingles", "y.shingles")), F.col("p.n"), F.col("p.hub_n")).alias("linked")))
    group = settle(tested.unionByName(pairs.where(~near).select("hub", "node", F.lit(False).alias("linked"))))
    links = group.where("linked").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    first = components(links)
    roots = first.select(F.col("node").alias("hub"), F.col("root").alias("hub_root"))
    group = (group.join(first, "node", "left").join(roots, "hub", "left")
             .select("hub", "node", F.coalesce("root", "node").alias("root"), F.coalesce("hub_root", "hub").alias("hub_root"))
             .withColumn("missed", F.col("root") != F.col("hub_root")))
    group = settle(group)
    sizes = group.groupBy("hub").agg(F.ceil(F.count_if("missed") / BLOCK).cast("int").alias("rows"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("columns")).where("rows > 0")

    def part(by: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(by)).cast("int")

    def all_of(by: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(by) - 1))

    known = group.join(sizes, "hub")
    own = known.where("missed").withColumn("i", part("rows")).withColumn("j", all_of("columns"))
    other = known.withColumn("missed", F.lit(False)).withColumn("j", part("columns")).withColumn("i", all_of("rows"))
    cells = own.unionByName(other).select("hub", "i", "j", "node", "root", "missed")
    cells = (cells.join(sets.mapInArrow(parities, "node long, n int, bits binary"), "node").groupBy("hub", "i", "j")
             .applyInPandas(plausible, "hub long, i int, j int, node long, root long, missed boolean").join(sets, "node"))
    more = cells.groupBy("hub", "i", "j").applyInPandas(compare, "a long, b long")
    return components(first.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))


def text_groups(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (its hash), ``n`` (shingles) and ``root`` (the same for all of a group) for every row of ``docs``."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    sets = settle(texts.mapInArrow(sketches, "doc_id long, n int, node long, tag long, place long, least int, text long"))
    linked = link_sets(candidates(docs, sets))
    return sets.join(linked, "node", "left").select("doc_id", "text", "n", F.coalesce("root", "node").alias("root"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, see ``near_duplicates``.

    The row of least id stays; one without an id only if none of the group has one.
    Documents without words are in no group and all stay.
    """
    own = F.struct(F.col("doc_id").alias("id"), "text")
    rows = text_groups(docs).where("n > 0").groupBy("root", own.alias("_doc")).agg(F.count(F.lit(1)).alias("copies"))
    least = rows.groupBy("root").agg(F.min(F.struct(F.col("_doc.id").isNull().alias("missing"), "_doc"))["_doc"].alias("kept"))
    rows = settle(rows.join(least, "root").select("_doc", "copies", (F.col("_doc") == F.col("kept")).alias("stays")).where("copies > 1 or not stays"))
    keyed, copied = docs.withColumn("_doc", document_key()), rows.where("stays")
    out = keyed.join(rows, "_doc", "left_anti")
    if not copied.isEmpty():  # rows that repeat both id and text
        out = out.unionByName(keyed.join(copied, "_doc", "left_semi").dropDuplicates(["_doc"]))
    return out.select(docs.columns)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    Two documents link when their sets of five-word shingles share 75 % or more of
    all shingles that either holds; a component is all that links connect, named by its
    least id.  Documents without words link to nothing.  Equal texts are always in one
    component, rows that repeat an id included; a null id never names a component, so
    a document with a null id that links to none with an id has a null component.
    """
    rows = text_groups(docs)
    least = rows.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    return rows.join(least, "root", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(table(spark, data_dir, "documents"))

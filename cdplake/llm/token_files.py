"""Store the token ids of documents in compact files, and read them back.

A row of the files is a segment: whole documents in ascending order of their ids,
with all their token ids packed into 64-bit words.  Segments are plain Parquet rows,
so any store that Spark writes to will do and a task that runs again replaces its
own output.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdplake.llm import words64
from cdplake.llm.common import table
from cdplake.session import run_dir

SEGMENT_IDS = 1 << 16  # a segment ends with the document that reaches so many ids
REMEMBERED = 1 << 20  # pieces of text whose ids a worker keeps at hand
PIECE = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+(?=[ \\n.,;:!?])|[^ \\n]+")
# start: ids that the same part holds before this segment; ends: ids up to the end of each document; the last three: see words64
SEGMENT = "part int, start long, n_ids long, doc_ids array<long>, ends array<long>, words binary, offsets array<long>, escapes binary"


@lru_cache(maxsize=1)  # tasks of one worker share what it remembers
def encoder(tokenizer_file: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids.

    Where a vocabulary's tokens hold no white space, pieces between spaces are encoded
    alike in every text, and so are Latin words before a punctuation mark.  Each
    such piece then goes through the tokenizer once.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items() if t.special}

    def plain(text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    if not special or plain("A b").tolist() != [*plain("a"), *plain("b")]:
        return lambda texts: [plain(text) for text in texts]
    mark, mark_id = next(iter(special.items()))
    known: dict[str, bytes] = {}

    def learn(pieces: list[str]) -> None:
        """Encode new pieces, thousands in one text with a special token between them."""
        ids = plain(mark.join(pieces))
        ends, raw = np.append(np.flatnonzero(ids == mark_id), len(ids)) * 4, ids.tobytes()
        known.update(zip(pieces, [raw[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=True)], strict=True))

    def encode(texts: list[str]) -> list[np.ndarray]:
        split, odd = [], set()
        for text in texts:
            lower = text.lower() if text.isascii() else text
            if any(s in lower for s in special):
                split.append(PIECE.findall(text))
                odd.update(split[-1])
            else:
                split.append(PIECE.findall(lower))
        new = set().union(*split).difference(known)
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = set().union(*split)
        odd &= new
        known.update((piece, plain(piece).tobytes()) for piece in odd)
        rest = list(new.difference(odd))
        for at in range(0, len(rest), 10_000):
            learn(rest[at:at + 10_000])
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), "<u4") for pieces in split]

    return encode


def segments(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Documents as rows of ``SEGMENT``, in ascending order of ``doc_id`` (null first), each closed by ``end_id``.

    Every row counts, repeated ones too; rows of equal id are ordered by a hash of
    their text.  A null text is empty.
    """
    names = [field.split()[0] for field in SEGMENT.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(tokenizer_file), TaskContext.get().partitionId(), 0
        docs, ids, size = [], [], 0

        def segment() -> pa.RecordBatch:
            nonlocal start, size
            words, offsets, escapes = words64.pack(np.concatenate(ids))
            row = [part, start, size, docs.copy(), np.cumsum([len(x) for x in ids]), words.astype("<u8").tobytes(), offsets, escapes.astype("<u8").tobytes()]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.binary()]
            start, size = start + size, 0
            docs.clear()
            ids.clear()
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.slice(at, 200)
                for doc, own in zip(some.column("doc_id").to_pylist(), encode([t or "" for t in some.column("text").to_pylist()]), strict=True):
                    docs.append(doc)
                    ids.append(np.append(own, np.uint32(end_id)))
                    size += len(own) + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
        if docs:
            yield segment()

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    order = [F.col("doc_id"), F.xxhash64("text")]
    return keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, SEGMENT)


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> None:
    """Encode every document and write the ids to the new folder ``folder``."""
    segments(docs, tokenizer_file, end_id).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in a folder of token files; ``start`` counts all ids of documents before it."""
    return decoded(spark, folder, "ids array<long>", lambda ids: pa.array(ids, pa.list_(pa.int64())))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in a folder of token files.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    def digests(ids: list[np.ndarray]) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64())], ["n", "crc"])

    return decoded(spark, folder, "own struct<n: long, crc: long>", digests).select("doc_id", "start", F.col("own.n").alias("n_tokens"), F.col("own.crc").alias("ids_crc32"))


def decoded(spark: SparkSession, folder: str, field: str, digest: Callable[[list[np.ndarray]], pa.Array]) -> DataFrame:
    """``doc_id``, ``start`` and one more field, which ``digest`` makes of the ids of a segment's documents."""
    stored = spark.read.schema(SEGMENT).parquet(folder)
    sizes = sorted(stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())  # one row for each task that wrote
    before = dict(zip([r["part"] for r in sizes], np.cumsum([0, *[r["n"] for r in sizes]]).tolist(), strict=False))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for at in range(len(batch)) for r in batch.slice(at, 1).to_pylist()):
                words, escapes = (np.frombuffer(row[c], "<u8") for c in ("words", "escapes"))
                ids = words64.unpack(words, np.array(row["offsets"]), escapes, 0, row["n_ids"])
                start = np.array([0, *row["ends"][:-1]]) + before[row["part"]] + row["start"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(start), digest(np.split(ids, row["ends"][:-1]))], ["doc_id", "start", field.split()[0]])

    return stored.mapInArrow(run, f"doc_id long, start long, {field}")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, place and checksum of every document's ids, as read back from token files written for this run."""
    folder = run_dir(spark, "tokens")
    write_tokens(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return token_digests(spark, folder)

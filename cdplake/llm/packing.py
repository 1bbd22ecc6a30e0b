"""Pack tokenized documents into training sequences of a fixed length.

A document's full sequences stand alone.  Its rest goes to an open sequence,
picked so that the sum of squared counts of open sequences by fill level stays
least.  That keeps all levels in stock, so a fitting gap is nearly always there.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cdplake.llm.common import table

END_ID = 1  # closes every document
SPECIAL = {"<|endoftext|>": 50256}  # markers that are one id wherever a text holds them
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
# how the vocabulary splits a text before it merges bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def encoder(ranks_file: str) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, those of special tokens included."""
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all")


class Packer:
    """Sequences under way.  A piece is (document, start, ids, ids in the document)."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size, np.int64)  # open sequences by fill level; level 0 stays at 0
        self.open: dict[int, list[list[tuple]]] = defaultdict(list)

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place one document and yield each sequence that is full."""
        whole = len(ids) - len(ids) % self.size
        for at in range(0, whole, self.size):
            yield [(doc, at, ids[at:at + self.size], len(ids))]
        if whole == len(ids):
            return
        piece = (doc, whole, ids[whole:].copy(), len(ids))
        length = len(ids) - whole
        # moving a sequence from level a to b changes the sum by 2 * (counts[b] - counts[a] + 1)
        change = 2 * (np.append(self.counts, 0)[length:] - self.counts[:self.size - length + 1] + 1)
        change[0] = 2 * self.counts[length] + 1  # a new sequence
        change[-1] = 1 - 2 * self.counts[self.size - length]  # a full one leaves
        change[1:][self.counts[1:self.size - length + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        self.counts[level] -= level > 0
        if level + length == self.size:
            yield pieces
        else:
            self.counts[level + length] += 1
            self.open[level + length].append(pieces)

    def close(self) -> Iterator[list[tuple]]:
        """Lay what is still open end to end and cut it anew; the last cuts are powers of two, which need no padding."""
        rest = [piece for level in sorted(self.open, reverse=True) for pieces in self.open[level] for piece in pieces]
        left = sum(len(ids) for _, _, ids, _ in rest)
        room, out = 0, []
        for doc, start, ids, total in rest:
            while len(ids):
                if not room:
                    room = min(self.size, 1 << (left.bit_length() - 1))
                n = min(room, len(ids))
                out.append((doc, start, ids[:n], total))
                start, ids, room, left = start + n, ids[n:], room - n, left - n
                if not room:
                    yield out
                    out = []


def pack(docs: DataFrame, ranks_file: str, size: int = 2048) -> DataFrame:
    """Place every document's ids and its end id into sequences of at most ``size`` (a power of two) ids.

    Returns one row per piece, see ``PIECE``; ``start`` counts in the document,
    ``offset`` in the sequence.  Every row of ``docs`` is packed, repeated rows and
    null ids too, and a null or empty text is its end id alone.  Each task packs
    the rows it reads, so nothing is shuffled and a lost task repeats its result.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer, rows = encoder(ranks_file), Packer(size), []
        number = TaskContext.get().partitionId() << 33

        def emit(pieces: list[tuple]) -> None:
            nonlocal number
            at = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, number, at))
                at += len(ids)
            number += 1

        def batch() -> pa.RecordBatch:
            names = [field.split()[0] for field in PIECE.split(", ")]
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)
            rows.clear()
            return out

        for part in batches:
            for doc, text in zip(part.column("doc_id"), part.column("text"), strict=True):
                for pieces in packer.add(doc.as_py(), np.append(encode(text.as_py() or ""), np.uint32(END_ID))):
                    emit(pieces)
                if len(rows) > 20_000:
                    yield batch()
        for pieces in packer.close():
            emit(pieces)
        if rows:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(run, PIECE)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 ids."""
    return pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))

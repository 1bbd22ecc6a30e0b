"""Texts as numpy arrays of bytes, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BACK = pow(_STEP, -1, 1 << 64)
_values = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)


def blocks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks of whole rows: the rows, the bytes of their texts, and where each text starts and ends.

    A null text is empty.  A block exceeds ``BLOCK_BYTES`` only if one text does.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column).cast(pa.large_binary()), b"")
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(at, to - at), data[ends[at]:ends[to]], ends[at:to + 1] - ends[at]
            at = to


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@cache
def block_powers(base: int) -> np.ndarray:
    """Powers enough for a block of usual size, computed once in a process."""
    return powers(base, BLOCK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``data[start:end]``, the same wherever the slice stands."""
    n = len(data)
    up, down = (block_powers(b) if n <= BLOCK_BYTES else powers(b, n + 1) for b in (_STEP, _BACK))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_values[data] * up[:n], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


_codes = np.arange(256)
_lower = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes).astype(np.uint8)
# bytes that belong to words: letters, digits and all beyond ASCII; or anything but white space
ALPHANUMERIC = (_codes >= 128) | np.isin(_codes, [*range(48, 58), *range(65, 91), *range(97, 123)])
VISIBLE = ~np.isin(_codes, [32, *range(9, 14)])


def word_hashes(data: np.ndarray, ends: np.ndarray, inside: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words, A-Z in lower case, and for each text the number of words before it (one entry more at the end)."""
    within = np.append(inside[data], False)
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = True
    before = np.append(False, within[:-1])
    starts = np.flatnonzero(within & (~before | edge))
    stops = np.flatnonzero(before & (~within | edge))
    return slice_hashes(_lower[data], starts, stops), np.searchsorted(starts, ends)


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one ends in zeros."""
    offsets = vectors.offsets.to_numpy()
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), width))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - (offsets[:-1] - offsets[0])[row]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def matrices(batches: Iterable[pa.RecordBatch], column: str, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Cut batches into blocks of rows, each with its vectors as a matrix of a few megabytes."""
    rows = max(1, BLOCK_BYTES // max(width, 1))
    for batch in batches:
        for at in range(0, len(batch), rows):
            part = batch.slice(at, rows)
            yield part, matrix(part.column(column), width)

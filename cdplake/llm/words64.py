"""Pack whole numbers into 64-bit words, as many to a word as fit.

The upper four bits of a word select how its other 60 are split: into 60 numbers
of one bit, 30 of two, and so on up to one of 60.  A number beyond 60 bits stands in
a list of its own, and a word with the last selector holds its place there.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 1])  # numbers in a word, by selector
WIDTHS = 60 // COUNTS  # bits of each
ESCAPE = len(COUNTS) - 1
BLOCK = 256  # words between two entries of the offsets


def pack(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words, how many numbers stand before every ``BLOCK``-th of them, and the numbers beyond 60 bits."""
    n = len(numbers)
    padded = np.append(numbers.astype(np.uint64), np.zeros(COUNTS[0], np.uint64))
    selector = np.full(n, ESCAPE)
    for s in range(ESCAPE - 1, -1, -1):
        # a word may start where as many narrow numbers as it holds follow each other
        narrow, more = np.flatnonzero(padded < np.uint64(1 << int(WIDTHS[s]))), COUNTS[s] - 1
        starts = narrow[:len(narrow) - more][narrow[more:] - narrow[:len(narrow) - more] == more]
        selector[starts[:np.searchsorted(starts, n)]] = s
    steps, starts, here = COUNTS[selector].tolist(), [], 0
    while here < n:
        starts.append(here)
        here += steps[here]
    starts = np.array(starts, np.int64)
    selector = selector[starts]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in range(ESCAPE):
        own = np.flatnonzero(selector == s)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        words[own] |= np.bitwise_or.reduce(padded[starts[own][:, None] + np.arange(COUNTS[s])] << shifts, axis=1)
    escaped = np.flatnonzero(selector == ESCAPE)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, starts[::BLOCK], padded[starts[escaped]]


def unpack(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, first: int, last: int) -> np.ndarray:
    """The numbers from place ``first`` up to ``last`` (exclusive); only the blocks that hold them are decoded."""
    if first >= last:
        return np.zeros(0, np.uint64)
    block = np.searchsorted(offsets, first, "right") - 1
    words = words[block * BLOCK:np.searchsorted(offsets, last) * BLOCK]
    selector = (words >> np.uint64(60)).astype(np.int64)
    counts = COUNTS[selector]
    starts = np.cumsum(counts) - counts
    out = np.empty(starts[-1] + counts[-1], np.uint64)
    for s in range(ESCAPE):
        own = np.flatnonzero(selector == s)
        shifts = (np.arange(COUNTS[s]) * WIDTHS[s]).astype(np.uint64)
        out[starts[own][:, None] + np.arange(COUNTS[s])] = words[own][:, None] >> shifts & np.uint64((1 << int(WIDTHS[s])) - 1)
    own = selector == ESCAPE
    out[starts[own]] = escapes[(words[own] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out[first - offsets[block]:last - offsets[block]]

"""Word boundaries and rolling 64-bit fingerprints of whole Arrow columns, with numpy.

A column of texts is one long run of UTF-8 bytes plus the offsets where each text
starts, so all functions here work on that run at once instead of text by text.  The
fingerprint of a sequence is a polynomial modulo 2^64 over randomized symbols, followed
by a bit mixer; any stretch of the run is fingerprinted from two prefix sums.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_WORD = 2**64
#: Positions for which prefix sums are held at a time; bounds the memory of a task.
SEGMENT = 1 << 20
#: Bits that hold a place within a segment and the windows that reach beyond it.
PLACE_BITS = 22


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_SYMBOLS = mix(np.arange(1, 257, dtype=np.uint64))

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base, and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        size = max(n, SEGMENT + 4096)
        for i, base in enumerate((_BASE, pow(_BASE, -1, _WORD))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[i] = np.multiply.accumulate(table)
    return _powers[0][:n], _powers[1][:n]


class Prefix:
    """Fingerprints of any stretch of one run of 64-bit symbols."""

    def __init__(self, symbols: np.ndarray):
        up, self._down = _power_tables(len(symbols) + 1)
        self._sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * up[:-1], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        raw = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mix(raw + (ends - starts).astype(np.uint64))

    def without(self, starts: np.ndarray, gaps: np.ndarray, after: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of stretches that lack the symbols from `gaps` to `after`."""
        head = (self._sums[gaps] - self._sums[starts]) * self._down[starts]
        tail = (self._sums[ends] - self._sums[after]) * self._down[starts + after - gaps]
        return mix(head + tail + (ends - starts - after + gaps).astype(np.uint64))

    def windows(self, length: int) -> np.ndarray:
        """Fingerprints of all windows of `length` symbols, by start."""
        n = len(self._sums) - length
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n] + np.uint64(length))


def _members(pattern_bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(pattern_bytes)] = True
    return table


#: Bytes of words that are letters and digits (after lower-casing) and all non-ASCII text.
ALPHANUMERIC = _members([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Bytes of words that end only at white space.
NOT_SPACE = ~_members([0x20, *range(0x09, 0x0E)])
#: Lower-cases A-Z and leaves every other byte.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def word_bounds(run: np.ndarray, offsets: np.ndarray, members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the run, and for each text the index of its first
    word (with the total at the end).  No word crosses from one text into the next."""
    if len(run) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = members[run]
    edges = offsets[(offsets > 0) & (offsets < len(run))]
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[edges - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_fingerprints(run: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A fingerprint of every word, holding prefix sums for about SEGMENT bytes at a time."""
    symbols = BYTE_SYMBOLS[LOWER] if lower else BYTE_SYMBOLS
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SEGMENT, side="right")))
        low = starts[first]
        prefix = Prefix(symbols[run[low : ends[last - 1]]])
        out[first:last] = prefix.of(starts[first:last] - low, ends[first:last] - low)
        first = last
    return out


def stretches(run: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Fingerprints of the stretches of `length` bytes at ascending starts."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = int(starts[first])
        last = int(np.searchsorted(starts, low + SEGMENT))
        at = starts[first:last] - low
        prefix = Prefix(BYTE_SYMBOLS[run[low : int(starts[last - 1]) + length]])
        out[first:last] = prefix.of(at, at + length)
        first = last
    return out


def starts_inside(offsets: np.ndarray, length: int, low: int, high: int) -> np.ndarray:
    """For positions low..high of a run, whether a window of `length` that starts there
    ends within the same text."""
    ends = offsets[1:][(offsets[1:] > low) & (offsets[:-1] < high)]
    begins = offsets[:-1][(offsets[1:] > low) & (offsets[:-1] < high)]
    delta = np.zeros(high - low + 1, np.int32)
    np.add.at(delta, np.clip(begins - low, 0, high - low), 1)
    np.add.at(delta, np.clip(np.maximum(begins, ends - length + 1) - low, 0, high - low), -1)
    return np.cumsum(delta[:-1]) > 0


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` consecutive grams, the index of its smallest one.

    The choice depends only on what the window holds, so equal windows choose the same
    gram, wherever they stand; neighbouring windows mostly share theirs.
    """
    n = len(grams)
    if n < width:
        return np.zeros(0, np.int64)
    bits = np.uint64(PLACE_BITS)  # the same for any n, so that equal windows compare equal bits
    low = (grams >> bits << bits) | np.arange(n, dtype=np.uint64)
    span = 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        rest = width - span
        low = np.minimum(low[:-rest], low[rest:])
    return (low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def covered(starts: np.ndarray, length, size: int) -> np.ndarray:
    """Which of `size` positions lie in a stretch of `length` from one of the starts."""
    delta = np.zeros(size + 1, np.int32)
    np.add.at(delta, starts, 1)
    np.add.at(delta, np.minimum(starts + length, size), -1)
    return np.cumsum(delta[:-1]) > 0

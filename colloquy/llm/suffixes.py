"""Removing byte strings that earlier documents hold, by sorting suffixes to a fixed depth.

Suffixes are told apart by their first `length` bytes only, most significant digit first,
and those alone in their group drop out after each pass, so equal groups at full depth
are exactly the repeated windows.  The digits are fingerprints of growing stretches:

1. a short gram that every window chooses by its contents.  Neighbouring windows mostly
   choose the same one, so a pass handles one anchor where there are some fifteen suffixes;
2. the whole stretch of text whose windows chose the same gram.  Equal stretches settle
   all their windows at once;
3. the full window, only for grams that stand in differing stretches: the edges of copies.

Groups meet in buckets that hold one entry per shard of documents, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colloquy.llm import exchange
from colloquy.llm import fingerprints as fp
from colloquy.llm.columns import text_buffer

#: Bytes of the first digit.
GRAM = 20

CUT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
_CUT_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary()),
])
#: Documents without an id count as later than all others.
_NO_ID = np.iinfo(np.int64).max


class _Anchors:
    """Anchors of a shard: gram, document id, the stretch of text whose windows chose it."""

    def __init__(self, table: pa.Table, length: int):
        self.length = length
        self.run, self.offsets = text_buffer(table["text"])
        self.ids = table["doc_id"].fill_null(_NO_ID).to_numpy()
        bounds = self._segments()
        parts = [self._segment(low, high) for low, high in zip(bounds, bounds[1:]) if low < high]
        none = np.zeros(0, np.int64)
        self.first, self.last, self.doc, self.gram, self.stretch = (
            [np.concatenate(x) for x in zip(*parts)] if parts else [none, none, none, none.view(np.uint64), none.view(np.uint64)]
        )

    def _segments(self) -> list[int]:
        """Where segments begin: at a document, or in a long one a fixed number of bytes after
        its start, so that stretches do not depend on the order of a shard's documents."""
        bounds = [0]
        for begin, end in zip(self.offsets.tolist(), self.offsets[1:].tolist()):
            if end - bounds[-1] > fp.SEGMENT:
                bounds += range(begin, end, fp.SEGMENT)
        return [*bounds, len(self.run)]

    def _segment(self, low: int, high: int):
        prefix = fp.Prefix(fp.BYTE_SYMBOLS[self.run[low : high + self.length - 1]])
        grams = prefix.windows(GRAM)
        place = fp.anchors(grams, self.length - GRAM + 1)
        start = np.flatnonzero(fp.starts_inside(self.offsets, self.length, low, low + len(place)))
        doc = np.searchsorted(self.offsets, start + low, side="right") - 1
        place = place[start]
        new = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(doc, prepend=-1) != 0))
        first, last = start[new], start[np.append(new[1:], len(start)) - 1] if len(start) else start
        return first + low, last + low, self.ids[doc[new]], grams[place[new]], prefix.of(first, last + self.length)

    def windows(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, document id and fingerprint of every window of the given anchors."""
        n = self.last[which] - self.first[which] + 1
        start = np.repeat(self.first[which] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return start, np.repeat(self.doc[which], n), fp.stretches(self.run, start, self.length)


def _earliest(ids: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One row per distinct key, the one with the smallest id, and each row's key number."""
    order = np.lexsort((ids, *reversed(keys)))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    return order[new], number


def _ask_grams(table: pa.Table, length: int, buckets: int) -> pa.Table:
    anchors = _Anchors(table, length)
    row, number = _earliest(anchors.doc, anchors.gram)
    several = np.zeros(len(row), np.uint8)
    several[number[anchors.doc != anchors.doc[row][number]]] = 1
    return exchange.ask(table["shard"][0].as_py(), 1, buckets, anchors.gram[row], several, short=True)


def _tied_grams(anchors: _Anchors, answer: pa.Table) -> np.ndarray:
    """Anchors whose gram stands in several documents."""
    row, number = _earliest(anchors.doc, anchors.gram)
    return np.flatnonzero(exchange.flags_of(answer, 1)[number] > 0) if len(row) else row


def _ask_stretches(table: pa.Table, answer: pa.Table, length: int, buckets: int) -> pa.Table:
    anchors = _Anchors(table, length)
    tied = _tied_grams(anchors, answer)
    gram, stretch, ids = anchors.gram[tied], anchors.stretch[tied], anchors.doc[tied]
    row, _ = _earliest(ids, gram, stretch)
    return exchange.ask(table["shard"][0].as_py(), 2, buckets, gram[row], stretch[row], ids[row])


def _settled(anchors: _Anchors, answer: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Anchors whose whole stretch an earlier document holds, and those left for the last pass."""
    tied = _tied_grams(anchors, answer)
    ids = anchors.doc[tied]
    row, number = _earliest(ids, anchors.gram[tied], anchors.stretch[tied])
    if len(row) == 0:
        return row, row
    flags = exchange.flags_of(answer, 2)[number]
    earlier = (flags & 1 > 0) | (ids > ids[row][number])
    return tied[earlier], tied[~earlier & (flags & 2 > 0)]


def _ask_windows(table: pa.Table, answer: pa.Table, length: int, buckets: int) -> pa.Table:
    anchors = _Anchors(table, length)
    _, ids, window = anchors.windows(_settled(anchors, answer)[1])
    row, _ = _earliest(ids, window)
    return exchange.ask(table["shard"][0].as_py(), 3, buckets, window[row], None, ids[row])


def _decide(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """Flag 1: an earlier document of another shard holds the same.  Flag 2: the gram
    also stands in other stretches."""
    if table["round"][0].as_py() == 1:
        return exchange.occurs_twice(table, sizes)
    keys, ids = exchange.joined(table, "keys", "<u8"), exchange.joined(table, "ids", "<i8")
    if table["round"][0].as_py() == 3:
        row, number = _earliest(ids, keys)
        return ids[row][number] < ids
    stretch = exchange.joined(table, "extra", "<u8")
    row, number = _earliest(ids, keys, stretch)
    gram, of_gram, stretches = np.unique(keys[row], return_inverse=True, return_counts=True)
    return (ids[row][number] < ids) + 2 * (stretches[of_gram][number] > 1)


def _cut(table: pa.Table, answer: pa.Table, length: int) -> pa.Table:
    anchors = _Anchors(table, length)
    whole, edges = _settled(anchors, answer)
    start, ids, window = anchors.windows(edges)
    row, number = _earliest(ids, window)
    earlier = (exchange.flags_of(answer, 3)[number] > 0) | (ids > ids[row][number]) if len(row) else np.zeros(0, bool)
    starts = np.concatenate([anchors.first[whole], start[earlier]])
    ends = np.concatenate([anchors.last[whole], start[earlier]]) + length
    hit = fp.covered(starts, ends - starts, len(anchors.run))
    opens = hit.copy()
    opens[1:] &= ~hit[:-1]
    edge = anchors.offsets[:-1][np.diff(anchors.offsets) > 0]
    opens[edge] = hit[edge]
    total = lambda mask: np.diff(np.concatenate([[0], np.cumsum(mask)])[anchors.offsets])
    removed = total(hit)
    kept = np.append(0, np.cumsum(np.diff(anchors.offsets) - removed)).astype(np.int32)
    return pa.table([
        table["doc_id"], pa.array(np.diff(anchors.offsets)), pa.array(removed), pa.array(total(opens)),
        pa.Array.from_buffers(pa.binary(), table.num_rows, [None, pa.py_buffer(kept), pa.py_buffer(anchors.run[~hit].tobytes())]),
    ], schema=_CUT_ARROW)


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte inside a string of `length` bytes that also starts in an earlier document.

    Documents are ordered by doc_id, texts are UTF-8 bytes, strings never cross documents,
    and all are judged on the texts as given, so overlapping strings count.  Returns
    (doc_id, n_bytes, n_removed, n_spans, kept), one row per input row; `kept` may end
    inside a character.

    Null texts are empty.  Rows with equal doc_id do not remove each other's text.  Rows
    without an id count as later than all others, and not as earlier than each other.
    Other columns are ignored; an empty table gives an empty result.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    dealt, buckets = exchange.sharded(docs)

    def grams(table: pa.Table) -> pa.Table:
        return _ask_grams(table, length, buckets)

    def stretches(table: pa.Table, answer: pa.Table) -> pa.Table:
        return _ask_stretches(table, answer, length, buckets)

    def windows(table: pa.Table, answer: pa.Table) -> pa.Table:
        return _ask_windows(table, answer, length, buckets)

    def cut(table: pa.Table, answer: pa.Table) -> pa.Table:
        return _cut(table, answer, length)

    by_shard = dealt.groupBy("shard")
    known = exchange.answers(by_shard.applyInArrow(grams, exchange.ASK), _decide)
    for digit in (stretches, windows):
        asked = by_shard.cogroup(known.groupBy("shard")).applyInArrow(digit, exchange.ASK)
        known = known.unionByName(exchange.answers(asked, _decide))
    return by_shard.cogroup(known.groupBy("shard")).applyInArrow(cut, CUT)

"""Removing passages that recur anywhere in the corpus, found with phrase automata."""

from __future__ import annotations

import hashlib

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from colloquy.llm import exchange
from colloquy.llm import fingerprints as fp
from colloquy.llm.columns import text_buffer

#: Words of the short phrase by which equal windows are first recognized.
SEED_WORDS = 8

REMOVED = "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
_REMOVED_ARROW = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()),
    ("kept_text", pa.string()), ("kept_sha256", pa.string()),
])


class _Shard:
    """The words of a shard's documents as fingerprints, in one run."""

    def __init__(self, table: pa.Table):
        self.run, self.offsets = text_buffer(table["text"])
        self.starts, self.ends, self.first_word = fp.word_bounds(self.run, self.offsets, fp.NOT_SPACE)
        self.words = fp.word_fingerprints(self.run, self.starts, self.ends)

    def windows(self, length: int, seed: int):
        """Segment by segment: starts of the windows that lie in one document, their
        fingerprints, and the fingerprint and place of each one's seed phrase."""
        for low in range(0, len(self.words), fp.SEGMENT):
            part = self.words[low : low + fp.SEGMENT + length - 1]
            prefix = fp.Prefix(part)
            grams = prefix.windows(seed)
            seeds = fp.anchors(grams, length - seed + 1)
            inside = np.flatnonzero(fp.starts_inside(self.first_word, length, low, low + len(seeds)))
            seeds = seeds[inside]
            yield inside + low, prefix.of(inside, inside + length), grams[seeds], seeds + low


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, counts = np.unique(keys, return_counts=True)
    return found, (counts > 1).astype(np.uint8)


def _seed_keys(shard: _Shard, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct seeds of a shard, and whether each stands in several places."""
    grams, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, _, gram, place in shard.windows(length, seed):
        new = np.flatnonzero(np.diff(place, prepend=-1))
        grams.append(gram[new])
        places.append(place[new])
    place, first = np.unique(np.concatenate(places), return_index=True)
    return _counted(np.concatenate(grams)[first])


def _candidates(shard: _Shard, answer: pa.Table, length: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and fingerprints of the windows whose seed occurs twice in the corpus."""
    keys, _ = _seed_keys(shard, length, seed)
    known = keys[exchange.flags_of(answer, 1) > 0]
    starts, windows = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for start, window, gram, _ in shard.windows(length, seed):
        hit = _among(gram, known)
        starts.append(start[hit])
        windows.append(window[hit])
    return np.concatenate(starts), np.concatenate(windows)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    if len(known) == 0:
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return known[at] == values


def _automaton(phrases: set[tuple[int, ...]]) -> ahocorasick.Automaton:
    made = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
    for phrase in phrases:
        made.add_word(phrase, len(phrase))
    made.make_automaton()
    return made


def _recurring_words(shard: _Shard, starts: np.ndarray, length: int) -> np.ndarray:
    """Which words of the shard lie in a recurring passage.

    `starts` are the confirmed windows.  Windows that start at neighbouring words of a
    document form one passage; the distinct passages are compiled into the shard's
    automaton, through which every document of the shard then streams.
    """
    hit = np.zeros(len(shard.words), bool)
    if len(starts) == 0:
        return hit
    names = np.unique(shard.words, return_inverse=True)[1]
    owner = np.searchsorted(shard.first_word, starts, side="right")
    breaks = np.flatnonzero((np.diff(starts) != 1) | (np.diff(owner) != 0)) + 1
    firsts, lasts = starts[np.r_[0, breaks]], starts[np.r_[breaks - 1, len(starts) - 1]]
    automaton = _automaton({tuple(names[a : b + length].tolist()) for a, b in zip(firsts, lasts)})
    for a, b in zip(shard.first_word[:-1], shard.first_word[1:]):
        if b - a < length:
            continue
        found = np.array(list(automaton.iter(tuple(names[a:b].tolist()))), np.int64).reshape(-1, 2)
        if len(found):
            hit[a:b] = fp.covered(found[:, 0] + 1 - found[:, 1], found[:, 1], b - a)
    return hit


def _without(shard: _Shard, ids: pa.ChunkedArray, hit: np.ndarray) -> pa.Table:
    run, texts, digests, removed = shard.run.tobytes(), [], [], []
    for a, b in zip(shard.first_word[:-1], shard.first_word[1:]):
        keep = np.flatnonzero(~hit[a:b]) + a
        kept = b" ".join([run[s:e] for s, e in zip(shard.starts[keep].tolist(), shard.ends[keep].tolist())])
        texts.append(kept.decode())
        digests.append(hashlib.sha256(kept).hexdigest())
        removed.append(int(b - a - len(keep)))
    return pa.table([
        ids, pa.array(np.diff(shard.first_word), pa.int64()), pa.array(removed, pa.int64()),
        pa.array(texts, pa.string()), pa.array(digests, pa.string()),
    ], schema=_REMOVED_ARROW)


def remove_recurring_passages(docs: DataFrame, length: int = 35) -> DataFrame:
    """Remove every word that lies in a passage of `length` words found twice or more.

    Words end at white space and are compared as written.  A window of `length`
    consecutive words of one document recurs if the same words also start anywhere else,
    in this document or another; every copy is removed, the first one too, and windows
    are judged on the texts as given.  Returns (doc_id, n_words, n_removed, kept_text,
    kept_sha256), one row per input row, the kept words joined by single spaces.

    Recurring windows are confirmed in two rounds: first the short seed phrase that each
    window picks by its contents, then, where the seed occurs twice, the whole window.
    Each shard compiles its confirmed passages into an Aho-Corasick automaton over word
    numbers and streams all its documents through it.

    A null or empty text has no words; a text of fewer than `length` words stays whole;
    repeated rows count as recurring text; null ids stay null; other columns are ignored;
    an empty table gives an empty result.
    """
    if length <= SEED_WORDS:
        raise ValueError(f"length must exceed {SEED_WORDS} words")
    dealt, buckets = exchange.sharded(docs)

    def ask_seeds(table: pa.Table) -> pa.Table:
        keys, more = _seed_keys(_Shard(table), length, SEED_WORDS)
        return exchange.ask(table["shard"][0].as_py(), 1, buckets, keys, more, short=True)

    def ask_windows(table: pa.Table, answer: pa.Table) -> pa.Table:
        keys, more = _counted(_candidates(_Shard(table), answer, length, SEED_WORDS)[1])
        return exchange.ask(table["shard"][0].as_py(), 2, buckets, keys, more)

    def remove(table: pa.Table, answer: pa.Table) -> pa.Table:
        shard = _Shard(table)
        starts, windows = _candidates(shard, answer, length, SEED_WORDS)
        keys = np.unique(windows)
        confirmed = _among(windows, keys[exchange.flags_of(answer, 2) > 0])
        return _without(shard, table["doc_id"], _recurring_words(shard, starts[confirmed], length))

    by_shard = dealt.groupBy("shard")
    seeds = exchange.answers(by_shard.applyInArrow(ask_seeds, exchange.ASK), exchange.occurs_twice)
    asked = by_shard.cogroup(seeds.groupBy("shard")).applyInArrow(ask_windows, exchange.ASK)
    windows = exchange.answers(asked, exchange.occurs_twice)
    both = seeds.unionByName(windows)
    return by_shard.cogroup(both.groupBy("shard")).applyInArrow(remove, REMOVED)

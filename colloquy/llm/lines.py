"""Removing lines that repeat an earlier line, but for a fifth of the words at most.

One edit replaces, adds or leaves out a word, and so touches three runs of three words at
most.  Two lines within k edits therefore share one of the 3k + 1 rarest runs of each,
whatever else they hold.  Every shard learns how common its runs are and sends each line
under its rarest ones; lines that meet there, and whose words could be near enough by their
counts, are compared word by word with all earlier lines of their group.

Exact copies meet first, under the hash of the whole line, and leave the rest to the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from colloquy.llm import exchange
from colloquy.llm import fingerprints as fp
from colloquy.llm.columns import text_buffer

#: One word in so many may differ, counted on the longer line.
WORDS_PER_EDIT = 5
#: Counters in a line's bag of words, of four bits each.
BAG = 32

COMPARED = "key long, later boolean, doc_id long, number long, shard int, line long, words string"
REPEATS = "shard int, line long"
KEPT = "doc_id long, n_lines long, n_removed long, text string"
#: What shards ask about: how common runs of words are, exact copies, and lines with a rare run in common.
RUNS, COPIES, GROUPS = 1, 3, 4
#: What travels with a line under each of its rare runs.
_LINE = np.dtype([("line", "<u8"), ("size", "<u4"), ("bag", "u1", (BAG // 2,))])
_NO_ID = np.iinfo(np.int64).max


class _Lines:
    """The lines with words in a shard, and the distinct ones among them, earliest first."""

    def __init__(self, table: pa.Table):
        self.shard = table["shard"][0].as_py()
        self.run, self.offsets = text_buffer(table["text"])
        starts, ends, _ = fp.word_bounds(self.run, self.offsets, fp.NOT_SPACE)
        self.word_starts, self.word_ends = starts, ends
        breaks = np.flatnonzero(self.run == 0x0A) + 1
        self.begins = np.unique(np.concatenate([self.offsets[:-1], breaks]))
        of_word = np.searchsorted(self.begins, starts, side="right") - 1
        self.first = np.flatnonzero(np.diff(of_word, prepend=-1))
        self.size = np.diff(np.append(self.first, len(starts)))
        self.at = of_word[self.first]
        self.doc = np.searchsorted(self.offsets, self.begins[self.at], side="right") - 1
        self.number = self.at - np.searchsorted(self.begins, self.offsets[self.doc])
        self.ids = table["doc_id"].fill_null(_NO_ID).to_numpy()[self.doc]
        self.marks = fp.word_fingerprints(self.run, starts, ends)
        self.prefix = fp.Prefix(self.marks)
        self.hash = self.prefix.of(self.first, self.first + self.size)
        order = np.lexsort((self.number, self.ids, self.hash))
        new = np.diff(self.hash[order], prepend=~self.hash[order[:1]]) != 0
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.distinct = order[new]

    def words(self, line: int) -> str:
        a, b = self.first[line], self.first[line] + self.size[line]
        return b" ".join([self.run[s:e].tobytes() for s, e in zip(self.word_starts[a:b], self.word_ends[a:b])]).decode()

    def quota(self) -> np.ndarray:
        """How many of its rarest runs each distinct line must show to meet every line near it.

        A longer line near it allows for one more edit at times, but then adds words, and an
        added word touches two runs only.  Lines of four or five words show all they have.
        """
        size = self.size[self.distinct]
        return np.where(size <= WORDS_PER_EDIT, 9, 3 * (size // WORDS_PER_EDIT) + 1 + np.maximum(size % WORDS_PER_EDIT - 2, 0))

    def places(self, which: np.ndarray, short: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The words of the distinct lines in `which` but for the last `short`, and whose they are."""
        first, n = self.first[self.distinct[which]], self.size[self.distinct[which]] - short
        owner = np.repeat(np.arange(len(which)), n)
        return np.arange(len(owner)) + np.repeat(first - np.cumsum(n) + n, n), owner

    def runs(self) -> tuple[np.ndarray, np.ndarray]:
        """Keys of the runs of three words in the distinct lines that can be near others, and
        whose they are.  Lines of four or five words may share no more than two in a row."""
        size = self.size[self.distinct]
        keys, owners = [], []
        for length, which in ((3, size >= WORDS_PER_EDIT - 1), (2, (size == WORDS_PER_EDIT - 1) | (size == WORDS_PER_EDIT))):
            which = np.flatnonzero(which)
            at, owner = self.places(which, short=length - 1)
            keys.append(self.prefix.of(at, at + length))
            owners.append(which[owner])
        return np.concatenate(keys), np.concatenate(owners)

    def bags(self, which: np.ndarray) -> np.ndarray:
        """How many words of each distinct line in `which` fall to each of BAG counters."""
        at, owner = self.places(which)
        cell = owner * BAG + (self.marks[at] % np.uint64(BAG)).astype(np.int64)
        counts = np.minimum(np.bincount(cell, minlength=len(which) * BAG), 15).astype(np.uint8).reshape(-1, BAG)
        return counts[:, ::2] | counts[:, 1::2] << 4


def _ask_runs(table: pa.Table, buckets: int) -> pa.Table:
    lines = _Lines(table)
    found, counts = np.unique(lines.runs()[0], return_counts=True)
    return pa.concat_tables([
        exchange.ask(lines.shard, RUNS, buckets, found, np.minimum(counts, 255).astype(np.uint8), short=True),
        exchange.ask(lines.shard, COPIES, buckets, lines.hash[lines.distinct], None, lines.ids[lines.distinct]),
    ])


def _decide(table: pa.Table, sizes: np.ndarray) -> np.ndarray:
    """For runs, how common they are on a scale from 0, which is once in the corpus.  For copies,
    1 if another shard has an earlier line, and 2 for the earliest of several."""
    if table["round"][0].as_py() == RUNS:
        _, number = np.unique(exchange.joined(table, "keys", "<u4"), return_inverse=True)
        total = np.bincount(number, exchange.joined(table, "extra", "u1"))
        return np.minimum(np.ceil(8 * np.log2(total)), 255)[number]
    _, number, counts = np.unique(exchange.joined(table, "keys", "<u8"), return_inverse=True, return_counts=True)
    shard = np.repeat(table["shard"].to_numpy(), sizes)
    order = np.lexsort((shard, exchange.joined(table, "ids", "<i8"), number))
    first = np.zeros(len(order), bool)
    first[order[np.diff(number[order], prepend=-1) != 0]] = True
    return np.where(counts[number] == 1, 0, np.where(first, 2, 1))


def _rare_runs(lines: _Lines, answer: pa.Table, copies: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest runs of each distinct line without an earlier copy, as far as they occur
    elsewhere, and whose they are."""
    keys, owner = lines.runs()
    if len(keys) == 0:
        return keys, owner
    common = exchange.flags_of(answer, RUNS)[np.unique(keys, return_inverse=True)[1]]
    quota = lines.quota()
    # a line whose rarest runs all occur once has no other line near it
    unsure = (np.bincount(owner, common == 0, minlength=len(quota)) < quota) & (copies != 1)
    mine = unsure[owner]
    keys, owner, common = keys[mine], owner[mine], common[mine]
    order = np.lexsort((keys, common, owner))
    keys, owner, common = keys[order], owner[order], common[order]
    new = np.ones(len(keys), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner, common = keys[new], owner[new], common[new]
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
    rare = (rank < quota[owner]) & (common > 0)
    return keys[rare], owner[rare]


def _ask_groups(table: pa.Table, answer: pa.Table, buckets: int) -> pa.Table:
    lines = _Lines(table)
    copies = exchange.flags_of(answer, COPIES)
    keys, owner = _rare_runs(lines, answer, copies)
    order = np.argsort(keys)
    which, number = np.unique(owner[order], return_inverse=True)
    line = lines.distinct[which]
    sent = np.empty(len(which), _LINE)
    sent["line"], sent["size"], sent["bag"] = lines.hash[line], lines.size[line], lines.bags(which)
    return pa.concat_tables([
        exchange.ask(lines.shard, GROUPS, buckets, keys[order], sent[number], short=True),
        exchange.ask(lines.shard, COPIES, buckets, lines.hash[lines.distinct], copies, short=True),
    ])


def _could_be_near(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the bags of two lines allow for few enough edits between them."""
    counts = lambda bag: np.concatenate([bag & 15, bag >> 4], axis=1).astype(np.int8)
    more = counts(one["bag"]) - counts(other["bag"])
    edits = np.maximum(np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1))
    return edits <= np.maximum(one["size"], other["size"]) // WORDS_PER_EDIT


def _group(table: pa.Table) -> pa.Table:
    """Tell shards which of their lines to compare, as pairs of line and group.  A group is named
    after one of its lines.  What shards know of copies goes back to them as it came."""
    if table["round"][0].as_py() == COPIES:
        return table.select(["shard", "bucket", "round", "extra"]).rename_columns(exchange.ANSWER_ARROW.names)
    keys, sent = exchange.joined(table, "keys", "<u4"), exchange.joined(table, "extra", _LINE)
    shard = np.repeat(table["shard"].to_numpy(), [len(k) // 4 for k in table["keys"].to_pylist()])
    order = np.lexsort((sent["line"], keys))
    keys, sent, shard = keys[order], sent[order], shard[order]
    near = np.zeros(len(keys), bool)
    at, step = np.arange(len(keys)), 0
    while len(at):
        step += 1
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        unsure = at[~(near[at] & near[at + step])]
        for part in np.array_split(unsure, len(unsure) // 50_000 + 1):
            found = part[_could_be_near(sent[part], sent[part + step])]
            near[found] = near[found + step] = True
    keys, line, shard = keys[near], sent["line"][near], shard[near]
    found = np.unique(np.rec.fromarrays([shard, line, line[np.searchsorted(keys, keys)]], names="shard,line,group"))
    pairs = np.stack([found["line"], found["group"]], axis=1)
    shards, begins = np.unique(found["shard"], return_index=True)
    n = len(shards)
    return pa.table([
        pa.array(shards, pa.int32()), pa.array(np.full(n, table["bucket"][0].as_py()), pa.int32()), pa.array(np.full(n, GROUPS), pa.int32()),
        pa.array([pairs[a:b].tobytes() for a, b in zip(begins, [*begins[1:], len(pairs)])], pa.binary()),
    ], schema=exchange.ANSWER_ARROW)


def _compare(table: pa.Table, answer: pa.Table) -> pa.Table:
    """The words of each distinct line that has copies in other shards or lines that could be
    near it, once for each group."""
    lines = _Lines(table)
    copies = exchange.flags_of(answer, COPIES)
    hashes = lines.hash[lines.distinct]  # ascending
    parts = [f for r, f in zip(answer["round"].to_pylist(), answer["flags"].to_pylist()) if r == GROUPS]
    pairs = np.frombuffer(b"".join(parts), "<u8").reshape(-1, 2)
    copied = hashes[copies > 0]
    pairs = np.unique(np.concatenate([pairs, np.stack([copied, copied], axis=1)]), axis=0)
    which = np.searchsorted(hashes, pairs[:, 0])
    line = lines.distinct[which]
    return pa.table([
        pa.array(pairs[:, 1].copy().view(np.int64)), pa.array(copies[which] == 1), pa.array(lines.ids[line]), pa.array(lines.number[line]),
        pa.array(np.full(len(line), lines.shard, np.int32)), pa.array(lines.hash[line].view(np.int64)),
        pa.array([lines.words(x) for x in line.tolist()], pa.string()),
    ], names=[c.split()[0] for c in COMPARED.split(", ")])


def word_edits(one: list[str], other: list[str]) -> int:
    """The least number of words to replace, add or leave out to make the lists equal.

    Myers' bit vectors: each step moves a whole column of the distance table, kept as the
    places where it rises and where it falls.
    """
    if not one:
        return len(other)
    places: dict[str, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    every, last, edits = (1 << len(one)) - 1, 1 << (len(one) - 1), len(one)
    rises, falls = every, 0
    for word in other:
        equal = places.get(word, 0)
        level = (((equal & rises) + rises) ^ rises) | equal
        right_up = falls | (every & ~(level | rises))
        right_down = rises & level
        edits += bool(right_up & last) - bool(right_down & last)
        right_up = right_up << 1 | 1
        below = equal | falls
        rises = every & (right_down << 1 | ~(below | right_up))
        falls = every & right_up & below
    return edits


def nearly_equal(one: list[str], other: list[str]) -> bool:
    """Whether one word in WORDS_PER_EDIT of the longer list, at most, keeps the lists apart."""
    short, long = sorted((len(one), len(other)))
    most = long // WORDS_PER_EDIT
    if long - short > most:
        return False
    head = next((i for i, (a, b) in enumerate(zip(one, other)) if a != b), short)
    tail = next((i for i, (a, b) in enumerate(zip(reversed(one[head:]), reversed(other[head:]))) if a != b), short - head)
    return long - head - tail <= most or word_edits(one[head : len(one) - tail], other[head : len(other) - tail]) <= most


class _Seen:
    """The different lines of a group so far, with the counts that rule most of them out at once."""

    def __init__(self):
        self._texts: set[str] = set()
        self._lines: list[list[str]] = []
        self._bags = np.zeros((8, BAG), np.int16)
        self._sizes = np.zeros(8, np.int64)

    def holds_one_near(self, text: str) -> bool:
        """Whether the line nearly equals one before it.  It counts as seen from then on."""
        if text in self._texts:
            return True
        words, n = text.split(" "), len(self._lines)
        bag = np.bincount(np.fromiter(map(crc32, text.encode().split(b" ")), np.int64, len(words)) % BAG, minlength=BAG)
        more = self._bags[:n] - np.minimum(bag, 1 << 14).astype(np.int16)
        edits = np.maximum(np.maximum(more, 0).sum(1), np.maximum(-more, 0).sum(1))
        possible = np.flatnonzero(edits <= np.maximum(self._sizes[:n], len(words)) // WORDS_PER_EDIT)
        near = any(nearly_equal(words, self._lines[i]) for i in possible.tolist())
        if n == len(self._sizes):
            self._bags, self._sizes = np.concatenate([self._bags] * 2), np.concatenate([self._sizes] * 2)
        self._bags[n], self._sizes[n] = np.minimum(bag, 1 << 14), len(words)
        self._lines.append(words)
        self._texts.add(text)
        return near


def _repeats(compared: DataFrame) -> DataFrame:
    """Lines that nearly equal an earlier line of their group."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen = None, _Seen()
        for batch in batches:
            repeats = []
            for key, text in zip(batch["key"].to_pylist(), batch["words"].to_pylist()):
                if key != group:
                    group, seen = key, _Seen()
                repeats.append(seen.holds_one_near(text))
            yield batch.select(["shard", "line"]).filter(pa.array(repeats, pa.bool_()))

    ordered = compared.repartition("key").sortWithinPartitions("key", "later", "doc_id", "number", "line")
    return ordered.select("key", "shard", "line", "words").mapInArrow(verify, REPEATS)


def _keep(table: pa.Table, repeats: pa.Table) -> pa.Table:
    lines = _Lines(table)
    first = lines.distinct[lines.which]
    drop = first != np.arange(len(first))  # copies of a line of this shard
    drop |= np.isin(lines.hash, repeats["line"].to_numpy().view(np.uint64))
    ends = np.append(lines.begins[1:], len(lines.run))
    keep = np.ones(len(lines.begins), bool)
    keep[lines.at[drop]] = False
    raw, texts = lines.run.tobytes(), []
    bounds = np.searchsorted(lines.begins, lines.offsets)
    bounds[-1] = len(lines.begins)
    for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
        if lines.offsets[i] == lines.offsets[i + 1]:
            texts.append(table["text"][i].as_py())
        elif keep[a:b].all():
            texts.append(raw[lines.offsets[i] : lines.offsets[i + 1]].decode())
        else:
            at = np.flatnonzero(keep[a:b]) + a
            left = b"".join([raw[s:e] for s, e in zip(lines.begins[at], ends[at])])
            # a text that ends in a line break ends in an empty line, which stays
            ended = raw[lines.offsets[i + 1] - 1] == 0x0A
            texts.append((left if ended else left.removesuffix(b"\n")).decode())
    n = len(lines.offsets) - 1
    kept = pa.table([
        table["doc_id"], pa.array(np.bincount(lines.doc, minlength=n)), pa.array(np.bincount(lines.doc[drop], minlength=n)), pa.array(texts, pa.string()),
    ], names=["doc_id", "n_lines", "n_removed", "text"])
    return kept.append_column("rest", table["rest"]) if "rest" in table.column_names else kept


def remove_repeated_lines(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Remove lines that equal an earlier line but for a fifth of the words, anywhere in the corpus.

    Lines end at \\n and are compared word by word as written, whatever the white space
    between.  Earlier means a smaller doc_id, or a smaller line number in the same
    document; all lines are judged on the texts as given.  One word in WORDS_PER_EDIT of the
    longer line may be replaced, added or left out, so lines of up to four words are removed
    only as exact copies or if the earlier line has a fifth word; lines without words never.
    Returns (doc_id, n_lines, n_removed, text): the lines with words, those removed, and the
    text left.

    Null texts stay null.  Rows with equal doc_id are ordered by shard only, so one of
    their copies of a line stays.  Rows without an id count as later than all others.
    Columns named in `carried` come back unchanged in the struct `rest`, others are ignored;
    an empty table gives an empty result.
    """
    dealt, buckets = exchange.sharded(docs, carried)

    def runs(table: pa.Table) -> pa.Table:
        return _ask_runs(table, buckets)

    def groups(table: pa.Table, answer: pa.Table) -> pa.Table:
        return _ask_groups(table, answer, buckets)

    by_shard = dealt.groupBy("shard")
    known = exchange.answers(by_shard.applyInArrow(runs, exchange.ASK), _decide)
    asked = by_shard.cogroup(known.groupBy("shard")).applyInArrow(groups, exchange.ASK)
    grouped = asked.groupBy("bucket", "round").applyInArrow(_group, exchange.ANSWER)
    compared = by_shard.cogroup(grouped.groupBy("shard")).applyInArrow(_compare, COMPARED)
    # Not checkpointed: within one plan all steps read the same shuffle of the texts.
    repeats = _repeats(compared)
    kept = StructType.fromDDL(KEPT)
    if carried:
        kept = kept.add(dealt.schema["rest"])
    return by_shard.cogroup(repeats.groupBy("shard")).applyInArrow(_keep, kept)

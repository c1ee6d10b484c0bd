"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn, and then user and assistant take turns,
with the assistant last.  Turns that are blank or repeat an earlier one are deleted.  The
others may be kept, given to the other speaker, or deleted, and empty turns may be
inserted; each edit has a cost, and a truncated turn costs extra unless it is deleted.

The edits are found by a Viterbi search while the turns stream by.  There is one survivor
for each state of the conversation.  Survivors are leaves of a tree of edits, which drops
branches that nobody continues, and as soon as all survivors share an ancestor, the edits up
to it are final and leave memory.  Of equally cheap edits the alphabetically first are
taken.  The survivors are kept in the order of their complete edits, so a tie is decided by
all edits that are still open, without reading them again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: States: nothing kept so far, after a system turn, after a user, after an assistant.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: Speakers that an empty turn can be inserted for, by state.
FOLLOWER = {EMPTY: "u", SYSTEM: "u", ASSISTANT: "u", USER: "a"}
ROLES = {"u": "user", "a": "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)

#: What it costs at most to do from one state (row) all that another (column) can still do.
DETOUR = ((0, 0, 3, 0), (6, 0, 3, 6), (7, 3, 0, 3), (4, 0, 3, 0))


def _inserted(state: int) -> Iterator[tuple[int, str]]:
    """States reached by inserting none, one or two turns, and the inserted speakers."""
    speakers = ""
    yield state, speakers
    for _ in range(2):
        speakers += FOLLOWER[state]
        state = NEXT[state, FOLLOWER[state]]
        yield state, speakers


@cache
def _moves(initial: str, truncated: bool) -> tuple[tuple[int, int, int, str, str], ...]:
    """The best way to take one turn between any two states: (from, to, cost, edits, speaker).
    The speaker is empty for a turn that is not given to another."""
    best = {}
    for start in STATES:
        for state, speakers in _inserted(start):
            before, cost = INSERT * len(speakers), COST[INSERT] * len(speakers)
            kept = cost + TRUNCATED_COST * truncated
            ways = [(state, cost + COST[DELETE], before + DELETE, "")] if not speakers else []
            if (state, initial) in NEXT:
                ways.append((NEXT[state, initial], kept + COST[KEEP], before + KEEP, ""))
            speaker = FOLLOWER[state]
            ways.append((NEXT[state, speaker], kept + COST[REROLE], before + REROLE, speaker))
            for end, total, edits, role in ways:
                best[start, end] = min(best.get((start, end), (total, edits, role)), (total, edits, role))
    return tuple((start, end, *way) for (start, end), way in best.items())


@cache
def _step(costs: tuple, order: tuple, initial: str, truncated: bool):
    """Take one turn from survivors with these costs (None: no survivor) and this order.

    Returns the new costs, relative to the cheapest, that cheapest cost, the new order, and
    for each survivor the state it came from, its edits and speaker.  Costs stay within a
    small range, so few different steps occur.
    """
    found = {}
    for start, end, cost, edits, speaker in _moves(initial, truncated):
        if costs[start] is not None:
            way = (costs[start] + cost, order[start], edits, speaker, start)
            found[end] = min(found.get(end, way), way)
    # Drop survivors that another one beats whatever follows.
    left = {s: w for s, w in found.items() if not any(o[0] + DETOUR[t][s] < w[0] for t, o in found.items())}
    low = min(w[0] for w in left.values())
    ranked = sorted(left, key=lambda s: left[s][1:3])
    return (
        tuple(left[s][0] - low if s in left else None for s in STATES), low,
        tuple(ranked.index(s) if s in left else None for s in STATES),
        tuple((s, left[s][4], left[s][2], left[s][3]) for s in left),
    )


class _Edit:
    """A node of the tree: the edits of one turn, the deletions that surely follow it, and the
    nodes that refer to it.  Without any it is dropped; with one it is final."""

    __slots__ = ("parent", "edits", "speaker", "turn", "after", "next")

    def __init__(self, parent, edits="", speaker="", turn=None):
        self.parent, self.edits, self.speaker, self.turn = parent, edits, speaker, turn
        self.after, self.next = [], []


class Repair:
    """The search over one conversation.  Feed it the turns in order with `add`, then `close`;
    both yield final edits (letter, role, text, turn) as soon as there are any."""

    def __init__(self):
        self._root = _Edit(None)
        self._heads = {EMPTY: self._root}
        self._costs, self._order, self.cost = (0, None, None, None), (0, None, None, None), 0

    def add(self, role: str, text: str, fault: int, turn=None) -> Iterator[tuple]:
        if fault in (BLANK, DUPLICATE):  # every survivor deletes it
            self.cost += COST[DELETE]
            if len(self._heads) == 1 and self._root in self._heads.values():
                yield DELETE, None, None, turn
            else:
                for head in self._heads.values():
                    head.after.append(turn)
            return
        self._costs, low, self._order, survivors = _step(self._costs, self._order, role[:1], fault == TRUNCATED)
        self.cost += low
        heads = {}
        for state, start, edits, speaker in survivors:
            parent = self._heads[start]
            heads[state] = node = _Edit(parent, edits, speaker, (role, text, turn))
            parent.next.append(node)
        old, self._heads = self._heads.values(), heads
        for node in old:
            while not node.next and node.parent is not None:  # nobody continues this branch
                node.parent.next.remove(node)
                node = node.parent
        yield from self._settle()

    def close(self) -> Iterator[tuple]:
        """End the conversation in the cheapest state, inserting what is missing."""
        missing = {EMPTY: "", ASSISTANT: "", USER: "a", SYSTEM: "ua"}
        total = {s: self._costs[s] + COST[INSERT] * len(missing[s]) for s in self._heads}
        last = min(self._heads, key=lambda s: (total[s], self._order[s]))
        self.cost += total[last]
        path, node = [], self._heads[last]
        while node is not self._root:
            path.append(node)
            node = node.parent
        yield from self._after(self._root)
        for node in reversed(path):
            yield from self._edits(node)
            yield from self._after(node)
        yield from ((INSERT, ROLES[s], "", None) for s in missing[last])

    def _settle(self) -> Iterator[tuple]:
        """Emit the edits that all survivors share."""
        while len(self._root.next) == 1:
            yield from self._after(self._root)
            self._root = self._root.next[0]
            self._root.parent = None
            yield from self._edits(self._root)

    @staticmethod
    def _after(node: _Edit) -> Iterator[tuple]:
        yield from ((DELETE, None, None, turn) for turn in node.after)
        node.after = []

    @staticmethod
    def _edits(node: _Edit) -> Iterator[tuple]:
        role, text, turn = node.turn
        speakers = [node.speaker or role[:1]]
        for _ in node.edits[1:]:  # inserted before: speakers alternate backwards
            speakers.append("a" if speakers[-1] == "u" else "u")
        for edit, speaker in zip(node.edits, reversed(speakers)):
            if edit == INSERT:
                yield INSERT, ROLES[speaker], "", None
            elif edit == DELETE:
                yield DELETE, None, None, turn
            else:
                yield edit, ROLES[speaker] if edit == REROLE else role, text, turn


#: White space that does not count as content.
SPACES = " \t\n\x0b\x0c\r"

REPAIRED = "conv_id long, position long, edit string, turn long, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)
#: Rows and characters of output that are gathered before they are sent on.
OUTPUT_ROWS, OUTPUT_CHARS = 10_000, 4 << 20


def in_order(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, each conversation in one partition and in order.

    A turn counts as a duplicate if the same role and text came earlier.  Turns of one number
    go by role and text.  Sorting and numbering spill to disk, so a conversation may be of
    any length.
    """
    rows = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    earlier = Window.partitionBy("conv_id", "_said").orderBy(F.asc_nulls_first("turn"))
    rows = rows.withColumn("_said", said).repartition("conv_id").withColumn("_again", F.row_number().over(earlier) > 1)
    content = F.rtrim("text", F.lit(SPACES))
    fault = (
        F.when(content == "", BLANK).when(F.col("_again"), DUPLICATE)
        .when(F.right(content, F.lit(1)).isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    )
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text", "_again"]
    return rows.sortWithinPartitions(*order).select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows that end in a text, in record batches of bounded size."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1] or "")
        if len(held) >= OUTPUT_ROWS or chars >= OUTPUT_CHARS:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _by_conversation(rows: Iterator[tuple], make) -> Iterator[tuple]:
    """Feed each conversation's turns to an object of its own, and pass on what it yields."""
    current, worker = None, None
    for conv_id, *turn in rows:
        if worker is None or conv_id != current:
            if worker:
                yield from worker.close()
            current, worker = conv_id, make(conv_id)
        yield from worker.add(*turn)
    if worker:
        yield from worker.close()


class _Turns:
    """The repaired turns of one conversation, deleted ones included."""

    def __init__(self, conv_id):
        self._id, self._repair, self._position = conv_id, Repair(), 0

    def add(self, turn, role, text, fault):
        return self._number(self._repair.add(role, text, fault, turn))

    def close(self):
        return self._number(self._repair.close())

    def _number(self, edits):
        for edit, role, text, turn in edits:
            self._position += 1
            yield self._id, self._position, edit, turn, role, text


class _Report:
    """Faults, edits and a digest of one conversation, updated turn by turn."""

    def __init__(self, conv_id):
        self._id, self._repair, self._faults, self._illegal = conv_id, Repair(), [0] * 4, 0
        self._first = self._last = self._before = None
        self._numbers, self._audit, self._digest, self._line = 0, bytearray(), hashlib.sha256(), b""

    def add(self, turn, role, text, fault):
        self._faults[fault] += 1
        if self._before is not None and self._before + role[:1] not in SOUND_PAIRS:
            self._illegal += 1
        self._before = role[:1]
        if turn is not None and turn != self._last:
            self._numbers += 1
            self._first = turn if self._first is None else self._first
            self._last = turn
        self._take(self._repair.add(role, text, fault))
        return ()

    def close(self):
        self._take(self._repair.close())
        gaps = self._last - self._first + 1 - self._numbers if self._numbers else 0
        _, blank, duplicate, truncated = self._faults
        yield (self._id, gaps, blank, duplicate, truncated, self._illegal, self._repair.cost,
               self._audit.decode(), self._digest.hexdigest())

    def _take(self, edits):
        for edit, role, text, _ in edits:
            self._audit += edit.encode()
            if edit != DELETE:
                self._digest.update(self._line + f"{role}:{text}".encode())
                self._line = b"\n"


def repair_turns(turns: DataFrame) -> DataFrame:
    """Every conversation with its edits: (conv_id, position, edit, turn, role, text).

    `edit` is K (kept), R (given to the other speaker), D (deleted, without role and text) or
    I (inserted, with an empty text and no turn number).  Turns go by number, null first.  A
    null role or text counts as empty, and a null conv_id is a conversation of its own;
    repeated rows are duplicates; other columns are ignored; an empty table gives an empty
    result.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return in_order(turns).mapInArrow(lambda b: _batches(_by_conversation(_rows(b), _Turns), schema), REPAIRED)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost of the repair, and the result's digest.

    `gaps` counts missing turn numbers and `illegal` neighbours that should not follow each
    other, both before the repair.  `audit` holds the edits' letters in order, and
    `repaired_sha256` the digest of the lines `role:text`.  Odd rows are treated as in
    `repair_turns`.
    """
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired_sha256", pa.string())])
    return in_order(turns).mapInArrow(lambda b: _batches(_by_conversation(_rows(b), _Report), schema), REPORT)

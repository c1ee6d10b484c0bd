"""Conversation repair against a search through all edits.  The chat turns are made up for the test."""

import hashlib
import random

import pytest

from colloquy.llm import conversations as c

SPEAKERS = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}
AFTER = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def cheapest(rows):
    """The least (cost, edits) over every way to make [(initial, fault)] sound, tried one by one."""
    found = [(4 * len(rows), "D" * len(rows))]

    def go(i, last, cost, edits, inserted):
        if cost > min(found)[0]:
            return
        if i == len(rows) and last in ("", "a"):
            found.append((cost, edits))
        if inserted < 2:
            for speaker in "ua":
                if (last, speaker) in AFTER:
                    go(i, speaker, cost + 3, edits + "I", inserted + 1)
        if i < len(rows):
            initial, fault = rows[i]
            go(i + 1, last, cost + 4, edits + "D", 0)
            if fault not in (c.BLANK, c.DUPLICATE):
                extra = 3 * (fault == c.TRUNCATED)
                if (last, initial) in AFTER:
                    go(i + 1, initial, cost + extra, edits + "K", 0)
                for speaker in "ua":
                    if (last, speaker) in AFTER:
                        go(i + 1, speaker, cost + extra + 3, edits + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def repaired(rows):
    repair, edits = c.Repair(), []
    for initial, fault in rows:
        edits += repair.add(SPEAKERS[initial], "text", fault)
    return repair, edits + list(repair.close())


def test_edits_are_the_cheapest_and_first():
    rng = random.Random(1)
    for _ in range(3000):
        rows = [(rng.choice("suaauux"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 6))]
        repair, edits = repaired(rows)
        assert (repair.cost, "".join(e[0] for e in edits)) == cheapest(rows), rows


@pytest.mark.parametrize("turn", [("u", c.BLANK), ("a", c.DUPLICATE)])
def test_edits_leave_memory_as_they_become_final(turn):
    rng, repair, waiting, most = random.Random(2), c.Repair(), 0, 0
    for i in range(20_000):
        initial, fault = turn if i > 10_000 else (rng.choice("uauaus"), rng.choice([0, 0, 3, 1]))
        waiting += 1 - sum(e[0] != c.INSERT for e in repair.add(SPEAKERS[initial], "text", fault))
        most = max(most, waiting if i <= 10_000 else 0)
    assert most < 50


TURNS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "And then"),
    (2, None, None, None), (2, 3, "assistant", "Yes. "), (None, 0, "user", "Who?"), (3, 0, "user", " \n"),
]


def test_report_and_turns(spark):
    frame = spark.createDataFrame([(*t, "x", 1) for t in TURNS], "conv_id long, turn long, role string, text string, fault string, edit int")
    found = {r.conv_id: tuple(r)[1:] for r in c.repair_report(frame).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 2 - 1, 8, "KKDD", digest("user:Hi.\nassistant:Hello!")),
        2: (0, 1, 0, 0, 1, 7, "DIK", digest("user:\nassistant:Yes. ")),
        None: (0, 0, 0, 0, 0, 3, "KI", digest("user:Who?\nassistant:")),
        3: (0, 1, 0, 0, 0, 4, "D", digest("")),
    }
    turns = sorted(c.repair_turns(frame).where("conv_id = 2").collect())
    assert [tuple(t) for t in turns] == [(2, 1, "D", None, None, None), (2, 2, "I", None, "user", ""), (2, 3, "K", 3, "assistant", "Yes. ")]
    assert c.repair_report(frame.limit(0)).count() == 0


def test_a_long_conversation_spans_batches(spark):
    n = 30_000
    frame = spark.range(n).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('line ', id, '.') AS text")
    row = c.repair_report(frame).first()
    assert (row.cost, row.gaps, row.audit) == (0, 0, "K" * n)

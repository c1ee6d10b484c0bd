"""Duplicate and benchmark searches against brute force over small tables."""

import re
from collections import Counter

import numpy as np
import xxhash

from colloquy.llm import decontamination, lines, near_duplicates, passages, suffixes

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def same(found, want):
    assert sorted(map(repr, found)) == sorted(map(repr, want))


def lowered(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def test_benchmark_windows(spark, docs, rows, empty):
    texts = [t for _, t in rows if t]
    items = [(1, " ".join(texts[20].split()[3:20])), (2, texts[21].upper()), (10, "one"), (4, None), (5, ""), (2, "w1"), (None, texts[22])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = lowered(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    want = []
    for doc, text in rows:
        w, hit, found = lowered(text), set(), set()
        for i in range(len(w)):
            for n in range(1, 11):
                if i + n <= len(w) and tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i : i + n])]
        want.append((doc, len(w), len(hit), sorted(found - {None})))
    report = decontamination.contamination_report(docs, benchmark)
    same([(r.doc_id, r.n_words, r.n_hit, r["items"]) for r in report.collect()], want)
    assert decontamination.contamination_report(docs, empty.withColumnRenamed("doc_id", "item_id")).where("contaminated").count() == 0
    assert decontamination.contamination_report(empty, benchmark).count() == 0


def test_proximity_finds_reworded_passages(spark):
    texts = ["a b c d e f", "a b x c d e f", "f e d c b a", "a b c", "d e f"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    item = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    hit = lambda slop: {r.doc_id for r in decontamination.find_benchmark_passages(table, item, 6, slop).where("n_hit > 0").collect()}
    assert hit(0) == {0}
    assert hit(1) == {0, 1}


def test_recurring_passages(docs, rows, empty):
    split = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[i : i + 35]) for _, w in split for i in range(len(w) - 34))
    want = []
    for doc, w in split:
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        want.append((doc, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    found = passages.remove_recurring_passages(docs).collect()
    same([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found], want)
    assert passages.remove_recurring_passages(empty).count() == 0


def test_repeated_strings(docs, rows, empty):
    late = float("inf")
    first, want = {}, []
    for doc, text in rows:
        b = (text or "").encode()
        for i in range(len(b) - 49):
            first[b[i : i + 50]] = min(first.get(b[i : i + 50], late), late if doc is None else doc)
    for doc, text in rows:
        b = (text or "").encode()
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 49):
            if first[b[i : i + 50]] < (late if doc is None else doc):
                gone[i : i + 50] = True
        want.append((doc, len(b), int(gone.sum()), int((np.diff(np.append(False, gone).astype(int)) == 1).sum()), bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])))
    found = suffixes.remove_repeated_bytes(docs).collect()
    same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found], want)
    assert suffixes.remove_repeated_bytes(empty).count() == 0


def edits(one, other):
    row = list(range(len(other) + 1))
    for i, a in enumerate(one, 1):
        before, row = row, [i]
        for j, b in enumerate(other, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (a != b)))
    return row[-1]


def test_lines_within_a_fifth_of_their_words(spark, docs, rows, empty):
    import random

    rng = random.Random(5)
    base = [[f"v{rng.randrange(300)}" for _ in range(rng.choice([3, 4, 5, 6, 8, 9, 13, 25, 66]))] for _ in range(30)]
    texts = []
    for _ in range(90):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(base))
            for _ in range(rng.choice([0, 1, 1, 2, len(line) // 5, len(line) // 4])):
                at = rng.randrange(len(line))
                line[at : at + rng.randint(0, 1)] = rng.choice([[], [f"v{rng.randrange(300)}"]])
            text.append(rng.choice([" ", "  "]).join(line))
        texts.append("\n".join(text) + rng.choice(["", "\n"]))
    table = list(enumerate([*texts, None, ""]))
    seen, want = [], []
    for doc, text in table:
        kept, n = [], 0
        for line in (text or "").split("\n"):
            w = line.split()
            near = any(edits(w, o) <= max(len(w), len(o)) // 5 for o in seen)
            n += bool(w)
            if w:
                seen.append(w)
            if not w or not near:
                kept.append(line)
        want.append((doc, n, None if text is None else "\n".join(kept)))
    found = lines.remove_repeated_lines(spark.createDataFrame(table, "doc_id long, text string")).collect()
    same([(r.doc_id, r.n_lines, r.text) for r in found], want)
    assert lines.remove_repeated_lines(docs, ["shard"]).where("rest.shard = 1").count() == len(rows)
    assert lines.remove_repeated_lines(empty).count() == 0


def test_longer_lines_may_differ_in_more_words(spark):
    long, short = [f"a{i}" for i in range(66)], ["b", "c", "d", "e", "f"]
    changed = lambda line, places: " ".join("x" if i in places else w for i, w in enumerate(line))
    texts = [changed(long, []), changed(short, []), changed(long, [9, 40]), changed(long, range(4, 66, 5)), changed(long, range(14)), changed(short, [2]), changed(short, [1, 3])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in lines.remove_repeated_lines(table).where("n_removed > 0").collect()} == {2, 3, 5}


def test_edit_distance():
    import random

    rng = random.Random(7)
    for _ in range(500):
        one, other = (rng.choices("abcd", k=rng.randint(0, 12)) for _ in range(2))
        assert lines.word_edits(one, other) == edits(one, other)
        assert lines.nearly_equal(one, other) == (edits(one, other) <= max(len(one), len(other)) // 5)


def components(marks, bits):
    label = np.arange(len(marks))
    while True:
        before = label.copy()
        for i, mark in enumerate(marks):
            near = np.bitwise_count(marks ^ mark) <= bits
            label[near] = label[near].min()
        if (label == before).all():
            return label


def test_near_duplicate_groups(docs, rows, empty):
    def mark(text):
        w = (text or "").encode().lower().split()
        shingles = [b" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    marks = np.array([mark(t) for _, t in rows], np.uint64)
    label = components(marks, 3)
    first = {k: min((i for (i, _), x in zip(rows, label) if x == k and i is not None), default=None) for k in label}
    found = near_duplicates.near_duplicate_groups(docs).collect()
    same([(r.doc_id, r.fingerprint, r.component_id) for r in found], [(i, f"{m:016x}", first[k]) for (i, _), m, k in zip(rows, marks, label)])
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_trees_lose_no_link(spark, monkeypatch):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 300, np.uint64)
    marks = np.unique(np.concatenate([centres, *(centres ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 300, np.uint64)) for _ in range(8))]))
    monkeypatch.setattr(near_duplicates, "SHARD", 200)
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "fingerprint long")
    at = {int(m): i for i, m in enumerate(marks.view(np.int64))}
    label = np.arange(len(marks))
    pairs = [(at[r.src], at[r.dst]) for r in near_duplicates.links(table).collect()]
    assert all(np.bitwise_count(marks[a] ^ marks[b]) < 40 for a, b in pairs)
    for _ in range(50):
        for a, b in pairs:
            label[a] = label[b] = min(label[a], label[b])
    assert (label == components(marks, 3)).all()

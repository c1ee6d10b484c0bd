"""Reading order against a recursive walk.  The replies are made up for the test."""

from __future__ import annotations

import random

import pytest

from colloquy import schema as S
from colloquy.operators import pages
from colloquy.sources.forum import Forum


def walk(questions, rows):
    rows = {r[0]: r for r in rows if r[1] in questions}
    above = {i: p if p in rows and p != i and rows[p][1] == q else None for i, (_, q, _, _, p) in rows.items()}
    for start in rows:
        seen, at = [], start
        while at is not None and at not in seen:
            seen.append(at)
            at = above[at]
        if at is not None:
            above[min(seen[seen.index(at):])] = None
    below = {}
    for i in sorted(rows):
        below.setdefault(above[i] or ("top", rows[i][1]), []).append(i)
    out = []
    for question in questions:
        stack, position = [(i, 0) for i in reversed(below.get(("top", question), []))], 0
        while stack:
            i, depth = stack.pop()
            position += 1
            out.append((question, position, i, depth))
            stack += [(c, depth + 1) for c in reversed(below.get(i, []))]
    return sorted(out)


def laid_out(spark, questions, rows):
    forum = Forum.from_frames(
        spark, questions=spark.createDataFrame([(q, "t", "b", 1) for q in questions], S.QUESTIONS),
        replies=spark.createDataFrame(rows + rows[:3], S.REPLIES),
    )
    return sorted(map(tuple, pages.thread_pages(forum).collect()))


@pytest.mark.parametrize("seed", range(4))
def test_random_threads_with_loops(spark, seed):
    rng = random.Random(seed)
    ids = rng.sample(range(1, 500), 90)
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 9, None]), 1, "r", rng.choice([None, 777, i, *ids])) for i in ids]
    assert laid_out(spark, [1, 2, 3], rows) == walk([1, 2, 3], rows)


def test_one_deep_thread_and_one_wide_question(spark):
    rows = [(i, 1, 1, "r", i - 1 if i > 1 else None) for i in range(1, 700)]
    rows += [(i, 2, 1, "r", None) for i in range(1000, 2500)]
    assert laid_out(spark, [1, 2], rows) == walk([1, 2], rows)


def test_no_replies(spark):
    assert pages.thread_pages(Forum.from_frames(spark)).isEmpty()

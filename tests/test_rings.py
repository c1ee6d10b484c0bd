"""Voting rings against plain Python.  The likes are made up for the test."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import combinations

import pytest

from colloquy import schema as S
from colloquy.operators import rings
from colloquy.sources.forum import Forum

START = datetime(1969, 12, 31, 20, tzinfo=timezone.utc)


def rings_of(likes, seconds, least):
    """{user: (ring_id, ring_users, partners)}, comparing all pairs of likes."""
    met, ring = {}, {}
    for (q, u, at), (other, v, then) in combinations(likes, 2):
        if q == other and u != v and abs((at - then).total_seconds()) <= seconds:
            met.setdefault((min(u, v), max(u, v)), set()).add(q)
    links = [pair for pair, questions in met.items() if len(questions) >= least]
    for a, b in links:
        joined = ring.get(a, {a}) | ring.get(b, {b})
        ring.update(dict.fromkeys(joined, joined))
    return {u: (min(r), len(r), sum(u in pair for pair in links)) for u, r in ring.items()}


@pytest.mark.parametrize("seed, seconds, least", [(1, 3600, 2), (2, 3600, 3), (3, 7200, 1), (4, 0, 1)])
def test_rings(spark, seed, seconds, least):
    rng = random.Random(seed)
    # question 1 holds a third of all likes; some users like a question more than once
    rows = [(i, rng.choice([1] * 6 + [*range(2, 13), None]), rng.choice([*range(1, 31), None])) for i in range(200)]
    times = [(i, rng.choice([None] + [START + timedelta(minutes=30 * rng.randint(0, 40))] * 9)) for i in range(190)]
    forum = Forum.from_frames(
        spark, question_likes=spark.createDataFrame(rows + rows[:9], S.QUESTION_LIKES), like_times=spark.createDataFrame(times + times[:9], S.ALL_SCHEMAS["like_times"]),
    )
    when = dict(times)
    want = rings_of([(q, u, when[i]) for i, q, u in rows if q and u and when.get(i)], seconds, least)
    got = [tuple(r) for r in rings.voting_rings(forum, seconds, least).collect()]
    assert want and sorted(got) == sorted((u, *rest) for u, rest in want.items())


def test_no_likes_no_rings(spark):
    assert rings.voting_rings(Forum.from_frames(spark)).isEmpty()

"""Pairs with much in common, against plain Python.  The likes are made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from colloquy import schema as S
from colloquy.operators import similarity
from colloquy.sources.forum import Forum


@pytest.fixture(scope="module")
def likes():
    """(question, user): two users like nearly everything, and nearly everybody likes two questions."""
    rng = random.Random(3)
    pairs = {(q, u) for q in range(1, 61) for u in (1, 2) if rng.random() < 0.9}
    pairs |= {(q, u) for q in (1, 2) for u in range(1, 41) if rng.random() < 0.9}
    return pairs | {(rng.randint(1, 60), rng.randint(1, 40)) for _ in range(250)}


@pytest.fixture(scope="module")
def forum(spark, likes):
    frame = lambda rows, table: spark.createDataFrame(rows, S.STORED_SCHEMAS[table])
    rows = [(i, q, u) for i, (q, u) in enumerate(sorted(likes))]
    return Forum.from_frames(
        spark, users=frame([(u, "f", "l") for u in range(1, 41)], "users"), questions=frame([(q, "t", "b", None) for q in range(1, 61)], "questions"),
        question_likes=frame(rows + rows[:9] + [(900, 1, None), (901, 99, 1), (902, None, 2)], "question_likes"),
    )


def by(likes, own, other):
    return {k: {row[other] for row in likes if row[own] == k} for k in {row[own] for row in likes}}


@pytest.mark.parametrize("least", [1, 2, 3, 5, 8])
def test_pairs_whose_busiest_likers_decide(forum, likes, least):
    sets = by(likes, 0, 1)
    want = {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in combinations(sorted(sets), 2)}
    got = similarity.co_liked_questions(forum, least).collect()
    assert {(r[0], r[1]): pytest.approx((r[2], r[3])) for r in got} == {p: v for p, v in want.items() if v[0] >= least} and len(got) == len({r[:2] for r in got})


@pytest.mark.parametrize("k,top", [(1, 6), (5, 2), (5, 6), (60, 1)])
def test_nearest_users_whatever_the_top_questions(forum, likes, k, top, monkeypatch):
    monkeypatch.setattr(similarity, "TOP_QUESTIONS", top)
    sets, want = by(likes, 1, 0), []
    for u in sets:
        near = sorted((-len(sets[u] & sets[v]) / len(sets[u] | sets[v]), v) for v in sets if v != u and sets[u] & sets[v])
        want += [(u, rank, v, -s, len(sets[u] & sets[v])) for rank, (s, v) in enumerate(near[:k], 1)]
    assert sorted(map(tuple, similarity.similar_users(forum, k).collect())) == sorted(want)


def test_a_question_liked_by_everybody_pairs_nobody(spark):
    users = range(1, 3001)
    forum = Forum.from_frames(
        spark, users=spark.createDataFrame([(u, "f", "l") for u in users], S.USERS), questions=spark.createDataFrame([(1, "t", "b", None)], S.QUESTIONS),
        question_likes=spark.createDataFrame([(u, 1, u) for u in users], S.QUESTION_LIKES),
    )
    got = {(r.user_id, r.rank): r.other_user_id for r in similarity.similar_users(forum, 2).collect()}
    assert got == {(u, rank): v for u in users for rank, v in enumerate([v for v in (1, 2, 3) if v != u][:2], 1)}

"""Reply chains and user communities on small random inputs, checked against plain
Python walks and union-find.  The rows are made up for the test."""

from __future__ import annotations

import random

import pytest

from colloquy import schema as S
from colloquy.operators import communities, threads
from colloquy.sources.forum import Forum


def random_replies(seed: int, n: int = 60):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 400), n)
    rows = []
    for i, rid in enumerate(ids):
        r = rnd.random()
        if r < 0.2 or i == 0:
            parent = None
        elif r < 0.25:
            parent = 1000 + rid          # a missing reply
        elif r < 0.3:
            parent = rid                 # points at itself
        else:
            parent = rnd.choice(ids)     # anywhere, so loops and long chains both occur
        rows.append((rid, rnd.randint(1, 5), rnd.randint(1, 9), f"reply {rid}", parent))
    return rows


def walk(rows):
    parent = {r[0]: r[4] for r in rows}
    question = {r[0]: r[1] for r in rows}
    out = {}
    for start in parent:
        seen, cur, depth = {start}, start, 0
        while True:
            p = parent[cur]
            if p is None:
                out[start] = ("rooted", cur, depth, question[cur])
                break
            if p not in parent:
                out[start] = ("orphaned", cur, depth, question[cur])
                break
            if p in seen:
                out[start] = ("cycle", None, None, None)
                break
            seen.add(p)
            cur, depth = p, depth + 1
    return out


def ancestors(rows):
    parent = {r[0]: r[4] for r in rows}
    pairs = {}
    for d in parent:
        cur, dist, seen = parent[d], 1, {d}
        while cur is not None and cur in parent and cur not in seen:
            pairs[(cur, d)] = dist
            seen.add(cur)
            cur, dist = parent[cur], dist + 1
    return pairs


def loops(rows):
    parent = {r[0]: r[4] for r in rows}
    out = {}
    for start in parent:
        cur, path = parent[start], [start]
        while cur is not None and cur in parent and cur not in path:
            path.append(cur)
            cur = parent[cur]
        if cur == start:
            out[start] = (min(path), len(path))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_threads_match_a_plain_walk(spark, seed):
    rows = random_replies(seed)
    df = spark.createDataFrame(rows, S.REPLIES)
    forum = Forum.from_frames(spark, replies=df.unionByName(df.limit(10)))
    got = {r.id: (r.status, r.root_id, r.depth, r.root_question_id)
           for r in threads.reply_thread_roots(forum).collect()}
    assert got == walk(rows)
    got_pairs = {(r.ancestor_id, r.descendant_id): r.distance for r in threads.reply_descendants(forum).collect()}
    assert got_pairs == ancestors(rows)
    got_loops = {r.id: (r.cycle_id, r.cycle_length) for r in threads.reply_cycles(forum).collect()}
    assert got_loops == loops(rows)


def test_distance_one_pairs_are_the_children(spark):
    rows = random_replies(9)
    forum = Forum.from_frames(spark, replies=spark.createDataFrame(rows, S.REPLIES))
    ids = {r[0] for r in rows}
    direct = {(r.ancestor_id, r.descendant_id) for r in threads.reply_descendants(forum).collect() if r.distance == 1}
    assert direct == {(r[4], r[0]) for r in rows if r[4] in ids and r[4] != r[0]}


def union_find_components(users, questions, links):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u in users:
        find(("u", u))
    for u, q in links:
        if u in users and q in questions:
            parent[find(("u", u))] = find(("q", q))
    groups = {}
    for u in users:
        groups.setdefault(find(("u", u)), []).append(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


@pytest.mark.parametrize("seed", [4, 5])
def test_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    users = list(range(1, 40))
    questions = list(range(1, 30))
    q_rows = [(q, "t", "b", rnd.choice(users + [None, 99])) for q in questions]
    likes = [(i, rnd.choice(questions + [77]), rnd.choice(users)) for i in range(25)]
    follows = [(i, rnd.choice(questions), rnd.choice(users + [88])) for i in range(10)]
    replies = [(i, rnd.choice(questions), rnd.choice(users), "r", None) for i in range(8)]
    forum = Forum.from_frames(
        spark,
        users=spark.createDataFrame([(u, "f", "l") for u in users], S.USERS),
        questions=spark.createDataFrame(q_rows, S.QUESTIONS),
        question_likes=spark.createDataFrame(likes, S.QUESTION_LIKES),
        question_follows=spark.createDataFrame(follows, S.QUESTION_FOLLOWS),
        replies=spark.createDataFrame(replies, S.REPLIES),
    )
    links = [(r[3], r[0]) for r in q_rows] + [(r[2], r[1]) for r in likes] + [(r[2], r[1]) for r in follows] + [
        (r[2], r[1]) for r in replies]
    expected = union_find_components(set(users), set(questions), links)
    got = {r.user_id: (r.component_id, r.component_users) for r in communities.engagement_components(forum).collect()}
    assert got == expected

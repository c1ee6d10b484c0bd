"""Weekly digests and sessions, against plain Python.  The actions are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from colloquy import schema as S
from colloquy.operators import visits
from colloquy.sources.forum import Forum

TABLES = {"likes": ("question_likes", "like_times"), "follows": ("question_follows", "follow_times"), "replies": ("replies", "reply_times")}
START = datetime(2026, 3, 1, 22, tzinfo=timezone.utc)  # a Sunday


def busy_forum(spark, seed):
    rng, frames, acts = random.Random(seed), {}, []
    questions = [(q, "t", "b", rng.choice([1, 2, 3, None, 50])) for q in range(1, 7)]
    for kind, (table, times) in TABLES.items():
        rows, when = [], []
        for i in range(1, 60):
            question, user = rng.choice([1, 1, 2, 3, 4, 5, 6, 9, None]), rng.choice([1, 2, 3, 4, None, 50])
            at = rng.choice([None, START + timedelta(minutes=15 * rng.randint(0, 900))])
            rows.append((i, question, user, "r", None) if kind == "replies" else (i, question, user))
            if rng.random() < 0.95:
                when.append((i, at))
                if at:
                    acts.append((kind, question, user, at))
        frames[table] = spark.createDataFrame(rows + rows[:4], S.ALL_SCHEMAS[table])
        frames[times] = spark.createDataFrame(when + when[:4], S.ALL_SCHEMAS[times])
    frames["users"] = spark.createDataFrame([(u, "f", "l") for u in (1, 2, 3, 4, 5)], S.USERS)
    frames["questions"] = spark.createDataFrame(questions, S.QUESTIONS)
    follows = {(r.question_id, r.user_id) for r in frames["question_follows"].collect()}
    return Forum.from_frames(spark, **frames), {q: u for q, _, _, u in questions}, follows, acts


@pytest.mark.parametrize("seed", [1, 2])
def test_digest(spark, seed):
    forum, author, follows, acts = busy_forum(spark, seed)
    want = []
    for user in (1, 2, 3, 4, 5):
        weeks = defaultdict(lambda: (Counter(), Counter()))
        for kind, question, by, at in acts:
            monday = at.date() - timedelta(days=at.weekday())
            wrote = author.get(question) == user
            if question in author and by != user and (wrote or (question, user) in follows):
                if kind == "replies":
                    weeks[monday][0][kind] += 1
                    weeks[monday][1][question] += 1
                elif wrote and by is not None:
                    weeks[monday][0][kind] += 1
        for week, (n, per_question) in weeks.items():
            if n:
                top = min(per_question, key=lambda q: (-per_question[q], q)) if per_question else None
                want.append((user, week, n["replies"], n["likes"], n["follows"], top))
    assert sorted(map(str, map(tuple, visits.weekly_digest(forum).collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("gap", [0, 900, 3600, 86_400])
def test_sessions(spark, gap):
    forum, _, _, acts = busy_forum(spark, 3)
    want = []
    for user in (1, 2, 3, 4, 5):
        runs = []
        for kind, at in sorted(((k, t) for k, _, u, t in acts if u == user), key=lambda a: a[1]):
            if not runs or (at - runs[-1][-1][1]).total_seconds() > gap:
                runs.append([])
            runs[-1].append((kind, at))
        for run in runs:
            n = Counter(kind for kind, _ in run)
            want.append((user, int(run[0][1].timestamp()), int(run[-1][1].timestamp()), n["likes"], n["follows"], n["replies"]))
    got = visits.user_sessions(forum, gap).selectExpr("user_id", "unix_seconds(session_start)", "unix_seconds(session_end)", "likes", "follows", "replies")
    assert sorted(map(tuple, got.collect())) == sorted(want)

"""Plans that keep the memory and the input of a task small, and growing questions against
plain Python.  The rows are made up for the test."""

from __future__ import annotations

import random
import re
from datetime import date, datetime, timedelta, timezone

import pytest

from colloquy import schema as S
from colloquy.operators import trends
from colloquy.sources.forum import Forum


def plan_of(df) -> str:
    return df._jdf.queryExecution().explainString(df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


def keys_that_move(df, column) -> set[str]:
    """The columns by which exchanges deal out rows that hold `column`, after copies are removed."""
    blocks = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*?)\]\nArguments: hashpartitioning\((\w+)#", plan_of(df))
    return {key for columns, key in blocks if re.search(rf"\b{column}#", columns)}


@pytest.fixture()
def without_broadcasts(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_activity_meets_its_times_without_a_join(spark, sf0001):
    assert "Join" not in plan_of(trends.dated_activity(Forum.load(spark, sf0001)))


@pytest.mark.parametrize("seed", [1, 2])
def test_growing_questions(spark, seed):
    rng = random.Random(seed)
    likes = [(i, rng.choice([1, 2, 3, 9]), 1) for i in range(60)]
    days = {i: rng.choice([0, 1, 6, 7, 8, 14, 20, 21, 40]) for i in range(55)}
    at = lambda d: datetime(2026, 3, 1, 12, tzinfo=timezone.utc) + timedelta(days=d)
    forum = Forum.from_frames(
        spark, questions=spark.createDataFrame([(q, f"t{q}", "b", 1) for q in (1, 2, 3)], S.QUESTIONS),
        question_likes=spark.createDataFrame(likes + likes[:9], S.STORED_SCHEMAS["question_likes"]),
        like_times=spark.createDataFrame([(i, at(d)) for i, d in days.items()] * 2 + [(99, at(3))], S.ALL_SCHEMAS["like_times"]),
    )
    acts = [(q, days[i]) for i, q, _ in likes if i in days and q != 9]
    want = []
    for day in sorted({d for _, d in acts}):
        count = lambda q, first, last: sum(q == p and first <= day - d <= last for p, d in acts)
        grown = [(count(q, 7, 13) - count(q, 0, 6), q) for q in (1, 2, 3)]
        for rank, (less, q) in enumerate(sorted(g for g in grown if g[0] < 0)[:2], 1):
            want.append((date(2026, 3, 1) + timedelta(days=day), rank, q, f"t{q}", count(q, 0, 6), count(q, 7, 13), -less))
    assert want and sorted(map(tuple, trends.trending_questions(forum, 2).collect())) == want

"""The forecast of returning users, on made-up users with habits of their own and on the given tables."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from colloquy import schema as S
from colloquy.operators import forecast
from colloquy.sources.forum import Forum

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
WEEK = timedelta(days=7)


def forum_of(spark, acts):
    likes = [(i, 1, user) for i, (user, _) in enumerate(acts)]
    return Forum.from_frames(
        spark, users=spark.createDataFrame([(u, "f", "l") for u in range(1500)], S.USERS),
        question_likes=spark.createDataFrame(likes, S.QUESTION_LIKES),
        like_times=spark.createDataFrame([(i, at) for i, (_, at) in enumerate(acts)], S.ALL_SCHEMAS["like_times"]),
    )


def ranked_right(score, returned):
    """The share of pairs of a returned and another user in which the first scores higher."""
    yes, no = score[returned][:, None], score[~returned][None, :]
    return ((yes > no) + (yes == no) / 2).mean()


def test_forecast_beats_the_usual_share_and_ignores_the_future(spark):
    rng, acts = random.Random(4), []
    for user in range(1500):
        day, leaves = rng.uniform(0, 30), rng.choice([40, 70, 200])
        pause = rng.choice([1, 4, 15, 40])
        while day < min(leaves, 84):
            acts.append((user, START + timedelta(days=day)))
            day += rng.expovariate(1 / pause)
    cutoff = START + timedelta(days=76)
    got = {r.user_id: r for r in forecast.return_forecast(forum_of(spark, acts), cutoff).collect()}
    before, earlier = {}, {}
    for user, at in acts:
        before[user] = before.get(user, 0) + (at < cutoff)
        earlier[user] = earlier.get(user, False) or cutoff - WEEK <= at < cutoff
    back = {u for u, at in acts if cutoff <= at <= cutoff + WEEK}
    assert set(got) == {u for u, n in before.items() if n} and all(r.returned == (u in back) for u, r in got.items())
    chance, returned = np.array([r.chance for r in got.values()]), np.array([r.returned for r in got.values()])
    usual = np.mean([earlier[u] for u in got])
    assert ((chance - returned) ** 2).mean() < 0.8 * ((usual - returned) ** 2).mean()
    assert ranked_right(chance, returned) > ranked_right(np.array([before[u] for u in got]), returned)

    past = forecast.return_forecast(forum_of(spark, [a for a in acts if a[1] < cutoff]), cutoff).collect()
    assert {r.user_id: r.chance for r in past} == pytest.approx({u: r.chance for u, r in got.items()}, abs=1e-6)
    assert all(r.returned is None for r in past)


def test_nobody_to_learn_from(spark):
    assert forecast.return_forecast(Forum.from_frames(spark)).isEmpty()
    rows = forecast.return_forecast(forum_of(spark, [(1, START), (1, START + timedelta(days=8))])).collect()
    assert [tuple(r) for r in rows] == [(1, 0.5, True)]


def test_given_tables(spark):
    forum = Forum.load(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rows = forecast.return_forecast(forum).toPandas()
    chance, returned = rows.chance.to_numpy(), rows.returned.to_numpy(bool)
    assert ((chance - returned) ** 2).mean() <= returned.mean() * (1 - returned.mean()) + 0.01

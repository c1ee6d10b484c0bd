"""Small hand-made forum with repeats, ties, nulls, gaps, long text and a reply thread
under two questions; expected answers worked out by hand.  Names and text are made
up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from colloquy import schema as S
from colloquy.operators import engagement, lookups, relations
from colloquy.sources.forum import Forum

USERS = [(1, "Ada", "Stone"), (2, "Ben", "Reed"), (3, "Ada", "Stone"), (4, "ada", "stone"), (7, "Zoë", "O'Neil")]
QUESTIONS = [(10, "Tides", "Why two a day", 1), (11, "Rain", "Why fresh", 1), (12, "Snow", "x" * 300, 1),
             (13, "Wind", "Why gusts", 2), (14, "Tides", "", None)]
FOLLOWS = [(100, 11, 2), (101, 11, 3), (102, 13, 1), (103, 13, 1), (104, 10, 4)]
REPLIES = [(300, 10, 2, "Moon", None), (301, 10, 1, "And sun", 300), (302, 10, 3, "Source?", 300),
           (303, 10, 2, "Yes", 301), (304, 13, 1, "Pressure", None), (305, 13, 4, "See tides", 300)]
LIKES = [(200, 10, 2), (201, 10, 2), (202, 10, 3), (203, 11, 4), (204, 14, 2)]


def make_forum(spark, extra=None):
    extra = extra or {}
    frames = {
        "users": USERS + extra.get("users", []),
        "questions": QUESTIONS + extra.get("questions", []),
        "question_follows": FOLLOWS + extra.get("question_follows", []),
        "replies": REPLIES + extra.get("replies", []),
        "question_likes": LIKES + extra.get("question_likes", []),
    }
    dfs = {t: spark.createDataFrame(rows, S.STORED_SCHEMAS[t]) for t, rows in frames.items()}
    # Every row delivered twice: copies must never change an answer.
    return Forum.from_frames(spark, **{t: df.unionByName(df) for t, df in dfs.items()})


@pytest.fixture(scope="module")
def forum(spark):
    return make_forum(spark)


def col(df, *names):
    rows = df.select(*names).collect()
    return sorted(tuple(r) if len(names) > 1 else r[0] for r in rows)


def test_lookups(forum):
    assert col(lookups.users_by_id(forum, [1, 1, 99, None]), "id") == [1]
    assert col(lookups.users_by_name(forum, [("Ada", "Stone")]), "id") == [1]
    assert col(lookups.users_by_name(forum, [("ada", "Stone"), ("Ada", None)]), "id") == []
    assert col(lookups.questions_by_author(forum, 1), "id") == [10, 11, 12]
    assert col(lookups.replies_by_user(forum, 2), "id") == [300, 303]
    assert col(lookups.replies_by_question(forum, 10), "id") == [300, 301, 302, 303]
    assert col(lookups.child_replies(forum, 300), "id") == [301, 302, 305]
    assert col(lookups.questions_by_id(forum, [14]), "user_id") == [None]


def test_key_forms_agree(spark, forum):
    keys_df = spark.createDataFrame([(10,), (13,), (None,)], "k long")
    single = col(relations.followers(forum, 13), "follow_id")
    listed = col(relations.followers(forum, [13]), "follow_id")
    framed = col(relations.followers(forum, keys_df).where("question_id = 13"), "follow_id")
    assert single == listed == framed == [102, 103]
    with pytest.raises(TypeError):
        lookups.users_by_id(forum, [1.5])


def test_relations(forum):
    assert col(relations.followers(forum, 13), "id") == [1, 1]
    assert col(relations.followed_questions(forum, 2), "id", "user_id") == [(11, 1)]
    assert col(relations.likers(forum, 10), "id") == [2, 2, 3]
    assert col(relations.liked_questions(forum, 2), "id", "user_id") == [(10, 1), (10, 1), (14, None)]
    assert col(relations.question_author(forum, [13, 14]), "question_id", "id") == [(13, 2)]
    assert col(relations.reply_author(forum, 302), "id") == [3]
    assert col(relations.reply_question(forum, 305), "id") == [13]
    assert col(relations.parent_reply(forum), "reply_id", "id") == [(301, 300), (302, 300), (303, 301), (305, 300)]


def test_counts_and_karma(forum):
    assert col(engagement.num_likes(forum, [10, 12, 99]), "question_id", "num_likes") == [(10, 3), (12, 0), (99, 0)]
    karma = dict(col(engagement.average_karma(forum, [1, 2, 7]), "user_id", "avg_karma"))
    assert karma[1] == pytest.approx(4 / 3) and karma[2] == 0.0 and karma[7] is None


def test_leaderboards(forum):
    top = engagement.most_followed_questions(forum, 10).orderBy("rank")
    assert [(r.id, r.num_follows) for r in top.collect()] == [(11, 2), (13, 2), (10, 1)]
    liked = engagement.most_liked_questions(forum, 2).orderBy("rank")
    assert [(r.id, r.num_likes) for r in liked.collect()] == [(10, 3), (11, 1)]
    assert engagement.most_liked_questions(forum, 0).count() == 0
    with pytest.raises(ValueError):
        engagement.most_liked_questions(forum, -1)


def test_top_n_is_prefix_of_top_n_plus_one(forum):
    for n in range(0, 5):
        a = [r.id for r in engagement.most_liked_questions(forum, n).orderBy("rank").collect()]
        b = [r.id for r in engagement.most_liked_questions(forum, n + 1).orderBy("rank").collect()]
        assert b[: len(a)] == a


def test_long_key_lists_are_pushed_to_the_scan(spark, sf001):
    forum = Forum.load(spark, sf001)
    plan = lookups.users_by_id(forum, [1, 2, 3])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(id" in plan.replace(" ", "") or "id IN" in plan


def test_columns_of_every_relation(forum):
    assert relations.followers(forum).columns == ["follow_id", "question_id", "id", "fname", "lname"]
    assert relations.liked_questions(forum).columns == ["like_id", "liker_id", "id", "title", "body", "user_id"]
    assert engagement.num_likes(forum).schema["num_likes"].dataType.simpleString() == "bigint"
    assert F is not None

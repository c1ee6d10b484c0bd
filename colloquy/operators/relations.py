"""Relationship joins: who follows or liked a question, what a user follows or liked,
and the author, question or parent of a question or reply.

Each output row carries the lookup key first (or the link's own id), then the related
entity's own columns, so `id` is always the entity's id and never the link's.  Columns
are renamed before joining so no name is ambiguous.  Link rows are reduced to one per
id (copies of a delivered row count once) while repeated links under distinct ids
each give a row.  The join strategy is left to Spark: a broadcast hash join when the
entity side is measured small, a sort-merge join otherwise, with adaptive execution
splitting the partition of a question or user that draws a large share of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.keys import pick
from colloquy.sources.forum import Forum, one_per_id


def _links(forum: Forum, table: str, key: str, keys) -> DataFrame:
    return one_per_id(pick(forum.raw(table), key, keys))


def _users(forum: Forum) -> DataFrame:
    return forum.users.select(F.col("id").alias("_uid"), "fname", "lname")


def _questions(forum: Forum) -> DataFrame:
    return forum.questions.select(F.col("id").alias("_qid"), "title", "body", "user_id")


def followers(forum: Forum, keys=None) -> DataFrame:
    """Users following the requested questions, one row per follow link."""
    links = _links(forum, "question_follows", "question_id", keys).select(
        F.col("id").alias("follow_id"), "question_id", F.col("user_id").alias("_uid")
    )
    out = links.join(_users(forum), "_uid", "inner")
    return out.select("follow_id", "question_id", F.col("_uid").alias("id"), "fname", "lname")


def likers(forum: Forum, keys=None) -> DataFrame:
    """Users who liked the requested questions, one row per like."""
    links = _links(forum, "question_likes", "question_id", keys).select(
        F.col("id").alias("like_id"), "question_id", F.col("user_id").alias("_uid")
    )
    out = links.join(_users(forum), "_uid", "inner")
    return out.select("like_id", "question_id", F.col("_uid").alias("id"), "fname", "lname")


def followed_questions(forum: Forum, keys=None) -> DataFrame:
    """Questions the requested users follow, one row per follow link, question columns own."""
    links = _links(forum, "question_follows", "user_id", keys).select(
        F.col("id").alias("follow_id"), F.col("user_id").alias("follower_id"), F.col("question_id").alias("_qid")
    )
    out = links.join(_questions(forum), "_qid", "inner")
    return out.select("follow_id", "follower_id", F.col("_qid").alias("id"), "title", "body", "user_id")


def liked_questions(forum: Forum, keys=None) -> DataFrame:
    """Questions the requested users liked, one row per like, question columns own."""
    links = _links(forum, "question_likes", "user_id", keys).select(
        F.col("id").alias("like_id"), F.col("user_id").alias("liker_id"), F.col("question_id").alias("_qid")
    )
    out = links.join(_questions(forum), "_qid", "inner")
    return out.select("like_id", "liker_id", F.col("_qid").alias("id"), "title", "body", "user_id")


def question_author(forum: Forum, keys=None) -> DataFrame:
    """Each requested question's author; no row for a null or unknown author."""
    qs = one_per_id(pick(forum.raw("questions"), "id", keys)).select(
        F.col("id").alias("question_id"), F.col("user_id").alias("_uid")
    )
    out = qs.join(_users(forum), "_uid", "inner")
    return out.select("question_id", F.col("_uid").alias("id"), "fname", "lname")


def reply_author(forum: Forum, keys=None) -> DataFrame:
    """Each requested reply's author; no row for a null or unknown author."""
    rs = one_per_id(pick(forum.raw("replies"), "id", keys)).select(
        F.col("id").alias("reply_id"), F.col("user_id").alias("_uid")
    )
    out = rs.join(_users(forum), "_uid", "inner")
    return out.select("reply_id", F.col("_uid").alias("id"), "fname", "lname")


def reply_question(forum: Forum, keys=None) -> DataFrame:
    """The question each requested reply names (its own, not its parent's)."""
    rs = one_per_id(pick(forum.raw("replies"), "id", keys)).select(
        F.col("id").alias("reply_id"), F.col("question_id").alias("_qid")
    )
    out = rs.join(_questions(forum), "_qid", "inner")
    return out.select("reply_id", F.col("_qid").alias("id"), "title", "body", "user_id")


def parent_reply(forum: Forum, keys=None) -> DataFrame:
    """Each requested reply's parent; no row for top-level replies or missing parents."""
    children = one_per_id(pick(forum.raw("replies"), "id", keys)).select(
        F.col("id").alias("reply_id"), F.col("parent_reply").alias("_pid")
    ).where(F.col("_pid").isNotNull())
    parents = forum.replies.select(
        F.col("id").alias("_pid"), "question_id", "user_id", "body", "parent_reply"
    )
    out = children.join(parents, "_pid", "inner")
    return out.select(
        "reply_id", F.col("_pid").alias("id"), "question_id", "user_id", "body", "parent_reply"
    )


# --- Reference SQL (DuckDB): every key requested. ---

FOLLOWERS_SQL = """
SELECT f.id AS follow_id, f.question_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT * FROM question_follows WHERE question_id IS NOT NULL) f
JOIN (SELECT DISTINCT * FROM users) u ON u.id = f.user_id
"""

LIKERS_SQL = """
SELECT l.id AS like_id, l.question_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT * FROM question_likes WHERE question_id IS NOT NULL) l
JOIN (SELECT DISTINCT * FROM users) u ON u.id = l.user_id
"""

FOLLOWED_QUESTIONS_SQL = """
SELECT f.id AS follow_id, f.user_id AS follower_id, q.id, q.title, q.body, q.user_id
FROM (SELECT DISTINCT * FROM question_follows WHERE user_id IS NOT NULL) f
JOIN (SELECT DISTINCT * FROM questions) q ON q.id = f.question_id
"""

LIKED_QUESTIONS_SQL = """
SELECT l.id AS like_id, l.user_id AS liker_id, q.id, q.title, q.body, q.user_id
FROM (SELECT DISTINCT * FROM question_likes WHERE user_id IS NOT NULL) l
JOIN (SELECT DISTINCT * FROM questions) q ON q.id = l.question_id
"""

QUESTION_AUTHOR_SQL = """
SELECT q.id AS question_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT id, user_id FROM questions) q
JOIN (SELECT DISTINCT * FROM users) u ON u.id = q.user_id
"""

REPLY_AUTHOR_SQL = """
SELECT r.id AS reply_id, u.id, u.fname, u.lname
FROM (SELECT DISTINCT id, user_id FROM replies) r
JOIN (SELECT DISTINCT * FROM users) u ON u.id = r.user_id
"""

REPLY_QUESTION_SQL = """
SELECT r.id AS reply_id, q.id, q.title, q.body, q.user_id
FROM (SELECT DISTINCT id, question_id FROM replies) r
JOIN (SELECT DISTINCT * FROM questions) q ON q.id = r.question_id
"""

PARENT_REPLY_SQL = """
SELECT c.id AS reply_id, p.id, p.question_id, p.user_id, p.body, p.parent_reply
FROM (SELECT DISTINCT id, parent_reply FROM replies) c
JOIN (SELECT DISTINCT * FROM replies) p ON p.id = c.parent_reply
"""

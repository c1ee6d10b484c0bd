"""Keyed lookups: rows of one table by id, author, question, parent or name.

Each takes `keys` in any form `colloquy.functions.keys.pick` accepts and returns one
row per distinct matching stored row, with the table's own columns.  The key filter
is applied before copies are removed, so a single value or a short list is pushed
down to the parquet scan and row groups that cannot match are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colloquy.functions.keys import pick
from colloquy.sources.forum import Forum, one_per_id


def _lookup(forum: Forum, table: str, column: str, keys) -> DataFrame:
    return one_per_id(pick(forum.raw(table), column, keys))


def users_by_id(forum: Forum, keys=None) -> DataFrame:
    """Users by id; null and unknown keys give nothing."""
    return _lookup(forum, "users", "id", keys)


def questions_by_id(forum: Forum, keys=None) -> DataFrame:
    """Questions by id; a null author stays null."""
    return _lookup(forum, "questions", "id", keys)


def replies_by_id(forum: Forum, keys=None) -> DataFrame:
    """Replies by id."""
    return _lookup(forum, "replies", "id", keys)


def follows_by_id(forum: Forum, keys=None) -> DataFrame:
    """Follow rows by id, null question or user included."""
    return _lookup(forum, "question_follows", "id", keys)


def likes_by_id(forum: Forum, keys=None) -> DataFrame:
    """Like rows by id, null question or user included."""
    return _lookup(forum, "question_likes", "id", keys)


def questions_by_author(forum: Forum, keys=None) -> DataFrame:
    """Questions written by the requested users; authorless questions never match."""
    return _lookup(forum, "questions", "user_id", keys)


def replies_by_user(forum: Forum, keys=None) -> DataFrame:
    """Replies written by the requested users."""
    return _lookup(forum, "replies", "user_id", keys)


def replies_by_question(forum: Forum, keys=None) -> DataFrame:
    """All replies to the requested questions at any depth, as a flat list.

    A reply belongs to the question it names, even when its parent is elsewhere.
    """
    return _lookup(forum, "replies", "question_id", keys)


def child_replies(forum: Forum, keys=None) -> DataFrame:
    """Direct children of the requested replies (one level only).

    A parent that does not exist still has its children returned.
    """
    return _lookup(forum, "replies", "parent_reply", keys)


_PAIR_SCHEMA = T.StructType(
    [T.StructField("fname", T.StringType(), True), T.StructField("lname", T.StringType(), True)]
)


def users_by_name(forum: Forum, keys=None) -> DataFrame:
    """The first (lowest-id) user with each exact (fname, lname) pair.

    `keys` is a list of (fname, lname) pairs, a DataFrame with columns fname and lname,
    or None for every pair present.  Matching is exact: case, spaces and accents count.
    Pairs with a null part match nothing.
    """
    users = forum.raw("users").where("id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL")
    if keys is not None:
        if isinstance(keys, DataFrame):
            wanted = keys.select("fname", "lname")
        else:
            pairs = [tuple(k) for k in keys]
            for p in pairs:
                if len(p) != 2 or not all(v is None or isinstance(v, str) for v in p):
                    raise TypeError(f"name key {p!r} is not a (fname, lname) pair of strings")
            wanted = forum.spark.createDataFrame(sorted(set(pairs), key=str), _PAIR_SCHEMA)
        wanted = wanted.where("fname IS NOT NULL AND lname IS NOT NULL").distinct()
        users = users.join(wanted, ["fname", "lname"], "left_semi")
    return users.groupBy("fname", "lname").agg(F.min("id").alias("id"))


# --- Reference SQL (DuckDB): every key requested. ---

USERS_BY_ID_SQL = "SELECT DISTINCT id, fname, lname FROM users WHERE id IS NOT NULL"
QUESTIONS_BY_ID_SQL = "SELECT DISTINCT id, title, body, user_id FROM questions WHERE id IS NOT NULL"
REPLIES_BY_ID_SQL = (
    "SELECT DISTINCT id, question_id, user_id, body, parent_reply FROM replies WHERE id IS NOT NULL"
)
FOLLOWS_BY_ID_SQL = "SELECT DISTINCT id, question_id, user_id FROM question_follows WHERE id IS NOT NULL"
LIKES_BY_ID_SQL = "SELECT DISTINCT id, question_id, user_id FROM question_likes WHERE id IS NOT NULL"
QUESTIONS_BY_AUTHOR_SQL = (
    "SELECT DISTINCT id, title, body, user_id FROM questions WHERE id IS NOT NULL AND user_id IS NOT NULL"
)
REPLIES_BY_USER_SQL = (
    "SELECT DISTINCT id, question_id, user_id, body, parent_reply FROM replies "
    "WHERE id IS NOT NULL AND user_id IS NOT NULL"
)
REPLIES_BY_QUESTION_SQL = (
    "SELECT DISTINCT id, question_id, user_id, body, parent_reply FROM replies "
    "WHERE id IS NOT NULL AND question_id IS NOT NULL"
)
CHILD_REPLIES_SQL = (
    "SELECT DISTINCT id, question_id, user_id, body, parent_reply FROM replies "
    "WHERE id IS NOT NULL AND parent_reply IS NOT NULL"
)
USERS_BY_NAME_SQL = """
SELECT fname, lname, min(id) AS id FROM users
WHERE id IS NOT NULL AND fname IS NOT NULL AND lname IS NOT NULL
GROUP BY fname, lname
"""

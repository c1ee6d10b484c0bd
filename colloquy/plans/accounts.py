"""Closing accounts: what belongs to the users goes, and everybody else's threads stay whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist, follow_chains
from colloquy.functions.keys import key_frame
from colloquy.plans import publish
from colloquy.sources import store
from colloquy.sources.forum import Forum

DELETED, UPDATED = "deleted", "updated"
#: Tables whose rows go with their user, and the column that names the user.
OWNED = {"users": "id", "question_likes": "user_id", "question_follows": "user_id", "replies": "user_id"}


def _new_parents(replies: DataFrame, deleted: DataFrame) -> DataFrame:
    """(id, new_parent) of the replies left whose parent is among the `deleted` (id, parent_reply).

    The new parent is the nearest one above that stays, or null if there is none, or if it
    would be the reply itself.
    """
    above = deleted.select(F.col("id").alias("parent_reply"), F.lit(True).alias("_goes"))
    nodes = deleted.join(above, "parent_reply", "left").select(
        "id", F.col("parent_reply").alias("next"), F.when(F.col("_goes").isNull(), "top").alias("stop")
    )
    tops = follow_chains(nodes).select(F.col("id").alias("parent_reply"), F.col("end_id"))
    tops = tops.join(deleted.select(F.col("id").alias("end_id"), F.col("parent_reply").alias("_left")), "end_id", "left")
    orphans = replies.select("id", "parent_reply").join(deleted.select("id"), "id", "left_anti")
    found = orphans.join(tops, "parent_reply")
    return found.select("id", F.when(F.col("_left") != F.col("id"), F.col("_left")).alias("new_parent"))


def plan_closing(forum: Forum, keys) -> DataFrame:
    """(table_name, id, action, new_parent) of every row to delete or update when the users `keys` leave.

    Their likes, follows and replies go, known user or not.  Their questions stay without an
    author, and replies below a deleted one move up to the next that stays.
    """
    leaving = key_frame(forum.spark, keys, "_user")
    of_leaving = lambda table, column: forum.table(table).join(leaving, F.col(column) == F.col("_user"), "left_semi")
    row = lambda df, table, action, parent: df.select(F.lit(table).alias("table_name"), "id", F.lit(action).alias("action"), parent.cast("long").alias("new_parent"))
    nothing = F.lit(None)
    deleted = _persist(of_leaving("replies", "user_id").select("id", "parent_reply"))
    parts = [row(deleted if t == "replies" else of_leaving(t, column), t, DELETED, nothing) for t, column in OWNED.items()]
    parts.append(row(of_leaving("questions", "user_id"), "questions", UPDATED, nothing))
    parts.append(row(_new_parents(forum.replies, deleted), "replies", UPDATED, F.col("new_parent")))
    return reduce(DataFrame.unionByName, parts)


def _after(forum: Forum, table: str, actions: DataFrame) -> DataFrame:
    """A stored table with its share of the actions carried out."""
    mine = actions.where(F.col("table_name") == table).select("id", "action", "new_parent")
    rows = forum.table(table).join(mine, "id", "left").where(F.col("action").isNull() | (F.col("action") != DELETED))
    changed = {"questions": ("user_id", F.lit(None).cast("long")), "replies": ("parent_reply", F.col("new_parent"))}
    if table in changed:
        column, value = changed[table]
        rows = rows.withColumn(column, F.when(F.col("action") == UPDATED, value).otherwise(F.col(column)))
    return rows.drop("action", "new_parent")


def close_accounts(forum: Forum, root: str, keys) -> DataFrame:
    """Close the accounts of the users `keys` and return what `plan_closing` lists.

    The changed tables are published under `root` together: readers see all of them or none.
    Closing the same accounts again finds nothing to do and publishes nothing.
    """
    forum = publish.current(forum, root)
    actions = _persist(plan_closing(forum, keys))
    changed = sorted(r.table_name for r in actions.select("table_name").distinct().collect())
    if changed:
        with store.together(forum.spark, root, changed) as number:
            for table in changed:
                store.publish(_after(forum, table, actions), root, table, number)
    return actions

"""Communities of users connected through the questions they wrote, liked, followed
or answered."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions import chains
from colloquy.sources.forum import Forum


def _user_node(c):
    return F.col(c) * 2


def _question_node(c):
    return F.col(c) * 2 + 1


def engagement_components(forum: Forum) -> DataFrame:
    """Every user's connected component in the user-question graph.

    Nodes are users and questions (kept apart by encoding a user u as 2u and a question
    q as 2q + 1; ANSI arithmetic fails loudly should an id ever overflow that).  An edge
    joins a user and a question when the user wrote, liked, followed or replied to it
    and both exist.  component_id is the smallest user id in the component and
    component_users its number of users; a user without edges is alone.
    """
    users = forum.ids("users").select(F.col("id").alias("user_id"))
    questions = forum.ids("questions").select(F.col("id").alias("question_id"))
    links = [
        forum.raw("questions").select(F.col("user_id"), F.col("id").alias("question_id")),
        forum.raw("question_likes").select("user_id", "question_id"),
        forum.raw("question_follows").select("user_id", "question_id"),
        forum.raw("replies").select("user_id", "question_id"),
    ]
    pairs = reduce(lambda a, b: a.unionByName(b), links).where(
        "user_id IS NOT NULL AND question_id IS NOT NULL"
    )
    pairs = pairs.join(users, "user_id", "left_semi").join(questions, "question_id", "left_semi")
    edges = pairs.select(_user_node("user_id").alias("src"), _question_node("question_id").alias("dst"))
    labels = chains.connected_components(edges)
    user_labels = labels.where(F.col("node") % 2 == 0).select(
        F.shiftright("node", 1).alias("user_id"), "component"
    )
    every_user = users.join(user_labels, "user_id", "left").select(
        "user_id", F.coalesce("component", _user_node("user_id")).alias("component")
    )
    per_component = every_user.groupBy("component").agg(
        F.min("user_id").alias("component_id"), F.count(F.lit(1)).alias("component_users")
    )
    return every_user.join(per_component, "component", "inner").select("user_id", "component_id", "component_users")

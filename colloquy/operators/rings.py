"""Groups of users who keep liking the same questions at nearly the same time, a sign of
arranged likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist, connected_components
from colloquy.operators.trends import dated_rows
from colloquy.sources.forum import Forum


def _dated_likes(forum: Forum, window: int, min_questions: int) -> DataFrame:
    """(question_id, user_id, at, cell, late) of likes by users who like enough questions.

    `at` counts microseconds and `cell` windows.  `late` marks the user's last
    `min_questions` - 1 questions, when the quiet ones come first.
    """
    likes = dated_rows(forum, "question_likes", "like_times").where("question_id IS NOT NULL AND user_id IS NOT NULL")
    likes = likes.select("question_id", "user_id", F.unix_micros("created_at").alias("at")).distinct()
    likes = _persist(likes.withColumn("cell", F.floor(F.col("at") / F.lit(window + 1)).cast("long")))
    crowds = likes.groupBy("question_id", "cell").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    crowds = crowds.groupBy("question_id").agg(F.sum(F.col("_n") * F.col("_n")).alias("_pairs"))
    busiest = Window.partitionBy("user_id").orderBy(F.desc("_pairs"), F.desc("question_id"))
    liked = likes.select("question_id", "user_id").distinct().join(crowds, "question_id")
    liked = liked.withColumn("late", F.row_number().over(busiest) < min_questions).drop("_pairs")
    enough = liked.where("NOT late").select("user_id").distinct()
    return likes.join(liked, ["question_id", "user_id"]).join(enough, "user_id", "left_semi")


def coinciding_users(forum: Forum, window_seconds: int = 3600, min_questions: int = 2) -> DataFrame:
    """(a, b), a < b: users who liked at least `min_questions` of the same questions within the window.

    Two such users also meet on a question that is not among the last `min_questions` - 1 of
    either, whatever order all questions stand in.  With the most crowded questions last, pairs
    are looked for on quiet questions, and a crowded one is only looked up for pairs found there.
    """
    if window_seconds < 0 or min_questions < 1:
        raise ValueError("window_seconds must be at least 0 and min_questions at least 1")
    window = window_seconds * 1_000_000
    likes = _persist(_dated_likes(forum, window, min_questions))
    # Likes within the window of each other lie in the same cell or in adjoining ones.
    early = likes.where("NOT late")
    one = early.select("question_id", F.col("user_id").alias("a"), F.col("at").alias("_a"), F.explode(F.array(*[F.col("cell") + d for d in (-1, 0, 1)])).alias("cell"))
    other = early.select("question_id", F.col("user_id").alias("b"), F.col("at").alias("_b"), "cell")
    near = F.abs(F.col("_a") - F.col("_b")) <= window
    met = one.join(other, ["question_id", "cell"]).where(near & (F.col("a") < F.col("b"))).select("a", "b", "question_id").distinct()
    met = _persist(met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("questions")))
    if min_questions == 1:
        return met.select("a", "b")

    unsure = met.where(F.col("questions") < min_questions)
    more = None
    for first, second in (("a", "b"), ("b", "a")):
        late = likes.where("late").select(F.col("user_id").alias(first), "question_id", F.col("at").alias("_a"))
        every = likes.select(F.col("user_id").alias(second), "question_id", F.col("at").alias("_b"))
        found = unsure.join(late, first).join(every, [second, "question_id"]).where(near).select("a", "b", "question_id")
        more = found if more is None else more.unionByName(found)
    more = more.distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("questions"))
    whole = met.unionByName(more).groupBy("a", "b").agg(F.sum("questions").alias("questions"))
    return whole.where(F.col("questions") >= min_questions).select("a", "b")


def voting_rings(forum: Forum, window_seconds: int = 3600, min_questions: int = 2) -> DataFrame:
    """Users linked by coinciding likes, directly or through others, and the ring they form.

    `ring_id` is the ring's lowest user id, `ring_users` its size, and `partners` the number of
    users linked to this one directly.  Likes without user, question or time do not count.
    """
    links = _persist(coinciding_users(forum, window_seconds, min_questions))
    rings = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    partners = links.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("partners"))
    sizes = rings.groupBy("component").agg(F.count(F.lit(1)).alias("ring_users"))
    return rings.join(sizes, "component").withColumnRenamed("node", "user_id").join(partners, "user_id").select(
        "user_id", F.col("component").alias("ring_id"), "ring_users", "partners"
    )

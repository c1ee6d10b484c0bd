"""What users find when they come back, and how they come and go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.operators.trends import ACTIVITY, dated_activity
from colloquy.sources.forum import Forum


def weekly_digest(forum: Forum) -> DataFrame:
    """Per user and week, what others did on the questions the user wrote or follows.

    Actions are summed per question and week before they meet the question's readers, and
    each reader's own actions are taken off as a short list per question, one entry a week.
    So a popular question sends its readers a row per week, not one per action.
    """
    week = F.date_sub(F.next_day("day", "Mon"), 7)
    acts = dated_activity(forum).groupBy("question_id", "user_id", week.alias("week")).agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in ACTIVITY]
    )
    named = F.col("user_id").isNotNull()
    weekly = acts.groupBy("question_id", "week").agg(
        F.sum("replies").alias("replies"),
        *[F.sum(F.when(named, F.col(k)).otherwise(0)).alias(k) for k in ("likes", "follows")],
    )
    own = acts.where(named).groupBy("question_id", "user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("week", F.struct(*ACTIVITY)))).alias("_own")
    )
    wrote = forum.questions.select(F.col("id").alias("question_id"), "user_id", F.lit(True).alias("_wrote"))
    follows = forum.raw("question_follows").select("question_id", "user_id", F.lit(False).alias("_wrote"))
    follows = follows.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")
    readers = wrote.unionByName(follows).groupBy("question_id", "user_id").agg(F.max("_wrote").alias("_wrote"))
    readers = readers.join(forum.ids("users").withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    news = readers.join(own, ["question_id", "user_id"], "left").join(weekly, "question_id")
    by_others = lambda kind: F.col(kind) - F.coalesce(F.col("_own")[F.col("week")][kind], F.lit(0))
    written = lambda kind: F.when(F.col("_wrote"), by_others(kind)).otherwise(0)
    news = news.select(
        "user_id", "week", "question_id", by_others("replies").alias("replies"),
        written("likes").alias("likes"), written("follows").alias("follows"),
    )
    digest = news.groupBy("user_id", "week").agg(
        F.sum("replies").alias("new_replies"), F.sum("likes").alias("new_likes"), F.sum("follows").alias("new_follows"),
        F.max(F.when(F.col("replies") > 0, F.struct("replies", (-F.col("question_id")).alias("_first")))).alias("_top"),
    )
    return digest.where("new_replies + new_likes + new_follows > 0").select(
        "user_id", "week", "new_replies", "new_likes", "new_follows", (-F.col("_top._first")).alias("top_question_id")
    )


def user_sessions(forum: Forum, gap_seconds: int = 1800) -> DataFrame:
    """Each user's visits: runs of actions that are at most `gap_seconds` apart.

    Actions at the same time are one row, and pauses are found within each user's days first,
    then between the days.  No step sorts more than one day or one row per day of a user.
    """
    if gap_seconds < 0:
        raise ValueError("gap_seconds must not be negative")
    acts = dated_activity(forum).join(forum.ids("users").withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    acts = acts.groupBy("user_id", "day", "created_at").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ACTIVITY])
    pause = lambda before: F.unix_micros("created_at") - F.unix_micros(before) > gap_seconds * 1_000_000
    in_day = Window.partitionBy("user_id", "day").orderBy("created_at")
    acts = acts.withColumn("_begins", F.coalesce(pause(F.lag("created_at").over(in_day)), F.lit(False)).cast("long"))
    acts = acts.withColumn("_nth", F.sum("_begins").over(in_day))
    days = acts.groupBy("user_id", "day").agg(F.min("created_at").alias("created_at"), F.max("created_at").alias("_last"), F.sum("_begins").alias("_begun"))
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = days.withColumn("_opens", F.coalesce(pause(F.lag("_last").over(by_day)), F.lit(True)).cast("long"))
    earlier = F.coalesce(F.sum(F.col("_begun") + F.col("_opens")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.select("user_id", "day", (earlier + F.col("_opens")).alias("_before"))
    visits = acts.join(days, ["user_id", "day"]).groupBy("user_id", (F.col("_before") + F.col("_nth")).alias("_visit"))
    return visits.agg(
        F.min("created_at").alias("session_start"), F.max("created_at").alias("session_end"), *[F.sum(kind).alias(kind) for kind in ACTIVITY]
    ).drop("_visit")


# --- Reference SQL (DuckDB). ---

_ACTIONS_SQL = "a AS (" + " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, x.id, x.question_id, x.user_id, t.created_at
FROM (SELECT DISTINCT id, question_id, user_id FROM {table}) x
JOIN (SELECT DISTINCT id, created_at FROM {times} WHERE created_at IS NOT NULL) t ON t.id = x.id"""
    for kind, (table, times) in ACTIVITY.items()
) + ")"

WEEKLY_DIGEST_SQL = f"""
WITH {_ACTIONS_SQL},
q AS (SELECT DISTINCT id, user_id FROM questions),
readers AS (SELECT user_id, question_id, bool_or(wrote) AS wrote FROM (
    SELECT user_id, id AS question_id, true AS wrote FROM q
    UNION ALL SELECT user_id, question_id, false FROM question_follows WHERE question_id IN (SELECT id FROM q))
  WHERE user_id IN (SELECT id FROM users) GROUP BY user_id, question_id),
n AS (SELECT r.user_id, r.question_id, CAST(date_trunc('week', a.created_at) AS DATE) AS week,
             count(*) FILTER (a.kind = 'replies' AND a.user_id IS DISTINCT FROM r.user_id) AS replies,
             count(*) FILTER (a.kind = 'likes' AND r.wrote AND a.user_id <> r.user_id) AS likes,
             count(*) FILTER (a.kind = 'follows' AND r.wrote AND a.user_id <> r.user_id) AS follows
      FROM readers r JOIN a ON a.question_id = r.question_id GROUP BY ALL)
SELECT user_id, week, CAST(sum(replies) AS BIGINT) AS new_replies, CAST(sum(likes) AS BIGINT) AS new_likes,
       CAST(sum(follows) AS BIGINT) AS new_follows,
       first(question_id ORDER BY replies DESC, question_id) FILTER (replies > 0) AS top_question_id
FROM n GROUP BY user_id, week HAVING sum(replies + likes + follows) > 0
"""

USER_SESSIONS_SQL = f"""
WITH {_ACTIONS_SQL},
b AS (SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE, true) AS begins FROM a
      WHERE user_id IN (SELECT id FROM users) WINDOW w AS (PARTITION BY user_id ORDER BY created_at, kind, id)),
s AS (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY created_at, kind, id) AS visit FROM b)
SELECT user_id, min(created_at) AS session_start, max(created_at) AS session_end, count(*) FILTER (kind = 'likes') AS likes,
       count(*) FILTER (kind = 'follows') AS follows, count(*) FILTER (kind = 'replies') AS replies
FROM s GROUP BY user_id, visit
"""

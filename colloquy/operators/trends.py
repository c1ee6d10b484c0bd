"""Activity over time: per question and day, growing questions, and users who stay.

Likes, follows and replies get their time from tables of (id, created_at).  Those without a
time are left out.  Days and months are UTC, whatever the session's time zone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.sources.forum import Forum

#: What counts as activity: its name, its table, and the table of its times.
ACTIVITY = {
    "likes": ("question_likes", "like_times"),
    "follows": ("question_follows", "follow_times"),
    "replies": ("replies", "reply_times"),
}
WEEK = 7


def dated_rows(forum: Forum, table: str, times: str) -> DataFrame:
    """(id, question_id, user_id, created_at) of every row of `table` with a time in `times`.

    Rows and times with the same id are gathered in one aggregation, which also removes copies.
    That takes a third of the memory of a join whose two sides are freed from copies first.
    """
    rows = forum.raw(table).select("id", "question_id", "user_id", F.lit(True).alias("_stored"))
    dated = forum.raw(times).where("created_at IS NOT NULL").select("id", "created_at")
    both = rows.unionByName(dated, allowMissingColumns=True).where("id IS NOT NULL")
    columns = ("question_id", "user_id", "created_at", "_stored")
    return both.groupBy("id").agg(*[F.max(c).alias(c) for c in columns]).where("_stored AND created_at IS NOT NULL").drop("_stored")


def dated_activity(forum: Forum) -> DataFrame:
    """(kind, question_id, user_id, created_at, day) of every like, follow and reply with a time."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return reduce(DataFrame.unionByName, [
        dated_rows(forum, table, times).select(F.lit(kind).alias("kind"), "question_id", "user_id", "created_at", day.alias("day"))
        for kind, (table, times) in ACTIVITY.items()
    ])


def _counts_by_day(forum: Forum) -> DataFrame:
    """Likes, follows and replies per question and day.  Likes and follows without a user do not count."""
    counted = dated_activity(forum).where("kind = 'replies' OR user_id IS NOT NULL")
    return counted.groupBy("question_id", "day").agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ACTIVITY])


def _of_known_questions(forum: Forum, rows: DataFrame) -> DataFrame:
    return rows.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")


def question_activity_by_day(forum: Forum) -> DataFrame:
    """Likes, follows and replies of each question on each day that has any.

    Rows are counted before the check that the question exists, so a popular question is
    reduced on the map side.
    """
    return _of_known_questions(forum, _counts_by_day(forum))


def trending_questions(forum: Forum, n: int = 10) -> DataFrame:
    """For every day with activity, the n questions that grew most from one week to the next.

    `recent` covers the seven days that end with the day, `previous` the seven before.  A day's
    activity enters `recent` at once, moves to `previous` a week later and leaves it after
    another.  Both are running sums of these steps, and stay the same until the next step.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    total, none = F.col("likes") + F.col("follows") + F.col("replies"), F.lit(0).cast("long")
    step = lambda after, recent, previous: F.struct(
        F.date_add("day", after).alias("day"), recent.alias("recent"), previous.alias("previous"))
    steps = F.explode(F.array(step(0, total, none), step(WEEK, -total, total), step(2 * WEEK, none, -total))).alias("_s")
    steps = _of_known_questions(forum, _counts_by_day(forum).select("question_id", steps).select("question_id", "_s.*"))
    by_day = Window.partitionBy("question_id").orderBy("day")
    so_far = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    weeks = steps.select(
        "question_id", "day", F.lead("day").over(by_day).alias("_next"),
        *[F.sum(c).over(so_far).alias(c) for c in ("recent", "previous")],
    ).withColumn("growth", F.col("recent") - F.col("previous")).where("growth > 0 AND _next > day")
    grown = weeks.withColumn("day", F.explode(F.sequence("day", F.date_sub("_next", 1)))).drop("_next")
    # One row per day of the forum's life.
    active = steps.where("recent > 0").select("day").distinct()
    grown = grown.join(F.broadcast(active), "day", "left_semi")
    order = Window.partitionBy("day").orderBy(F.desc("growth"), "question_id")
    top = grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    titles = forum.questions.select(F.col("id").alias("question_id"), "title")
    return top.join(titles, "question_id").select("day", "rank", "question_id", "title", "recent", "previous", "growth")


def user_retention(forum: Forum) -> DataFrame:
    """How many users of each starting month are active in each later month.

    A user's cohort is the first month in which they liked, followed or replied.
    """
    months = dated_activity(forum).select(F.col("user_id").alias("id"), F.trunc("day", "month").alias("month")).distinct()
    users = months.join(forum.ids("users"), "id", "left_semi").groupBy("id").agg(F.collect_set("month").alias("_months"))
    active = users.select(F.array_min("_months").alias("cohort"), F.explode("_months").alias("month"))
    counts = active.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active_users"))
    # Everyone in a cohort is active in its first month.  One row per pair of months is left here.
    everyone = F.max(F.when(F.col("month") == F.col("cohort"), F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_users", everyone).withColumn("retention", F.col("active_users") / F.col("cohort_users"))


# --- Reference SQL (DuckDB). ---

_DATED_SQL = "dated AS (" + " UNION ALL ".join(
    f"""SELECT '{kind}' AS kind, a.question_id, a.user_id,
       DATE '1970-01-01' + CAST(floor(epoch_us(t.created_at) / 86400000000.0) AS INTEGER) AS day
FROM (SELECT DISTINCT id, question_id, user_id FROM {table}) a
JOIN (SELECT DISTINCT id, created_at FROM {times} WHERE created_at IS NOT NULL) t ON t.id = a.id"""
    for kind, (table, times) in ACTIVITY.items()
) + ")"

_BY_DAY_SQL = f"""{_DATED_SQL},
by_day AS (
  SELECT question_id, day, count(*) FILTER (kind = 'likes') AS likes, count(*) FILTER (kind = 'follows') AS follows,
         count(*) FILTER (kind = 'replies') AS replies
  FROM dated WHERE (kind = 'replies' OR user_id IS NOT NULL) AND question_id IN (SELECT id FROM questions)
  GROUP BY question_id, day)"""

QUESTION_ACTIVITY_BY_DAY_SQL = f"WITH {_BY_DAY_SQL} SELECT * FROM by_day"

TRENDING_QUESTIONS_SQL = f"""
WITH {_BY_DAY_SQL},
pairs AS (
  SELECT d.day, a.question_id,
         CAST(coalesce(sum(likes + follows + replies) FILTER (a.day > d.day - 7), 0) AS BIGINT) AS recent,
         CAST(coalesce(sum(likes + follows + replies) FILTER (a.day <= d.day - 7), 0) AS BIGINT) AS previous
  FROM (SELECT DISTINCT day FROM by_day) d JOIN by_day a ON a.day <= d.day AND a.day > d.day - 14
  GROUP BY d.day, a.question_id),
ranked AS (
  SELECT *, recent - previous AS growth,
         CAST(row_number() OVER (PARTITION BY day ORDER BY recent - previous DESC, question_id) AS INTEGER) AS rank
  FROM pairs WHERE recent > previous)
SELECT day, rank, question_id, (SELECT any_value(title) FROM questions q WHERE q.id = question_id) AS title,
       recent, previous, growth
FROM ranked WHERE rank <= 10
"""

USER_RETENTION_SQL = f"""
WITH {_DATED_SQL},
months AS (SELECT DISTINCT user_id, CAST(date_trunc('month', day) AS DATE) AS month FROM dated
           WHERE user_id IN (SELECT id FROM users)),
cohorts AS (SELECT user_id, min(month) AS cohort FROM months GROUP BY user_id),
sizes AS (SELECT cohort, count(*) AS cohort_users FROM cohorts GROUP BY cohort)
SELECT cohort, month, count(*) AS active_users, cohort_users, count(*) / cohort_users AS retention
FROM months JOIN cohorts USING (user_id) JOIN sizes USING (cohort) GROUP BY cohort, month, cohort_users
"""

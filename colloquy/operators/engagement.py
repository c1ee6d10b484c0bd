"""Engagement metrics: counts per question and user, karma, leaderboards, summaries.

Every count is aggregated before it is joined (partial aggregation on the map side,
then one shuffle on the group key), so a question that draws a tenth of all likes
costs one pre-aggregated row per partition, not a tenth of the data in one task.
Joins onto the entity tables happen after aggregation, on one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.keys import key_frame
from colloquy.functions.ranking import top_n
from colloquy.sources.forum import Forum, one_per_id


def link_rows(forum: Forum, table: str) -> DataFrame:
    """Like or follow rows, one per id, that name a question (the user may be null)."""
    raw = forum.raw(table).where(F.col("question_id").isNotNull())
    return one_per_id(raw).select("id", "question_id", "user_id")


def link_counts(forum: Forum, table: str, count_name: str, distinct_name: str | None = None) -> DataFrame:
    """Per question_id named by a like/follow row: link ids with a non-null user, and
    optionally the distinct non-null users among them.  Questions need not exist."""
    aggs = [F.count("user_id").alias(count_name)]
    if distinct_name:
        aggs.append(F.countDistinct("user_id").alias(distinct_name))
    return link_rows(forum, table).groupBy("question_id").agg(*aggs)


def like_counts(forum: Forum) -> DataFrame:
    """(question_id, num_likes) for every question id named by a like row."""
    return link_counts(forum, "question_likes", "num_likes")


def reply_counts(forum: Forum) -> DataFrame:
    """(question_id, num_replies, top_level, repliers) for every question id named by a reply."""
    replies = one_per_id(forum.raw("replies").where(F.col("question_id").isNotNull()))
    return replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_reply").isNull(), 1)).alias("top_level"),
        F.countDistinct("user_id").alias("repliers"),
    )


def _question_ids(forum: Forum) -> DataFrame:
    return forum.ids("questions").withColumnRenamed("id", "question_id")


def _zero(df: DataFrame, *names: str) -> DataFrame:
    return df.fillna(0, subset=list(names))


def num_likes(forum: Forum, keys=None) -> DataFrame:
    """Likes per requested question (every question when keys are omitted), 0 for none.

    A like counts once per like id, whether or not its user exists; likes with a null
    user do not count.  Unknown requested keys get a row with 0.
    """
    base = _question_ids(forum) if keys is None else key_frame(forum.spark, keys, "question_id")
    out = base.join(like_counts(forum), "question_id", "left")
    return _zero(out, "num_likes").select("question_id", "num_likes")


def num_follows(forum: Forum) -> DataFrame:
    """Follows and distinct followers of every question, 0 for none."""
    counts = link_counts(forum, "question_follows", "num_follows", "distinct_followers")
    out = _question_ids(forum).join(counts, "question_id", "left")
    return _zero(out, "num_follows", "distinct_followers").select(
        "question_id", "num_follows", "distinct_followers"
    )


def num_replies(forum: Forum) -> DataFrame:
    """Replies of every question at any depth, those at top level, and distinct repliers."""
    out = _question_ids(forum).join(reply_counts(forum), "question_id", "left")
    return _zero(out, "num_replies", "top_level", "repliers").select(
        "question_id", "num_replies", "top_level", "repliers"
    )


def karma_parts(forum: Forum) -> DataFrame:
    """(user_id, questions_written, likes_received) for every user who wrote a question."""
    written = forum.questions.where(F.col("user_id").isNotNull()).select(
        F.col("id").alias("question_id"), "user_id"
    )
    per_q = written.join(like_counts(forum), "question_id", "left")
    return per_q.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("questions_written"),
        F.coalesce(F.sum("num_likes"), F.lit(0)).cast("bigint").alias("likes_received"),
    )


def _karma(parts: DataFrame) -> DataFrame:
    return parts.withColumn(
        "avg_karma", (F.col("likes_received") / F.col("questions_written")).cast("double")
    )


def average_karma(forum: Forum, keys=None) -> DataFrame:
    """Likes received on a user's questions divided by the number of those questions.

    0.0 for an author without likes; null for a user who wrote nothing or is unknown.
    One row per requested key, or per user when keys are omitted.
    """
    base = (
        forum.ids("users").withColumnRenamed("id", "user_id")
        if keys is None
        else key_frame(forum.spark, keys, "user_id")
    )
    return base.join(_karma(karma_parts(forum)), "user_id", "left").select("user_id", "avg_karma")


def _most_linked(forum: Forum, table: str, name: str, n: int) -> DataFrame:
    """The n existing questions with the most rows in a link table.  Only these n are joined
    with their text."""
    counts = link_counts(forum, table, name).withColumnRenamed("question_id", "id")
    order = [F.col(name).desc(), F.col("id").asc()]
    best = F.broadcast(top_n(counts.join(forum.ids("questions"), "id", "left_semi"), n, order))  # n rows
    found = one_per_id(forum.raw("questions").join(best, "id"))
    return found.select("rank", "id", "title", "body", "user_id", name)


def most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n existing questions with the most likes; ties go to the lowest id."""
    return _most_linked(forum, "question_likes", "num_likes", n)


def most_followed_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n existing questions with the most follow rows; ties go to the lowest id."""
    return _most_linked(forum, "question_follows", "num_follows", n)


def most_replied_questions(forum: Forum, n: int = 10) -> DataFrame:
    """The n existing questions with the most replies at any depth; ties go to the lowest id."""
    counts = reply_counts(forum).select(F.col("question_id").alias("id"), "num_replies")
    ranked = forum.questions.join(counts, "id", "inner").select("id", "title", "user_id", "num_replies")
    return top_n(ranked, n, [F.col("num_replies").desc(), F.col("id").asc()])


def karma_leaderboard(forum: Forum, n: int = 10) -> DataFrame:
    """The n users with the highest karma (users who wrote questions); ties go to the lowest id."""
    karma = _karma(karma_parts(forum))
    users = forum.users.select(F.col("id").alias("user_id"), "fname", "lname")
    ranked = users.join(karma, "user_id", "inner").select(
        "user_id", "fname", "lname", "avg_karma", "questions_written"
    )
    return top_n(ranked, n, [F.col("avg_karma").desc(), F.col("user_id").asc()])


def top_repliers(forum: Forum, n: int = 10) -> DataFrame:
    """The n existing users who wrote the most replies; ties go to the lowest id."""
    replies = one_per_id(forum.raw("replies").where(F.col("user_id").isNotNull()))
    counts = replies.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("replies"), F.countDistinct("question_id").alias("questions_answered")
    )
    users = forum.users.select(F.col("id").alias("user_id"), "fname", "lname")
    ranked = users.join(counts, "user_id", "inner")
    return top_n(ranked, n, [F.col("replies").desc(), F.col("user_id").asc()])


def question_engagement_summary(forum: Forum) -> DataFrame:
    """One row per question: author's name and counts of likes, likers, follows, followers, replies."""
    questions = forum.questions.select(F.col("id").alias("question_id"), "title", "user_id")
    authors = forum.users.select(
        F.col("id").alias("user_id"), F.col("fname").alias("author_fname"), F.col("lname").alias("author_lname")
    )
    likes = link_counts(forum, "question_likes", "num_likes", "likers")
    follows = link_counts(forum, "question_follows", "num_follows", "followers")
    replies = reply_counts(forum).select("question_id", "num_replies")
    out = (
        questions.join(likes, "question_id", "left")
        .join(follows, "question_id", "left")
        .join(replies, "question_id", "left")
        .join(authors, "user_id", "left")
    )
    out = _zero(out, "num_likes", "likers", "num_follows", "followers", "num_replies")
    return out.select(
        "question_id", "title", "user_id", "author_fname", "author_lname",
        "num_likes", "likers", "num_follows", "followers", "num_replies",
    )


def _given(forum: Forum, table: str, name: str) -> DataFrame:
    rows = one_per_id(forum.raw(table).where(F.col("user_id").isNotNull()))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))


def user_engagement_summary(forum: Forum) -> DataFrame:
    """One row per user: questions and replies written, likes and follows given,
    likes received and karma.  Counts are 0, never null; karma is null without questions."""
    users = forum.users.select(F.col("id").alias("user_id"), "fname", "lname")
    out = (
        users.join(_karma(karma_parts(forum)), "user_id", "left")
        .join(_given(forum, "replies", "replies_written"), "user_id", "left")
        .join(_given(forum, "question_likes", "likes_given"), "user_id", "left")
        .join(_given(forum, "question_follows", "follows_given"), "user_id", "left")
    )
    out = _zero(out, "questions_written", "replies_written", "likes_given", "follows_given", "likes_received")
    return out.select(
        "user_id", "fname", "lname", "questions_written", "replies_written",
        "likes_given", "follows_given", "likes_received", "avg_karma",
    )


def like_follow_overlap(forum: Forum) -> DataFrame:
    """Per question: distinct likers, distinct followers, and users who do both.

    Both link tables are reduced to distinct (question, user) pairs tagged by kind and
    grouped once on the pair, so no join between the two large tables is needed.
    """
    def pairs(table: str, liked: int) -> DataFrame:
        return forum.raw(table).where("question_id IS NOT NULL AND user_id IS NOT NULL").select(
            "question_id", "user_id", F.lit(liked).alias("liked"), F.lit(1 - liked).alias("followed")
        )

    per_pair = (
        pairs("question_likes", 1).unionByName(pairs("question_follows", 0))
        .groupBy("question_id", "user_id")
        .agg(F.max("liked").alias("liked"), F.max("followed").alias("followed"))
    )
    per_q = per_pair.groupBy("question_id").agg(
        F.sum("liked").cast("bigint").alias("likers"),
        F.sum("followed").cast("bigint").alias("followers"),
        F.sum(F.col("liked") * F.col("followed")).cast("bigint").alias("both"),
    )
    out = _question_ids(forum).join(per_q, "question_id", "left")
    return _zero(out, "likers", "followers", "both").select("question_id", "likers", "followers", "both")


# --- Reference SQL (DuckDB) stating what each query returns, over the raw tables. ---

NUM_LIKES_SQL = """
SELECT q.id AS question_id, count(DISTINCT l.id) AS num_likes
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN question_likes l ON l.question_id = q.id AND l.user_id IS NOT NULL
GROUP BY q.id
"""

NUM_FOLLOWS_SQL = """
SELECT q.id AS question_id, count(DISTINCT f.id) AS num_follows,
       count(DISTINCT f.user_id) AS distinct_followers
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN question_follows f ON f.question_id = q.id AND f.user_id IS NOT NULL
GROUP BY q.id
"""

NUM_REPLIES_SQL = """
SELECT q.id AS question_id, count(DISTINCT r.id) AS num_replies,
       count(DISTINCT CASE WHEN r.parent_reply IS NULL THEN r.id END) AS top_level,
       count(DISTINCT r.user_id) AS repliers
FROM (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL) q
LEFT JOIN replies r ON r.question_id = q.id
GROUP BY q.id
"""

AVERAGE_KARMA_SQL = """
SELECT u.id AS user_id,
       CAST(count(DISTINCT CASE WHEN l.user_id IS NOT NULL THEN l.id END) AS DOUBLE)
         / nullif(count(DISTINCT q.id), 0) AS avg_karma
FROM (SELECT DISTINCT id FROM users WHERE id IS NOT NULL) u
LEFT JOIN questions q ON q.user_id = u.id
LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY u.id
"""

MOST_LIKED_QUESTIONS_SQL = """
WITH c AS (
  SELECT q.id, q.title, q.body, q.user_id,
         count(DISTINCT CASE WHEN l.user_id IS NOT NULL THEN l.id END) AS num_likes
  FROM (SELECT DISTINCT * FROM questions WHERE id IS NOT NULL) q
  JOIN question_likes l ON l.question_id = q.id
  GROUP BY q.id, q.title, q.body, q.user_id
)
SELECT CAST(row_number() OVER (ORDER BY num_likes DESC, id) AS INTEGER) AS rank,
       id, title, body, user_id, num_likes
FROM c ORDER BY num_likes DESC, id LIMIT 10
"""

MOST_FOLLOWED_QUESTIONS_SQL = """
WITH c AS (
  SELECT q.id, q.title, q.body, q.user_id,
         count(DISTINCT CASE WHEN f.user_id IS NOT NULL THEN f.id END) AS num_follows
  FROM (SELECT DISTINCT * FROM questions WHERE id IS NOT NULL) q
  JOIN question_follows f ON f.question_id = q.id
  GROUP BY q.id, q.title, q.body, q.user_id
)
SELECT CAST(row_number() OVER (ORDER BY num_follows DESC, id) AS INTEGER) AS rank,
       id, title, body, user_id, num_follows
FROM c ORDER BY num_follows DESC, id LIMIT 10
"""

MOST_REPLIED_QUESTIONS_SQL = """
WITH c AS (
  SELECT q.id, q.title, q.user_id, count(DISTINCT r.id) AS num_replies
  FROM (SELECT DISTINCT * FROM questions WHERE id IS NOT NULL) q
  JOIN replies r ON r.question_id = q.id
  GROUP BY q.id, q.title, q.user_id
)
SELECT CAST(row_number() OVER (ORDER BY num_replies DESC, id) AS INTEGER) AS rank,
       id, title, user_id, num_replies
FROM c ORDER BY num_replies DESC, id LIMIT 10
"""

KARMA_LEADERBOARD_SQL = """
WITH qs AS (SELECT DISTINCT id, user_id FROM questions WHERE id IS NOT NULL AND user_id IS NOT NULL),
lk AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes
       WHERE user_id IS NOT NULL GROUP BY question_id),
k AS (SELECT qs.user_id, count(*) AS questions_written,
             CAST(coalesce(sum(lk.n), 0) AS DOUBLE) / count(*) AS avg_karma
      FROM qs LEFT JOIN lk ON lk.question_id = qs.id GROUP BY qs.user_id),
u AS (SELECT DISTINCT id, fname, lname FROM users WHERE id IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY k.avg_karma DESC, u.id) AS INTEGER) AS rank,
       u.id AS user_id, u.fname, u.lname, k.avg_karma, k.questions_written
FROM u JOIN k ON k.user_id = u.id
ORDER BY k.avg_karma DESC, u.id LIMIT 10
"""

TOP_REPLIERS_SQL = """
WITH c AS (
  SELECT u.id AS user_id, u.fname, u.lname, count(DISTINCT r.id) AS replies,
         count(DISTINCT r.question_id) AS questions_answered
  FROM (SELECT DISTINCT id, fname, lname FROM users WHERE id IS NOT NULL) u
  JOIN replies r ON r.user_id = u.id
  GROUP BY u.id, u.fname, u.lname
)
SELECT CAST(row_number() OVER (ORDER BY replies DESC, user_id) AS INTEGER) AS rank,
       user_id, fname, lname, replies, questions_answered
FROM c ORDER BY replies DESC, user_id LIMIT 10
"""

QUESTION_ENGAGEMENT_SUMMARY_SQL = """
WITH q AS (SELECT DISTINCT id, title, user_id FROM questions WHERE id IS NOT NULL),
u AS (SELECT DISTINCT id, fname, lname FROM users WHERE id IS NOT NULL),
l AS (SELECT question_id, count(DISTINCT id) AS num_likes, count(DISTINCT user_id) AS likers
      FROM question_likes WHERE user_id IS NOT NULL GROUP BY question_id),
f AS (SELECT question_id, count(DISTINCT id) AS num_follows, count(DISTINCT user_id) AS followers
      FROM question_follows WHERE user_id IS NOT NULL GROUP BY question_id),
r AS (SELECT question_id, count(DISTINCT id) AS num_replies FROM replies GROUP BY question_id)
SELECT q.id AS question_id, q.title, q.user_id, u.fname AS author_fname, u.lname AS author_lname,
       coalesce(l.num_likes, 0) AS num_likes, coalesce(l.likers, 0) AS likers,
       coalesce(f.num_follows, 0) AS num_follows, coalesce(f.followers, 0) AS followers,
       coalesce(r.num_replies, 0) AS num_replies
FROM q LEFT JOIN u ON u.id = q.user_id
LEFT JOIN l ON l.question_id = q.id
LEFT JOIN f ON f.question_id = q.id
LEFT JOIN r ON r.question_id = q.id
"""

USER_ENGAGEMENT_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT id, fname, lname FROM users WHERE id IS NOT NULL),
qs AS (SELECT DISTINCT id, user_id FROM questions WHERE id IS NOT NULL AND user_id IS NOT NULL),
lk AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes
       WHERE user_id IS NOT NULL GROUP BY question_id),
k AS (SELECT qs.user_id, count(*) AS questions_written, coalesce(sum(lk.n), 0) AS likes_received
      FROM qs LEFT JOIN lk ON lk.question_id = qs.id GROUP BY qs.user_id),
r AS (SELECT user_id, count(DISTINCT id) AS n FROM replies GROUP BY user_id),
lg AS (SELECT user_id, count(DISTINCT id) AS n FROM question_likes GROUP BY user_id),
fg AS (SELECT user_id, count(DISTINCT id) AS n FROM question_follows GROUP BY user_id)
SELECT u.id AS user_id, u.fname, u.lname,
       coalesce(k.questions_written, 0) AS questions_written,
       coalesce(r.n, 0) AS replies_written, coalesce(lg.n, 0) AS likes_given,
       coalesce(fg.n, 0) AS follows_given, CAST(coalesce(k.likes_received, 0) AS BIGINT) AS likes_received,
       CAST(k.likes_received AS DOUBLE) / k.questions_written AS avg_karma
FROM u LEFT JOIN k ON k.user_id = u.id
LEFT JOIN r ON r.user_id = u.id
LEFT JOIN lg ON lg.user_id = u.id
LEFT JOIN fg ON fg.user_id = u.id
"""

LIKE_FOLLOW_OVERLAP_SQL = """
WITH q AS (SELECT DISTINCT id FROM questions WHERE id IS NOT NULL),
l AS (SELECT DISTINCT question_id, user_id FROM question_likes WHERE user_id IS NOT NULL),
f AS (SELECT DISTINCT question_id, user_id FROM question_follows WHERE user_id IS NOT NULL)
SELECT q.id AS question_id,
       (SELECT count(*) FROM l WHERE l.question_id = q.id) AS likers,
       (SELECT count(*) FROM f WHERE f.question_id = q.id) AS followers,
       (SELECT count(*) FROM l JOIN f USING (question_id, user_id) WHERE l.question_id = q.id) AS both
FROM q
"""

"""Overlap between liked sets: questions liked by the same users, and users who like
the same questions.

Counting what every two questions (or users) share takes a row for each user (or question)
they have in common.  A user who likes a large part of the forum, or a question that most of
it likes, would alone make a row for nearly every pair.  Both queries leave such members out
while they look for pairs, and count them exactly afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist
from colloquy.functions.ranking import check_n
from colloquy.operators.ranking_helpers import top_k_per
from colloquy.sources.forum import Forum

#: The most liked questions, which are kept as one bit each per user instead of being paired.
TOP_QUESTIONS = 6
#: Pairs of users that one task counts.
PAIRS_PER_TASK = 2_000_000


def liked_pairs(forum: Forum) -> DataFrame:
    """Distinct (question_id, user_id) likes between existing questions and non-null users."""
    likes = forum.raw("question_likes").where("question_id IS NOT NULL AND user_id IS NOT NULL").select(
        "question_id", "user_id"
    ).distinct()
    return likes.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")


def co_liked_questions(forum: Forum, min_common: int = 5) -> DataFrame:
    """Question pairs (a < b) liked by at least `min_common` >= 1 of the same users, with Jaccard.

    All users are ranked by how much they like, and each question puts its busiest
    `min_common` - 2 likers aside.  Of the users that two questions share, at most that many
    are aside for either: the order is the same for both, so those of one question include
    the other's.  A pair that qualifies therefore shares two of the remaining likers.  Only
    the few pairs that do are then checked for the likers put aside.
    """
    if min_common < 1:
        raise ValueError("min_common must be at least 1")
    aside = max(min_common - 2, 0)
    likes = liked_pairs(forum)
    busy = likes.groupBy("user_id").agg(F.count(F.lit(1)).alias("_likes"))
    order = Window.partitionBy("question_id").orderBy(F.desc("_likes"), "user_id")
    ranked = _persist(likes.join(busy, "user_id").select("question_id", "user_id", F.row_number().over(order).alias("_r")))
    questions = ranked.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_list(F.when(F.col("_r") <= aside, F.col("user_id"))).alias("_aside")
    ).where(F.col("_n") >= min_common)
    rest = ranked.where(F.col("_r") > aside)
    left, right = (rest.select("user_id", F.col("question_id").alias(q)) for q in ("question_a", "question_b"))
    pairs = left.join(right, "user_id").where("question_a < question_b").groupBy("question_a", "question_b").agg(
        F.count(F.lit(1)).alias("_common")
    ).where(F.col("_common") >= min_common - aside)
    for q in ("a", "b"):
        pairs = pairs.join(questions.select(F.col("question_id").alias(f"question_{q}"), F.col("_n").alias(f"_n{q}"), F.col("_aside").alias(f"_aside_{q}")), f"question_{q}")
    # Does b have the likers that a put aside, and a those that only b did?
    asked = lambda users, question: F.transform(users, lambda u: F.struct(F.col(question).alias("question_id"), u.alias("user_id")))
    checks = F.concat(asked(F.col("_aside_a"), "question_b"), asked(F.array_except("_aside_b", "_aside_a"), "question_a"))
    checked = pairs.select("question_a", "question_b", "_common", "_na", "_nb", F.explode_outer(checks).alias("_c")).select("*", "_c.*")
    checked = checked.join(ranked.select("question_id", "user_id", F.lit(1).alias("_more")), ["question_id", "user_id"], "left")
    common = checked.groupBy("question_a", "question_b", "_common", "_na", "_nb").agg(F.count("_more").alias("_more"))
    common = common.withColumn("common_users", F.col("_common") + F.col("_more")).where(F.col("common_users") >= min_common)
    return common.select("question_a", "question_b", "common_users", (F.col("common_users") / (F.col("_na") + F.col("_nb") - F.col("common_users"))).alias("jaccard"))


def similar_users(forum: Forum, k: int = 5) -> DataFrame:
    """For each user with likes, the k users whose liked questions overlap most (Jaccard),
    ties broken by the lower other user id.

    Users who share more than the TOP_QUESTIONS meet through the other questions.  Among those
    who share nothing else, only which top questions they like and how many questions in all
    decides.  The best k + 1 for every such kind of user then hold the best k for each user of
    the kind, who may be one of them.
    """
    check_n(k)
    likes = liked_pairs(forum).join(forum.ids("users").withColumnRenamed("id", "user_id"), "user_id", "left_semi")
    counted = likes.groupBy("question_id").agg(F.count(F.lit(1)).alias("_n")).orderBy(F.desc("_n"), "question_id")
    top = [r.question_id for r in counted.limit(TOP_QUESTIONS).collect()]
    pairs = counted.where(~F.col("question_id").isin(top)).agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0
    bit = F.lit(0)
    for i, question in enumerate(top):
        bit = F.when(F.col("question_id") == question, F.lit(1 << i)).otherwise(bit)
    users = likes.groupBy("user_id").agg(F.count(F.lit(1)).cast("int").alias("n"), F.sum(bit).cast("short").alias("top"))

    def similarity(rows: DataFrame, others: int | F.Column) -> DataFrame:
        """With `shared`: `others` and the top questions that both like; and its share of all they like."""
        shared = F.bit_count(F.col("top").bitwiseAND(F.col("other_top"))) + others
        rows = rows.withColumn("shared", shared.cast("long"))
        return rows.withColumn("similarity", F.col("shared") / (F.col("n") + F.col("other_n") - F.col("shared")))

    best = [F.desc("similarity"), F.asc("other_user_id")]
    found = ["user_id", "other_user_id", "similarity", "shared"]
    rest = likes.where(~F.col("question_id").isin(top)).join(users, "user_id")
    liked_by = rest.groupBy("question_id").agg(F.collect_list(F.struct("user_id", "n", "top")).alias("_u")).where(F.size("_u") > 1)
    # Three plain lists take a third of the space of a list of rows.
    liked_by = liked_by.select("question_id", F.col("_u.user_id").alias("_ids"), F.col("_u.n").alias("_ns"), F.col("_u.top").alias("_tops"))
    met = rest.join(liked_by, "question_id").drop("question_id").repartition(1 + pairs // PAIRS_PER_TASK, "user_id").select("*", F.posexplode("_ids").alias("_i", "other_user_id"))
    met = met.where("user_id <> other_user_id").select("user_id", "n", "top", "other_user_id", F.col("_ns")[F.col("_i")].alias("other_n"), F.col("_tops")[F.col("_i")].alias("other_top"))
    met = met.groupBy(*met.columns).agg(F.count(F.lit(1)).alias("_others"))
    near = top_k_per(similarity(met, F.col("_others")).select(found), "user_id", best, k).select(found)

    kinds = users.where("top > 0").select("n", "top").distinct()
    first = top_k_per(users.where("top > 0"), "top", [F.asc("n"), F.asc("user_id")], k + 1)
    first = first.select(F.col("user_id").alias("other_user_id"), F.col("n").alias("other_n"), F.col("top").alias("other_top"))
    ranked = similarity(kinds.crossJoin(F.broadcast(first)), F.lit(0)).where("shared > 0").withColumn("_kind", F.struct("n", "top"))
    ranked = top_k_per(ranked, "_kind", best, k + 1).groupBy("n", "top").agg(F.collect_list(F.struct(found[1:])).alias("_best"))
    popular = users.join(ranked, ["n", "top"]).select("user_id", F.inline("_best")).where("user_id <> other_user_id")

    both = near.unionByName(popular).groupBy("user_id", "other_user_id").agg(F.max(F.struct("similarity", "shared")).alias("_s"))
    return top_k_per(both.select("user_id", "other_user_id", "_s.*"), "user_id", best, k).select("user_id", "rank", "other_user_id", "similarity", "shared")


# --- Reference SQL (DuckDB). ---

CO_LIKED_QUESTIONS_SQL = """
WITH l AS (SELECT DISTINCT question_id, user_id FROM question_likes
           WHERE user_id IS NOT NULL AND question_id IN (SELECT id FROM questions)),
n AS (SELECT question_id, count(*) AS n FROM l GROUP BY question_id),
p AS (SELECT a.question_id AS question_a, b.question_id AS question_b, count(*) AS common_users
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.question_id < b.question_id
      GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT p.question_a, p.question_b, p.common_users,
       CAST(p.common_users AS DOUBLE) / (na.n + nb.n - p.common_users) AS jaccard
FROM p JOIN n na ON na.question_id = p.question_a JOIN n nb ON nb.question_id = p.question_b
"""

SIMILAR_USERS_SQL = """
WITH l AS (SELECT DISTINCT question_id, user_id FROM question_likes
           WHERE question_id IN (SELECT id FROM questions) AND user_id IN (SELECT id FROM users)),
n AS (SELECT user_id, count(*) AS n FROM l GROUP BY user_id),
p AS (SELECT a.user_id AS u, b.user_id AS v, count(*) AS shared
      FROM l a JOIN l b ON a.question_id = b.question_id AND a.user_id <> b.user_id GROUP BY 1, 2),
s AS (SELECT p.u, p.v, p.shared, CAST(p.shared AS DOUBLE) / (nu.n + nv.n - p.shared) AS similarity
      FROM p JOIN n nu ON nu.user_id = p.u JOIN n nv ON nv.user_id = p.v),
r AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY similarity DESC, v) AS rank FROM s)
SELECT u AS user_id, CAST(rank AS INTEGER) AS rank, v AS other_user_id, similarity, shared FROM r WHERE rank <= 5
"""

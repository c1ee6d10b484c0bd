"""Replies in reading order: each below the reply it answers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions import chains, forests
from colloquy.functions.numbering import running_total
from colloquy.sources.forum import Forum


def _placed_replies(forum: Forum) -> DataFrame:
    """(id, question_id, parent) of every reply to an existing question.  The parent is null
    unless it is another reply to the same question."""
    replies = forum.replies.select("id", "question_id", "parent_reply")
    replies = replies.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")
    above = replies.select(F.col("id").alias("parent_reply"), F.col("question_id").alias("_question"))
    same = (F.col("_question") == F.col("question_id")) & (F.col("parent_reply") != F.col("id"))
    return replies.join(above, "parent_reply", "left").select("id", "question_id", F.when(same, F.col("parent_reply")).alias("parent"))


def thread_pages(forum: Forum) -> DataFrame:
    """The position of every reply on its question's page, and its depth.

    Replies side by side go by id, and each is followed by everything below it.  So a reply
    stands one place after its parent, plus the sizes of the trees of earlier siblings; the
    sum of these steps up to the top is its position.  Where parents form a loop, the lowest
    id stands at the top.
    """
    nodes = chains._persist(_placed_replies(forum))
    sizes, looping = forests.subtree_sizes(nodes)
    stuck = looping.count()
    if stuck:
        # Whatever hangs on a loop is apart from all other trees, so only that is done again.
        loops = nodes.join(looping, "id", "left_semi")
        first = chains.loop_members(loops.select("id", F.col("parent").alias("next")), stuck).where("id = loop_min").select("id")
        top = first.withColumn("_top", F.lit(True))
        nodes = chains._persist(nodes.join(top, "id", "left").select(
            "id", "question_id", F.when(F.col("_top").isNull(), F.col("parent")).alias("parent")
        ))
        sizes = sizes.unionByName(forests.subtree_sizes(nodes.join(looping, "id", "left_semi"))[0])
    siblings = nodes.join(sizes, "id").select(
        "id", "question_id", "parent", "size",
        F.col("parent").isNull().alias("_top"), F.coalesce("parent", F.lit(0)).alias("_above"),
    )
    steps = running_total(siblings, ["question_id", "_top", "_above"], ["id"], "size", "_earlier")
    places = forests.path_sums(steps.select("id", "parent", (F.col("_earlier") + 1).alias("value")))
    return nodes.join(places, "id").select(
        "question_id", F.col("total").alias("position"), F.col("id").alias("reply_id"), F.col("steps").cast("int").alias("depth")
    )


# --- Reference SQL (DuckDB). ---

THREAD_PAGES_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, question_id, parent_reply FROM replies WHERE question_id IN (SELECT id FROM questions)),
n AS (SELECT r.id, r.question_id, p.id AS parent FROM r LEFT JOIN r p
        ON p.id = r.parent_reply AND p.question_id = r.question_id AND p.id <> r.id),
up AS (SELECT id, parent AS node, parent AS low, 1 AS steps FROM n WHERE parent IS NOT NULL
       UNION ALL
       SELECT up.id, n.parent, least(up.low, n.parent), steps + 1 FROM up JOIN n ON n.id = up.node
       WHERE n.parent IS NOT NULL AND up.node <> up.id AND steps < 1000),
loops AS (SELECT id FROM up WHERE node = id GROUP BY id HAVING min(low) = id),
t AS (SELECT id, question_id, CASE WHEN id NOT IN (SELECT id FROM loops) THEN parent END AS parent FROM n),
page AS (SELECT id, question_id, [id] AS path FROM t WHERE parent IS NULL
         UNION ALL SELECT t.id, t.question_id, list_append(page.path, t.id) FROM page JOIN t ON t.parent = page.id)
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY path) AS position, id AS reply_id,
       CAST(len(path) - 1 AS INTEGER) AS depth
FROM page
"""

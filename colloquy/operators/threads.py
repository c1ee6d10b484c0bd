"""Reply threads: where each reply's chain of parents ends, how deep it is, which
replies loop, every ancestor/descendant pair, and per-question thread shapes.

Replies point at their parent; a chain can cross questions, end at a missing reply,
or loop back on itself, and can be any length.  Chains are followed by pointer
doubling (a logarithmic number of join rounds), never by walking one reply at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions import chains
from colloquy.functions.keys import pick
from colloquy.sources.forum import Forum

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLE = chains.CYCLE


def _parent_links(forum: Forum) -> DataFrame:
    """(id, parent_reply, parent_exists) for every reply, one row per id."""
    replies = forum.replies.select("id", "parent_reply")
    ids = forum.ids("replies").select(F.col("id").alias("parent_reply"), F.lit(True).alias("parent_exists"))
    return replies.join(ids, "parent_reply", "left").select(
        "id", "parent_reply", F.coalesce("parent_exists", F.lit(False)).alias("parent_exists")
    )


def thread_ends(forum: Forum) -> DataFrame:
    """(id, status, root_id, depth) for every reply; see `reply_thread_roots`."""
    links = _parent_links(forum)
    nodes = links.select(
        "id",
        F.col("parent_reply").alias("next"),
        F.when(F.col("parent_reply").isNull(), F.lit(ROOTED))
        .when(~F.col("parent_exists"), F.lit(ORPHANED))
        .alias("stop"),
    )
    ends = chains.follow_chains(nodes)
    return ends.select(
        "id", F.col("end_label").alias("status"), F.col("end_id").alias("root_id"),
        F.col("steps").cast("int").alias("depth"),
    )


def reply_thread_roots(forum: Forum) -> DataFrame:
    """For every reply: the top of its thread and its depth, or the break or loop.

    'rooted': the chain reaches a top-level reply (root_id), depth steps away.
    'orphaned': the chain reaches a reply whose parent does not exist; root_id is
    that last existing reply.  'cycle': the chain loops; root_id and depth are null.
    root_question_id is the root's own question.
    """
    ends = thread_ends(forum)
    roots = forum.replies.select(F.col("id").alias("root_id"), F.col("question_id").alias("root_question_id"))
    return ends.join(roots, "root_id", "left").select("id", "status", "root_id", "depth", "root_question_id")


def reply_cycles(forum: Forum) -> DataFrame:
    """Replies on a loop of parent links, with the loop's smallest id and its length.

    Replies that only lead into a loop are not on it.  Only replies whose chain never
    ends take part in the doubling, so its cost follows the size of the looping part.
    """
    ends = thread_ends(forum).where(F.col("status") == CYCLE).select("id")
    succ = ends.join(forum.replies.select("id", F.col("parent_reply").alias("next")), "id", "inner")
    succ = chains._persist(succ)
    members = chains.loop_members(succ, succ.count())
    sizes = members.groupBy("loop_min").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return members.join(sizes, "loop_min", "inner").select(
        "id", F.col("loop_min").alias("cycle_id"), "cycle_length"
    )


def reply_descendants(forum: Forum, keys=None) -> DataFrame:
    """Every (ancestor, descendant) pair of existing replies with the fewest steps between.

    Breadth-first from each ancestor, one level per round: the frontier is joined with
    the parent-to-child edges.  Each reply has one parent, so the only way to reach a
    pair twice is to pass through the ancestor itself again, which happens only on a
    loop; paths are cut there, so every pair is produced exactly once at its shortest
    distance and a reply is never its own descendant.  `keys` limits the ancestors.
    """
    links = _parent_links(forum).where(F.col("parent_exists"))
    edges = chains._persist(links.select(F.col("parent_reply").alias("_via"), F.col("id").alias("_child")))
    start = pick(links, "parent_reply", keys).where(F.col("id") != F.col("parent_reply")).select(
        F.col("parent_reply").alias("ancestor_id"), F.col("id").alias("descendant_id"), F.lit(1).alias("distance")
    )
    frontier = chains._persist(start)
    levels = [frontier]
    while not frontier.isEmpty():
        step = frontier.join(edges, frontier["descendant_id"] == edges["_via"], "inner").where(
            F.col("_child") != F.col("ancestor_id")
        ).select("ancestor_id", F.col("_child").alias("descendant_id"), (F.col("distance") + 1).alias("distance"))
        frontier = chains._persist(step)
        levels.append(frontier)
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select("ancestor_id", "descendant_id", F.col("distance").cast("int").alias("distance"))


def thread_depth_stats(forum: Forum) -> DataFrame:
    """Per question named by a reply: replies, threads, deepest level and broken chains."""
    ends = thread_ends(forum)
    replies = forum.replies.where(F.col("question_id").isNotNull()).select(
        "id", F.col("question_id"), "parent_reply"
    )
    replies = replies.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")
    rows = replies.join(ends, "id", "inner")
    return rows.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("parent_reply").isNull(), 1)).alias("threads"),
        F.max(F.when(F.col("status").isin(ROOTED, ORPHANED), F.col("depth"))).cast("int").alias("max_depth"),
        F.count(F.when(F.col("status").isin(ORPHANED, CYCLE), 1)).alias("broken"),
    )


# --- Reference SQL (DuckDB), with recursive CTEs walking one step per iteration. ---

REPLY_THREAD_ROOTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, question_id, parent_reply FROM replies WHERE id IS NOT NULL),
walk(id, cur, depth, path) AS (
  SELECT id, id, 0, [id] FROM r
  UNION ALL
  SELECT w.id, p.id, w.depth + 1, list_append(w.path, p.id)
  FROM walk w JOIN r c ON c.id = w.cur JOIN r p ON p.id = c.parent_reply
  WHERE NOT list_contains(w.path, p.id)
),
last AS (SELECT id, arg_max(cur, depth) AS cur, max(depth) AS depth FROM walk GROUP BY id),
cls AS (
  SELECT l.id, l.cur, l.depth, c.parent_reply, c.question_id,
         (SELECT count(*) FROM r x WHERE x.id = c.parent_reply) > 0 AS parent_exists
  FROM last l JOIN r c ON c.id = l.cur
)
SELECT id,
       CASE WHEN parent_reply IS NULL THEN 'rooted' WHEN NOT parent_exists THEN 'orphaned' ELSE 'cycle' END AS status,
       CASE WHEN parent_reply IS NULL OR NOT parent_exists THEN cur END AS root_id,
       CAST(CASE WHEN parent_reply IS NULL OR NOT parent_exists THEN depth END AS INTEGER) AS depth,
       CASE WHEN parent_reply IS NULL OR NOT parent_exists THEN question_id END AS root_question_id
FROM cls
"""

REPLY_DESCENDANTS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_reply FROM replies WHERE id IS NOT NULL),
e AS (SELECT c.id AS child, c.parent_reply AS parent FROM r c JOIN r p ON p.id = c.parent_reply),
walk(descendant_id, ancestor_id, distance, path) AS (
  SELECT child, parent, 1, [child, parent] FROM e WHERE child <> parent
  UNION ALL
  SELECT w.descendant_id, e.parent, w.distance + 1, list_append(w.path, e.parent)
  FROM walk w JOIN e ON e.child = w.ancestor_id
  WHERE NOT list_contains(w.path, e.parent)
)
SELECT ancestor_id, descendant_id, CAST(min(distance) AS INTEGER) AS distance
FROM walk GROUP BY ancestor_id, descendant_id
"""

REPLY_CYCLES_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT id, parent_reply FROM replies WHERE id IS NOT NULL),
walk(start, cur, path) AS (
  SELECT id, id, [id] FROM r
  UNION ALL
  SELECT w.start, c.parent_reply, list_append(w.path, c.parent_reply)
  FROM walk w JOIN r c ON c.id = w.cur JOIN r p ON p.id = c.parent_reply
  WHERE (NOT list_contains(w.path, c.parent_reply) OR c.parent_reply = w.start)
    AND NOT (w.cur = w.start AND len(w.path) > 1)
),
on_cycle AS (SELECT DISTINCT start AS id, path FROM walk WHERE cur = start AND len(path) > 1)
SELECT id, list_min(path) AS cycle_id, CAST(len(path) - 1 AS INTEGER) AS cycle_length FROM on_cycle
"""

THREAD_DEPTH_STATS_SQL = f"""
WITH t AS ({REPLY_THREAD_ROOTS_SQL}),
r AS (SELECT DISTINCT id, question_id, parent_reply FROM replies
      WHERE id IS NOT NULL AND question_id IN (SELECT id FROM questions))
SELECT r.question_id, count(*) AS num_replies,
       count(*) FILTER (WHERE r.parent_reply IS NULL) AS threads,
       CAST(max(t.depth) FILTER (WHERE t.status IN ('rooted', 'orphaned')) AS INTEGER) AS max_depth,
       count(*) FILTER (WHERE t.status IN ('orphaned', 'cycle')) AS broken
FROM r JOIN t ON t.id = r.id GROUP BY r.question_id
"""

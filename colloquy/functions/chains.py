"""Iterative graph steps on DataFrames: following parent pointers to the end of their
chain, and connected components.

Both run as a short loop of joins driven from the Spark driver.  Each round's state
is checkpointed to the shared checkpoint folder, so the plan never grows with the
number of rounds and a lost executor only recomputes the current round.  The driver
sees one count per round, never rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.session import checkpoint_dir

CYCLE = "cycle"


def _persist(df: DataFrame) -> DataFrame:
    """Materialize `df` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def follow_chains(nodes: DataFrame) -> DataFrame:
    """Follow `next` pointers from every node to the end of its chain, by pointer doubling.

    `nodes` has one row per node: (id, next, stop).  A node with a non-null `stop`
    label ends its chain (its `next` is ignored); every other node's `next` must be
    the id of another row.  Returns (id, end_id, end_label, steps): the node where the
    chain ends, its label and the number of steps to it (0 for an end node itself).
    Nodes whose chain never ends (it runs into a loop) get end_id and steps null and
    end_label 'cycle'.

    Each round every unfinished node jumps to its current target's target, doubling
    the distance covered, so a chain of length L ends in about log2(L) rounds.  When a
    round finishes no node, every unfinished node is on or leads into a loop: any
    node still on a chain that ends would have the chain's node at distance
    2^k + 1 from the end finish in that round.
    """
    state = nodes.select(
        "id",
        F.when(F.col("stop").isNull(), F.col("next")).otherwise(F.col("id")).alias("target"),
        F.when(F.col("stop").isNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("steps"),
        F.col("stop").alias("label"),
    )
    state = _persist(state)
    finished_parts = [state.where(F.col("label").isNotNull())]
    active = state.where(F.col("label").isNull())
    lookup = state
    while not active.isEmpty():
        hop = lookup.select(
            F.col("id").alias("target"), F.col("target").alias("_t2"),
            F.col("steps").alias("_s2"), F.col("label").alias("_l2"),
        )
        jumped = _persist(active.join(hop, "target", "inner").select(
            "id", F.col("_t2").alias("target"), (F.col("steps") + F.col("_s2")).alias("steps"),
            F.col("_l2").alias("label"),
        ))
        done_now = jumped.where(F.col("label").isNotNull())
        active = jumped.where(F.col("label").isNull())
        if done_now.isEmpty():
            break
        finished_parts.append(done_now)
        lookup = _union(finished_parts).unionByName(active)
    finished = _union(finished_parts).select(
        "id", F.col("target").alias("end_id"), F.col("label").alias("end_label"), "steps"
    )
    looping = active.select(
        "id", F.lit(None).cast("long").alias("end_id"), F.lit(CYCLE).alias("end_label"),
        F.lit(None).cast("long").alias("steps"),
    )
    return finished.unionByName(looping)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loop_members(succ: DataFrame, size: int) -> DataFrame:
    """Nodes that lie on a loop, with the loop's smallest id, among `succ` (id, next).

    `succ` must be closed: every node's chain stays inside it and never ends (the
    nodes that `follow_chains` labels 'cycle'), and `size` is its row count.  After k
    rounds of doubling, each node knows the node 2^k steps ahead and the smallest id
    among the 2^k nodes from itself onwards.  Once 2^k >= size, the nodes 2^k steps
    ahead of anything are exactly the loop members, and a member's window covers its
    whole loop.  Returns (id, loop_min).
    """
    state = _persist(succ.select("id", F.col("next").alias("ahead"), F.col("id").alias("low")))
    reach = 1
    while reach < size:
        hop = state.select(F.col("id").alias("ahead"), F.col("ahead").alias("_a2"), F.col("low").alias("_l2"))
        state = _persist(state.join(hop, "ahead", "inner").select(
            "id", F.col("_a2").alias("ahead"), F.least("low", "_l2").alias("low")
        ))
        reach *= 2
    members = state.select(F.col("ahead").alias("id")).distinct()
    return members.join(state.select("id", F.col("low").alias("loop_min")), "id", "inner")


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (src, dst) long pairs.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected
    Components in MapReduce and Beyond" (SoCC 2014), until the edge set stops changing;
    every node then points at the smallest node of its component.  Each step is one
    aggregation and one join, with partial aggregation absorbing very high-degree nodes.
    Returns (node, component) for every node that appears in `edges`.
    """
    raw = _persist(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).where("u IS NOT NULL AND v IS NOT NULL"))
    e = raw.where(F.col("u") != F.col("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    nodes = raw.select(F.col("u").alias("n")).unionByName(raw.select(F.col("v").alias("n"))).distinct()
    e = _persist(e)
    while not _stable(e):
        e = _persist(_large_star(e))
        e = _persist(_small_star(e))
    parent = e.groupBy("u").agg(F.min("v").alias("m"))
    labelled = nodes.join(parent.withColumnRenamed("u", "n"), "n", "left").select(
        F.col("n").alias("node"), F.least(F.coalesce("m", "n"), "n").alias("component")
    )
    return labelled


def _neighbour_min(e: DataFrame) -> DataFrame:
    return e.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(e: DataFrame) -> DataFrame:
    """Connect every strictly larger neighbour of u to the smallest node of u's neighbourhood."""
    m = _neighbour_min(e)
    out = e.join(m, "u", "inner").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    out = out.where(F.col("u") != F.col("v"))
    return out.unionByName(out.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them.

    Each edge is handled by its larger end, so edges to larger neighbours are emitted by
    those neighbours."""
    low = e.where(F.col("v") <= F.col("u"))
    m = low.groupBy("u").agg(F.min("v").alias("m"))
    linked = low.join(m, "u", "inner").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    out = linked.unionByName(own).where(F.col("a") != F.col("b"))
    out = out.select(F.col("a").alias("u"), F.col("b").alias("v"))
    return out.unionByName(out.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _stable(e: DataFrame) -> bool:
    """True when every node is a star leaf or centre: a node with a smaller neighbour has
    exactly one, and that neighbour has no smaller neighbour.  One job."""
    smaller = e.where(F.col("v") < F.col("u"))
    leaves = smaller.groupBy("u").agg(F.count(F.lit(1)).alias("k"), F.min("v").alias("c"))
    centres_with_smaller = smaller.select(F.col("u").alias("c"), F.lit(True).alias("_has")).distinct()
    broken = leaves.join(centres_with_smaller, "c", "left").where((F.col("k") > 1) | F.col("_has").isNotNull())
    return broken.isEmpty()

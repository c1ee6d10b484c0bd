"""Sums over trees of any depth, in a number of rounds that grows with the logarithm of it.

A forest is a table of (id, parent); a null parent marks the top of a tree.  In every round
each node jumps to the parent of the node it last reached, so the distance covered doubles.
Rounds are checkpointed, and the Spark driver sees counts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist


def subtree_sizes(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(id, size) of the tree below every node, itself included, and the ids that run into a loop.

    After k rounds a node knows how many nodes lie less than 2^k steps below it.  A round in
    which no node reaches its top leaves only nodes that never will.
    """
    state = _persist(nodes.select("id", F.col("parent").alias("up"), F.lit(1).cast("long").alias("size")))
    left = state.where("up IS NOT NULL").count()
    while left:
        below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_below"))
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"))
        state = _persist(state.join(below, "id", "left").join(above, "up", "left").select(
            "id", F.col("_up").alias("up"), (F.col("size") + F.coalesce("_below", F.lit(0))).alias("size")
        ))
        before, left = left, state.where("up IS NOT NULL").count()
        if left == before:
            break
    return state.where("up IS NULL").select("id", "size"), state.where("up IS NOT NULL").select("id")


def path_sums(nodes: DataFrame) -> DataFrame:
    """(id, total, steps): the sum of `value` (id, parent, value) from every node to the top of
    its tree, and the number of steps to it.  There must be no loops."""
    state = _persist(nodes.select("id", F.col("parent").alias("up"), F.col("value").alias("total"), F.lit(0).alias("steps")))
    state = state.withColumn("steps", F.when(F.col("up").isNull(), 0).otherwise(1))
    while not state.where("up IS NOT NULL").isEmpty():
        above = state.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("steps").alias("_steps"))
        state = _persist(state.join(above, "up", "left").select(
            "id", F.col("_up").alias("up"),
            (F.col("total") + F.coalesce("_total", F.lit(0))).alias("total"),
            (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"),
        ))
    return state.select("id", "total", "steps")

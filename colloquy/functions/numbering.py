"""Consecutive numbering of rows in a given order, without moving all rows to one task.

A global `row_number()` window sends every row to a single partition, and
`monotonically_increasing_id()` leaves gaps that depend on the partitioning.  Instead
the rows are range-partitioned on the order columns, the partition assignment is
checkpointed (so the sampled boundaries stay fixed if a task is retried), each
partition's size is counted, and a row's number is the running total of the earlier
partitions plus its position inside its own partition.  Only one row per partition
(the sizes) is ever gathered in one place, and it is broadcast with a proven bound:
the number of partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist

_PART = "_range_part"


def number_rows(df: DataFrame, order: list[str], name: str = "row_number", start: Column | int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add `name` = start + 1, start + 2, ... following `order` (which must be unique per row).

    The result does not depend on how `df` is split into files or partitions.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).withColumn(_PART, F.spark_partition_id())
    ranged = _persist(ranged)
    sizes = ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(_PART).orderBy(*order)
    numbered = ranged.withColumn("_pos", F.row_number().over(within))
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = numbered.join(F.broadcast(offsets), _PART, "inner").withColumn(
        name, (start_col + F.col("_offset") + F.col("_pos")).cast("long")
    )
    return out.drop(_PART, "_offset", "_pos")


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the group that come earlier in `order`.

    A group may hold any share of the rows: it is spread over range partitions, and only
    its first rows in a partition need what earlier partitions hold.  That is one row per
    partition, which is broadcast.  Group columns must not be null.
    """
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _persist(df.repartitionByRange(n_parts, *group, *order).withColumn(_PART, F.spark_partition_id()))
    key = F.struct(*group)
    ends = ranged.groupBy(_PART).agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    sums = ranged.groupBy(_PART, *group).agg(F.sum(value).alias("_sum"))
    shared = sums.join(F.broadcast(ends), _PART).where((key == F.col("_first")) | (key == F.col("_last")))
    earlier = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = shared.withColumn("_carried", F.sum("_sum").over(earlier)).where(key == F.col("_first"))
    within = Window.partitionBy(_PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    out = ranged.withColumn("_within", F.sum(value).over(within))
    out = out.join(F.broadcast(carried.select(_PART, *group, "_carried")), [_PART, *group], "left")
    total = F.coalesce("_within", F.lit(0)) + F.coalesce("_carried", F.lit(0))
    return out.withColumn(name, total).drop(_PART, "_within", "_carried")

"""Hourly counts of likes, follows and replies, kept current while their times stream in.

The three tables share one stream and one state: the ids seen so far, each counted once, and
the counts of every hour.  A late row changes the count of its own hour, however long ago that
was published.  Each micro-batch publishes a new version of the whole hourly table, which has
one row per hour, under a number that follows from the micro-batch.  A restart repeats a
micro-batch under the same number, so no row is lost or counted twice.

The state of ids grows with the tables; use the RocksDB state store for large streams.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colloquy.operators.trends import ACTIVITY
from colloquy.sources import files, store
from colloquy.streaming.counts import table_stream

TABLE = "hourly_activity"
HOURLY = "hour timestamp, likes long, follows long, replies long"


def start_hourly_activity(spark: SparkSession, source: str, root: str, checkpoint: str, files_per_trigger: int | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Stream the time tables landing in `source` into the hourly table under `root`."""
    streams = [
        table_stream(spark, source, times, files_per_trigger=files_per_trigger).where("created_at IS NOT NULL")
        .select(F.lit(kind).alias("kind"), "id", "created_at")
        for kind, (_, times) in ACTIVITY.items()
    ]
    seconds = F.unix_seconds("created_at")
    hour = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
    once = reduce(DataFrame.unionByName, streams).dropDuplicates(["kind", "id"])
    counts = once.groupBy(hour.alias("hour")).agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in ACTIVITY])

    def publish(changed: DataFrame, epoch: int) -> None:
        """Version epoch + 1 is the version before it with the changed hours replaced.

        The hours are few and go into one file, but only after an exchange, which leaves the
        state they come from to all tasks.  They are kept, so that the state is updated once.
        """
        spark, changed = changed.sparkSession, changed.repartition(1).persist()
        earlier = [n for n in store.versions(spark, root, TABLE) if n <= epoch]
        path = lambda n: files.join(store.table_dir(root, TABLE), f"v={n}")
        hours = changed
        if earlier:
            kept = spark.read.schema(HOURLY).parquet(path(earlier[-1])).join(changed.select("hour"), "hour", "left_anti")
            hours = kept.unionByName(changed)
        hours.repartition(1).write.mode("overwrite").parquet(path(epoch + 1))
        changed.unpersist()

    return (
        counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(**(trigger or {"availableNow": True})).start()
    )


def run_hourly_activity(spark: SparkSession, source: str, work: str) -> DataFrame:
    """Run the stream over everything available at `source`, then return the hourly table."""
    root = files.join(work, "published")
    start_hourly_activity(spark, source, root, files.join(work, "checkpoint")).awaitTermination()
    if not store.versions(spark, root, TABLE):
        return spark.createDataFrame([], HOURLY)
    return store.read_side(spark, root, TABLE)


# --- Reference SQL (DuckDB): the hourly counts once everything has arrived. ---

STREAM_HOURLY_ACTIVITY_SQL = "SELECT hour, " + ", ".join(
    f"count(*) FILTER (kind = '{kind}') AS {kind}" for kind in ACTIVITY
) + " FROM (" + " UNION ALL ".join(
    f"SELECT DISTINCT '{kind}' AS kind, id, date_trunc('hour', created_at) AS hour FROM {times} WHERE created_at IS NOT NULL"
    for kind, (_, times) in ACTIVITY.items()
) + ") GROUP BY hour"

"""User saves applied as they stream in, one complete batch after another.

Change rows land in a folder as files.  Every micro-batch first stages its rows in a
folder named after the micro-batch id (overwritten if the batch is replayed, so each
row is staged once).  A delivery batch counts as complete once rows of a later batch have
arrived, or when the stream is drained.  Complete batches are applied in increasing
batch_id with the same rules as the batch job, and through the same log
(`colloquy.plans.publish`), so a restart applies each of them once.  If more rows of an
applied batch arrive after all, or a batch arrives after a later one, all batches are
applied anew to the table as it was before the stream, so files may come in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from colloquy.plans.publish import apply_saves, replay_saves
from colloquy.sources import files, store
from colloquy.sources.forum import Forum
from colloquy.streaming.counts import table_stream


def apply_complete_batches(spark: SparkSession, root: str, staged: DataFrame, drained: bool) -> None:
    """Apply the staged batches that are complete and not yet applied; publish the result."""
    if not drained:
        newest = staged.agg(F.max("batch_id")).first()[0]
        if newest is None:
            return
        staged = staged.where(F.col("batch_id") < newest)
    forum = Forum.load(spark, root).replace(user_changes=staged)
    if replay_saves(forum, root, "user_changes") is None:
        apply_saves(forum, root, "user_changes")


def start_user_saves(spark: SparkSession, source: str, root: str, checkpoint: str,
                     trigger: dict | None = None):
    """Stream user saves from `source` into the users table under `root`."""
    saves = table_stream(spark, source, "user_changes")
    staging = files.join(root, "_staged_user_changes")

    def each_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(files.join(staging, f"epoch={epoch_id}"))
        staged = spark.read.schema(saves.schema).parquet(staging).select(*saves.schema.names)
        apply_complete_batches(spark, root, staged, drained=False)

    return (
        saves.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(each_batch)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def drain(spark: SparkSession, root: str, schema) -> None:
    """Apply every staged batch, the last one included (call once the source is complete)."""
    staging = files.join(root, "_staged_user_changes")
    if files.exists(spark, staging):
        staged = spark.read.schema(schema).parquet(staging).select(*schema.names)
        apply_complete_batches(spark, root, staged, drained=True)


def run_user_saves(spark: SparkSession, users_root: str, source: str, work: str) -> DataFrame:
    """Copy the users table from `users_root` into a store at `work`, stream every save
    available at `source` into it, and return the final users table."""
    root = files.join(work, "forum")
    if not store.versions(spark, root, "users"):
        store.publish(Forum.load(spark, users_root).users, root, "users")
    query = start_user_saves(spark, source, root, files.join(work, "checkpoint"))
    query.awaitTermination()
    drain(spark, root, table_stream(spark, source, "user_changes").schema)
    return Forum.load(spark, root).users

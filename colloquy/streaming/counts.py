"""Per-question like and follow counts kept current while link rows stream in.

Rows may arrive in any order and more than once.  Each stream removes repeats with
Spark's streaming de-duplication (its state remembers every id seen, checkpointed with
the stream's offsets) and counts per question with a streaming aggregation in update
mode.  Every micro-batch's changed counts are written by `foreachBatch` to a folder
named after the micro-batch id, overwriting it if the batch is replayed after a
restart, so each update lands exactly once.  Reading the counts table takes, per
question, the value from the newest micro-batch.

For very large state, run these with the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colloquy import schema as S
from colloquy.sources import files, store

LINK_COUNT = {"question_likes": "num_likes", "question_follows": "num_follows"}
LINK_USERS = {"question_likes": "likers", "question_follows": "followers"}
#: Size of the files that one micro-batch reads, unless it is bounded by their number.  Each one
#: copies the state of all rows before it, so many small ones spend most of their time on that.
BYTES_PER_TRIGGER = 512 * 2**20


def table_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                 files_per_trigger: int | None = None) -> DataFrame:
    """Rows of `table` read as a stream from the parquet files landing in `folder`.

    Every micro-batch has a fixed cost, so it takes as many files as make up BYTES_PER_TRIGGER:
    a table that arrives in many small files needs no more of them than one in a few large files.
    `files_per_trigger` bounds their number instead.

    A table stored as a folder of files, or as published versions, is read from that folder.
    Otherwise `pattern` picks the table's files when the folder holds other files too
    (default: `<table>*.parquet`).
    """
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    reader = spark.readStream.schema(S.ALL_SCHEMAS[table]).option(*limit)
    stored = None if pattern else store.newest_path(spark, folder, table)
    if stored and files.is_dir(spark, stored):
        return reader.parquet(stored)
    return reader.option("pathGlobFilter", pattern or f"{table}*.parquet").parquet(folder)


def _epoch_writer(out: str, name: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.withColumn("_epoch", F.lit(epoch_id).cast("long")).write.mode("overwrite").parquet(
            files.join(out, name, f"epoch={epoch_id}")
        )
    return write


def start_link_counts(spark: SparkSession, source: str, table: str, out: str, checkpoint: str,
                      files_per_trigger: int | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Start the two streams that keep `table`'s per-question counts under `out`.

    `source` is the folder the table's files land in.

    One counts distinct link ids with a non-null user; the other distinct non-null users.
    A question whose rows all lack a user counts 0.  `checkpoint` holds both streams' progress, so a restart neither loses nor repeats rows.
    """
    rows = table_stream(spark, source, table, files_per_trigger=files_per_trigger)
    counted = rows.where("question_id IS NOT NULL")
    links = counted.dropDuplicates(["id"]).groupBy("question_id").agg(F.count("user_id").alias("n"))
    users = counted.dropDuplicates(["question_id", "user_id"]).groupBy("question_id").agg(F.count("user_id").alias("n"))
    trigger = trigger or {"availableNow": True}
    started = []
    for name, df in ((LINK_COUNT[table], links), (LINK_USERS[table], users)):
        q = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", files.join(checkpoint, name))
            .foreachBatch(_epoch_writer(out, name))
            .trigger(**trigger)
            .start()
        )
        started.append(q)
    return started


def current_counts(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The latest value per question of a counts table written by the streams."""
    path = files.join(out, name)
    if not files.exists(spark, path):
        return spark.createDataFrame([], f"question_id long, {name} long")
    updates = spark.read.parquet(path)
    latest = updates.groupBy("question_id").agg(F.max_by("n", "_epoch").alias(name))
    return latest


def link_counts_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """(question_id, count, distinct users) from the two counts tables of `table`."""
    n, u = LINK_COUNT[table], LINK_USERS[table]
    return current_counts(spark, out, n).join(current_counts(spark, out, u), "question_id", "full").fillna(0).select(
        "question_id", n, u
    )


def run_link_counts(spark: SparkSession, source: str, table: str, work: str) -> DataFrame:
    """Run the count streams over everything available at `source`, then return the counts."""
    out, checkpoint = files.join(work, "counts"), files.join(work, "checkpoints")
    for q in start_link_counts(spark, source, table, out, checkpoint):
        q.awaitTermination()
    return link_counts_table(spark, out, table)


# --- Reference SQL (DuckDB): the final counts once the whole table has arrived. ---

STREAM_LIKE_COUNTS_SQL = """
SELECT question_id, count(DISTINCT id) FILTER (WHERE user_id IS NOT NULL) AS num_likes, count(DISTINCT user_id) AS likers
FROM question_likes WHERE question_id IS NOT NULL GROUP BY question_id
"""

STREAM_FOLLOW_COUNTS_SQL = """
SELECT question_id, count(DISTINCT id) FILTER (WHERE user_id IS NOT NULL) AS num_follows, count(DISTINCT user_id) AS followers
FROM question_follows WHERE question_id IS NOT NULL GROUP BY question_id
"""

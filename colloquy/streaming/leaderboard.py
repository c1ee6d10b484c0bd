"""The ten most liked questions, republished after every micro-batch of likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from colloquy.functions.ranking import top_n
from colloquy.sources import files
from colloquy.streaming.counts import _epoch_writer, current_counts, table_stream


def _leaders(questions: DataFrame, counts: DataFrame, n: int) -> DataFrame:
    """The top n; titles are joined for these only, not for every question."""
    known = counts.select(F.col("question_id").alias("id"), "num_likes").join(questions.select("id"), "id", "left_semi")
    top = top_n(known, n, [F.col("num_likes").desc(), F.col("id").asc()])
    titled = questions.select("id", "title").join(F.broadcast(top), "id")
    return titled.select("rank", "id", "title", "num_likes").repartition(1).sortWithinPartitions("rank")


def start_most_liked(spark: SparkSession, source: str, questions: DataFrame, out: str, checkpoint: str,
                     n: int = 10, trigger: dict | None = None) -> StreamingQuery:
    """Stream likes from `source`, keep per-question counts and publish the top n.

    `questions` is a fixed table (one row per id).  After each micro-batch the changed
    counts are written under `out/num_likes/epoch=<id>` and the current top n, over
    existing questions only, under `out/top/epoch=<id>`; both writes overwrite their
    folder, so a batch replayed after a restart lands once.  Progress and the
    de-duplication state live in `checkpoint`.
    """
    likes = table_stream(spark, source, "question_likes").where("question_id IS NOT NULL")
    counts = likes.dropDuplicates(["id"]).groupBy("question_id").agg(F.count("user_id").alias("n"))
    write_counts = _epoch_writer(out, "num_likes")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        write_counts(batch, epoch_id)
        top = _leaders(questions, current_counts(batch.sparkSession, out, "num_likes"), n)
        top.write.mode("overwrite").parquet(files.join(out, "top", f"epoch={epoch_id}"))

    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def current_leaders(spark: SparkSession, out: str) -> DataFrame:
    """The most recently published top list."""
    path = files.join(out, "top")
    epochs = [int(name.split("=", 1)[1]) for name in files.list_names(spark, path) if name.startswith("epoch=")]
    if not epochs:
        return spark.createDataFrame([], "rank int, id long, title string, num_likes long")
    return spark.read.parquet(files.join(path, f"epoch={max(epochs)}")).select("rank", "id", "title", "num_likes")


def run_most_liked(spark: SparkSession, source: str, questions: DataFrame, work: str, n: int = 10) -> DataFrame:
    """Stream everything available at `source` and return the final top n."""
    out = files.join(work, "out")
    start_most_liked(spark, source, questions, out, files.join(work, "checkpoint"), n).awaitTermination()
    return current_leaders(spark, out)


# --- Reference SQL (DuckDB): the final top ten once every like has arrived. ---

STREAM_MOST_LIKED_SQL = """
WITH c AS (
  SELECT q.id, q.title, count(DISTINCT l.id) FILTER (WHERE l.user_id IS NOT NULL) AS num_likes
  FROM (SELECT DISTINCT id, title FROM questions WHERE id IS NOT NULL) q
  JOIN question_likes l ON l.question_id = q.id
  GROUP BY q.id, q.title
)
SELECT CAST(row_number() OVER (ORDER BY num_likes DESC, id) AS INTEGER) AS rank, id, title, num_likes
FROM c ORDER BY num_likes DESC, id LIMIT 10
"""

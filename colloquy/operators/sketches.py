"""Approximate answers in bounded memory: distinct counts, heavy hitters, quantiles.

* Distinct counts use HyperLogLog sketches (Spark's built-in DataSketches HLL
  functions).  Sketches are mergeable, so the per-source sketches are unioned for the
  overall count without a second scan, and small sets are kept exactly as a list of
  hash coupons until they grow.
* The most liked questions use Misra-Gries summaries: every partition keeps at most
  `capacity` counters, and the summaries are merged by adding them.  Each estimate
  undercounts by at most N / (capacity + 1), N being the number of like rows.
* Quantiles use Spark's percentile_approx (Greenwald-Khanna summaries).
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from colloquy.functions.ranking import top_n
from colloquy.operators.engagement import link_rows, num_likes
from colloquy.sources.forum import Forum

# log2 of the number of HLL buckets: relative standard error about 0.84 / sqrt(2^k).
LIKERS_LG_K = 14
USERS_LG_K = 16


def approx_distinct_likers(forum: Forum, lg_k: int = LIKERS_LG_K) -> DataFrame:
    """Estimated distinct likers of every existing question with a non-null liker.

    One HLL sketch per question, built with partial aggregation, so a question liked
    by a tenth of all rows costs one small sketch per partition.  Copies of a like row
    do not need removing first: a sketch ignores repeats.
    """
    likes = forum.raw("question_likes").where("question_id IS NOT NULL AND user_id IS NOT NULL")
    likes = likes.join(forum.ids("questions").withColumnRenamed("id", "question_id"), "question_id", "left_semi")
    sketches = likes.groupBy("question_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
    return sketches.select("question_id", F.hll_sketch_estimate("_s").alias("est_likers"))


ENGAGEMENT_SOURCES = ("questions", "replies", "question_likes", "question_follows")


def approx_engaged_users(forum: Forum, lg_k: int = USERS_LG_K) -> DataFrame:
    """Estimated distinct user ids that asked, answered, liked or followed, per source and overall."""
    per_source = [
        forum.raw(t).where("user_id IS NOT NULL").agg(F.hll_sketch_agg("user_id", lg_k).alias("_s"))
        .select(F.lit(t).alias("source"), "_s")
        for t in ENGAGEMENT_SOURCES
    ]
    sketches = reduce(lambda a, b: a.unionByName(b), per_source)
    overall = sketches.agg(F.hll_union_agg("_s").alias("_s")).select(F.lit("all").alias("source"), "_s")
    return sketches.unionByName(overall).select("source", F.hll_sketch_estimate("_s").alias("est_users"))


QUANTILES = (0.5, 0.9, 0.99, 0.999)


def approx_like_quantiles(forum: Forum, accuracy: int = 10_000) -> DataFrame:
    """Estimated quantiles of likes per question (zeros included); rank error about 1/accuracy."""
    counts = num_likes(forum)
    summary = counts.agg(F.percentile_approx("num_likes", list(QUANTILES), accuracy).alias("_v"))
    ps = F.array(*[F.lit(p) for p in QUANTILES])
    zipped = summary.select(F.explode(F.arrays_zip(ps.alias("p"), F.col("_v").alias("v"))).alias("_z"))
    return zipped.select(F.col("_z.p").cast("double").alias("p"), F.col("_z.v").cast("long").alias("est_value"))


_SUMMARY = T.StructType([T.StructField("question_id", T.LongType()), T.StructField("count", T.LongType())])


def _misra_gries(capacity: int):
    def summarize(batches):
        counters = pd.Series(dtype="int64")
        for pdf in batches:
            counters = counters.add(pdf["question_id"].value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        yield pd.DataFrame({"question_id": counters.index.astype("int64"), "count": counters.values.astype("int64")})

    return summarize


def approx_most_liked(forum: Forum, k: int = 10, capacity: int = 2047) -> DataFrame:
    """The k questions with the most like rows, estimated with Misra-Gries summaries.

    Like rows are first reduced to one per id (a shuffle on the id, which no question
    can skew); each partition then keeps at most `capacity` counters.  Estimates are
    never above the exact count and at most N / (capacity + 1) below it.
    """
    likes = link_rows(forum, "question_likes").where("user_id IS NOT NULL").select("question_id")
    summaries = likes.mapInPandas(_misra_gries(capacity), _SUMMARY)
    merged = summaries.groupBy("question_id").agg(F.sum("count").cast("long").alias("est_likes"))
    return top_n(merged, k, [F.col("est_likes").desc(), F.col("question_id").asc()])

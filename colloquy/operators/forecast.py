"""Which users will be back within a week, learned from who came back the week before."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from colloquy.functions.chains import _persist
from colloquy.operators.trends import dated_activity
from colloquy.sources.forum import Forum

DAY = 86_400_000_000  # microseconds
WEEK = 7 * DAY
#: Days before the cutoff over which recent actions are counted.
RECENT = (7, 28)
RESULT = "user_id long, chance double, returned boolean"


def _habits(acts: DataFrame, cutoff: int, end: int) -> DataFrame:
    """What users did before `cutoff`, on a logarithmic scale, and whether they act from then to `end`, both included."""
    before = F.col("at") < cutoff
    since = lambda at: F.log1p((F.lit(cutoff) - at) / DAY)
    habits = acts.groupBy("user_id").agg(
        F.log1p(F.count_if(before)).alias("actions"),
        since(F.max(F.when(before, F.col("at")))).alias("last"),
        since(F.min(F.when(before, F.col("at")))).alias("first"),
        *[F.log1p(F.count_if(before & (F.col("at") >= cutoff - days * DAY))).alias(f"recent_{days}") for days in RECENT],
        F.max(F.col("at").between(cutoff, end)).alias("returned"),
    ).where("actions > 0")
    names = [c for c in habits.columns if c not in ("user_id", "returned")]
    return VectorAssembler(inputCols=names, outputCol="features").transform(habits).select("user_id", "features", "returned")


def return_forecast(forum: Forum, cutoff: datetime | None = None) -> DataFrame:
    """For every user active before `cutoff`, the chance that they act again within seven days.

    A logistic regression learns from the week that ends just before the cutoff, so later
    actions never change a chance.  `returned` tells what happened, and is null while the week is not over.
    The cutoff is seven days before the latest action by default.  Without anybody
    to learn from, every chance is one half.
    """
    users = forum.ids("users").withColumnRenamed("id", "user_id")
    acts = dated_activity(forum).select("user_id", F.unix_micros("created_at").alias("at"))
    acts = _persist(acts.join(users, "user_id", "left_semi"))
    latest = acts.agg(F.max("at")).first()[0]
    if latest is None:
        return forum.spark.createDataFrame([], RESULT)
    at = latest - WEEK if cutoff is None else round(cutoff.timestamp() * 1_000_000)
    known = _persist(_habits(acts, at - WEEK, at - 1).withColumn("label", F.col("returned").cast("double")))
    chance = F.lit(0.5)
    asked = _habits(acts, at, at + WEEK)
    if not known.isEmpty():
        asked = LogisticRegression(regParam=0.001).fit(known).transform(asked)
        chance = vector_to_array("probability")[1]
    over = F.lit(latest >= at + WEEK)
    return asked.select("user_id", chance.alias("chance"), F.when(over, F.col("returned")).alias("returned"))

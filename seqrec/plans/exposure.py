"""Evaluation on videos that were shown at random, which is free of the bias of what a recommender chose to show."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.functions.vectors import dot
from seqrec.operators.metrics import grouped_auc
from seqrec.plans.common import VECTOR_DIM, catalogue
from seqrec.sources.tables import read_table

#: Log segment of the random exposures; the others hold regular views.
RANDOM_SEGMENT = 3
#: Evaluated actions and their flags.
TASKS = {"click": "is_click", "like": "is_like", "long_view": "long_view"}
HOUR_MS = 3_600_000


def exposure_scores(engagements: DataFrame, vectors: DataFrame, dim: int = VECTOR_DIM) -> DataFrame:
    """Score each random exposure by the mean vector of all the user's regular views before it.

    Returns (user_id, score, one column for each flag).  Exposures of videos without a vector, and those with no
    earlier view that has one, are left out.  Only hours with an exposure are looked at view by view.  All views since the
    hour of an exposure before are summed up first, so that a user with very many views is spread over tasks.
    """
    rows = engagements.distinct().select("user_id", "video_id", "time_ms", (F.col("segment") == RANDOM_SEGMENT).alias("shown"), *TASKS.values())
    rows = rows.withColumn("hour", F.floor(F.col("time_ms") / HOUR_MS))
    later = Window.partitionBy("user_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("shown").alias("exposed"))
    hours = hours.withColumn("next_exposed", F.min(F.when(F.col("exposed"), F.col("hour"))).over(later)).where("exposed OR next_exposed IS NOT NULL")
    rows = rows.join(hours, ["user_id", "hour"]).join(vectors.withColumnRenamed("item_id", "video_id"), "video_id")
    viewed = [F.when(~F.col("shown"), F.col("vec")[i].cast("double")) for i in range(dim)]

    since = rows.where("NOT shown AND next_exposed IS NOT NULL").groupBy("user_id", F.col("next_exposed").alias("hour"))
    since = since.agg(F.count("*").alias("n"), *[F.sum(v).alias(f"v{i}") for i, v in enumerate(viewed)])
    exposed = hours.where("exposed").select("user_id", "hour").join(since, ["user_id", "hour"], "left")
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    before = exposed.select("user_id", "hour", F.sum("n").over(earlier).alias("n_before"), F.array(*[F.sum(f"v{i}").over(earlier) for i in range(dim)]).alias("before"))

    within = Window.partitionBy("user_id", "hour").orderBy("time_ms").rangeBetween(Window.unboundedPreceding, -1)
    n_inside = F.sum(F.when(F.col("shown"), 0).otherwise(1)).over(within).alias("n_inside")
    inside = F.array(*[F.sum(v).over(within) for v in viewed]).alias("inside")
    exposures = rows.where("exposed").select("user_id", "hour", "vec", "shown", *TASKS.values(), n_inside, inside).where("shown")

    def known(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    scored = exposures.join(before, ["user_id", "hour"]).withColumn("n", known("n_before") + known("n_inside")).where("n > 0")
    score = F.round((dot(F.col("before"), F.col("vec")) + dot(F.col("inside"), F.col("vec"))) / F.col("n"), 6)
    return scored.select("user_id", score.alias("score"), *TASKS.values())


def random_exposure_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per action: scored random exposures, positives, users with both outcomes, and their mean AUC."""
    scores = exposure_scores(read_table(spark, data_dir, "engagements"), catalogue(spark, data_dir))
    outcomes = F.array(*[F.struct(F.lit(t).alias("task"), (F.coalesce(F.col(flag), F.lit(0)) != 0).cast("double").alias("label")) for t, flag in TASKS.items()])
    rows = scores.select("user_id", "score", F.explode(outcomes).alias("o")).select("user_id", "score", "o.*")
    per_user = rows.groupBy("task", "user_id").agg(F.count("*").alias("n"), F.sum("label").cast("long").alias("p"))
    both = F.count_if((F.col("p") > 0) & (F.col("p") < F.col("n")))
    counts = per_user.groupBy("task").agg(F.sum("n").alias("exposures"), F.sum("p").alias("positives"), both.alias("users"))
    tasks = spark.createDataFrame([(t,) for t in TASKS], "task string")
    out = tasks.join(counts, "task", "left").join(grouped_auc(rows, ["task"], request="user_id", pred="score"), "task", "left")
    return out.select("task", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("exposures", "positives", "users")], "gauc")

"""Publishing recommendation lists: one list per user, kept current over successive runs.

Each run writes a whole new version of the published table.  It starts from the version before it, replaces the lists of
the users that it answers and keeps everyone else's.  A finished run is never written again, so repeating it changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.config import work_path
from seqrec.plans.common import catalogue
from seqrec.plans.serving import recommend
from seqrec.sources.requests import parse_requests
from seqrec.sources.tables import read_table
from seqrec.sources.versions import finished_versions, next_number, read_version_before, write_version

SAMPLE_LISTS = 3
PUBLISHED_SCHEMA = "user_id long, item_ids array<long>, request_id long, published_on date"


def latest_lists(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """One list per user, (user_id, item_ids, request_id): that of the request received last, then of the larger id."""
    dated = answers.join(requests.select("request_id", "received_at"), "request_id")
    newest = F.max_by(F.struct("item_ids", "request_id"), F.struct("received_at", "request_id"))
    return dated.groupBy("user_id").agg(newest.alias("r")).select("user_id", "r.*")


def publish_lists(lists: DataFrame, table: str, run: str) -> DataFrame:
    """Version ``run`` of the table: the version before it, with the lists of these users replaced or added."""
    previous = read_version_before(lists.sparkSession, table, run)
    if previous is not None:
        kept = previous.join(lists.select("user_id"), "user_id", "left_anti")
        lists = kept.unionByName(lists)
    return write_version(lists, table, run)


def summarize_lists(lists: DataFrame, *by: str) -> DataFrame:
    """Users, mean list length to one decimal, and the lists of the first three users by id, in total or per group."""
    first = F.row_number().over(Window.partitionBy(*(by or [F.lit(0)])).orderBy("user_id"))
    samples = lists.select(*by, "user_id", "item_ids", first.alias("n")).where(F.col("n") <= SAMPLE_LISTS)
    samples = samples.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("user_id", "item_ids"))).alias("samples"))
    totals = lists.groupBy(*by).agg(F.count("*").alias("users"), F.round(F.avg(F.size("item_ids")), 1).alias("mean_list_length"))
    # Without groups both sides are a single row.
    return totals.join(samples, list(by)) if by else totals.join(samples, F.lit(True))


def _answer(requests: DataFrame, snapshots: DataFrame, items: DataFrame, output: str, run: str) -> tuple[DataFrame, DataFrame]:
    """Set invalid requests aside with a reason, answer the others and write both; (answers, latest list per user)."""
    parsed = parse_requests(requests)
    bad = parsed.where("reason is not null").select("request_id", "received_at", "body", "reason")
    write_version(bad, f"{output}/quarantine", run)
    valid = parsed.where("reason is null")
    answers = write_version(recommend(valid, snapshots, items), f"{output}/answers", run)
    return answers, latest_lists(answers, valid)


def batch_recommendation_run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Answer the JSON requests with each user's top unseen items and return one row per valid request.

    Under ``output``, each run adds a version to ``answers``, to ``quarantine`` (invalid requests with a reason), to
    ``published`` (one list per user; users that this run doesn't answer keep theirs) and to ``summary``.
    """
    out = output or work_path(spark, "recommendations")
    run = next_number(spark, f"{out}/summary")
    answers, lists = _answer(read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "user_snapshots"), catalogue(spark, data_dir), out, run)
    published = publish_lists(lists, f"{out}/published", run)
    write_version(summarize_lists(published), f"{out}/summary", run)
    return answers


def publish_day(requests: DataFrame, snapshots: DataFrame, items: DataFrame, day: str, output: str) -> DataFrame:
    """The run of one UTC day (``yyyy-mm-dd``): answer its requests, publish the lists, and summarize them."""
    _, lists = _answer(requests, snapshots, items, output, day)
    lists = lists.withColumn("published_on", F.lit(day).cast("date"))
    published = publish_lists(lists, f"{output}/published", day)
    write_version(summarize_lists(published.where(F.col("published_on") == F.lit(day).cast("date"))), f"{output}/summary", day)
    return published


def publish_days(requests: DataFrame, snapshots: DataFrame, items: DataFrame, output: str) -> DataFrame:
    """One run per UTC day on which requests were received, in order; returns the table after the last.

    Days that are published already are not run again.
    """
    spark = requests.sparkSession
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / F.lit(86_400_000_000)).cast("int")).cast("string")
    dated = requests.withColumn("_day", day)
    done = finished_versions(spark, f"{output}/summary")
    for (name,) in sorted(dated.select("_day").distinct().collect()):
        if name not in done:
            publish_day(dated.where(F.col("_day") == name).drop("_day"), snapshots, items, name, output)
    published = read_version_before(spark, f"{output}/published")
    return spark.createDataFrame([], PUBLISHED_SCHEMA) if published is None else published


def daily_recommendation_publishing(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run every day of the request table after the other and return the published table after the last run."""
    out = output or work_path(spark, "daily-recommendations")
    return publish_days(read_table(spark, data_dir, "requests"), read_table(spark, data_dir, "user_snapshots"), catalogue(spark, data_dir), out)

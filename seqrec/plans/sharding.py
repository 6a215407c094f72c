"""Export of whole rating sequences as text shards with a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import work_path
from seqrec.operators.ordering import global_rank
from seqrec.operators.sequences import collect_events
from seqrec.plans.common import clean_rating_log

SHARDS = 16


def write_sequence_shards(events: DataFrame, output: str, shards: int = SHARDS) -> None:
    """Write every user's events to ``output/sequences``, and ``output/manifest`` with the rows of each shard.

    A shard is the folder ``shard=<n>`` and holds equally many users in ascending order of their ids.  Its lines have no
    header: the user id, then the item ids and the ratings, each comma-joined in one quoted field.  An empty shard has
    no folder, but 0 rows in the manifest.
    """
    spark = events.sparkSession
    users = global_rank(events.select("user_id").distinct(), ["user_id"], "rank", start=0)
    users = users.select("user_id", F.expr(f"int(rank * {int(shards)} div {max(users.count(), 1)})").alias("shard"))
    counts = users.groupBy("shard").agg(F.count("*").alias("rows"))
    every = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    manifest = every.join(counts, "shard", "left").select("shard", F.coalesce("rows", F.lit(0)).alias("rows"))
    manifest.coalesce(1).write.option("header", True).csv(f"{output}/manifest")
    # Ranges of users keep each task within one or two shards, and their events need no second shuffle to be collected.
    sequences = collect_events(events.repartitionByRange("user_id")).join(users, "user_id")
    lists = [F.array_join(F.col(f"events.{c}").cast("array<string>"), ",") for c in ("item_id", "rating")]
    lines = sequences.select("shard", F.format_string('%d,"%s","%s"', "user_id", *lists).alias("value"))
    lines.write.partitionBy("shard").text(f"{output}/sequences")


def read_sequence_shards(spark: SparkSession, path: str) -> DataFrame:
    """(user_id, shard, item_ids, ratings, shard_rows) of written shards; ``shard_rows`` is the manifest's count."""
    manifest = spark.read.schema("shard int, shard_rows long").option("header", True).csv(f"{path}/manifest")
    lines = spark.read.schema("user_id long, items string, ratings string, shard int").csv(f"{path}/sequences")
    lists = [F.split(F.col(c), ",").cast(f"array<{t}>").alias(name) for c, t, name in (("items", "long", "item_ids"), ("ratings", "double", "ratings"))]
    return lines.select("user_id", "shard", *lists).join(F.broadcast(manifest), "shard").select("user_id", "shard", "item_ids", "ratings", "shard_rows")


def sequence_shard_export(spark: SparkSession, data_dir: str, shards: int = SHARDS, output: str | None = None) -> DataFrame:
    """Export all clean ratings as text shards and return what is read back from them."""
    out = output or work_path(spark, "sequence-shards")
    write_sequence_shards(clean_rating_log(spark, data_dir), out, shards)
    return read_sequence_shards(spark, out)

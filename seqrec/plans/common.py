"""Inputs shared by several jobs."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root, work_path
from seqrec.operators.embeddings import catalogue_vectors, mean_vectors
from seqrec.operators.prepare import clean_ratings, filter_min_support
from seqrec.operators.sequences import leave_last_out
from seqrec.sources.tables import read_table

VECTOR_DIM = 50
HISTORY_LEN = 200
MIN_SUPPORT = 5


def clean_rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_ratings(read_table(spark, data_dir, "ratings"))


def supported_rating_log(spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT) -> DataFrame:
    """The clean log after the support filter, written once to the checkpoint folder.

    The filter reads the clean log three times (item counts, user counts, users
    left); the clean log is persisted for those passes, and the result is
    checkpointed so that every later branch of a job reads one materialised table
    instead of repeating the scans, the de-duplication shuffle and the filter.
    """
    checkpoint_root(spark)
    clean = clean_rating_log(spark, data_dir)
    if min_support <= 1:
        return clean.checkpoint(eager=True)
    clean = clean.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return filter_min_support(clean, min_support).checkpoint(eager=True)
    finally:
        clean.unpersist()


def catalogue(spark: SparkSession, data_dir: str, dim: int = VECTOR_DIM) -> DataFrame:
    return catalogue_vectors(read_table(spark, data_dir, "item_vectors"), dim)


def stored(df: DataFrame, name: str, *partitions: str) -> DataFrame:
    """Write an intermediate table to the shared work folder, in folders by ``partitions``, and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def retrieval_queries(
    spark: SparkSession, data_dir: str, min_support: int = MIN_SUPPORT, max_len: int = HISTORY_LEN, dim: int = VECTOR_DIM
) -> tuple[DataFrame, DataFrame]:
    """Leave-last-out retrieval queries and the catalogue.

    Clean ratings pass the one-pass support filter; each user's last event is the
    target and the newest ``max_len`` events before it are the history; the user
    vector is the mean of the history items' vectors.
    Returns (queries(user_id, uvec, target_item_id, target_rating, seen_items), catalogue).
    """
    supported = supported_rating_log(spark, data_dir, min_support)
    examples = leave_last_out(supported, max_len=max_len, drop_last=0).select(
        "user_id",
        F.col("history.item_id").alias("item_ids"),
        F.col("target.item_id").alias("target_item_id"),
        F.col("target.rating").alias("target_rating"),
    )
    cat = catalogue(spark, data_dir, dim)
    means = mean_vectors(examples, cat, dim)
    queries = examples.join(means, "user_id").select(
        "user_id", F.col("mean").alias("uvec"), "target_item_id", "target_rating", F.col("item_ids").alias("seen_items")
    )
    return queries, cat

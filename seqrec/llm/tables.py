"""Access to the corpus tables and to the shared folder for intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seqrec.config import checkpoint_root, work_path


def corpus_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``labels``, ``benchmark``) of a data folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared work folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only the tasks it ran.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Cut a small table's lineage by a checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()

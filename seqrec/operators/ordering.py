"""Global row numbering without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the order key, each row gets its
index inside its partition, and a small table of per-partition counts (one row
per partition, so its size is bounded by the partition count) supplies the
offsets.  The numbered frame is checkpointed so both passes see the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root

_LOW_BITS = (1 << 33) - 1


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(df: DataFrame, order: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Add ``name``: the row's position in ``order`` across the whole frame, from ``start``.

    ``order`` must be a total order (unique keys) for the result to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (
        df.repartitionByRange(_num_partitions(df), *cols)
        .sortWithinPartitions(*cols)
        .withColumn("_gid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranged.groupBy(F.shiftright("_gid", 33).alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_off")
    return (
        ranged.withColumn("_pid", F.shiftright("_gid", 33))
        .join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_gid").bitwiseAND(F.lit(_LOW_BITS)) + F.col("_off") + F.lit(start)).cast("long"))
        .drop("_gid", "_pid", "_off")
    )


def rank_within_groups(df: DataFrame, group: str, order: list[Column | str], name: str, start: int = 1) -> DataFrame:
    """Position of each row within its group in ``order``, numbered globally.

    A group may be arbitrarily large: the numbering is global over (group, order)
    and each group's first position is subtracted.
    """
    ranked = global_rank(df, [group, *order], "_grank", start=0)
    first = ranked.groupBy(group).agg(F.min("_grank").alias("_gfirst"))
    return ranked.join(first, group).withColumn(name, (F.col("_grank") - F.col("_gfirst") + F.lit(start)).cast("long")).drop(
        "_grank", "_gfirst"
    )

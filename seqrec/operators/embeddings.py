"""Embedding tables: newest version, vector lookups, pooling, normalisation, quantisation."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.functions.vectors import l2_norm


def newest_version(item_vectors: DataFrame) -> DataFrame:
    """Rows of the largest ``version`` value (a one-row aggregate joined on version)."""
    latest = item_vectors.agg(F.max("version").alias("version"))
    return item_vectors.join(F.broadcast(latest), "version")


def catalogue_vectors(item_vectors: DataFrame, dim: int = 50) -> DataFrame:
    """Newest-version vectors with exactly ``dim`` values: (item_id, vec)."""
    newest = newest_version(item_vectors)
    return newest.filter(F.size("vec") == dim).select("item_id", "vec")


def mean_vectors(histories: DataFrame, catalogue: DataFrame, dim: int, key: str = "user_id", items: str = "item_ids") -> DataFrame:
    """Mean of the vectors of each key's listed items (items without a vector skipped).

    Returns (key, used int, mean array<double>), with a zero vector when no item has
    one.  Lists are exploded (they are bounded by the history length), joined to the
    catalogue on item id and pooled back per key.
    """
    exploded = histories.select(key, F.explode(items).alias("item_id"))
    joined = exploded.join(catalogue, "item_id")
    zero = F.array_repeat(F.lit(0.0).cast("double"), dim)
    pooled = joined.groupBy(key).agg(F.count(F.lit(1)).alias("used"), F.collect_list("vec").alias("_vecs"))
    pooled = pooled.select(
        key,
        F.col("used").cast("int").alias("used"),
        F.transform(
            F.aggregate("_vecs", zero, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double"))),
            lambda s: s / F.col("used"),
        ).alias("mean"),
    )
    base = histories.select(key).distinct()
    return base.join(pooled, key, "left").select(
        key, F.coalesce("used", F.lit(0)).alias("used"), F.coalesce("mean", zero).alias("mean")
    )


def pool_events(events: DataFrame, key: str = "user_id") -> DataFrame:
    """Sum, mean and last of each key's event vectors: (key, used, total, mean, last).

    ``events``: (key, pos, vec) with one position per event.  Sums are made in the tasks first, so a key with many events
    sends one vector per task.
    """
    total = Summarizer.sum(array_to_vector(F.col("vec").cast("array<double>"))).alias("s")
    pooled = events.where("vec is not null").groupBy(key).agg(F.count("*").cast("int").alias("used"), total, F.max_by("vec", "pos").alias("last"))
    pooled = pooled.withColumn("total", vector_to_array("s"))
    return pooled.select(key, "used", "total", F.transform("total", lambda x: x / F.col("used")).alias("mean"), F.col("last").cast("array<double>").alias("last"))


def project_events(events: DataFrame, projections: DataFrame, key: str = "user_id") -> DataFrame:
    """Each event's vector times its own key's matrix, plus that key's bias: (key, pos, vec).

    ``projections``: (key, matrix, bias) with one row per key; a matrix has a row per input value.  Without a matrix the
    vector stays as it is, and without a bias nothing is added; keys without a row keep their vectors.
    """
    x = F.col("vec").cast("array<double>")
    none = F.transform(F.col("matrix")[0], lambda w: F.lit(0.0))
    weighted = F.zip_with(x, "matrix", lambda value, row: F.transform(row, lambda w: value * w))
    product = F.aggregate(weighted, none, lambda total, part: F.zip_with(total, part, lambda a, b: a + b))
    moved = F.when(F.col("matrix").isNull(), x).otherwise(product)
    shifted = F.when(F.col("bias").isNull(), moved).otherwise(F.zip_with(moved, "bias", lambda a, b: a + b))
    return events.join(projections.select(key, "matrix", "bias"), key, "left").select(key, "pos", shifted.alias("vec"))


def normalize_vectors(vectors: DataFrame, dim: int = 50, mode: str = "l2", eps_l2: float = 1e-6, eps: float = 1e-5) -> DataFrame:
    """Cut to the first ``dim`` values and apply L2, layer or RMS normalisation, in double."""
    x = F.transform(F.slice("vec", 1, dim), lambda v: v.cast("double"))
    out = vectors.withColumn("_x", x)
    n = F.size("_x")
    if mode == "l2":
        norm = l2_norm(F.col("_x"))
        vec = F.transform("_x", lambda v: v / F.greatest(norm, F.lit(eps_l2)))
    elif mode == "layer":
        mean = F.aggregate("_x", F.lit(0.0).cast("double"), lambda a, v: a + v) / n
        out = out.withColumn("_m", mean)
        var = F.aggregate("_x", F.lit(0.0).cast("double"), lambda a, v: a + (v - F.col("_m")) * (v - F.col("_m"))) / n
        out = out.withColumn("_v", var)
        vec = F.transform("_x", lambda v: (v - F.col("_m")) / F.sqrt(F.col("_v") + F.lit(eps)))
    elif mode == "rms":
        ms = F.aggregate("_x", F.lit(0.0).cast("double"), lambda a, v: a + v * v) / n
        out = out.withColumn("_ms", ms)
        vec = F.transform("_x", lambda v: v / F.sqrt(F.col("_ms") + F.lit(eps)))
    else:
        raise ValueError(f"unknown normalisation mode {mode!r}")
    return out.select("item_id", vec.alias("vec"))


def quantize_vectors(vectors: DataFrame) -> DataFrame:
    """8-bit codes per row with offset = min and scale = (max - min) / 255."""
    x = F.transform("vec", lambda v: v.cast("double"))
    out = vectors.withColumn("_x", x).withColumn("offset", F.array_min("_x")).withColumn(
        "scale", (F.array_max("_x") - F.col("offset")) / F.lit(255.0)
    )
    codes = F.when(
        F.col("scale") == 0, F.transform("_x", lambda v: F.lit(-128).cast("tinyint"))
    ).otherwise(
        F.transform("_x", lambda v: (F.floor((v - F.col("offset")) / F.col("scale") + F.lit(0.5)) - F.lit(128)).cast("tinyint"))
    )
    return out.select("item_id", codes.alias("codes"), "scale", "offset")

"""Scale a rating log up by a randomized Kronecker product with a reduced copy of itself.

The expanded log has ``rows x cols`` blocks.  Block (i, j) is a copy of the
whole log in which users are renumbered by a per-block permutation into
``i * U + pi(u)`` and items into ``j * I + sigma(v)``; a block is kept with the
block rate, and within it each rating is kept with probability
``clamp(reduced[i, j], 0.001, 0.995)``.  The reduced matrix is a small
``rows x cols`` summary of the rating matrix, so dense regions of the original
stay dense in the expansion, which keeps its degree structure self-similar.

Reduction: users and items get dense indices in order of falling degree.  The centred and scaled rating matrix is
factorised by ``operators.svd``; its leading singular vectors are resized to ``rows`` and ``cols`` by the means of
contiguous groups of users and items and made orthonormal again, and their product is rescaled to [0, rate].  Only
matrices of the parameter sizes reach the driver.

Beyond attaching the dense ids, expansion needs no join: every rating row is
exploded into its ``rows * cols`` block indices, block parameters are literal arrays indexed by the block, the
keep draws are keyed hashes, and the permutations are affine maps
``(a * x + b) mod n`` with ``gcd(a, n) = 1`` drawn per block, so each output row
is computed where its input row lies.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.functions.random import u01
from seqrec.operators.ordering import global_rank
from seqrec.operators.svd import truncated_svd
from seqrec.plans.common import clean_rating_log

MIN_KEEP = 0.001
MAX_KEEP = 0.995


def _dense_ids(clean: DataFrame, key: str, name: str) -> DataFrame:
    deg = clean.groupBy(key).agg(F.count(F.lit(1)).alias("_deg"))
    return global_rank(deg, [F.col("_deg").desc(), F.col(key).asc()], name, start=0).select(key, name)


def _orthogonalize(m: np.ndarray) -> np.ndarray:
    """M (MᵀM)^(-1/2): the nearest matrix with orthonormal columns."""
    vals, vecs = np.linalg.eigh(m.T @ m)
    vals = np.maximum(vals, 1e-12)
    return m @ (vecs @ np.diag(vals**-0.5) @ vecs.T)


def _resize(vectors: DataFrame, size: int, rows: int) -> np.ndarray:
    """Singular vectors averaged over ``rows`` contiguous, near-equal groups of their ``size`` places."""
    key, *names = vectors.columns
    group = F.floor(F.col(key) * rows / size).cast("int")
    means = vectors.groupBy(group.alias("g")).agg(*[F.avg(x).alias(x) for x in names])
    out = np.zeros((rows, len(names)))
    for row in means.collect():
        out[row["g"]] = row[1:]
    return out


def rating_matrix(clean: DataFrame, users: DataFrame, items: DataFrame, cells: int) -> DataFrame:
    """Entries (row, col, value) of the rating matrix, centred and scaled to at most 1.

    The mean counts all ``cells`` of the matrix, also those without a rating, but is subtracted from ratings only.  Several
    ratings of one item by a user count as their mean.
    """
    rated = clean.groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
    total = rated.agg(F.sum("rating").alias("s"), F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    mean = (total["s"] or 0.0) / max(cells, 1)
    scale = max(abs((total["lo"] or 0.0) - mean), abs((total["hi"] or 0.0) - mean)) or 1.0
    value = (F.col("rating") - mean) / scale
    return rated.join(users, "user_id").join(items, "item_id").select(F.col("_u").alias("row"), F.col("_v").alias("col"), value.alias("value"))


def reduced_matrix(clean: DataFrame, rows: int, cols: int, rate: float = 1.0) -> tuple[np.ndarray, int, int, DataFrame, DataFrame]:
    """The ``rows x cols`` reduced rating matrix in [0, rate], the user and item counts,
    and the dense id tables (user_id, _u) and (item_id, _v)."""
    users = _dense_ids(clean, "user_id", "_u").cache()
    items = _dense_ids(clean, "item_id", "_v").cache()
    n_users, n_items = users.count(), items.count()
    left, values, right = truncated_svd(rating_matrix(clean, users, items, n_users * n_items), min(rows, cols))
    u, v = _orthogonalize(_resize(left, max(n_users, 1), rows)), _orthogonalize(_resize(right, max(n_items, 1), cols))
    product = u @ np.diag(values) @ v.T
    low, high = product.min(), product.max()
    scaled = (product - low) / (high - low) * rate if high > low else np.full_like(product, rate)
    return scaled, n_users, n_items, users, items


def _coprime_multipliers(rng: np.random.Generator, n: int, count: int) -> list[int]:
    out = []
    while len(out) < count:
        a = int(rng.integers(1, max(2, n)))
        if math.gcd(a, n) == 1:
            out.append(a)
    return out


def _indexed(values, idx: F.Column) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def block_permutations(n_users: int, n_items: int, blocks: int, seed: int) -> tuple[list, list, list, list]:
    """Per block: user multipliers and offsets, item multipliers and offsets of the affine permutations."""
    rng = np.random.default_rng(seed)
    ua, ub = _coprime_multipliers(rng, n_users, blocks), rng.integers(0, max(1, n_users), size=blocks).tolist()
    ia, ib = _coprime_multipliers(rng, n_items, blocks), rng.integers(0, max(1, n_items), size=blocks).tolist()
    return ua, ub, ia, ib


def expand_ratings(
    clean: DataFrame, rows: int = 4, cols: int = 4, block_rate: float = 1.0, rate: float = 1.0, seed: int = 0
) -> DataFrame:
    """The expanded log (user_id, item_id, rating, ts, block_row, block_col); see the module text."""
    reduced, n_users, n_items, users, items = reduced_matrix(clean, rows, cols, rate)
    blocks = rows * cols
    keep_p = np.clip(reduced.ravel(), MIN_KEEP, MAX_KEEP).tolist()
    ua, ub, ia, ib = block_permutations(n_users, n_items, blocks, seed)
    base = clean.join(users, "user_id").join(items, "item_id").select("_u", "_v", "user_id", "item_id", "rating", "ts")
    blk = base.withColumn("_b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block_kept = u01(seed, F.lit("block"), "_b") < F.lit(block_rate)
    row_kept = u01(seed, F.lit("row"), "_b", "user_id", "item_id", "ts") < _indexed(keep_p, F.col("_b"))
    kept = blk.filter(block_kept & row_kept)
    bi, bj = (F.col("_b") / cols).cast("int"), F.pmod(F.col("_b"), F.lit(cols))
    pu = F.pmod(_indexed(ua, F.col("_b")).cast("long") * F.col("_u") + _indexed(ub, F.col("_b")).cast("long"), F.lit(n_users))
    pv = F.pmod(_indexed(ia, F.col("_b")).cast("long") * F.col("_v") + _indexed(ib, F.col("_b")).cast("long"), F.lit(n_items))
    return kept.select(
        (bi.cast("long") * n_users + pu).alias("user_id"),
        (bj.cast("long") * n_items + pv).alias("item_id"),
        "rating",
        "ts",
        bi.alias("block_row"),
        bj.alias("block_col"),
    )


def dataset_expansion(spark: SparkSession, data_dir: str, rows: int = 4, cols: int = 4, seed: int = 0) -> DataFrame:
    """The clean rating log scaled up ``rows x cols``-fold in users and items by a
    randomized Kronecker product with its reduced matrix."""
    return expand_ratings(clean_rating_log(spark, data_dir), rows, cols, seed=seed)

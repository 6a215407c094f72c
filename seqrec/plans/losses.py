"""Training losses of next-item retrieval, evaluated over the whole rating log.

Supervision comes from ``next_item_pairs``: every history position is paired
with the item that follows it.  The query at a position is the L2-normalised
vector of the item at that position (a last-item encoder over the stored item
vectors); positives and negatives are L2-normalised catalogue vectors, so every
logit lies in [-1/T, 1/T] for temperature T.

Negatives are keyed draws over the vector catalogue, fixed by (seed, user,
position, draw), so a recomputed task draws the same items.  The catalogue is
joined on the draw index (Spark broadcasts it when its size allows); each
pair's negatives are produced inside the pair's own task and carry the pair's
weight and positive logit, so the map-side partial aggregation folds them back
to one row per pair before the only shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.functions.random import uniform_index
from seqrec.functions.vectors import dot
from seqrec.operators.embeddings import normalize_vectors
from seqrec.operators.ordering import global_rank
from seqrec.operators.retrieval import collect_catalogue
from seqrec.plans.common import VECTOR_DIM, catalogue
from seqrec.plans.examples import next_item_pairs

COLLISION_LOGIT = -5e4
SOFTMAX_TEMPERATURE = 0.05
POSITIVE_RATING = 3.5
#: Catalogues up to this size are sent to the tasks as one matrix.
CATALOGUE_BYTES = 256 << 20
#: Pairs whose negatives' vectors are gathered at once: 13 MB for 128 negatives of 50 values.
PAIRS_AT_ONCE = 256


def indexed_catalogue(spark: SparkSession, data_dir: str, dim: int = VECTOR_DIM) -> tuple[DataFrame, int]:
    """L2-normalised newest item vectors with a dense 0-based draw index: ((_idx, item_id, vec), size)."""
    cat = normalize_vectors(catalogue(spark, data_dir, dim), dim, "l2").select("item_id", "vec")
    indexed = global_rank(cat, ["item_id"], "_idx", start=0)
    return indexed, indexed.count()


def scored_pairs(spark: SparkSession, data_dir: str, temperature: float, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame, int]:
    """Next-item pairs whose query and positive both have vectors, with the positive logit.

    Returns (pairs(user_id, pos, next_item_id, next_rating, weight, q, pos_logit), catalogue, size).
    """
    cat, size = indexed_catalogue(spark, data_dir, dim)
    vecs = cat.select("item_id", "vec")
    pairs = next_item_pairs(spark, data_dir).select("user_id", "pos", "item_id", "next_item_id", "next_rating", "weight")
    pairs = pairs.join(vecs.withColumnRenamed("vec", "q"), "item_id").join(
        vecs.select(F.col("item_id").alias("next_item_id"), F.col("vec").alias("p")), "next_item_id"
    )
    logit = dot(F.col("q"), F.col("p")) / F.lit(temperature)
    return pairs.select("user_id", "pos", "next_item_id", "next_rating", "weight", "q", logit.alias("pos_logit")), cat, size


def _negatives(pairs: DataFrame, cat: DataFrame, size: int, draws: int, seed: int, temperature: float) -> DataFrame:
    """One row per (pair, draw) with the negative's logit; a draw equal to the positive gets the collision logit."""
    expanded = pairs.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    expanded = expanded.withColumn("_idx", uniform_index(seed, F.lit(size), "user_id", "pos", "draw"))
    joined = expanded.join(cat.select("_idx", F.col("item_id").alias("neg_item_id"), F.col("vec").alias("n")), "_idx")
    collide = F.col("neg_item_id") == F.col("next_item_id")
    logit = F.when(collide, F.lit(COLLISION_LOGIT)).otherwise(dot(F.col("q"), F.col("n")) / F.lit(temperature))
    return joined.select(
        "user_id", "pos", "weight", "pos_logit", "draw", "neg_item_id", collide.alias("collision"), logit.alias("neg_logit")
    )


def _per_pair_broadcast(pairs: DataFrame, cat: DataFrame, size: int, draws: int, seed: int, temperature: float, dim: int) -> DataFrame:
    """Per-pair (weight, loss, collisions) with the catalogue broadcast as one matrix.

    The keyed draw indices are computed in the JVM as an array per pair; each Arrow
    batch gathers the negatives' vectors from the broadcast matrix and scores them
    with one tensor contraction, so no (pair, negative) row is ever materialised.
    """
    spark = pairs.sparkSession
    ship_package(spark)
    ids, vecs = collect_catalogue(cat.select("item_id", "vec"), dim)
    bc = spark.sparkContext.broadcast((ids, vecs))
    shift = 1.0 / temperature
    idx = F.transform(F.sequence(F.lit(0), F.lit(draws - 1)), lambda d: uniform_index(seed, F.lit(size), "user_id", "pos", d))
    rows = pairs.select("weight", "next_item_id", "q", "pos_logit", idx.alias("_draws"))

    def score(batches):
        ids_, vecs_ = bc.value
        for pdf in (batch[k : k + PAIRS_AT_ONCE] for batch in batches for k in range(0, len(batch), PAIRS_AT_ONCE)):
            q = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["q"]])
            draw = np.stack([np.asarray(d, dtype=np.int64) for d in pdf["_draws"]])
            neg_ids = ids_[draw]
            logits = np.einsum("bd,brd->br", q, vecs_[draw]) / temperature
            collide = neg_ids == pdf["next_item_id"].to_numpy(dtype=np.int64)[:, None]
            logits = np.where(collide, COLLISION_LOGIT, logits)
            pos = pdf["pos_logit"].to_numpy(dtype=np.float64)
            lse = shift + np.log(np.exp(pos - shift) + np.exp(logits - shift).sum(axis=1))
            yield pd.DataFrame({"weight": pdf["weight"].to_numpy(dtype=np.float64), "loss": lse - pos, "collisions": collide.sum(axis=1)})

    return rows.mapInPandas(score, "weight double, loss double, collisions long")


def sampled_softmax_loss(
    spark: SparkSession, data_dir: str, num_negatives: int = 128, temperature: float = SOFTMAX_TEMPERATURE, seed: int = 0
) -> DataFrame:
    """Weighted mean over next-item pairs of −log softmax of the positive among itself and
    ``num_negatives`` uniformly drawn catalogue items, logits over ``temperature``.

    Log-sum-exp is shifted by the constant 1/T, the largest logit unit vectors can
    reach, so one aggregation per pair is exact and no term overflows.  When the
    catalogue's size allows it is broadcast as a matrix and negatives are scored per
    Arrow batch; beyond that, negatives are joined as rows and folded per pair.
    Returns one row: pairs, weight_sum, collisions, loss.
    """
    if temperature < 1.0 / 600:
        raise ValueError("temperature too small for a fixed log-sum-exp shift")
    pairs, cat, size = scored_pairs(spark, data_dir, temperature)
    if size * VECTOR_DIM * 8 <= CATALOGUE_BYTES:
        per = _per_pair_broadcast(pairs, cat, size, num_negatives, seed, temperature, VECTOR_DIM)
        return per.agg(
            F.count(F.lit(1)).alias("pairs"),
            F.sum("weight").alias("weight_sum"),
            F.sum("collisions").alias("collisions"),
            (F.sum(F.col("weight") * F.col("loss")) / F.sum("weight")).alias("loss"),
        )
    shift = 1.0 / temperature
    negs = _negatives(pairs, cat, size, num_negatives, seed, temperature)
    per_pair = negs.groupBy("user_id", "pos").agg(
        F.max("weight").alias("weight"),
        F.max("pos_logit").alias("pos_logit"),
        F.sum(F.exp(F.col("neg_logit") - F.lit(shift))).alias("neg_mass"),
        F.sum(F.col("collision").cast("long")).alias("collisions"),
    )
    lse = F.lit(shift) + F.log(F.exp(F.col("pos_logit") - F.lit(shift)) + F.col("neg_mass"))
    loss = (lse - F.col("pos_logit")).alias("loss")
    per = per_pair.select("weight", "collisions", loss)
    return per.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("weight").alias("weight_sum"),
        F.sum("collisions").alias("collisions"),
        (F.sum(F.col("weight") * F.col("loss")) / F.sum("weight")).alias("loss"),
    )


def _softplus(x):
    """log(1 + e^x) without overflow."""
    return F.greatest(x, F.lit(0.0)) + F.log1p(F.exp(-F.abs(x)))


def pairwise_bce_loss(
    spark: SparkSession,
    data_dir: str,
    mode: str = "negative",
    temperature: float = SOFTMAX_TEMPERATURE,
    seed: int = 0,
    positive_rating: float = POSITIVE_RATING,
) -> DataFrame:
    """Binary cross-entropy of next-item logits, as a weighted mean over pairs.

    ``mode="negative"``: ½(bce(positive, 1) + bce(one sampled negative, 0)); a pair whose
    negative equals its positive has weight 0.  ``mode="ratings"``: bce of the positive
    logit against the next item's binary rating label (rating >= ``positive_rating``).
    Returns one row: mode, pairs, weight_sum, loss.
    """
    pairs, cat, size = scored_pairs(spark, data_dir, temperature)
    pos = F.col("pos_logit")
    if mode == "negative":
        joined = _negatives(pairs, cat, size, 1, seed, temperature)
        weight = F.when(F.col("collision"), F.lit(0.0)).otherwise(F.col("weight"))
        loss = F.lit(0.5) * (_softplus(-pos) + _softplus(F.col("neg_logit")))
        per = joined.select(weight.alias("w"), loss.alias("loss"))
    elif mode == "ratings":
        label = F.when(F.col("next_rating") >= positive_rating, 1.0).otherwise(0.0)
        loss = _softplus(pos) - label * pos
        per = pairs.select(F.col("weight").alias("w"), loss.alias("loss"))
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return per.agg(
        F.lit(mode).alias("mode"),
        F.count(F.lit(1)).alias("pairs"),
        F.sum("w").alias("weight_sum"),
        (F.sum(F.col("w") * F.col("loss")) / F.sum("w")).alias("loss"),
    )


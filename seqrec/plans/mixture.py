"""Retrieval and gate diagnostics with the mixture-of-logits similarity.

``top_k_mixture`` ranks the whole catalogue for every user by the gated
mixture score, through the same broadcast-or-blocked exact top-k operator as
the dot-product retrieval; users and items are projected once, in parallel,
before scoring.  ``gate_balance`` measures how evenly the gate spreads
probability over the components on (user, item) pairs drawn from the log.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package
from seqrec.functions.random import uniform_index
from seqrec.operators import retrieval as R
from seqrec.operators.embeddings import mean_vectors
from seqrec.operators.mixture import MixtureParams
from seqrec.operators.ordering import global_rank
from seqrec.plans.common import VECTOR_DIM, catalogue, retrieval_queries
from seqrec.plans.retrieval import _recent_histories


def _with_codes(df: DataFrame, src: str, fn, keep: list[str]) -> DataFrame:
    """Replace the vector column ``src`` by ``fn`` of it (a NumPy row-block projection), as ``vec``."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields) + ", vec array<double>"

    def project(batches):
        for pdf in batches:
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf[src]]) if len(pdf) else np.zeros((0, VECTOR_DIM))
            codes = fn(x) if len(pdf) else np.zeros((0, 0))
            out = pdf[keep].copy()
            out["vec"] = list(codes)
            yield out

    return df.select(*keep, src).mapInPandas(project, schema)


def top_k_mixture(spark: SparkSession, data_dir: str, k: int = 10, params: MixtureParams | None = None) -> DataFrame:
    """Each user's ``k`` best catalogue items by the mixture-of-logits score between the
    mean of the user's recent history vectors and the item vector; (user_id, rank, item_id, score)."""
    ship_package(spark)
    params = params or MixtureParams.initial(dim=VECTOR_DIM)
    cat = catalogue(spark, data_dir)
    users = mean_vectors(_recent_histories(spark, data_dir), cat, VECTOR_DIM)
    ucodes = _with_codes(users, "mean", params.query_codes, ["user_id"]).select(
        "user_id", F.col("vec").alias("uvec"), F.lit(k).alias("k")
    )
    icodes = _with_codes(cat, "vec", params.item_codes, ["item_id"])
    udim = params.query_components * params.component_dim + params.num_logits
    idim = params.item_components * params.component_dim + params.num_logits
    return R.top_k_items(ucodes, icodes, dim=udim, score_fn=params.scores, item_dim=idim)


def _entropy(p: np.ndarray, eps: float) -> np.ndarray:
    return -(p * np.log(p + eps)).sum(axis=-1)


def gate_balance(
    spark: SparkSession, data_dir: str, negatives: int = 16, seed: int = 0, params: MixtureParams | None = None, eps: float = 1e-6
) -> DataFrame:
    """Load balance of the mixture gate over (user, item) pairs: each user's held-out
    target and ``negatives`` keyed catalogue draws, scored from the user's history mean.

    balance = mean over pairs of the gate's entropy − entropy of the mean gate; it is
    0 when every pair uses the same mixture and most negative when each pair uses
    a different single component.  Returns one row: pairs, components,
    mean_pair_entropy, mean_gate_entropy, balance.
    """
    ship_package(spark)
    params = params or MixtureParams.initial(dim=VECTOR_DIM)
    queries, cat = retrieval_queries(spark, data_dir)
    indexed = global_rank(cat, ["item_id"], "_idx", start=0)
    size = indexed.count()
    draws = queries.select("user_id", "uvec", "target_item_id").withColumn(
        "draw", F.explode(F.sequence(F.lit(-1), F.lit(negatives - 1)))
    )
    draws = draws.withColumn(
        "_idx", F.when(F.col("draw") < 0, F.lit(None).cast("long")).otherwise(uniform_index(seed, F.lit(size), "user_id", "draw"))
    )
    negs = draws.filter(F.col("draw") >= 0).join(indexed.select("_idx", "item_id"), "_idx")
    targets = draws.filter(F.col("draw") < 0).withColumn("item_id", F.col("target_item_id"))
    pairs = negs.select("user_id", "uvec", "item_id").unionByName(targets.select("user_id", "uvec", "item_id"))
    pairs = pairs.join(cat.select("item_id", F.col("vec").alias("ivec")), "item_id")

    def gates(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            u = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["uvec"]])
            x = np.stack([np.asarray(v, dtype=np.float64) for v in pdf["ivec"]])
            probs, _ = params.row_gates(params.query_codes(u), params.item_codes(x))
            yield pd.DataFrame({"entropy": _entropy(probs, eps), "probs": list(probs)})

    per_pair = pairs.select("uvec", "ivec").mapInPandas(gates, "entropy double, probs array<double>")
    row = per_pair.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("entropy").alias("mean_pair_entropy"),
        Summarizer.mean(array_to_vector("probs")).alias("mean_gate"),
    ).collect()[0]
    n = int(row["pairs"])
    mean_pair = float(row["mean_pair_entropy"]) if n else 0.0
    mean_gate = float(_entropy(row["mean_gate"].toArray(), eps)) if n else 0.0
    return spark.createDataFrame(
        [(n, params.num_logits, mean_pair, mean_gate, mean_pair - mean_gate)],
        "pairs long, components int, mean_pair_entropy double, mean_gate_entropy double, balance double",
    )

"""Exact retrieval over a catalogue: target ranks and top-k lists.

The catalogue goes to the tasks in blocks of bounded size, and users stay where they are: each task scores its own
users against one block at a time with ``mapInPandas`` and sends on a count or a short list per user, which are then
merged.  Users x items pairs are never made as rows, and neither side is copied through a shuffle.  A catalogue of one
block needs no merge.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root, ship_package
from seqrec.operators.scoring import count_better, row_scores, stack, top_k

#: Size of one block's vectors as doubles.
BLOCK_BYTES = 128 << 20
LIST_SCHEMA = "user_id long, rank int, item_id long, score double"


def collect_catalogue(catalogue: DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, of a catalogue or one block of it."""
    table = catalogue.select("item_id", "vec").toArrow()
    ids = table.column("item_id").to_numpy()
    vecs = table.column("vec").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), dim)
    order = np.argsort(ids, kind="stable")
    return ids[order].astype(np.int64), vecs[order]


def _over_blocks(queries: DataFrame, catalogue: DataFrame, dim: int, block_bytes: int, score: Callable, schema: str, seen: DataFrame | None = None):
    """``score(users, ids, vectors)`` of all users against each block, and the number of blocks.

    ``seen`` (user_id, item_id) gives each user the block's items among them as a list ``exclude``, which is thus never
    longer than a block.
    """
    context = queries.sparkSession.sparkContext
    ship_package(queries.sparkSession)
    blocks = max(1, math.ceil(catalogue.count() * dim * 8 / block_bytes))
    if blocks > 1:
        checkpoint_root(queries.sparkSession)
        queries, catalogue = queries.checkpoint(), catalogue.select("item_id", "vec").checkpoint()
    number = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    results = []
    for block in range(blocks):
        items = catalogue.where(number == block) if blocks > 1 else catalogue
        shared, users = context.broadcast(collect_catalogue(items, dim)), queries
        if seen is not None:
            pairs = seen.where(number == block) if blocks > 1 else seen
            lists = pairs.join(items.select("item_id"), "item_id", "left_semi").groupBy("user_id").agg(F.collect_set("item_id").alias("exclude"))
            users = queries.join(lists, "user_id", "left")

        def per_partition(batches, shared=shared):
            for users in batches:
                yield score(users, *shared.value)

        results.append(users.mapInPandas(per_partition, schema))
    return reduce(DataFrame.unionByName, results), blocks


def target_ranks(
    queries: DataFrame, catalogue: DataFrame, dim: int = 50, max_rank: int = 2500, miss_rank: int = 2501, keep: Sequence[str] = (), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """1-based rank of each query's target among catalogue items not in ``seen_items``.

    ``queries``: (user_id, uvec array<double>, target_item_id, seen_items array<long>) with unique ``user_id``, and the
    double columns of ``keep``.  rank = 1 + number of unseen items with a higher score, or an equal score and a lower
    item id.  ``miss_rank`` is given when the target is seen, has no vector, or its rank exceeds
    min(max_rank, catalogue size).

    Returns (user_id, target_item_id, seen, target_score, rank) and the columns of ``keep``.
    """
    size = catalogue.count()
    targets = catalogue.select(F.col("item_id").alias("target_item_id"), F.col("vec").alias("tvec"))
    seen = F.coalesce(F.array_contains("seen_items", F.col("target_item_id")), F.lit(False))
    users = queries.select("user_id", "uvec", "target_item_id", "seen_items", seen.alias("seen"), *keep).join(targets, "target_item_id", "left")

    def score(pdf: pd.DataFrame, ids: np.ndarray, vecs: np.ndarray) -> pd.DataFrame:
        uvec, known = stack(list(pdf["uvec"]), dim), pdf["tvec"].notna().to_numpy()
        own = np.full(len(pdf), np.nan)
        own[known] = row_scores(uvec[known], stack(list(pdf["tvec"][known]), dim))
        better = count_better(uvec, pdf["target_item_id"].to_numpy(np.int64), own, list(pdf["seen_items"]), ids, vecs)
        return pdf[["user_id", "target_item_id", "seen", *keep]].assign(target_score=own, better=better)

    columns = ["target_item_id", "seen", *keep, "target_score"]
    schema = "user_id long, target_item_id long, seen boolean, " + "".join(f"{c} double, " for c in keep) + "target_score double, better long"
    counted, blocks = _over_blocks(users, catalogue, dim, block_bytes, score, schema)
    if blocks > 1:
        counted = counted.groupBy("user_id").agg(*[F.first(c).alias(c) for c in columns], F.sum("better").alias("better"))
    score_or_null = F.when(~F.isnan("target_score"), F.col("target_score"))
    missed = F.col("seen") | score_or_null.isNull() | (F.col("better") >= min(max_rank, size))
    rank = F.when(missed, F.lit(miss_rank)).otherwise(F.col("better") + 1).cast("int")
    return counted.select("user_id", "target_item_id", "seen", score_or_null.alias("target_score"), rank.alias("rank"), *keep)


def top_k_items(
    queries: DataFrame, catalogue: DataFrame, dim: int = 50, exclude: bool = False, score_fn=None, item_dim: int | None = None,
    block_bytes: int = BLOCK_BYTES, seen: DataFrame | None = None,
) -> DataFrame:
    """Best ``k`` catalogue items per query by (score desc, item id asc).

    ``queries``: (user_id, uvec array<double>, k int[, exclude array<long>]); ``user_id`` is the query key and must be
    unique.  With ``exclude`` the listed items are skipped; ``seen`` names them as (user_id, item_id) rows instead.
    ``score_fn`` (NumPy users x items -> scores) replaces the dot product; the catalogue's ``vec`` then holds
    ``item_dim`` values per item.  Returns (user_id, rank, item_id, score) with rank 1..min(k, available).
    """
    skip = exclude or seen is not None

    def score(pdf: pd.DataFrame, ids: np.ndarray, vecs: np.ndarray) -> pd.DataFrame:
        found = top_k(stack(list(pdf["uvec"]), dim), pdf["k"].to_numpy(np.int64), list(pdf["exclude"]) if skip else None, ids, vecs, score_fn)
        sizes = [len(items) for items, _ in found]
        items, scores = (np.concatenate(x) if found else np.zeros(0) for x in (list(zip(*found)) or ((), ())))
        ranks = np.concatenate([np.arange(1, n + 1) for n in sizes]) if found else np.zeros(0)
        return pd.DataFrame({"user_id": np.repeat(pdf["user_id"].to_numpy(np.int64), sizes), "rank": ranks, "item_id": items, "score": scores})

    users = queries.select("user_id", "uvec", "k", *(["exclude"] if exclude else []))
    lists, blocks = _over_blocks(users, catalogue, item_dim or dim, block_bytes, score, LIST_SCHEMA, seen)
    if blocks == 1:
        return lists
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
    merged = lists.withColumn("rank", F.row_number().over(order)).join(queries.select("user_id", "k"), "user_id")
    return merged.where(F.col("rank") <= F.col("k")).select("user_id", F.col("rank").cast("int"), "item_id", "score")


def top_k_unseen(queries: DataFrame, seen: DataFrame, catalogue: DataFrame, dim: int = 50, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Best ``k`` catalogue items per query, leaving out every item the query's user has already seen, however long that
    history is.  ``queries``: (user_id, uvec, k) with unique ``user_id``; ``seen``: (user_id, item_id), repeats allowed."""
    return top_k_items(queries, catalogue, dim, seen=seen.select("user_id", "item_id"), block_bytes=block_bytes)

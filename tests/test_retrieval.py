"""Retrieval: any number of catalogue blocks gives the same ranks, and top-k equals a brute force."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from seqrec.operators.retrieval import target_ranks, top_k_items, top_k_unseen
from seqrec.operators.scoring import pair_scores, row_scores
from seqrec.plans import retrieval
from seqrec.plans.common import retrieval_queries


def test_ranks_over_many_blocks_equal_those_over_one(spark, sf001):
    queries, cat = retrieval_queries(spark, sf001)
    a = target_ranks(queries, cat).toPandas().sort_values("user_id").reset_index(drop=True)
    b = target_ranks(queries, cat, block_bytes=50 * 8 * 60).toPandas().sort_values("user_id").reset_index(drop=True)
    assert (a["rank"].values == b["rank"].values).all()
    assert np.allclose(a["target_score"].fillna(-9).values, b["target_score"].fillna(-9).values)


def _vec(spark, rows):
    return spark.createDataFrame(rows, "item_id long, vec array<float>")


def test_top_k_brute_force_with_ties_and_exclusions(spark):
    rng = np.random.default_rng(3)
    items = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(1, 60)]
    items.append((60, [0.0, 0.0, 0.0, 0.0]))
    cat = _vec(spark, items)
    users = [(u, [float(x) for x in rng.integers(-2, 3, 4)], 7, [1, 2, 3, 999]) for u in range(20)]
    users.append((99, [0.0, 0.0, 0.0, 0.0], 100, []))
    q = spark.createDataFrame(users, "user_id long, uvec array<double>, k int, exclude array<long>")
    ids = np.array([i for i, _ in items])
    mat = np.array([v for _, v in items])
    for items_per_block in (100, 7):
        got = top_k_items(q, cat, dim=4, exclude=True, block_bytes=4 * 8 * items_per_block).toPandas()
        for uid, uvec, k, ex in users:
            s = np.round(mat @ np.array(uvec), 6)
            order = sorted((i for i in range(len(ids)) if ids[i] not in ex), key=lambda i: (-s[i], ids[i]))[:k]
            mine = got[got.user_id == uid].sort_values("rank")
            assert list(mine["item_id"]) == [int(ids[i]) for i in order]
            assert list(mine["rank"]) == list(range(1, len(order) + 1))


def test_top_k_items_job_shape(spark, sf0001):
    out = retrieval.top_k_items(spark, sf0001, k=5).toPandas()
    assert out.groupby("user_id")["rank"].max().max() <= 5
    assert not out.duplicated(["user_id", "rank"]).any()


def test_top_k_unseen_brute_force_over_blocks(spark):
    rng = np.random.default_rng(11)
    items = [(i, [float(x) for x in rng.integers(-2, 3, 4)]) for i in range(1, 41)]
    cat = _vec(spark, items)
    ids = np.array([i for i, _ in items])
    mat = np.array([v for _, v in items])
    users = [(u, [float(x) for x in rng.integers(-2, 3, 4)], 6) for u in range(12)]
    users.append((50, [0.0, 0.0, 0.0, 0.0], 100))
    # user 0 has seen all but three catalogue items, user 1 everything, user 2 nothing;
    # repeated pairs and items outside the catalogue are included on purpose
    seen = [(0, i) for i in range(1, 38)] + [(0, 5), (0, 5), (0, 777)]
    seen += [(1, i) for i in range(1, 41)]
    seen += [(u, int(i)) for u in range(3, 12) for i in rng.integers(1, 45, 8)]
    seen += [(50, 2), (50, 3)]
    q = spark.createDataFrame(users, "user_id long, uvec array<double>, k int")
    s = spark.createDataFrame(seen, "user_id long, item_id long")
    for per_block in (100, 7):
        got = top_k_unseen(q, s, cat, dim=4, block_bytes=4 * 8 * per_block).toPandas()
        for uid, uvec, k in users:
            ex = {i for u, i in seen if u == uid}
            sc = np.round(mat @ np.array(uvec), 6)
            order = sorted((j for j in range(len(ids)) if ids[j] not in ex), key=lambda j: (-sc[j], ids[j]))[:k]
            mine = got[got.user_id == uid].sort_values("rank")
            assert list(mine["item_id"]) == [int(ids[j]) for j in order], (per_block, uid)
            assert list(mine["rank"]) == list(range(1, len(order) + 1))
            assert np.allclose(mine["score"].to_numpy(), sc[order])


def test_scores_do_not_depend_on_the_block():
    rng = np.random.default_rng(2)
    users, items = rng.integers(-9, 9, (70, 50)) / 16, rng.integers(-9, 9, (400, 50)) / 1024
    whole = pair_scores(users, items)
    alone = np.array([[row_scores(u[None], v[None])[0] for v in items] for u in users])
    assert (whole == alone).all() and (pair_scores(users[3:5], items[7:90]) == whole[3:5, 7:90]).all()
    # Sums of 16384ths may end exactly between two rounded scores.
    assert (np.abs(np.abs(users @ items.T) * 1e6 % 1 - 0.5) < 1e-6).any()

"""Mixture-of-logits retrieval against a brute-force NumPy ranking, and gate balance checks."""

import tracemalloc

import numpy as np

from seqrec.operators.embeddings import mean_vectors
from seqrec.operators.mixture import MixtureParams
from seqrec.operators.scoring import round6
from seqrec.plans import mixture
from seqrec.plans.common import catalogue, retrieval_queries
from seqrec.plans.retrieval import _recent_histories


def test_top_k_mixture_brute_force(spark, sf0001):
    params = MixtureParams.initial(dim=50, seed=3)
    got = mixture.top_k_mixture(spark, sf0001, k=5, params=params).toPandas()
    cat = catalogue(spark, sf0001)
    users = mean_vectors(_recent_histories(spark, sf0001), cat, 50).toPandas()
    items = cat.toPandas().sort_values("item_id")
    ids = items["item_id"].to_numpy()
    X = np.stack([np.asarray(v, dtype=float) for v in items["vec"]])
    U = np.stack([np.asarray(v, dtype=float) for v in users["mean"]])
    S = round6(params.scores(params.query_codes(U), params.item_codes(X)))
    assert len(got) == len(users) * min(5, len(ids))
    for r, uid in enumerate(users["user_id"]):
        order = np.lexsort((ids, -S[r]))[:5]
        mine = got[got["user_id"] == uid].sort_values("rank")
        assert list(mine["item_id"]) == list(ids[order])
        assert np.allclose(mine["score"].to_numpy(), S[r][order])


def test_gate_balance(spark, sf0001):
    params = MixtureParams.initial(dim=50, seed=1, combination="glu_silu_ln")
    only_targets = mixture.gate_balance(spark, sf0001, negatives=0, params=params).collect()[0]
    q, cat = retrieval_queries(spark, sf0001)
    pairs = q.join(cat.withColumnRenamed("item_id", "target_item_id"), "target_item_id").toPandas()
    U = np.stack([np.asarray(v, dtype=float) for v in pairs["uvec"]])
    X = np.stack([np.asarray(v, dtype=float) for v in pairs["vec"]])
    P, _ = params.row_gates(params.query_codes(U), params.item_codes(X))
    ent = lambda p: -(p * np.log(p + 1e-6)).sum(axis=-1)
    assert only_targets["pairs"] == len(pairs)
    assert abs(only_targets["balance"] - (ent(P).mean() - ent(P.mean(axis=0)))) < 1e-9
    full = mixture.gate_balance(spark, sf0001, negatives=4, params=params).collect()[0]
    assert full["balance"] <= 1e-12
    assert full["mean_gate_entropy"] <= np.log(params.num_logits) + 1e-9


def test_scores_need_little_memory_for_many_items():
    params, rng = MixtureParams.initial(dim=50, seed=3), np.random.default_rng(3)
    queries, items = params.query_codes(rng.normal(size=(64, 50))), params.item_codes(rng.normal(size=(20_000, 50)))
    tracemalloc.start()
    scores = params.scores(queries, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * scores.nbytes
    some = rng.integers(0, len(items), 64)
    np.testing.assert_allclose(scores[np.arange(64), some], params.row_gates(queries, items[some])[1])

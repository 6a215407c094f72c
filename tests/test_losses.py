"""Sampled softmax and pairwise BCE losses against a NumPy recomputation from the same draws."""

import numpy as np
from pyspark.sql import functions as F

from seqrec.plans import losses


def _frame(spark, data_dir, draws):
    pairs, cat, size = losses.scored_pairs(spark, data_dir, losses.SOFTMAX_TEMPERATURE)
    negs = losses._negatives(pairs, cat, size, draws, 0, losses.SOFTMAX_TEMPERATURE)
    p = pairs.select("user_id", "pos", "next_item_id", "next_rating", "weight", "q").toPandas()
    n = negs.select("user_id", "pos", "draw", "neg_item_id").toPandas()
    c = cat.select("item_id", "vec").toPandas()
    return p, n, {int(i): np.asarray(v, dtype=float) for i, v in zip(c["item_id"], c["vec"])}


def test_sampled_softmax_matches_numpy(spark, sf0001):
    draws = 16
    got = losses.sampled_softmax_loss(spark, sf0001, num_negatives=draws).collect()[0]
    p, n, vec = _frame(spark, sf0001, draws)
    negs = n.groupby(["user_id", "pos"])
    t = losses.SOFTMAX_TEMPERATURE
    total, wsum = 0.0, 0.0
    for row in p.itertuples():
        q = np.asarray(row.q, dtype=float)
        grp = negs.get_group((row.user_id, row.pos)).sort_values("draw")
        assert len(grp) == draws
        logits = [q @ vec[int(row.next_item_id)] / t]
        for nid in grp["neg_item_id"]:
            logits.append(losses.COLLISION_LOGIT if nid == row.next_item_id else q @ vec[int(nid)] / t)
        logits = np.asarray(logits)
        m = logits.max()
        total += row.weight * (m + np.log(np.exp(logits - m).sum()) - logits[0])
        wsum += row.weight
    assert got["pairs"] == len(p)
    assert abs(got["loss"] - total / wsum) < 1e-9


def test_pairwise_bce_matches_numpy(spark, sf0001):
    got = losses.pairwise_bce_loss(spark, sf0001, mode="negative").collect()[0]
    rated = losses.pairwise_bce_loss(spark, sf0001, mode="ratings").collect()[0]
    p, n, vec = _frame(spark, sf0001, 1)
    neg = {(u, s): int(i) for u, s, i in zip(n["user_id"], n["pos"], n["neg_item_id"])}
    t = losses.SOFTMAX_TEMPERATURE
    sp = lambda x: np.logaddexp(0.0, x)
    tot, w, rtot, rw = 0.0, 0.0, 0.0, 0.0
    for row in p.itertuples():
        q = np.asarray(row.q, dtype=float)
        pl = q @ vec[int(row.next_item_id)] / t
        nid = neg[(row.user_id, row.pos)]
        wt = 0.0 if nid == row.next_item_id else row.weight
        tot += wt * 0.5 * (sp(-pl) + sp(q @ vec[nid] / t))
        w += wt
        y = 1.0 if row.next_rating >= losses.POSITIVE_RATING else 0.0
        rtot += row.weight * (sp(pl) - y * pl)
        rw += row.weight
    assert abs(got["loss"] - tot / w) < 1e-9
    assert abs(rated["loss"] - rtot / rw) < 1e-9


def test_softmax_strategies_agree(spark, sf0001, monkeypatch):
    with monkeypatch.context() as small:
        small.setattr(losses, "CATALOGUE_BYTES", 0)
        joined = losses.sampled_softmax_loss(spark, sf0001, num_negatives=32).collect()[0]
    broadcast = losses.sampled_softmax_loss(spark, sf0001, num_negatives=32).collect()[0]
    assert joined["pairs"] == broadcast["pairs"] and joined["collisions"] == broadcast["collisions"]
    assert abs(joined["loss"] - broadcast["loss"]) < 1e-9

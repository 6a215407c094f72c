"""Kronecker expansion: every output row maps back to one input rating, and permutations are bijective."""

import numpy as np
import pandas as pd

from seqrec.operators.svd import truncated_svd
from seqrec.plans import expansion
from seqrec.plans.common import clean_rating_log


def test_round_trip(spark, sf0001):
    clean = clean_rating_log(spark, sf0001)
    rows, cols = 2, 3
    out = expansion.expand_ratings(clean, rows, cols, seed=7).toPandas()
    reduced, n_users, n_items, users, items = expansion.reduced_matrix(clean, rows, cols)
    assert reduced.shape == (rows, cols) and reduced.min() >= 0 and reduced.max() <= 1.0 + 1e-12
    ua, ub, ia, ib = expansion.block_permutations(n_users, n_items, rows * cols, 7)
    u = users.toPandas().set_index("_u")["user_id"]
    v = items.toPandas().set_index("_v")["item_id"]
    src = clean.toPandas()
    keys = set(zip(src["user_id"], src["item_id"], src["ts"], src["rating"]))
    for (bi, bj), g in out.groupby(["block_row", "block_col"]):
        b = bi * cols + bj
        pu = g["user_id"].to_numpy() - bi * n_users
        pv = g["item_id"].to_numpy() - bj * n_items
        assert pu.min() >= 0 and pu.max() < n_users and pv.min() >= 0 and pv.max() < n_items
        inv_u = pow(ua[b], -1, n_users)
        inv_v = pow(ia[b], -1, n_items)
        ou = ((pu - ub[b]) % n_users * inv_u) % n_users
        ov = ((pv - ib[b]) % n_items * inv_v) % n_items
        orig = set(zip(u.loc[ou].to_numpy(), v.loc[ov].to_numpy(), g["ts"], g["rating"]))
        assert orig <= keys
        assert len(orig) == len(g)
    expected = np.clip(reduced, expansion.MIN_KEEP, expansion.MAX_KEEP).sum() * len(src)
    assert abs(len(out) - expected) < 5 * np.sqrt(expected) + 5


def _dense(entries):
    cells = entries.toPandas()
    out = np.zeros((cells["row"].max() + 1, cells["col"].max() + 1))
    out[cells["row"], cells["col"]] = cells["value"]
    return out


def test_singular_values_of_the_rating_matrix(spark, sf0001):
    clean = clean_rating_log(spark, sf0001)
    users, items = expansion._dense_ids(clean, "user_id", "_u"), expansion._dense_ids(clean, "item_id", "_v")
    entries = expansion.rating_matrix(clean, users, items, users.count() * items.count())
    left, values, right = truncated_svd(entries, 5)
    matrix = _dense(entries)
    assert np.abs(matrix).max() == 1
    _, want, _ = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, want[:5], rtol=0.01)
    u, v = (x.toPandas().sort_values(x.columns[0]).to_numpy()[:, 1:] for x in (left, right))
    assert np.allclose(u.T @ u, np.eye(5), atol=1e-6) and np.allclose(v.T @ v, np.eye(5), atol=1e-6)
    assert np.allclose(np.diag(u.T @ matrix @ v), values, rtol=1e-3)


def test_matrix_of_small_rank(spark):
    a, b = np.array([1.0, 2, 3, 4]), np.array([1.0, -1, 2])
    cells = [(i, j, float(a[i] * b[j])) for i in range(4) for j in range(3)]
    left, values, right = truncated_svd(spark.createDataFrame(cells, "row long, col long, value double"), 2)
    assert np.allclose(values, [np.linalg.norm(a) * np.linalg.norm(b), 0], atol=1e-6)
    u, v = left.toPandas().sort_values("row")["x0"].to_numpy(), right.toPandas().sort_values("col")["x0"].to_numpy()
    assert np.allclose(np.outer(u, v) * values[0], np.outer(a, b))

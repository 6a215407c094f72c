"""Pooling and per-user projection of event vectors against a loop over users."""

import numpy as np
import pyarrow as pa

from seqrec.operators.embeddings import pool_events, project_events


def test_pooling_and_projection_equal_a_loop(spark):
    rng = np.random.default_rng(12)
    lengths = {1: 4, 2: 1, 3: 7, 4: 3, 5: 2}
    vectors = {u: rng.normal(size=(n, 3)) for u, n in lengths.items()}
    events = spark.createDataFrame([(u, i, v.tolist()) for u, x in vectors.items() for i, v in enumerate(x)], "user_id long, pos int, vec array<double>").repartition(3)
    pooled = {r.user_id: r for r in pool_events(events).collect()}
    assert pooled.keys() == vectors.keys()
    for u, x in vectors.items():
        assert pooled[u].used == len(x)
        for name, want in (("total", x.sum(axis=0)), ("mean", x.mean(axis=0)), ("last", x[-1])):
            assert np.allclose(pooled[u][name], want)

    # User 3 has no bias, user 4 no matrix, and user 5 no row at all.
    matrices = {u: rng.normal(size=(3, 2)) for u in (1, 2, 3)}
    biases = {1: rng.normal(size=2), 2: rng.normal(size=2), 4: rng.normal(size=3)}
    rows = [(u, matrices[u].tolist() if u in matrices else None, biases[u].tolist() if u in biases else None) for u in (1, 2, 3, 4)]
    projections = spark.createDataFrame(rows, "user_id long, matrix array<array<double>>, bias array<double>")
    got = {(r.user_id, r.pos): r.vec for r in project_events(events, projections).collect()}
    assert len(got) == sum(lengths.values())
    for u, x in vectors.items():
        want = x @ matrices.get(u, np.eye(3)) + biases.get(u, 0)
        assert all(np.allclose(got[u, i], w) for i, w in enumerate(want))

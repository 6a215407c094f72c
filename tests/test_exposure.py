"""Evaluation on random exposures, against a loop over all views."""

import random
from collections import defaultdict

import numpy as np

from seqrec.plans import exposure
from seqrec.sources.tables import SCHEMAS


def engagement(user, video, segment, time_ms, click):
    return (user, video, segment, 20240101, 1200, time_ms, click, 0, 0, 0, 0, 0, 2 * (video % 2), 0, 100, 200, 1)


def test_exposures_are_scored_by_earlier_views_only(spark):
    rng = random.Random(3)
    vectors = {v: [rng.uniform(-1, 1) for _ in range(3)] for v in range(1, 9)}
    # Times lie close together and hours apart, with ties; video 9 has no vector.
    log = [engagement(rng.randint(1, 4), rng.randint(1, 9), rng.randint(1, 3), rng.choice([0, 1, 2, 50]) * 1_800_000 + rng.randint(0, 3), rng.randint(0, 1)) for _ in range(300)]
    catalogue = spark.createDataFrame(list(vectors.items()), "item_id long, vec array<float>")
    got = exposure.exposure_scores(spark.createDataFrame(log + log[:20], SCHEMAS["engagements"]), catalogue, dim=3)

    views, expected = defaultdict(list), []
    for r in set(log):
        if r[2] != 3 and r[1] in vectors:
            views[r[0]].append((r[5], vectors[r[1]]))
    for r in set(log):
        seen = [v for t, v in views[r[0]] if t < r[5]]
        if r[2] == 3 and r[1] in vectors and seen:
            expected.append((r[0], float(np.mean(seen, axis=0) @ vectors[r[1]]), r[6]))
    found = sorted((r["user_id"], r["score"], r["is_click"]) for r in got.collect())
    assert len(found) == len(expected) > 20
    np.testing.assert_allclose(found, sorted(expected), atol=2e-6)


def test_report_has_a_row_per_action(spark, sf0001):
    rows = {r["task"]: r for r in exposure.random_exposure_evaluation(spark, sf0001).collect()}
    assert set(rows) == set(exposure.TASKS)
    assert all(r["positives"] <= r["exposures"] and (r["gauc"] is None) == (r["users"] == 0) for r in rows.values())

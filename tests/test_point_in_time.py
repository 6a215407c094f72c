"""Point-in-time examples equal a brute-force construction on a small period log."""

import numpy as np

from seqrec.plans.examples import period_slots, point_in_time

SCHEMA = (
    "user_id long, slot int, period int, phase string, cand_item_ids array<long>, cand_ratings array<float>, "
    "event_item_ids array<long>, event_ratings array<float>"
)


def _log():
    rng = np.random.default_rng(5)
    rows = []
    # user 1 holds most of the log: many slots with long event lists
    phases = ["base"] + ["train"] * 30 + ["eval", "inference", "train", "inference"]
    for s, ph in enumerate(phases):
        n = int(rng.integers(0, 12))
        ev = [int(x) for x in rng.integers(1, 500, n)]
        c = [int(x) for x in rng.integers(1, 500, int(rng.integers(0, 25)))]
        rows.append((1, s, s - 1, ph, c, [float(i % 5) for i in c], ev, [float(i % 5) + 0.5 for i in ev]))
    # user 2: an empty slot, a slot with a null phase, an eval slot before the inference one
    rows += [
        (2, 0, -1, "base", [], [], [7, 8], [1.0, 2.0]),
        (2, 1, 0, "train", [9], [3.0], [], []),
        (2, 2, 1, None, [], [], [10], [4.0]),
        (2, 3, 2, "eval", [11], [1.0], [12, 13], [5.0, 5.0]),
        (2, 4, 3, "inference", [14, 15], [2.0, 3.0], [], []),
        (2, 5, 4, "train", [], [], [], []),
    ]
    # repeated row and a misaligned row
    rows.append(rows[-2])
    rows.append((3, 1, 0, "train", [1, 2], [1.0], [3], [1.0]))
    return rows


def _expected(rows, max_history):
    seen, slots = set(), []
    for r in rows:
        if (r[0], r[1]) in seen:
            continue
        seen.add((r[0], r[1]))
        if len(r[4]) == len(r[5]) and len(r[6]) == len(r[7]):
            slots.append(r)
    out = {}
    for r in slots:
        uid, slot, _, phase, cand, cr, ev, er = r
        if phase not in ("train", "inference") or (not cand and not ev):
            continue
        prior = sorted((p for p in slots if p[0] == uid and p[1] < slot and not (phase == "inference" and p[3] == "eval")), key=lambda p: p[1])
        items = [i for p in prior for i in p[6]][:max_history]
        ratings = [x for p in prior for x in p[7]][:max_history]
        out[(uid, slot)] = (items, ratings, cand[:20], cr[:20])
    return out


def test_point_in_time_equals_brute_force(spark):
    rows = _log()
    df = spark.createDataFrame(rows, SCHEMA)
    for max_history in (200, 17):
        got = point_in_time(period_slots(df), max_history=max_history).toPandas()
        exp = _expected(rows, max_history)
        assert len(got) == len(exp)
        for r in got.itertuples(index=False):
            items, ratings, cand, cr = exp[(r.user_id, r.slot)]
            assert list(r.history_item_ids) == items
            assert np.allclose(list(r.history_ratings), ratings)
            assert list(r.cand_item_ids) == cand
            assert np.allclose(list(r.cand_ratings), cr)

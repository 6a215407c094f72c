"""The packed accuracy log and the verdict on it; all entries are made up for the tests."""

import numpy as np
import pytest

from seqrec.plans import serving


def packed(pred, label, weight, n=None):
    return np.array([*pred, *label, *weight, len(pred) if n is None else n], "<f4").tobytes().hex()


def log(spark, entries, folder):
    rows = [(k, k // 2, data) for k, data in enumerate(entries)]
    spark.createDataFrame(rows, "entry_id long, sample_id long, data string").write.parquet(f"{folder}/prediction_log.parquet")
    return folder


BROKEN = [packed([0.5], [1], [1])[:-2], packed([0.5], [1], [1], n=2), "zz" * 16, "", packed([], [], []), packed([0.5], [1], [1]) + "0"]


def test_gate_equals_the_formulas(spark, scratch):
    rng = np.random.default_rng(5)
    entries = [(rng.random(n).round(1), (rng.random(n) < 0.4).astype(float), rng.choice([0.0, 1.0, 2.0], n)) for n in (1, 4, 9, 30, 30)]
    entries.append((np.array([0.0, 1.0]), np.array([1.0, 0.0]), np.ones(2)))
    infinite = packed([np.inf, 0.2], [1, 0], [1, 1])
    folder = log(spark, [packed(*e).upper() if k % 2 else packed(*e) for k, e in enumerate(entries)] + [infinite, *BROKEN], scratch)
    got = {r.metric: r for r in serving.serving_accuracy_gate(spark, folder, output=f"{scratch}/report").collect()}
    p, y, w = (np.concatenate([np.float32(e[k]).astype(float) for e in entries]) for k in range(3))
    q, b = np.clip(p, 1e-7, 1 - 1e-7), (w * y).sum() / w.sum()
    ne = -(w * (y * np.log(q) + (1 - y) * np.log(1 - q))).sum() / w.sum() / -(b * np.log(b) + (1 - b) * np.log(1 - b))
    shares = []
    for pred, label, weight in entries:
        good, bad = pred[(label == 1) & (weight > 0)], pred[(label != 1) & (weight > 0)]
        if len(good) and len(bad):
            shares.append(((good[:, None] > bad) + 0.5 * (good[:, None] == bad)).mean())
    want = {"ne": ne, "accuracy": (w * ((p >= 0.5) == (y == 1))).sum() / w.sum(), "gauc": np.mean(shares)}
    targets = {"ne": 0.86687, "accuracy": 0.69651, "gauc": 0.78663}
    for metric, value in want.items():
        assert abs(got[metric].value - value) < 1e-9 and got[metric].target == targets[metric]
        assert got[metric].passed == (value <= targets[metric] / 0.99 if metric == "ne" else value >= 0.99 * targets[metric])
    report = spark.read.parquet(f"{scratch}/report").first()
    assert (report.valid_entries, report.invalid_entries) == (len(entries), 1 + len(BROKEN))


@pytest.mark.parametrize("entries", [[], [packed([0.9, 0.8], [1, 1], [1, 1])], [packed([0.9], [1], [0])]])
def test_undefined_metrics_do_not_pass(spark, scratch, entries):
    got = {r.metric: (r.value, r.passed) for r in serving.serving_accuracy_gate(spark, log(spark, entries, scratch)).collect()}
    assert got["ne"] == got["gauc"] == (None, False)
    assert got["accuracy"] == ((1.0, True) if len(entries) and entries[0] != packed([0.9], [1], [0]) else (None, False))


def test_log_reader_reports_invalid_entries(spark, scratch):
    folder = log(spark, [packed([0.25, 0.5], [1, 0], [1, 0]), *BROKEN], scratch)
    rows = serving.read_prediction_log(spark, folder, output=f"{scratch}/report").collect()
    assert [tuple(r) for r in rows] == [(0, 0, 0, 0.25, 1.0, 1.0), (0, 0, 1, 0.5, 0.0, 0.0)]
    assert spark.read.parquet(f"{scratch}/report").first().invalid_entries == len(BROKEN)


def test_period_log_tasks_are_dealt_by_list_elements(spark, monkeypatch):
    monkeypatch.setattr(serving, "ELEMENTS_PER_TASK", 100)
    rows = [(user, 0, list(range(50)), [1.0] * 50, [7], [2.0]) for user in range(40)]
    log = spark.createDataFrame(rows + rows[:3], "user_id long, slot int, cand_item_ids array<long>, cand_ratings array<float>, event_item_ids array<long>, event_ratings array<float>")
    long, bad = serving.period_log_long(log.selectExpr("*", "0 AS period", "'train' AS phase"))
    assert long.rdd.getNumPartitions() >= 20
    assert long.count() == 40 * 51 and bad.count() == 0

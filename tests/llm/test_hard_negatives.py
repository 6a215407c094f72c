"""Hard negatives against a full sort of all rows for each anchor."""

import math
import random

import pytest
from pyspark.sql import functions as F

from seqrec.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, slot int, anchor_id string"


def brute_force(rows, positives=5, negatives=10):
    usable = [(i, [math.floor(256 * x) for x in v], c) for i, v, c, *_ in rows if None not in (i, v, c) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, a, label in sorted({i: (i, v, c) for i, v, c in usable if i % 10 == 0}.values()):
        ranked = sorted((-sum(x * y for x, y in zip(a, v)), i, c) for i, v, c in usable if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            window = [r for r in ranked if r[2] != label and -30 * score <= -100 * r[0] <= -90 * score]
            out += [(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(window[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [0.5, 3e6])
@pytest.mark.parametrize("block", [7, 65_536])
def test_windows_equal_brute_force(spark, monkeypatch, scale, block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", block)
    rng = random.Random(5)
    near = [[rng.choice([-1, 0, 0.25, 0.5, 1]) * scale for _ in range(6)] for _ in range(12)]
    rows = [(i, [x + rng.choice([0, 0, scale / 8]) for x in rng.choice(near)], rng.randrange(4), 1, "x") for i in range(-100, 300)]
    rows += [(1000, None, 1, 1, "x"), (1010, [1.0, None], 1, 1, "x"), (1020, [math.nan] * 6, 1, 1, "x"), (1030, [math.inf] * 6, 1, 1, "x")]
    rows += [(1040, [1.0] * 6, None, 1, "x"), (None, [1.0] * 6, 1, 1, "x"), (1050, [], 1, 1, "x"), (1060, [scale], 9, 1, "x")]
    # Made-up repeats of a row that is no anchor.
    rows += [rows[101]] * 3
    got = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(5), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_no_rows_and_no_anchors(spark):
    rows = spark.createDataFrame([(1, [1.0], 1, 1, "x")], SCHEMA)
    assert hard_negatives.mine_hard_negatives(rows, F.lit(False)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0

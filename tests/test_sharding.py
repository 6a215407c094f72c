"""Sequence shards: every user once, exact lists, and a manifest that agrees."""

import pytest

from seqrec.plans import sharding
from tests.helpers import duck

EVENTS = "user_id long, item_id long, rating double, ts long"


@pytest.mark.parametrize("shards", [1, 3, 16])
def test_shards_of_the_log(spark, sf0001, scratch, shards):
    got = {r.user_id: r for r in sharding.sequence_shard_export(spark, sf0001, shards, scratch).collect()}
    log = duck(sf0001, """SELECT user_id, list(item_id ORDER BY ts, item_id, rating) AS items, list(rating ORDER BY ts, item_id, rating) AS ratings
        FROM (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE rating BETWEEN 0.5 AND 5 AND ts >= 946684800 AND ts < 1893456000)
        GROUP BY user_id ORDER BY user_id""")
    assert sorted(got) == log["user_id"].tolist()
    sizes = [0] * shards
    for rank, row in enumerate(log.itertuples()):
        r = got[row.user_id]
        assert r.shard == rank * shards // len(log)
        assert (r.item_ids, r.ratings) == (list(row.items), list(row.ratings))
        sizes[r.shard] += 1
    assert all(r.shard_rows == sizes[r.shard] for r in got.values())


def test_empty_shards_are_in_the_manifest(spark, scratch):
    events = spark.createDataFrame([(-7, 3, 0.5, 9), (-7, 4, 5.0, 8), (2, 3, 4.0, 1)], EVENTS)
    sharding.write_sequence_shards(events, scratch, 4)
    assert sorted(map(tuple, sharding.read_sequence_shards(spark, scratch).collect())) == [(-7, 0, [4, 3], [5.0, 0.5], 1), (2, 2, [3], [4.0], 1)]
    manifest = spark.read.option("header", True).csv(f"{scratch}/manifest")
    assert sorted(map(tuple, manifest.collect())) == [("0", "1"), ("1", "0"), ("2", "1"), ("3", "0")]
    lines = [r.value for r in spark.read.text(f"{scratch}/sequences/shard=0").collect()]
    assert lines == ['-7,"4,3","5.0,0.5"']


def test_no_events(spark, scratch):
    sharding.write_sequence_shards(spark.createDataFrame([], EVENTS), scratch, 2)
    assert sharding.read_sequence_shards(spark, scratch).count() == 0

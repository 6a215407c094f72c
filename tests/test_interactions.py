"""Reading published interaction logs; all files and shards are made up for the tests."""

import io
import os

import numpy as np
import pytest

from seqrec.plans import serving
from seqrec.sources import interactions

SCHEMA = "shard_id long, file string, content string"


def shard(pairs, name="arr_0", **options):
    out = io.BytesIO()
    np.savez_compressed(out, **{name: np.array(pairs, **options)})
    return out.getvalue()


def write(folder, name, text, encoding="utf-8"):
    os.makedirs(f"{folder}/{name}")
    with open(f"{folder}/{name}/part-0.txt", "w", encoding=encoding) as f:
        f.write(text)
    return f"{folder}/{name}"


LINES = [("1", "10", "3.5", "978300760"), ("-2", "11", "", "978300761"), ("1", "10", "3.5", "978300760")]


@pytest.mark.parametrize("form, sep, header", [("double_colon", "::", ""), ("headed", ",", "userId,movieId,rating,timestamp\n"), ("headless", ",", "")])
def test_text_forms(spark, scratch, form, sep, header):
    path = write(scratch, form, header + "\n".join(sep.join(line) for line in LINES) + "\n")
    got = interactions.read_interaction_text(spark, path, form)
    assert got.columns == interactions.COLUMNS
    first = (form, 1, 10, 3.5, 978300760)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, [first, first, (form, -2, 11, None, 978300761)]))


def test_a_foreign_header_is_refused(spark, scratch):
    path = write(scratch, "log", "item,user,rating,time\n1,2,3.0,4\n")
    with pytest.raises(Exception, match="header|CSV"):
        interactions.read_interaction_text(spark, path, "headed").collect()


def test_shards_good_empty_and_broken(spark, scratch):
    good = shard([[1, 5], [1, 4], [1, 5], [2, 7]], dtype=np.int64)
    rows = [
        (0, "good", good.hex()),
        (1, "upper", shard([[3, 9]], dtype=np.int32).hex().upper()),
        (2, "empty", shard(np.zeros((0, 2), np.int64)).hex()),
        (3, "cut", good.hex()[:-40]),
        (4, "odd", good.hex()[:-1]),
        (5, "other array", shard([[1, 2]], name="users").hex()),
        (6, "three columns", shard([[1, 2, 3]]).hex()),
        (7, "fractions", shard([[1.5, 2.0]]).hex()),
        (8, None, None),
        (9, "nothing", ""),
    ]
    shards = spark.createDataFrame(rows, SCHEMA)
    text = write(scratch, "text", "5,6,4.0,7\n")
    got = interactions.import_interactions({"headless": text}, shards, f"{scratch}/out")
    want = [("pairs", u, i, float(u), i) for u, i in [(1, 5), (1, 4), (1, 5), (2, 7), (3, 9)]] + [("headless", 5, 6, 4.0, 7)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    report = {r.shard_id: r.error for r in spark.read.parquet(f"{scratch}/out/unreadable_shards").collect()}
    assert sorted(report) == [3, 4, 5, 6, 7, 8, 9] and all(report.values())


def test_shards_longer_than_a_batch(spark, monkeypatch):
    pairs = np.arange(2_200_000).reshape(-1, 2)
    got = interactions.read_pair_shards(spark.createDataFrame([(0, "a", shard(pairs).hex())], SCHEMA))
    assert got.where("ts = item_id").count() == len(pairs) and got.agg({"user_id": "sum"}).first()[0] == int(pairs[:, 0].sum())


def test_array_files(spark, scratch):
    for name, pairs in (("a.npz", [[1, 2]]), ("b.npz", [[3, 4], [3, 5]])):
        with open(f"{scratch}/{name}", "wb") as f:
            f.write(shard(pairs))
    got = interactions.read_pair_shards(interactions.pair_shard_files(spark, scratch))
    assert sorted((r.user_id, r.item_id, os.path.basename(r.shard)) for r in got.collect()) == [(1, 2, "a.npz"), (3, 4, "b.npz"), (3, 5, "b.npz")]


def test_shard_table_of_the_data_folder(spark, sf0001):
    got = serving.read_pair_shards(spark, sf0001)
    assert got.columns == ["user_id", "item_id", "ts", "shard"] and got.count() > 0

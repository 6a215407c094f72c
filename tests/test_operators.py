"""Operators on small hand-built rows, including odd rows (ties, empty and one-event users)."""

import math

import numpy as np
from pyspark.sql import functions as F

from seqrec.functions.actions import action_mask, add_watch_bits
from seqrec.functions.lists import parse_list
from seqrec.operators import prepare as P
from seqrec.operators import sequences as Q
from seqrec.operators.ordering import global_rank, rank_within_groups


def test_support_filter_is_one_pass(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 12), (3, 11)]
    df = spark.createDataFrame(rows, "user_id long, item_id long")
    kept = P.filter_min_support(df, 2).orderBy("user_id", "item_id").collect()
    assert [(r.user_id, r.item_id) for r in kept] == [(1, 10), (1, 11)]


def test_titles_and_action_bits(spark):
    df = spark.createDataFrame([(1, "Blue Widget (1995)"), (2, "abc")], "item_id long, title string")
    got = {r.item_id: (r.cleaned_title, r.year) for r in P.parse_item_titles(df).collect()}
    assert got[1] == ("Blue Widget", "1995")
    assert got[2] == ("", "ab")
    flags = spark.createDataFrame([(1, 1, 0, 0, 0, 0, 1, 0)], "is_click int, is_like int, is_follow int, is_comment int, is_forward int, is_hate int, long_view int, is_profile_enter int")
    assert flags.select(action_mask().alias("m")).first().m == 67


def test_watch_time_bits(spark):
    masks = [1, 3, 26, 30, 6, 4]
    watch = [40, 20, 110, 31, 26, 55]
    df = spark.createDataFrame(list(zip(masks, watch)), "mask long, watch long")
    out = df.select(add_watch_bits(F.col("mask"), F.col("watch"), [(30, 32), (60, 64), (100, 128)]).alias("m")).collect()
    assert [r.m for r in out] == [33, 3, 250, 62, 6, 36]


def _events(spark, per_user):
    rows = [(u, i, 4.0, 100 + k) for u, items in per_user.items() for k, i in enumerate(items)]
    return spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")


def test_leave_last_out_and_ranking_examples(spark):
    ev = _events(spark, {1: [10, 20, 30, 40, 50], 2: [7], 3: []})
    ev = ev.unionByName(spark.createDataFrame([], ev.schema))
    ev_ = Q.leave_last_out(ev, max_len=3, drop_last=0).collect()
    u1 = [r for r in ev_ if r.user_id == 1][0]
    assert [e.item_id for e in u1.history] == [20, 30, 40] and u1.target.item_id == 50
    u2 = [r for r in ev_ if r.user_id == 2][0]
    assert u2.history == [] and u2.target.item_id == 7
    tr = [r for r in Q.leave_last_out(ev, max_len=3, drop_last=1).collect() if r.user_id == 1][0]
    assert [e.item_id for e in tr.history] == [10, 20, 30] and tr.target.item_id == 40
    rk = Q.ranking_examples(_events(spark, {1: [1, 2, 3, 4, 5, 6, 7]}), num_candidates=2, max_seq_len=5).first()
    assert [e.item_id for e in rk.history] == [1, 2, 3] and [e.item_id for e in rk.candidates] == [6, 7]
    assert Q.ranking_examples(ev, num_candidates=1, max_seq_len=5).filter("user_id = 2").count() == 0


def test_tied_times_use_item_order(spark):
    rows = [(1, 30, 4.0, 5), (1, 10, 4.0, 5), (1, 20, 1.0, 5)]
    ev = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    seq = Q.build_sequences(ev).first()
    assert [e.item_id for e in seq.events] == [10, 20, 30]


def test_global_rank_spans_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    ranked = global_rank(df, ["v"], "r", start=1).toPandas().sort_values("v")
    assert list(ranked["r"]) == list(range(1, 1001))
    g = spark.range(0, 300).select((F.col("id") % 3).alias("g"), F.col("id").alias("v"))
    within = rank_within_groups(g, "g", ["v"], "r", start=0).toPandas()
    for _, grp in within.groupby("g"):
        assert sorted(grp["r"]) == list(range(100))


def test_parse_list_forms(spark):
    df = spark.createDataFrame([("1,2, 3",), ("[4, 5]",), ("7",), ("",), ("[]",), (" [ 8 ] ",)], "s string")
    got = [r.x for r in df.select(parse_list(F.col("s"), "bigint").alias("x")).collect()]
    assert got == [[1, 2, 3], [4, 5], [7], [], [], [8]]

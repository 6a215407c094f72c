"""Training-example jobs cut from per-user histories: ranking and retrieval examples,
sampling, splits, shard export, token layouts and position/time features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqrec.config import work_path
from seqrec.functions.actions import action_mask, rating_action_bit
from seqrec.functions.lists import last_n
from seqrec.functions.random import u01
from seqrec.operators import sequences as Q
from seqrec.operators.ordering import global_rank, rank_within_groups
from seqrec.operators.prepare import smallest_profile
from seqrec.plans.common import clean_rating_log
from seqrec.plans.preparation import PROFILE_COLUMNS
from seqrec.sources.tables import read_table

ENGAGEMENT_EVENT_ORDER = ("time_ms", "segment", "video_id", "mask", "play_time_ms", "duration_ms")


def _ranking(spark: SparkSession, data_dir: str, c: int, m: int, k: int) -> DataFrame:
    return Q.ranking_examples(clean_rating_log(spark, data_dir), num_candidates=c, max_seq_len=m, context=k)


def ranking_examples(spark: SparkSession, data_dir: str, num_candidates: int = 1, max_seq_len: int = 200, context: int = 0) -> DataFrame:
    """Candidates are each user's last events; history the oldest events before them; query time
    the newest history timestamp (0 if none); candidate labels rating >= 3.5."""
    ex = _ranking(spark, data_dir, num_candidates, max_seq_len, context)
    return ex.select(
        "user_id",
        F.col("history.item_id").alias("history_item_ids"),
        F.col("history.rating").alias("history_ratings"),
        F.col("history.ts").alias("history_ts"),
        F.col("candidates.item_id").alias("cand_item_ids"),
        F.col("candidates.rating").alias("cand_ratings"),
        F.transform("candidates", lambda e: F.when(e["rating"] >= 3.5, 1.0).otherwise(0.0)).alias("cand_labels"),
        F.coalesce(F.array_max("history.ts"), F.lit(0).cast("long")).alias("query_ts"),
    )


def next_item_pairs(spark: SparkSession, data_dir: str, max_len: int = 200) -> DataFrame:
    """(position, next item) supervision pairs over the newest ``max_len + 1`` events before the held-out last one."""
    clean = clean_rating_log(spark, data_dir)
    seq = Q.collect_events(Q.newest_per_user(clean, max_len + 2))
    kept = seq.select("user_id", last_n(F.slice("events", 1, F.size("events") - 1), max_len + 1).alias("ev"))
    kept = kept.filter(F.size("ev") >= 2)
    pairs = kept.select("user_id", "ev", F.posexplode(F.slice("ev", 1, F.size("ev") - 1)).alias("pos", "e"))
    nxt = F.try_element_at("ev", F.col("pos") + 2)
    return pairs.select(
        "user_id",
        F.col("pos").cast("int"),
        F.col("e.item_id").alias("item_id"),
        nxt["item_id"].alias("next_item_id"),
        nxt["ts"].alias("next_ts"),
        nxt["rating"].alias("next_rating"),
        F.lit(1.0).alias("weight"),
    )


def sample_positions(spark: SparkSession, data_dir: str, rate: float = 0.8, drop_last: int = 1, seed: int = 0, max_len: int = 200) -> DataFrame:
    """Keep each eligible event with probability ``rate``; the last kept event is the target.

    The keep draw of an event is fixed by (seed, user, the event's order key), which
    identifies its position in the user's history one-to-one.
    """
    clean = clean_rating_log(spark, data_dir)
    last = Q.newest_per_user(clean, drop_last)
    eligible = clean.join(last, ["user_id", "item_id", "rating", "ts"], "left_anti")
    counts = eligible.groupBy("user_id").agg(F.count(F.lit(1)).alias("eligible"))
    kept = eligible.filter(u01(seed, "user_id", "ts", "item_id", "rating") < rate)
    kept_n = kept.groupBy("user_id").agg(F.count(F.lit(1)).alias("kept"))
    seq = Q.collect_events(Q.newest_per_user(kept, max_len + 1))
    return (
        seq.join(kept_n, "user_id")
        .join(counts, "user_id")
        .select(
            "user_id",
            "eligible",
            "kept",
            F.slice("events.item_id", 1, F.size("events") - 1).alias("history_item_ids"),
            F.try_element_at("events.item_id", F.lit(-1)).alias("target_item_id"),
        )
    )


def stochastic_length(spark: SparkSession, data_dir: str, n: int = 200, alpha: float = 1.5, seed: int = 0) -> DataFrame:
    """Shrink a history of length L > T = floor(N^(alpha/2)) to its newest T events with
    probability 1 - N^alpha / L^2, by a draw fixed by (seed, user)."""
    clean = clean_rating_log(spark, data_dir)
    t = int(math.floor(n ** (alpha / 2)))
    na = float(n**alpha)
    lengths = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("original_length"))
    p = F.greatest(F.lit(1.0) - F.lit(na) / (F.col("original_length").cast("double") ** 2), F.lit(0.0))
    decided = lengths.withColumn("shrunk", (F.col("original_length") > t) & (u01(seed, "user_id") < p))
    shrunk_users = decided.filter("shrunk").select("user_id")
    full_users = decided.filter("NOT shrunk").select("user_id")
    short = Q.newest_per_user(clean.join(shrunk_users, "user_id", "left_semi"), t)
    full = clean.join(full_users, "user_id", "left_semi")
    seq = Q.collect_events(short.unionByName(full))
    return seq.join(decided, "user_id").select(
        "user_id",
        F.col("original_length").cast("int"),
        F.size("events").cast("int").alias("length"),
        F.col("events.item_id").alias("item_ids"),
    )


def _ranked_users(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    users = clean_rating_log(spark, data_dir).select("user_id").distinct()
    return global_rank(users, ["user_id"], "row_index", start=start)


def split_by_block(spark: SparkSession, data_dir: str, blocks: int = 10, share: float = 0.75) -> DataFrame:
    """Equal contiguous blocks of users by id; the first ``round(share * size)`` of each block train."""
    ranked = _ranked_users(spark, data_dir)
    n = ranked.count()
    size = n // blocks
    if size == 0:
        return ranked.limit(0).select("user_id", "row_index", F.lit(0).alias("block"), F.lit("").alias("split"))
    cut = round(share * size)
    kept = ranked.filter(F.col("row_index") < blocks * size)
    block = F.floor(F.col("row_index") / size).cast("int")
    offset = F.col("row_index") - block * size
    return kept.select(
        "user_id", "row_index", block.alias("block"), F.when(offset < cut, "train").otherwise("test").alias("split")
    )


def shuffled_batches(users: DataFrame, n_users: int, shards: int, batch_size: int, seed: int, epochs: int = 1, drop_last: bool = False) -> DataFrame:
    """Contiguous shards by rank, then a seeded per-epoch order within each shard cut into batches.

    ``users`` has (user_id, row_index from 0).  Returns (epoch, user_id, shard, batch, offset).
    """
    shard = F.floor(F.col("row_index") * shards / F.lit(n_users)).cast("int")
    ep = users.withColumn("shard", shard).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    ep = ep.withColumn("_draw", u01(seed, "epoch", "user_id")).withColumn("_group", F.concat_ws(":", "epoch", "shard"))
    ordered = rank_within_groups(ep, "_group", ["_draw", "user_id"], "_order", start=0)
    out = ordered.select(
        F.col("epoch").cast("int"),
        "user_id",
        "shard",
        F.floor(F.col("_order") / batch_size).cast("int").alias("batch"),
        F.pmod(F.col("_order"), F.lit(batch_size)).cast("int").alias("offset"),
    )
    if drop_last:
        sizes = ordered.groupBy("epoch", "shard").agg(F.count(F.lit(1)).alias("_size"))
        out = out.join(sizes, ["epoch", "shard"]).filter(F.col("batch") < F.floor(F.col("_size") / batch_size)).drop("_size")
    return out


def assign_batches(
    spark: SparkSession, data_dir: str, epochs: int = 1, shards: int = 4, batch_size: int = 128, drop_last: bool = True, seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Users in contiguous shards, shuffled per epoch and cut into fixed-size batches; written
    partitioned by epoch and shard and returned as read back."""
    ranked = _ranked_users(spark, data_dir)
    n = ranked.count()
    batches = shuffled_batches(ranked, n, shards, batch_size, seed, epochs, drop_last)
    out = output or work_path(spark, "batches")
    batches.write.mode("errorifexists").partitionBy("epoch", "shard").parquet(out)
    schema = "user_id bigint, batch int, offset int, epoch int, shard int"
    return spark.read.schema(schema).parquet(out).select("epoch", "user_id", "shard", "batch", "offset")


def training_shard_export(
    spark: SparkSession, data_dir: str, width: int = 200, shards: int = 4, batch_size: int = 128, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Leave-last-out training rows padded to ``width``, in contiguous shards and shuffled batches,
    written partitioned by shard."""
    clean = clean_rating_log(spark, data_dir)
    ex = Q.leave_last_out(clean, max_len=width, drop_last=1).filter(F.col("remaining") >= 2)
    ranked = global_rank(ex.select("user_id"), ["user_id"], "row_index", start=0)
    n = ranked.count()
    batches = shuffled_batches(ranked, n, shards, batch_size, seed, epochs=1, drop_last=False).drop("epoch")
    hist = F.col("history.item_id")
    padded = F.concat(hist, F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(hist)))
    rows = ex.join(batches, "user_id").select(
        "user_id", "shard", "batch", "offset", F.size(hist).cast("int").alias("length"), padded.alias("history_item_ids"),
        F.col("target.item_id").alias("target_item_id"), F.col("target.ts").alias("target_ts"),
    )
    out = output or work_path(spark, "training-shards")
    rows.write.mode("errorifexists").partitionBy("shard").parquet(out)
    return spark.read.parquet(out).select(
        "user_id", "shard", "batch", "offset", "length", "history_item_ids", "target_item_id", "target_ts"
    )


def _newest_histories(spark: SparkSession, data_dir: str, max_len: int = 200) -> DataFrame:
    return Q.build_sequences(clean_rating_log(spark, data_dir), max_len=max_len)


def prepend_context(spark: SparkSession, data_dir: str, max_len: int = 200, min_len_occupation: int = 4) -> DataFrame:
    """Prepend [age_group, occupation, 0] context tokens with timestamp 0; occupation is blanked
    for histories shorter than ``min_len_occupation``."""
    seq = _newest_histories(spark, data_dir, max_len)
    prof = smallest_profile(read_table(spark, data_dir, "viewers"), PROFILE_COLUMNS).select("user_id", "age_group", "occupation")
    j = seq.join(prof, "user_id", "left")
    n = F.size("events")
    age = F.coalesce(F.col("age_group").cast("long"), F.lit(0).cast("long"))
    occ = F.when(n < min_len_occupation, F.lit(0).cast("long")).otherwise(F.coalesce(F.col("occupation").cast("long"), F.lit(0).cast("long")))
    ctx = F.array(age, occ, F.lit(0).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), 3)
    return j.select(
        "user_id", ctx.alias("context"), F.concat(ctx, F.col("events.item_id")).alias("item_ids"),
        F.concat(zeros, F.col("events.ts")).alias("timestamps"),
    )


def _engagement_events(spark: SparkSession, data_dir: str) -> DataFrame:
    eng = read_table(spark, data_dir, "engagements").distinct()
    return eng.withColumn("mask", action_mask())


def interleave_actions(spark: SparkSession, data_dir: str, mode: str = "train", max_len: int = 200) -> DataFrame:
    """Item and action tokens interleaved: history (video, mask) pairs, then the candidate video
    and, in training only, its mask; timestamps repeat per token."""
    ev = _engagement_events(spark, data_dir)
    seq = Q.build_sequences(ev, "user_id", ENGAGEMENT_EVENT_ORDER, max_len=max_len + 1).filter(F.size("events") >= 2)
    hist = F.slice("events", 1, F.size("events") - 1)
    cand = F.try_element_at("events", F.lit(-1))
    train = mode == "train"
    pairs = F.flatten(F.transform(hist, lambda e: F.array(e["video_id"], e["mask"])))
    pair_ts = F.flatten(F.transform(hist, lambda e: F.array(e["time_ms"], e["time_ms"])))
    pair_act = F.flatten(F.transform(hist, lambda e: F.array(F.lit(False), F.lit(True))))
    tail = F.array(cand["video_id"], cand["mask"]) if train else F.array(cand["video_id"])
    tail_ts = F.array(cand["time_ms"], cand["time_ms"]) if train else F.array(cand["time_ms"])
    tail_act = F.array(F.lit(False), F.lit(True)) if train else F.array(F.lit(False))
    return seq.select(
        "user_id", F.concat(pairs, tail).alias("tokens"), F.concat(pair_ts, tail_ts).alias("token_ts"),
        F.concat(pair_act, tail_act).alias("is_action"),
    )


def engagement_ranking_examples(spark: SparkSession, data_dir: str, num_candidates: int = 1, max_seq_len: int = 200) -> DataFrame:
    """Last views as candidates with click / like / long-view labels and watch time; the oldest
    kept history with action masks."""
    ev = _engagement_events(spark, data_dir)
    ex = Q.ranking_examples(ev, num_candidates, max_seq_len, 0, "user_id", ENGAGEMENT_EVENT_ORDER)

    def label(bit: int) -> Column:
        return F.transform("candidates", lambda e: F.when(e["mask"].bitwiseAND(F.lit(bit)) > 0, 1.0).otherwise(0.0))

    return ex.select(
        "user_id",
        F.col("history.video_id").alias("history_video_ids"),
        F.col("history.mask").alias("history_masks"),
        F.col("candidates.video_id").alias("cand_video_ids"),
        label(1).alias("cand_click"),
        label(2).alias("cand_like"),
        label(64).alias("cand_long_view"),
        F.col("candidates.play_time_ms").alias("cand_watch_ms"),
        F.array_max("history.time_ms").alias("query_ts"),
    )


def padded_histories(spark: SparkSession, data_dir: str, width: int = 200, pad: str = "zero") -> DataFrame:
    """Newest ``width`` events per user as fixed-width arrays with the true length."""
    seq = _newest_histories(spark, data_dir, width)
    n = F.size("events")

    def fill(arr: Column, zero) -> Column:
        if pad == "last":
            filler = F.coalesce(F.try_element_at(arr, F.lit(-1)), F.lit(zero))
        else:
            filler = F.lit(zero)
        return F.concat(arr, F.array_repeat(filler, F.lit(width) - F.size(arr)))

    return seq.select(
        "user_id", n.cast("int").alias("length"), fill(F.col("events.item_id"), 0).cast("array<bigint>").alias("item_ids"),
        fill(F.col("events.rating"), 0.0).cast("array<double>").alias("ratings"),
        fill(F.col("events.ts"), 0).cast("array<bigint>").alias("timestamps"),
    )


def unpad(padded: DataFrame) -> DataFrame:
    """Inverse of the fixed-width export: the first ``length`` elements of each list."""
    return padded.select(
        "user_id", *[F.slice(c, 1, F.col("length")).alias(c) for c in ("item_ids", "ratings", "timestamps")]
    )


def pad_sequences(spark: SparkSession, data_dir: str, width: int = 200, pad: str = "zero", output: str | None = None) -> DataFrame:
    """Write fixed-width history rows and return them as read back."""
    out = output or work_path(spark, "padded")
    padded_histories(spark, data_dir, width, pad).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def split_recent_window(spark: SparkSession, data_dir: str, window: int = 50, targets: int = 1, context: int = 0) -> DataFrame:
    """Old prefix of max(0, L - window - targets - context) items, and the recent rest."""
    seq = Q.collect_events(clean_rating_log(spark, data_dir))
    items = F.col("events.item_id")
    cut = F.greatest(F.size(items) - (window + targets + context), F.lit(0))
    return seq.select(
        "user_id", F.slice(items, 1, cut).alias("prefix_item_ids"), F.slice(items, cut + 1, F.size(items)).alias("recent_item_ids")
    )


def rejoin_recent_window(split: DataFrame) -> DataFrame:
    return split.select("user_id", F.concat("prefix_item_ids", "recent_item_ids").alias("item_ids"))


def _sequence_tokens(ex: DataFrame) -> DataFrame:
    """History then candidates as token rows (user_id, pos, e, is_candidate, h, length)."""
    tokens = F.concat(
        F.transform("history", lambda e: F.struct(e["item_id"].alias("item_id"), e["ts"].alias("ts"), e["rating"].alias("rating"), F.lit(False).alias("cand"))),
        F.transform("candidates", lambda e: F.struct(e["item_id"].alias("item_id"), e["ts"].alias("ts"), e["rating"].alias("rating"), F.lit(True).alias("cand"))),
    )
    return ex.select(
        "user_id", F.size("history").alias("h"), (F.size("history") + F.size("candidates")).alias("L"),
        F.coalesce(F.array_max("history.ts"), F.lit(0).cast("long")).alias("query_ts"), F.posexplode(tokens).alias("pos", "e"),
    )


def position_buckets(
    spark: SparkSession, data_dir: str, num_candidates: int = 1, max_seq_len: int = 200, context: int = 0, max_pos: int = 200
) -> DataFrame:
    """Relative position index of every token, counting back from the newest history event."""
    ex = _ranking(spark, data_dir, num_candidates, max_seq_len, context)
    t = _sequence_tokens(ex)
    h = F.col("L") - num_candidates
    pos = F.col("pos")
    idx = F.least(h - F.least(pos, h) + context, F.lit(max_pos - 1))
    idx = F.when(pos < context, pos).otherwise(idx)
    return t.select("user_id", pos.cast("int").alias("pos"), F.col("e.item_id").alias("item_id"), idx.cast("int").alias("position_index"))


def ranking_feature_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-token rows of ranking examples with labels, hidden candidate actions, position
    indices and recency buckets."""
    ex = _ranking(spark, data_dir, 1, 200, 0)
    t = _sequence_tokens(ex)
    pos, h = F.col("pos"), F.col("L") - 1
    cand = F.col("e.cand")
    age = F.greatest((F.col("query_ts") - F.col("e.ts")).cast("double"), F.lit(1e-6))
    return t.select(
        "user_id", pos.cast("int").alias("pos"), F.col("e.item_id").alias("item_id"), cand.alias("is_candidate"),
        F.when(cand, F.lit(0).cast("long")).otherwise(rating_action_bit(F.col("e.rating"))).alias("action_bit"),
        F.when(cand, F.when(F.col("e.rating") >= 3.5, 1.0).otherwise(0.0)).alias("label"),
        F.least(h - F.least(pos, h), F.lit(199)).cast("int").alias("position_index"),
        F.least(F.floor(F.sqrt(age / 60.0)), F.lit(128)).cast("int").alias("recency_bucket"),
    )


def recency_buckets(spark: SparkSession, data_dir: str, fn: str = "sqrt", buckets: int = 128, max_len: int = 200) -> DataFrame:
    """Bucket of each history event by its age before the user's last kept event."""
    seq = _newest_histories(spark, data_dir, max_len)
    rows = seq.select("user_id", F.try_element_at("events.ts", F.lit(-1)).alias("last_ts"), F.posexplode("events.ts").alias("pos", "ts"))
    age = F.col("last_ts") - F.col("ts")
    x = F.greatest(age.cast("double"), F.lit(1e-6)) / 60.0
    f = F.sqrt(x) if fn == "sqrt" else F.log(x)
    bucket = F.least(F.greatest(F.floor(f), F.lit(0)), F.lit(buckets))
    return rows.select("user_id", F.col("pos").cast("int"), "ts", age.alias("age"), bucket.cast("int").alias("bucket"))


def pairwise_gap_buckets(spark: SparkSession, data_dir: str, n: int = 50) -> DataFrame:
    """Log time-gap bucket and relative position index of every causal pair in the newest window."""
    seq = _newest_histories(spark, data_dir, n + 1).filter(F.size("events") >= 2)
    base = seq.select("user_id", F.col("events.ts").alias("ts"))
    rows = base.select("user_id", "ts", F.posexplode(F.slice("ts", 1, F.size("ts") - 1)).alias("i", "_ti"))
    rows = rows.select("user_id", "ts", "i", F.posexplode(F.slice("ts", 1, F.col("i") + 1)).alias("j", "tj"))
    gap = F.abs(F.try_element_at("ts", F.col("i") + 2) - F.col("tj")).cast("double")
    bucket = F.least(F.floor(F.log(F.greatest(gap, F.lit(1.0))) / 0.301), F.lit(128))
    return rows.select(
        "user_id", F.col("i").cast("int"), F.col("j").cast("int"), bucket.cast("int").alias("time_bucket"),
        (F.lit(n - 1) + F.col("j") - F.col("i")).cast("int").alias("pos_index"),
    )


def visible_pairs(spark: SparkSession, data_dir: str, num_candidates: int = 2, max_seq_len: int = 200) -> DataFrame:
    """Leak-free (row, visible row) pairs: history sees itself and the past; candidates see
    the history and themselves only."""
    ex = _ranking(spark, data_dir, num_candidates, max_seq_len, 0)
    base = ex.select("user_id", F.size("history").alias("h"), (F.size("history") + F.size("candidates")).alias("L"))
    rows = base.select("user_id", "h", F.explode(F.sequence(F.lit(0), F.col("L") - 1)).alias("i"))
    seen = F.when(F.col("i") < F.col("h"), F.sequence(F.lit(0), F.col("i"))).otherwise(
        F.concat(F.when(F.col("h") > 0, F.sequence(F.lit(0), F.col("h") - 1)).otherwise(F.array().cast("array<int>")), F.array(F.col("i")))
    )
    pairs = rows.select("user_id", "i", F.explode(seen).alias("j"))
    return pairs.select("user_id", F.col("i").cast("int"), F.col("j").cast("int"))


# ---------------------------------------------------------------------------
# period log


def period_slots(period_log: DataFrame) -> DataFrame:
    """One row per (user, slot) with aligned lists; misaligned rows dropped."""
    rows = period_log.dropDuplicates(["user_id", "slot"])
    aligned = (F.size("cand_item_ids") == F.size("cand_ratings")) & (F.size("event_item_ids") == F.size("event_ratings"))
    return rows.filter(aligned)


def _first_events(slots: DataFrame, n: int) -> DataFrame:
    """Each user's first ``n`` events of the slot-ordered event stream, as rows
    (user_id, slot, pos, item_id, rating).  The row-number filter is planned as a
    window group limit, so every map task sends at most ``n`` rows per user."""
    ev = slots.select("user_id", "slot", "event_ratings", F.posexplode("event_item_ids").alias("pos", "item_id"))
    ev = ev.select("user_id", "slot", "pos", "item_id", F.element_at("event_ratings", F.col("pos") + 1).alias("rating"))
    return Q.oldest_per_user(ev, n, order=("slot", "pos"))


def point_in_time(slots: DataFrame, max_history: int = 200, max_candidates: int = 20) -> DataFrame:
    """For each active train or inference slot: history is the events of the user's earlier
    slots (the eval slot excluded for inference), candidates this slot's own.

    A history is the first ``max_history`` events of the user's earlier slots, so it
    is always a part of the first ``max_history`` events of the user's whole stream.
    Those (with and without eval slots) are taken once per user with a group limit
    and each chosen slot keeps the ones from smaller slot numbers: the work per slot
    is bounded by ``max_history`` however many slots or events a user has.
    """
    is_eval = F.col("phase").eqNullSafe("eval")
    first_all = _first_events(slots, max_history).withColumn("_ne", F.lit(False))
    first_ne = _first_events(slots.filter(~is_eval), max_history).withColumn("_ne", F.lit(True))
    ev = F.struct("slot", "pos", "item_id", "rating")
    firsts = first_all.unionByName(first_ne).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("_ne"), ev))).alias("_all"),
        F.sort_array(F.collect_list(F.when(F.col("_ne"), ev))).alias("_noeval"),
    )
    active = (F.size("cand_item_ids") > 0) | (F.size("event_item_ids") > 0)
    chosen = slots.filter(active & F.col("phase").isin("train", "inference"))
    pool = F.when(F.col("phase") == "inference", F.col("_noeval")).otherwise(F.col("_all"))
    prior = F.filter(F.coalesce(pool, F.array().cast("array<struct<slot:int,pos:int,item_id:bigint,rating:float>>")), lambda e: e["slot"] < F.col("slot"))
    out = chosen.join(firsts, "user_id", "left").withColumn("_h", F.slice(prior, 1, max_history))
    return out.select(
        "user_id", "slot", "period", "phase",
        F.col("_h.item_id").alias("history_item_ids"),
        F.col("_h.rating").alias("history_ratings"),
        F.slice("cand_item_ids", 1, max_candidates).alias("cand_item_ids"),
        F.slice("cand_ratings", 1, max_candidates).alias("cand_ratings"),
    )


def point_in_time_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free ranking examples per user and period of the period log."""
    return point_in_time(period_slots(read_table(spark, data_dir, "period_log")))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per (phase, period) and their running total over the phase's periods."""
    rows = read_table(spark, data_dir, "period_log").dropDuplicates(["user_id", "slot"]).filter(
        F.col("phase").isin("train", "eval", "inference")
    )
    active = (F.size("cand_item_ids") > 0) | (F.size("event_item_ids") > 0)
    counts = rows.groupBy("phase", "period").agg(F.count_distinct(F.when(active, F.col("user_id"))).alias("active_users"))
    w = Window.partitionBy("phase").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    return counts.select("phase", "period", F.col("active_users").cast("long"), F.sum("active_users").over(w).cast("long").alias("cumulative_users"))


# Reference SQL (DuckDB; tables as views under their names).
ACTIVE_USERS_SQL = """
WITH r AS (SELECT DISTINCT ON (user_id, slot) * FROM period_log WHERE phase IN ('train', 'eval', 'inference')),
a AS (SELECT phase, period,
        count(DISTINCT CASE WHEN len(cand_item_ids) > 0 OR len(event_item_ids) > 0 THEN user_id END) AS active_users
      FROM r GROUP BY phase, period)
SELECT phase, period, active_users, sum(active_users) OVER (PARTITION BY phase ORDER BY period) AS cumulative_users FROM a
"""

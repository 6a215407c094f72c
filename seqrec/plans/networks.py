"""Retrieval with saved sequence networks: user vectors, recommendation lists, and a comparison of networks."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package, work_path
from seqrec.operators.embeddings import normalize_vectors
from seqrec.operators.encoders import user_vectors
from seqrec.operators.metrics import retrieval_metrics
from seqrec.operators.retrieval import target_ranks, top_k_items
from seqrec.operators.sequences import collect_events, leave_last_out, newest_per_user
from seqrec.plans.common import HISTORY_LEN, VECTOR_DIM, catalogue, clean_rating_log, supported_rating_log
from seqrec.sources.networks import SavedNetwork, load_network
from seqrec.sources.tables import read_table

COMPARED_CUTOFFS = (10, 50, 200)
#: Users whose events are encoded at once.
USERS_AT_ONCE = 256


def _encoded(users: pa.RecordBatch, net: SavedNetwork) -> pa.RecordBatch:
    """User vectors of some users, whose events become NumPy arrays one by one."""
    pdf = users.to_pandas()
    vectors = user_vectors(net, list(pdf["vec"]), list(pdf["ts"]), pdf["asked_at"].to_numpy())
    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]), pa.array(vectors.ravel()))
    return pa.RecordBatch.from_arrays([users.column("user_id"), pa.array(pdf["ts"].map(len).to_numpy(np.int32)), lists], ["user_id", "length", "vec"])


def encode_histories(histories: DataFrame, items: DataFrame, net: SavedNetwork) -> DataFrame:
    """One vector per user from a saved network: (user_id, length, vec).

    ``histories``: (user_id, events, asked_at), events oldest first with ``ts`` and ``item_id``.  Events whose item has
    no vector are skipped; ``length`` counts the others, and a user without any gets a zero vector.  ``asked_at`` is the
    time of the request, by default that of the last event.
    """
    ship_package(histories.sparkSession)
    net_ = histories.sparkSession.sparkContext.broadcast(net)
    events = histories.select("user_id", "asked_at", F.posexplode_outer("events").alias("pos", "e")).select("user_id", "asked_at", "pos", "e.ts", "e.item_id")
    known = events.join(items.select("item_id", "vec"), "item_id", "left")
    event = F.when(F.col("vec").isNotNull(), F.struct("pos", "ts", "vec"))
    users = known.groupBy("user_id").agg(F.first("asked_at").alias("asked_at"), F.sort_array(F.collect_list(event)).alias("e"))
    users = users.select("user_id", F.coalesce("asked_at", F.try_element_at("e.ts", F.lit(-1)), F.lit(0)).alias("asked_at"), "e.ts", "e.vec")

    def encode(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, USERS_AT_ONCE):
                yield _encoded(batch.slice(at, USERS_AT_ONCE), net_.value)

    return users.mapInArrow(encode, "user_id long, length int, vec array<double>")


def _recent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    newest = collect_events(newest_per_user(clean_rating_log(spark, data_dir), HISTORY_LEN))
    return newest.withColumn("asked_at", F.lit(None).cast("long"))


def _encode_saved(spark: SparkSession, data_dir: str, network: str) -> DataFrame:
    net = load_network(read_table(spark, data_dir, "network_weights"), network)
    return encode_histories(_recent_events(spark, data_dir), catalogue(spark, data_dir), net).where("length > 0")


def encode_users_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalised user vectors from the newest complete save of the gated pointwise-attention network."""
    norm = F.greatest(F.sqrt(F.aggregate("vec", F.lit(0.0), lambda s, x: s + x * x)), F.lit(1e-6))
    return _encode_saved(spark, data_dir, "gated").withColumn("norm", norm).select("user_id", "length", F.transform("vec", lambda x: x / F.col("norm")).alias("vec"))


def encode_users_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """User vectors from the newest complete save of the softmax self-attention network."""
    return _encode_saved(spark, data_dir, "softmax")


def network_recommendations(histories: DataFrame, items: DataFrame, net: SavedNetwork, k: int = 10) -> DataFrame:
    """Each user's ``k`` best items outside the history by cosine with the network's user vector.

    Returns (user_id, item_ids, scores), best first and equal scores by item id; both lists are empty for a user none of
    whose events has a vector.
    """
    unit = normalize_vectors(items, VECTOR_DIM)
    users = encode_histories(histories, items, net).withColumnRenamed("vec", "history_vec")
    cosine = normalize_vectors(users.select(F.col("user_id").alias("item_id"), F.col("history_vec").alias("vec"), "length").where("length > 0"), VECTOR_DIM)
    queries = cosine.select(F.col("item_id").alias("user_id"), F.col("vec").alias("uvec"), F.lit(k).alias("k"))
    seen = histories.select("user_id", F.col("events.item_id").alias("exclude"))
    best = top_k_items(queries.join(seen, "user_id"), unit, VECTOR_DIM, exclude=True)
    lists = best.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("best"))
    none = F.array()
    return histories.select("user_id").join(lists, "user_id", "left").select(
        "user_id", F.coalesce("best.item_id", none.cast("array<long>")).alias("item_ids"), F.coalesce("best.score", none.cast("array<double>")).alias("scores")
    )


def trained_network_recommendations(spark: SparkSession, data_dir: str, k: int = 10, output: str | None = None) -> DataFrame:
    """Load the newest complete gated network, encode every user's newest ratings, write each user's ``k`` best unseen
    items to ``output`` and return them."""
    out = output or work_path(spark, "network-recommendations")
    net = load_network(read_table(spark, data_dir, "network_weights"), "gated")
    network_recommendations(_recent_events(spark, data_dir), catalogue(spark, data_dir), net, k).write.parquet(out)
    return spark.read.parquet(out)


def compare_networks(examples: DataFrame, items: DataFrame, nets: list[SavedNetwork]) -> DataFrame:
    """Hit rate and NDCG of each network on the same held-out targets.

    ``examples``: (user_id, history, target) as ``leave_last_out`` gives them.  The network is asked at the target's time.
    """
    unit = normalize_vectors(items, VECTOR_DIM)
    histories = examples.select("user_id", F.col("history").alias("events"), F.col("target.ts").alias("asked_at"))
    targets = examples.select("user_id", F.col("target.item_id").alias("target_item_id"), F.col("history.item_id").alias("seen_items"))
    rows = []
    for net in nets:
        vectors = encode_histories(histories, items, net).select(F.col("user_id").alias("item_id"), "vec")
        users = normalize_vectors(vectors, VECTOR_DIM).select(F.col("item_id").alias("user_id"), F.col("vec").alias("uvec"))
        metrics = retrieval_metrics(target_ranks(targets.join(users, "user_id"), unit, VECTOR_DIM), COMPARED_CUTOFFS, COMPARED_CUTOFFS).drop("mrr")
        rows.append(metrics.select(F.lit(net.network).alias("network"), F.lit(net.version).alias("version"), "*"))
    return reduce(DataFrame.unionByName, rows)


def retrieval_network_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the newest complete save of each retrieval network on every user's held-out last rating."""
    examples = leave_last_out(supported_rating_log(spark, data_dir), max_len=HISTORY_LEN, drop_last=0)
    weights = read_table(spark, data_dir, "network_weights")
    return compare_networks(examples, catalogue(spark, data_dir), [load_network(weights, name) for name in ("gated", "softmax")])

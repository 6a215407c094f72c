"""Feature-store and request jobs, recommendation lists, and the log readers that feed them."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package, work_path
from seqrec.functions.lists import last_n
from seqrec.operators import metrics as M
from seqrec.operators.embeddings import mean_vectors
from seqrec.operators.retrieval import top_k_items
from seqrec.operators.sequences import collect_events, newest_per_user
from seqrec.plans.common import VECTOR_DIM, catalogue, clean_rating_log
from seqrec.sources import interactions
from seqrec.sources.requests import REQUEST_FILE_SCHEMA, export_requests
from seqrec.sources.snapshots import complete_histories, judged_snapshots, latest_snapshots, parse_snapshots
from seqrec.sources.tables import SCHEMAS, read_table
from seqrec.sources.versions import next_number, read_version_before, write_version

SNAPSHOT_COLUMNS = ["user_id", "event_time", "item_ids", "ratings", "timestamps", "aligned"]


def read_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, aligned-flagged lists of every distinct stored history record."""
    return parse_snapshots(read_table(spark, data_dir, "user_snapshots")).select(*SNAPSHOT_COLUMNS)


def append_feature_records(records: DataFrame, table: str) -> None:
    """Append raw records to a feature table (an append-only Parquet folder)."""
    records.write.mode("append").parquet(table)


def feature_store_refresh(spark: SparkSession, data_dir: str, feature_table: str | None = None) -> DataFrame:
    """Append the stamped history records to the user feature table, and keep and return the latest parsed record per
    user as a new version of ``<feature table>-latest``."""
    table = feature_table or work_path(spark, "user-features")
    append_feature_records(read_table(spark, data_dir, "user_snapshots"), table)
    stored = spark.read.schema(SCHEMAS["user_snapshots"]).parquet(table)
    view = f"{table.rstrip('/')}-latest"
    return write_version(latest_snapshots(stored).select(*SNAPSHOT_COLUMNS), view, next_number(spark, view))


def request_export(spark: SparkSession, data_dir: str, top_k: int = 20, limit: int | None = None, files: int = 1, output: str | None = None) -> DataFrame:
    """Latest stored history per user as JSON-lines requests in ``files`` files."""
    latest = latest_snapshots(read_table(spark, data_dir, "user_snapshots"))
    rows = latest.select("user_id", F.col("item_ids").alias("sequence"), F.lit(top_k).cast("int").alias("top_k"))
    if limit is not None:
        rows = rows.orderBy("user_id").limit(limit)
    out = output or work_path(spark, "requests")
    export_requests(rows, out, files)
    return spark.read.schema(REQUEST_FILE_SCHEMA).json(out)


def read_pair_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, item) pair of the expanded log's binary shards as an interaction table."""
    return interactions.read_pair_shards(read_table(spark, data_dir, "pair_shards"))


# ---------------------------------------------------------------------------
# batch recommendation


def recommend(requests: DataFrame, snapshots: DataFrame, item_vectors_catalogue: DataFrame, max_len: int = 200, dim: int = VECTOR_DIM) -> DataFrame:
    """Top unseen items for each valid request.

    ``requests``: parsed requests (request_id, user_id, top_k, sequence) that are valid.
    History is the request's non-empty sequence, else the items of the user's latest
    stored record, else empty; its newest ``max_len`` items are kept.  Returns
    (request_id, user_id, item_ids) ordered by score then item id.
    """
    stored = latest_snapshots(snapshots).select("user_id", F.col("item_ids").alias("_stored"))
    req = requests.join(stored, "user_id", "left")
    hist = F.when(F.size(F.coalesce("sequence", F.array().cast("array<bigint>"))) > 0, F.col("sequence")).otherwise(
        F.coalesce("_stored", F.array().cast("array<bigint>"))
    )
    req = req.withColumn("history", last_n(hist, max_len)).select("request_id", "user_id", "top_k", "history")
    means = mean_vectors(req.select(F.col("request_id").alias("user_id"), F.col("history").alias("item_ids")), item_vectors_catalogue, dim)
    queries = (
        req.filter(F.size("history") > 0)
        .join(means.select(F.col("user_id").alias("request_id"), "mean"), "request_id")
        .select(F.col("request_id").alias("user_id"), F.col("mean").alias("uvec"), F.col("top_k").alias("k"), F.col("history").alias("exclude"))
    )
    top = top_k_items(queries, item_vectors_catalogue, dim, exclude=True)
    lists = top.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id"))).alias("_l"))
    lists = lists.select(F.col("user_id").alias("request_id"), F.col("_l.item_id").alias("item_ids"))
    return req.join(lists, "request_id", "left").select(
        "request_id", "user_id", F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids")
    )


# ---------------------------------------------------------------------------
# prediction log


def _decode_hex_floats(hexes: pd.Series) -> pd.Series:
    out = []
    for h in hexes:
        if h is None or len(h) % 8 != 0:
            out.append(None)
            continue
        try:
            out.append(np.frombuffer(bytes.fromhex(h), dtype="<f4").astype(np.float32))
        except ValueError:
            out.append(None)
    return pd.Series(out, dtype=object)


def decode_prediction_log(log: DataFrame) -> DataFrame:
    """Entries decoded to float lists with a validity flag: (entry_id, sample_id, values, n, valid)."""
    ship_package(log.sparkSession)
    decode = F.pandas_udf(_decode_hex_floats, "array<float>")
    vals = log.select("entry_id", "sample_id", decode(F.trim(F.col("data"))).alias("values"))
    m = F.size("values")
    n = ((m - 1) / 3).cast("int")
    valid = F.col("values").isNotNull() & (m >= 4) & (F.pmod(m - 1, F.lit(3)) == 0) & (F.try_element_at("values", F.lit(-1)) == n.cast("float"))
    return vals.withColumn("n", n).withColumn("valid", F.coalesce(valid, F.lit(False)))


def logged_candidates(decoded: DataFrame) -> DataFrame:
    """One row per scored candidate of each valid decoded entry: prediction, label and weight."""
    rows = decoded.filter("valid").select("entry_id", "sample_id", "values", "n", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
    def at(off):
        return F.try_element_at("values", F.col("pos") + off + 1)

    return rows.select(
        "entry_id", "sample_id", F.col("pos").cast("int"), at(F.lit(0)).alias("pred"), at(F.col("n")).alias("label"),
        at(F.col("n") * 2).alias("weight"),
    )


def entry_report(decoded: DataFrame) -> DataFrame:
    """Number of valid and invalid entries of a decoded accuracy log."""
    return decoded.agg(F.count_if(F.col("valid")).alias("valid_entries"), F.count_if(~F.col("valid")).alias("invalid_entries"))


def read_prediction_log(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """The candidates of the packed accuracy log; the number of invalid entries is written to ``output``."""
    decoded = decode_prediction_log(read_table(spark, data_dir, "prediction_log"))
    entry_report(decoded).write.parquet(output or work_path(spark, "prediction-log-report"))
    return logged_candidates(decoded)


#: Published quality of the ranking model, and the share of it that a serving run must reach.
ACCURACY_TARGETS = {"ne": 0.86687, "accuracy": 0.69651, "gauc": 0.78663}
REQUIRED_SHARE = 0.99


def accuracy_gate(decoded: DataFrame) -> DataFrame:
    """Normalised entropy, accuracy and grouped AUC over all valid entries of a serving run, and whether each meets its
    target: (metric, value, target, passed).  A metric that is undefined has a null value and doesn't pass."""
    rows = logged_candidates(decoded).select("entry_id", *[F.col(c).cast("double").alias(c) for c in ("pred", "label", "weight")])
    sums = rows.agg(*M.classification_sums(F.col("pred"), F.col("label"), F.col("weight")))
    total = F.col("sw")
    values = sums.select(M.ne_from_sums(total, F.col("swy"), F.col("swl")).alias("ne"), M.ratio(F.col("swc"), total).alias("accuracy"))
    auc = M.grouped_auc(rows.where("weight > 0"), [], request="entry_id")
    # Both sides are a single row.
    measured = values.join(auc, F.lit(True)).unpivot([], ["ne", "accuracy", "gauc"], "metric", "value")
    target = F.create_map(*[F.lit(x) for pair in ACCURACY_TARGETS.items() for x in pair])[F.col("metric")]
    met = F.when(F.col("metric") == "ne", F.col("value") <= target / REQUIRED_SHARE).otherwise(F.col("value") >= REQUIRED_SHARE * target)
    return measured.select("metric", "value", target.alias("target"), F.coalesce(met, F.lit(False)).alias("passed"))


def serving_accuracy_gate(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Decide from the packed accuracy log whether the served model meets its targets.

    Entries with a value that is not finite count as invalid too; their number is written to ``output``.
    """
    decoded = decode_prediction_log(read_table(spark, data_dir, "prediction_log"))
    finite = F.forall("values", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    decoded = decoded.withColumn("valid", F.col("valid") & F.coalesce(finite, F.lit(False)))
    entry_report(decoded).write.parquet(output or work_path(spark, "accuracy-gate-report"))
    return accuracy_gate(decoded)


# ---------------------------------------------------------------------------
# period log ingest

#: List elements of the period log that a task turns into rows and sorts by period.
ELEMENTS_PER_TASK = 1 << 20
PERIOD_LONG_SCHEMA = "user_id bigint, slot int, phase string, role string, pos int, item_id bigint, rating float, period int"


def period_log_long(period_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the wide period log into (long rows, misaligned rows).

    Long rows: one per list element, role 'candidate' or 'event', with its position.
    """
    elements = period_log.agg(F.sum(F.size("cand_item_ids") + F.size("event_item_ids"))).first()[0] or 0
    # A slot's few bytes make many rows, so slots are dealt by their number of elements, not by their size.
    tasks = max(period_log.sparkSession.sparkContext.defaultParallelism, math.ceil(elements / ELEMENTS_PER_TASK))
    rows = period_log.repartition(tasks, "user_id", "slot").dropDuplicates(["user_id", "slot"])
    aligned = (F.size("cand_item_ids") == F.size("cand_ratings")) & (F.size("event_item_ids") == F.size("event_ratings"))
    good = rows.filter(aligned)
    bad = rows.filter(~aligned)
    cand = good.select(
        "user_id", "slot", "period", "phase", F.lit("candidate").alias("role"),
        F.posexplode(F.arrays_zip(F.col("cand_item_ids").alias("item_id"), F.col("cand_ratings").alias("rating"))).alias("pos", "e"),
    )
    ev = good.select(
        "user_id", "slot", "period", "phase", F.lit("event").alias("role"),
        F.posexplode(F.arrays_zip(F.col("event_item_ids").alias("item_id"), F.col("event_ratings").alias("rating"))).alias("pos", "e"),
    )
    long = cand.unionByName(ev).select(
        "user_id", "slot", "period", "phase", "role", F.col("pos").cast("int"), F.col("e.item_id").alias("item_id"), F.col("e.rating").alias("rating")
    )
    return long, bad


def period_log_ingest(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Read the wide period log with its schema, quarantine misaligned rows, and write the
    long table partitioned by period; returns the long table as read back."""
    out = output or work_path(spark, "period-log")
    long, bad = period_log_long(read_table(spark, data_dir, "period_log"))
    bad.write.mode("errorifexists").parquet(f"{out}/quarantine")
    long.write.mode("errorifexists").partitionBy("period").parquet(f"{out}/long")
    back = spark.read.schema(PERIOD_LONG_SCHEMA).parquet(f"{out}/long")
    return back.select("user_id", "slot", "period", "phase", "role", "pos", "item_id", "rating")


# ---------------------------------------------------------------------------
# history maintenance


def splice_histories(stored: DataFrame, clean: DataFrame, max_len: int = 200) -> DataFrame:
    """Append newly logged events after each stored record's last timestamp, keeping the newest.

    ``stored``: (user_id, item_ids, ratings, timestamps), one aligned record per user.
    Returns (user_id, item_ids, ratings, timestamps, appended).
    """
    last = stored.select("user_id", F.try_element_at("timestamps", F.lit(-1)).alias("_last"))
    new = clean.join(last, "user_id", "left").filter(F.col("_last").isNull() | (F.col("ts") > F.col("_last"))).drop("_last")
    appended = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("appended"))
    recent = collect_events(newest_per_user(new, max_len)).select(
        "user_id", F.col("events.item_id").alias("_ni"), F.col("events.rating").alias("_nr"), F.col("events.ts").alias("_nt")
    )
    empty_l, empty_d = F.array().cast("array<bigint>"), F.array().cast("array<double>")
    j = stored.join(recent, "user_id", "full").join(appended, "user_id", "left")
    return j.select(
        "user_id",
        last_n(F.concat(F.coalesce("item_ids", empty_l), F.coalesce("_ni", empty_l)), max_len).alias("item_ids"),
        last_n(F.concat(F.coalesce("ratings", empty_d), F.coalesce("_nr", empty_d)), max_len).alias("ratings"),
        last_n(F.concat(F.coalesce("timestamps", empty_l), F.coalesce("_nt", empty_l)), max_len).alias("timestamps"),
        F.coalesce("appended", F.lit(0)).cast("long").alias("appended"),
    )


def splice_sequences(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append newly logged ratings to each user's stored history and write the result as a new version of the history
    table ``output``.  The first version starts from the users' latest records, a later one from the version before."""
    out = output or work_path(spark, "histories")
    stored = read_version_before(spark, out)
    if stored is None:
        stored = latest_snapshots(read_table(spark, data_dir, "user_snapshots")).filter("aligned")
    spliced = splice_histories(stored.select("user_id", "item_ids", "ratings", "timestamps"), clean_rating_log(spark, data_dir))
    return write_version(spliced, out, next_number(spark, out))


def feature_store_training_export(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write every user's complete rating history, pieced together from all stored records, as a training table.

    Records that can't be used go to ``quarantine`` with the reason.  Returns the training table as read back.
    """
    out = output or work_path(spark, "training-export")
    records = judged_snapshots(read_table(spark, data_dir, "user_snapshots"))
    columns = ["user_id", "event_time", "sequence_item_ids", "sequence_ratings", "sequence_timestamps", "reason"]
    records.where("reason IS NOT NULL").select(columns).write.mode("errorifexists").parquet(f"{out}/quarantine")
    complete_histories(records).write.mode("errorifexists").parquet(f"{out}/sequences")
    return spark.read.parquet(f"{out}/sequences")

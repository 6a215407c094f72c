"""The building-block operators of the larger jobs, each run on its own over the tables.

Each function here applies one reusable operator to the whole input tables and
returns its result, so that the step can be inspected, tested and scheduled on
its own: support filtering, id dictionaries, title parsing, action packing,
sequence building, leave-last-out splits, per-user pooling, embedding lookups,
classification metrics, the reduced rating matrix and a recommendation-run
summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root
from seqrec.functions.actions import action_mask
from seqrec.operators import metrics as M
from seqrec.operators import prepare as P
from seqrec.operators import sequences as Q
from seqrec.operators.embeddings import mean_vectors
from seqrec.operators.ordering import global_rank
from seqrec.plans.common import HISTORY_LEN, VECTOR_DIM, catalogue, clean_rating_log, supported_rating_log
from seqrec.plans.preparation import ENGAGEMENT_SEGMENTS, _profile_codes
from seqrec.plans.preparation import merge_log_segments as _merge_segments
from seqrec.plans.publishing import latest_lists, summarize_lists
from seqrec.plans.ranking_metrics import BINARY_TASKS, logged_predictions
from seqrec.plans.serving import recommend
from seqrec.sources.requests import parse_requests
from seqrec.sources.tables import read_table


# Reference SQL (DuckDB, tables as views under their names) for the clean rating log:
# valid ratings in [0.5, 5] with a time in [2000, 2030), each row once.
CLEAN_RATINGS_SQL = """
SELECT DISTINCT user_id, item_id, rating, ts FROM ratings
WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND ts >= 946684800 AND ts < 1893456000
"""

# Reference SQL for the one-pass support filter of 5 over the clean log.
FILTER_MIN_SUPPORT_SQL = f"""
WITH clean AS ({CLEAN_RATINGS_SQL}
), item_ok AS (SELECT item_id FROM clean GROUP BY item_id HAVING count(*) >= 5
), user_ok AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 5
), kept AS (
  SELECT * FROM clean WHERE item_id IN (SELECT item_id FROM item_ok) AND user_id IN (SELECT user_id FROM user_ok)
), users_left AS (SELECT user_id FROM kept GROUP BY user_id HAVING count(*) >= 5)
SELECT user_id, item_id, rating, ts FROM kept WHERE user_id IN (SELECT user_id FROM users_left)
"""

# Reference SQL for the users of the support-filtered log numbered in id order, the
# first 90% of them training users.
SPLIT_BY_USER_SQL = f"""
WITH u AS (SELECT DISTINCT user_id FROM ({FILTER_MIN_SUPPORT_SQL})),
n AS (SELECT row_number() OVER (ORDER BY user_id) AS user_index, user_id FROM u)
SELECT user_id, user_index, user_index <= CAST(floor(0.9 * (SELECT count(*) FROM u)) AS BIGINT) AS is_train FROM n
"""

# Reference SQL for the sorted-order item dictionary (codes from 0).
ENCODE_SORTED_SQL = f"""
SELECT item_id, row_number() OVER (ORDER BY item_id) - 1 AS code
FROM (SELECT DISTINCT item_id FROM ({CLEAN_RATINGS_SQL}) WHERE item_id IS NOT NULL)
"""

# Reference SQL for the first-seen item dictionary (codes from 1), reading the log by
# (ts, user_id, item_id).
ENCODE_FIRST_SEEN_SQL = f"""
WITH firsts AS (
  SELECT item_id, min(ts) AS ts FROM ({CLEAN_RATINGS_SQL}) GROUP BY item_id
), c AS (SELECT * FROM ({CLEAN_RATINGS_SQL}))
SELECT item_id, row_number() OVER (ORDER BY first_ts, first_user, item_id) AS code FROM (
  SELECT f.item_id, f.ts AS first_ts, min(c.user_id) AS first_user
  FROM firsts f JOIN c ON c.item_id = f.item_id AND c.ts = f.ts GROUP BY f.item_id, f.ts)
"""


# Reference SQL for each user's newest 200 clean ratings as time-ordered lists.
BUILD_SEQUENCES_SQL = f"""
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC NULLS LAST, rating DESC) AS rn
  FROM ({CLEAN_RATINGS_SQL})
)
SELECT user_id,
  list(item_id ORDER BY ts, item_id NULLS FIRST, rating) AS item_ids,
  list(rating ORDER BY ts, item_id NULLS FIRST, rating) AS ratings,
  list(ts ORDER BY ts, item_id NULLS FIRST, rating) AS timestamps
FROM o WHERE rn <= 200 GROUP BY user_id
"""


def filter_min_support(spark: SparkSession, data_dir: str, min_support: int = 5) -> DataFrame:
    """Clean ratings whose item and user each have at least ``min_support`` ratings, users
    left with fewer removed afterwards: (user_id, item_id, rating, ts)."""
    return supported_rating_log(spark, data_dir, min_support).select("user_id", "item_id", "rating", "ts")


def build_sequences(spark: SparkSession, data_dir: str, max_len: int = HISTORY_LEN) -> DataFrame:
    """Each user's newest ``max_len`` clean ratings in time order as aligned lists:
    (user_id, item_ids, ratings, timestamps)."""
    seq = Q.build_sequences(clean_rating_log(spark, data_dir), max_len=max_len)
    return seq.select(
        "user_id",
        F.col("events.item_id").alias("item_ids"),
        F.col("events.rating").alias("ratings"),
        F.col("events.ts").alias("timestamps"),
    )


def leave_last_out(spark: SparkSession, data_dir: str, max_len: int = HISTORY_LEN) -> DataFrame:
    """Each user's last clean rating as the target and the newest ``max_len`` before it as
    history: (user_id, history_item_ids, target_item_id, target_rating, target_ts, remaining)."""
    ex = Q.leave_last_out(clean_rating_log(spark, data_dir), max_len=max_len)
    return ex.select(
        "user_id",
        F.col("history.item_id").alias("history_item_ids"),
        F.col("target.item_id").alias("target_item_id"),
        F.col("target.rating").alias("target_rating"),
        F.col("target.ts").alias("target_ts"),
        "remaining",
    )


def split_by_user(spark: SparkSession, data_dir: str, train_share: float = 0.9, min_support: int = 5) -> DataFrame:
    """Users of the support-filtered log numbered 1.. in id order; the first
    ``train_share`` of them train: (user_id, user_index, is_train)."""
    users = supported_rating_log(spark, data_dir, min_support).select("user_id").distinct()
    indexed = global_rank(users, ["user_id"], "user_index", start=1)
    n = indexed.count()
    return indexed.select("user_id", "user_index", (F.col("user_index") <= F.lit(int(train_share * n))).alias("is_train"))


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based codes of the rated item ids in sorted order: (item_id, code)."""
    return P.encode_sorted(clean_rating_log(spark, data_dir), "item_id", "code", start=0)


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based codes of the rated item ids in order of first appearance in the log read
    by (ts, user_id, item_id): (item_id, code)."""
    return P.encode_first_seen(clean_rating_log(spark, data_dir), "item_id", ["ts", "user_id", "item_id"], "code")


def parse_item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release year and cleaned title of each catalogue item: (item_id, title, year, cleaned_title)."""
    return P.parse_item_titles(read_table(spark, data_dir, "movies")).select("item_id", "title", "year", "cleaned_title")


def pack_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct engagement's action flags packed into one bit mask:
    (user_id, video_id, time_ms, segment, action_weight)."""
    eng = read_table(spark, data_dir, "engagements").distinct()
    return eng.select("user_id", "video_id", "time_ms", "segment", action_mask().alias("action_weight"))


def merge_log_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct engagements of the users present in every log segment, tagged by segment."""
    eng = read_table(spark, data_dir, "engagements").distinct()
    segments = [eng.filter(F.col("segment") == s).drop("segment") for s in ENGAGEMENT_SEGMENTS]
    return _merge_segments(segments)


def attach_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rating user's encoded profile attributes (sorted-order codes, -1 when absent)."""
    users = clean_rating_log(spark, data_dir).select("user_id").distinct()
    profile = _profile_codes(read_table(spark, data_dir, "viewers"))
    cols = [c for c in profile.columns if c != "user_id"]
    return users.join(profile, "user_id", "left").select(
        "user_id", *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c) for c in cols]
    )


def lookup_embeddings(spark: SparkSession, data_dir: str, max_len: int = HISTORY_LEN) -> DataFrame:
    """Each event of the users' newest ``max_len`` ratings with its newest item vector
    (NULL when the item has none): (user_id, ts, item_id, vec)."""
    events = Q.newest_per_user(clean_rating_log(spark, data_dir), max_len)
    return events.join(catalogue(spark, data_dir), "item_id", "left").select("user_id", "ts", "item_id", "vec")


def pool_and_project(spark: SparkSession, data_dir: str, max_len: int = HISTORY_LEN) -> DataFrame:
    """Mean of the item vectors of each user's newest ``max_len`` ratings (items without a
    vector skipped): (user_id, used, mean)."""
    seq = Q.build_sequences(clean_rating_log(spark, data_dir), max_len=max_len)
    hist = seq.select("user_id", F.col("events.item_id").alias("item_ids"))
    return mean_vectors(hist, catalogue(spark, data_dir), VECTOR_DIM)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised entropy and accuracy of each binary task's logged predictions:
    (task, rows, ne, accuracy)."""
    rows = logged_predictions(spark, data_dir).filter(F.col("task").isin(*BINARY_TASKS))
    p, y, w = F.col("pred"), F.col("label"), F.col("weight")
    sums = rows.groupBy("task").agg(F.count(F.lit(1)).alias("rows"), *M.classification_sums(p, y, w))
    return sums.select(
        "task",
        F.col("rows").cast("long"),
        M.ne_from_sums(F.col("sw"), F.col("swy"), F.col("swl")).alias("ne"),
        M.ratio(F.col("swc"), F.col("sw")).alias("accuracy"),
    )


def grouped_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-request AUC of each binary task's logged predictions over requests with
    both classes (rows of weight 0 left out): (task, gauc)."""
    rows = logged_predictions(spark, data_dir).filter(F.col("task").isin(*BINARY_TASKS) & (F.col("weight") > 0))
    return M.grouped_auc(rows, ["task"])


def reduce_rating_matrix(spark: SparkSession, data_dir: str, rows: int = 4, cols: int = 4) -> DataFrame:
    """The reduced ``rows x cols`` rating matrix used by the Kronecker scale-up:
    (block_row, block_col, value)."""
    from seqrec.plans.expansion import reduced_matrix

    m, _, _, users, items = reduced_matrix(clean_rating_log(spark, data_dir), rows, cols)
    users.unpersist()
    items.unpersist()
    cells = [(i, j, float(m[i, j])) for i in range(rows) for j in range(cols)]
    return spark.createDataFrame(cells, "block_row int, block_col int, value double")


def recommendation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per outcome of a recommendation run over the request table: answered requests, with the users' lists
    summarized, and quarantined requests per reason: (outcome, requests, distinct_items, users, mean_list_length,
    samples)."""
    parsed = parse_requests(read_table(spark, data_dir, "requests"))
    valid = parsed.filter(F.col("reason").isNull())
    answers = recommend(valid, read_table(spark, data_dir, "user_snapshots"), catalogue(spark, data_dir))
    checkpoint_root(spark)
    answers = answers.checkpoint()
    items = answers.select(F.explode("item_ids").alias("item_id")).agg(F.count_distinct("item_id").alias("distinct_items"))
    lists = summarize_lists(latest_lists(answers, valid))
    # All three are single rows.
    answered = answers.agg(F.lit("answered").alias("outcome"), F.count("*").alias("requests")).join(items, F.lit(True)).join(lists, F.lit(True))
    reasons = parsed.filter(F.col("reason").isNotNull()).groupBy(F.concat(F.lit("quarantined: "), F.col("reason")).alias("outcome"))
    return answered.unionByName(reasons.agg(F.count("*").alias("requests")), allowMissingColumns=True)

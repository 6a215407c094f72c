"""Next-item retrieval jobs: target ranks, retrieval metrics, top-k lists, user vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import work_path
from seqrec.functions.vectors import l2_norm
from seqrec.operators.embeddings import mean_vectors
from seqrec.operators.metrics import positive_target_metrics as _positive_metrics
from seqrec.operators.metrics import retrieval_metrics
from seqrec.operators.retrieval import target_ranks, top_k_items as _top_k, top_k_unseen as _top_k_unseen
from seqrec.operators.sequences import newest_per_user, collect_events
from seqrec.plans.common import HISTORY_LEN, VECTOR_DIM, catalogue, clean_rating_log, retrieval_queries


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    queries, cat = retrieval_queries(spark, data_dir)
    return target_ranks(queries, cat, VECTOR_DIM, keep=["target_rating"])


def target_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each user's held-out last item among the catalogue items they have not seen,
    scored by the mean of their history's item vectors."""
    return _ranks(spark, data_dir).select("user_id", "target_item_id", "seen", "target_score", "rank")


def retrieval_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR@{1,10,50,100,200,500,1000}, NDCG@{1,10,50,100,200} and MRR of leave-last-out retrieval."""
    return retrieval_metrics(_ranks(spark, data_dir))


def positive_target_metrics(spark: SparkSession, data_dir: str, min_positive_rating: float = 4.0) -> DataFrame:
    """Retrieval quality over users whose held-out target is well rated."""
    return _positive_metrics(_ranks(spark, data_dir), min_positive_rating)


def _recent_histories(spark: SparkSession, data_dir: str, max_len: int = HISTORY_LEN) -> DataFrame:
    clean = clean_rating_log(spark, data_dir)
    seq = collect_events(newest_per_user(clean, max_len))
    return seq.select("user_id", F.col("events.item_id").alias("item_ids"))


def top_k_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's k best catalogue items by inner product with the mean history vector
    (seen items are not removed)."""
    hist = _recent_histories(spark, data_dir)
    cat = catalogue(spark, data_dir)
    means = mean_vectors(hist, cat, VECTOR_DIM)
    queries = means.select("user_id", F.col("mean").alias("uvec"), F.lit(k).alias("k"))
    return _top_k(queries, cat, VECTOR_DIM)


def top_k_unseen(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Each user's daily recommendation list: the k best catalogue items by inner product
    with the mean vector of the newest history items, leaving out every item the user
    has ever rated (the whole clean history, not only the newest events)."""
    clean = clean_rating_log(spark, data_dir)
    hist = collect_events(newest_per_user(clean, HISTORY_LEN)).select("user_id", F.col("events.item_id").alias("item_ids"))
    cat = catalogue(spark, data_dir)
    means = mean_vectors(hist, cat, VECTOR_DIM)
    queries = means.select("user_id", F.col("mean").alias("uvec"), F.lit(k).alias("k"))
    return _top_k_unseen(queries, clean.select("user_id", "item_id"), cat, VECTOR_DIM)


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised mean vector of each user's newest history items, and how many items had one."""
    hist = _recent_histories(spark, data_dir)
    means = mean_vectors(hist, catalogue(spark, data_dir), VECTOR_DIM)
    norm = F.greatest(l2_norm(F.col("mean")), F.lit(1e-6))
    return means.select("user_id", "used", F.transform("mean", lambda x: x / norm).alias("vec"))


def user_vectors_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the user vector table and return it as read back."""
    out = output or work_path(spark, "user-vectors")
    user_vectors(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB, tables as views under their names) for the target ranks:
# clean ratings, one-pass support filter 5, target = last event, history = the 200
# before it, user vector = mean of history vectors, 6-decimal scores, unseen ranks.
RANKS_WITH_RATING_SQL = """
WITH clean AS (
  SELECT DISTINCT user_id, item_id, rating, ts FROM ratings
  WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND ts >= 946684800 AND ts < 1893456000
), item_ok AS (SELECT item_id FROM clean GROUP BY item_id HAVING count(*) >= 5
), user_ok AS (SELECT user_id FROM clean GROUP BY user_id HAVING count(*) >= 5
), kept AS (
  SELECT * FROM clean WHERE item_id IN (SELECT item_id FROM item_ok) AND user_id IN (SELECT user_id FROM user_ok)
), users_left AS (SELECT user_id FROM kept GROUP BY user_id HAVING count(*) >= 5
), sup AS (SELECT * FROM kept WHERE user_id IN (SELECT user_id FROM users_left)
), ordered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id DESC, rating DESC) AS rn FROM sup
), target AS (SELECT user_id, item_id AS target_item_id, rating AS target_rating FROM ordered WHERE rn = 1
), hist AS (SELECT user_id, item_id FROM ordered WHERE rn BETWEEN 2 AND 201
), cat AS (
  SELECT item_id, vec FROM item_vectors WHERE version = (SELECT max(version) FROM item_vectors) AND len(vec) = 50
), cat_long AS (SELECT item_id, generate_subscripts(vec, 1) AS d, unnest(vec)::DOUBLE AS v FROM cat
), hv AS (SELECT h.user_id, c.item_id, c.vec FROM hist h JOIN cat c USING (item_id)
), used AS (SELECT user_id, count(*) AS used FROM hv GROUP BY user_id
), hv_long AS (SELECT user_id, generate_subscripts(vec, 1) AS d, unnest(vec)::DOUBLE AS v FROM hv
), mean_long AS (
  SELECT l.user_id, l.d, sum(l.v) / max(u.used) AS m FROM hv_long l JOIN used u USING (user_id) GROUP BY l.user_id, l.d
), scores AS (
  SELECT t.user_id, c.item_id, round(coalesce(sum(m.m * c.v), 0), 6) AS score
  FROM target t CROSS JOIN cat_long c LEFT JOIN mean_long m ON m.user_id = t.user_id AND m.d = c.d
  GROUP BY t.user_id, c.item_id
), tscore AS (
  SELECT t.user_id, t.target_item_id, s.score AS target_score FROM target t
  LEFT JOIN scores s ON s.user_id = t.user_id AND s.item_id = t.target_item_id
), seen AS (SELECT DISTINCT user_id, item_id FROM hist
), better AS (
  SELECT ts.user_id, count(s.item_id) AS n FROM tscore ts LEFT JOIN scores s ON s.user_id = ts.user_id
    AND (s.score > ts.target_score OR (s.score = ts.target_score AND s.item_id < ts.target_item_id))
    AND NOT EXISTS (SELECT 1 FROM seen x WHERE x.user_id = s.user_id AND x.item_id = s.item_id)
  GROUP BY ts.user_id
)
SELECT ts.user_id, ts.target_item_id,
       EXISTS (SELECT 1 FROM seen x WHERE x.user_id = ts.user_id AND x.item_id = ts.target_item_id) AS seen,
       ts.target_score,
       CAST(CASE WHEN EXISTS (SELECT 1 FROM seen x WHERE x.user_id = ts.user_id AND x.item_id = ts.target_item_id)
                   OR ts.target_score IS NULL
                   OR 1 + b.n > least(2500, (SELECT count(*) FROM cat)) THEN 2501 ELSE 1 + b.n END AS INTEGER) AS rank,
       t.target_rating
FROM tscore ts JOIN better b USING (user_id) JOIN target t USING (user_id)
"""

TARGET_RANK_SQL = f"""
SELECT user_id, target_item_id, seen, target_score, rank FROM ({RANKS_WITH_RATING_SQL})
"""

RETRIEVAL_METRICS_SQL = f"""
WITH r AS ({RANKS_WITH_RATING_SQL})
SELECT count(*) AS users,
  avg(CASE WHEN rank <= 1 THEN 1.0 ELSE 0.0 END) AS hr_1, avg(CASE WHEN rank <= 10 THEN 1.0 ELSE 0.0 END) AS hr_10,
  avg(CASE WHEN rank <= 50 THEN 1.0 ELSE 0.0 END) AS hr_50, avg(CASE WHEN rank <= 100 THEN 1.0 ELSE 0.0 END) AS hr_100,
  avg(CASE WHEN rank <= 200 THEN 1.0 ELSE 0.0 END) AS hr_200, avg(CASE WHEN rank <= 500 THEN 1.0 ELSE 0.0 END) AS hr_500,
  avg(CASE WHEN rank <= 1000 THEN 1.0 ELSE 0.0 END) AS hr_1000,
  avg(CASE WHEN rank <= 1 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_1,
  avg(CASE WHEN rank <= 10 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_10,
  avg(CASE WHEN rank <= 50 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_50,
  avg(CASE WHEN rank <= 100 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_100,
  avg(CASE WHEN rank <= 200 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_200,
  avg(1.0 / rank) AS mrr
FROM r
"""

POSITIVE_TARGET_METRICS_SQL = f"""
WITH r AS ({RANKS_WITH_RATING_SQL})
SELECT count(*) AS users,
  avg(CASE WHEN rank <= 10 THEN 1.0 / log2(rank + 1) ELSE 0.0 END) AS ndcg_10,
  avg(CASE WHEN rank <= 10 THEN 1.0 ELSE 0.0 END) AS hr_10,
  avg(CASE WHEN rank <= 50 THEN 1.0 ELSE 0.0 END) AS hr_50,
  avg(1.0 / rank) AS mrr
FROM r WHERE target_rating >= 4
"""

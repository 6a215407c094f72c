"""Preparation jobs: raw logs and side tables into clean, encoded, validated tables."""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root, work_path
from seqrec.functions.actions import action_mask
from seqrec.functions.lists import parse_list
from seqrec.operators import prepare as P
from seqrec.operators.ordering import global_rank
from seqrec.operators.sequences import collect_events
from seqrec.plans.common import clean_rating_log, supported_rating_log
from seqrec.sources.tables import read_table

PROFILE_COLUMNS = ["sex", "age_group", "occupation", "zip_code"]
APP_PROFILE_COLUMNS = [
    "user_active_degree",
    "follow_user_num_range",
    "fans_user_num_range",
    "friend_user_num_range",
    "register_days_range",
]
ENGAGEMENT_SEGMENTS = (1, 2, 3)


def filter_distinct_times(spark: SparkSession, data_dir: str, binary: bool = False) -> DataFrame:
    """Rating rows of users with more than two distinct timestamps; value = rating, or 1 if binary."""
    return P.filter_distinct_times(read_table(spark, data_dir, "ratings"), binary=binary)


def hash_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed genre, title-word and year bags per catalogue item."""
    return P.hash_item_features(read_table(spark, data_dir, "movies"))


def map_ids(spark: SparkSession, data_dir: str, table_size: int = 16384, categories: int = 128) -> DataFrame:
    """Every logged item id folded into an embedding-table range past the padding id, with its category."""
    movies = read_table(spark, data_dir, "movies")
    n = movies.agg(F.max("item_id")).first()[0]
    per_category = max(int((n + 1) // categories), 1)
    ids = (
        read_table(spark, data_dir, "ratings").select(F.col("item_id").alias("_id"))
        .unionByName(read_table(spark, data_dir, "engagements").select(F.col("video_id").alias("_id")))
        .distinct()
    )
    return P.map_ids(ids, "_id", table_size, F.lit(per_category))


def action_features(spark: SparkSession, data_dir: str, watch_thresholds: list[tuple[int, int]] | None = None) -> DataFrame:
    """Action mask and multi-hot action vector per distinct engagement."""
    return P.action_features(read_table(spark, data_dir, "engagements"), watch_thresholds=watch_thresholds)


def task_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """History action bit and binary label with weight per clean rating."""
    return P.task_labels(clean_rating_log(spark, data_dir))


def cyclic_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosine and sine of the hour of day and the day of week of each clean rating."""
    two_pi = 2 * 3.14

    def angle(unit: int, n: int):
        return F.pmod(F.floor(F.col("ts") / unit), F.lit(n)).cast("double") / F.lit(float(n)) * F.lit(two_pi)

    clean = clean_rating_log(spark, data_dir)
    return clean.select(
        "user_id",
        "item_id",
        "ts",
        F.cos(angle(3600, 24)).alias("hour_cos"),
        F.sin(angle(3600, 24)).alias("hour_sin"),
        F.cos(angle(86400, 7)).alias("dow_cos"),
        F.sin(angle(86400, 7)).alias("dow_sin"),
    )


def feature_table_path(spark: SparkSession, name: str) -> str:
    """Location of a long-lived feature table under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/seqrec-tables/{name}"


def item_metadata_ingest(spark: SparkSession, data_dir: str, feature_table: str | None = None) -> DataFrame:
    """Stamp catalogue items with year and cleaned title and append them to the item feature table.

    Returns this run's records, read back from the table.
    """
    stamp = time.time()  # With its fraction, so that two runs in one second stay apart.
    table = feature_table or feature_table_path(spark, "item_metadata")
    records = P.parse_item_titles(read_table(spark, data_dir, "movies")).select(
        "item_id", "title", "genres", "year", "cleaned_title", F.lit(stamp).alias("event_time")
    )
    records.write.mode("append").parquet(table)
    return spark.read.parquet(table).filter(F.col("event_time") == stamp)


# ---------------------------------------------------------------------------
# validation

VALIDATION_CHECKS = [
    "ratings_nonpositive_id",
    "ratings_unknown_item",
    "ratings_bad_rating",
    "ratings_bad_ts",
    "viewers_repeated_user",
    "snapshots_misaligned",
    "period_log_misaligned",
    "item_vectors_bad_dim",
]


def _tag(df: DataFrame, check: str) -> DataFrame:
    return df.select(F.lit(check).alias("check"), F.to_json(F.struct(*df.columns)).alias("record"))


def validation_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The violating rows of every check, tagged by check name: (check, record json)."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    viewers = read_table(spark, data_dir, "viewers")
    snaps = read_table(spark, data_dir, "user_snapshots")
    plog = read_table(spark, data_dir, "period_log")
    vecs = read_table(spark, data_dir, "item_vectors")
    parsed = snaps.select(
        "*",
        F.size(parse_list(F.col("sequence_item_ids"), "bigint")).alias("_ni"),
        F.size(parse_list(F.col("sequence_ratings"), "double")).alias("_nr"),
        F.size(parse_list(F.col("sequence_timestamps"), "bigint")).alias("_nt"),
    )
    parts = [
        _tag(ratings.filter((F.col("user_id") <= 0) | (F.col("item_id") <= 0)), "ratings_nonpositive_id"),
        _tag(ratings.join(movies.select("item_id"), "item_id", "left_anti"), "ratings_unknown_item"),
        _tag(ratings.filter(~F.coalesce(P.valid_rating(F.col("rating")), F.lit(False))), "ratings_bad_rating"),
        _tag(ratings.filter(~P.valid_ts(F.col("ts"))), "ratings_bad_ts"),
        _tag(viewers.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1), "viewers_repeated_user"),
        _tag(
            parsed.filter((F.col("_ni") != F.col("_nr")) | (F.col("_ni") != F.col("_nt"))).drop("_ni", "_nr", "_nt"),
            "snapshots_misaligned",
        ),
        _tag(
            plog.filter(
                (F.size("cand_item_ids") != F.size("cand_ratings")) | (F.size("event_item_ids") != F.size("event_ratings"))
            ),
            "period_log_misaligned",
        ),
        _tag(vecs.filter(F.size("vec") != 50), "item_vectors_bad_dim"),
    ]
    return reduce(DataFrame.unionByName, parts)


def validate_dataset(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Count violations per check; the violating rows are written as a quarantine table."""
    out = quarantine or work_path(spark, "quarantine")
    violations = validation_violations(spark, data_dir)
    violations.write.mode("errorifexists").partitionBy("check").parquet(out)
    # Without violations there is no file to take the schema from.
    counts = spark.read.schema(violations.schema).parquet(out).groupBy("check").agg(F.count(F.lit(1)).alias("violations"))
    checks = spark.createDataFrame([(c,) for c in VALIDATION_CHECKS], "check string")
    return checks.join(counts, "check", "left").select("check", F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))


# ---------------------------------------------------------------------------
# rating sequences


def _profile_codes(viewers: DataFrame) -> DataFrame:
    """Per user, sorted-order codes of the smallest profile (nulls last); -1 when absent."""
    profile = P.smallest_profile(viewers, PROFILE_COLUMNS).select("user_id", *PROFILE_COLUMNS)
    for c in PROFILE_COLUMNS:
        codes = P.encode_sorted(viewers, c, f"_{c}_code", start=0)
        profile = profile.join(codes, c, "left").drop(c).withColumnRenamed(f"_{c}_code", c)
    return profile


def rating_sequences(spark: SparkSession, data_dir: str, min_support: int = 5, train_share: float = 0.9) -> DataFrame:
    """One time-ordered sequence row per user after cleaning and the support filter,
    with encoded profile attributes, a 1-based user index and a train/test flag."""
    kept = supported_rating_log(spark, data_dir, min_support)
    seq = collect_events(kept).select(
        "user_id",
        F.col("events.item_id").alias("item_ids"),
        F.col("events.rating").alias("ratings"),
        F.col("events.ts").alias("timestamps"),
    )
    indexed = global_rank(seq, ["user_id"], "user_index", start=1)
    n_users = indexed.count()
    profile = _profile_codes(read_table(spark, data_dir, "viewers"))
    out = indexed.join(profile, "user_id", "left")
    return out.select(
        "user_id",
        "user_index",
        "item_ids",
        "ratings",
        "timestamps",
        *[F.coalesce(F.col(c), F.lit(-1)).cast("int").alias(c) for c in PROFILE_COLUMNS],
        (F.col("user_index") <= F.lit(int(train_share * n_users))).alias("is_train"),
    )


def prepare_rating_sequences(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the sequence table, its train and test splits, and cleaned side-table copies.

    Returns the sequence table as read back.
    """
    out = output or work_path(spark, "rating-sequences")
    seq = rating_sequences(spark, data_dir)
    seq.write.mode("errorifexists").parquet(f"{out}/sequences")
    written = spark.read.parquet(f"{out}/sequences")
    written.filter("is_train").write.mode("errorifexists").parquet(f"{out}/train")
    written.filter("NOT is_train").write.mode("errorifexists").parquet(f"{out}/test")
    read_table(spark, data_dir, "viewers").write.mode("errorifexists").parquet(f"{out}/viewers")
    P.parse_item_titles(read_table(spark, data_dir, "movies")).write.mode("errorifexists").parquet(f"{out}/movies")
    return written


# ---------------------------------------------------------------------------
# engagement sequences

ENGAGEMENT_ORDER = ("segment", "time_ms", "video_id", "action_weight", "play_time_ms", "duration_ms")


def merge_log_segments(segments: list[DataFrame], key: str = "user_id") -> DataFrame:
    """Inner merge of log segments: rows of users present in every segment, tagged by segment."""
    tagged = reduce(
        DataFrame.unionByName, [s.withColumn("segment", F.lit(i + 1).cast("int")) for i, s in enumerate(segments)]
    )
    users = tagged.groupBy(key).agg(F.count_distinct("segment").alias("_n")).filter(F.col("_n") == len(segments))
    return tagged.join(users.select(key), key, "left_semi")


def engagement_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user present in all log segments and in the profiles: aligned lists of
    videos, times, packed action weights, play and duration times, plus profile codes."""
    eng = read_table(spark, data_dir, "engagements").distinct()
    segments = [eng.filter(F.col("segment") == s).drop("segment") for s in ENGAGEMENT_SEGMENTS]
    merged = merge_log_segments(segments).withColumn("action_weight", action_mask())
    profiles = read_table(spark, data_dir, "app_profiles")
    merged = merged.join(profiles.select("user_id"), "user_id", "left_semi")
    seq = collect_events(merged, "user_id", ENGAGEMENT_ORDER)
    out = seq.select(
        "user_id",
        F.col("events.video_id").alias("video_ids"),
        F.col("events.time_ms").alias("time_ms"),
        F.col("events.action_weight").alias("action_weights"),
        F.col("events.play_time_ms").alias("play_time_ms"),
        F.col("events.duration_ms").alias("duration_ms"),
    )
    coded = profiles.select("user_id")
    for c in APP_PROFILE_COLUMNS:
        codes = P.encode_first_seen(profiles, c, ["user_id"], f"_{c}")
        coded = coded.join(profiles.select("user_id", c).join(codes, c, "left").select("user_id", f"_{c}"), "user_id", "left")
    coded = coded.select("user_id", *[F.coalesce(F.col(f"_{c}"), F.lit(0)).cast("int").alias(c) for c in APP_PROFILE_COLUMNS])
    return out.join(coded, "user_id")


def prepare_engagement_sequences(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the merged engagement sequence table and return it as read back."""
    out = output or work_path(spark, "engagement-sequences")
    engagement_sequences(spark, data_dir).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------------------
# profiles of the cleaned rating log


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct users and items, largest item id, density and sequence-length statistics."""
    clean = clean_rating_log(spark, data_dir)
    per_user = clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    lengths = per_user.agg(
        F.min("n").alias("min_length"), F.avg("n").alias("mean_length"), F.max("n").alias("max_length"), F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("users"),
    )
    items = clean.agg(F.count_distinct("item_id").alias("items"), F.max("item_id").alias("max_item_id"))
    return (
        lengths.withColumn("_k", F.lit(1))
        .join(items.withColumn("_k", F.lit(1)), "_k")
        .select(
            F.col("rows").cast("long"),
            F.col("users").cast("long"),
            F.col("items").cast("long"),
            F.col("max_item_id").cast("long"),
            (F.col("rows") / (F.col("users") * F.col("items"))).alias("density"),
            F.col("min_length").cast("long"),
            F.col("mean_length").cast("double"),
            F.col("max_length").cast("long"),
        )
    )


def degree_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked user and item degrees and a nine-bin rating histogram of the cleaned log."""
    clean = clean_rating_log(spark, data_dir)

    def ranked(col: str, kind: str) -> DataFrame:
        deg = clean.groupBy(col).agg(F.count(F.lit(1)).alias("value"))
        pos = global_rank(deg, [F.col("value").desc(), F.col(col).asc()], "position", start=1)
        return pos.select(F.lit(kind).alias("kind"), "position", F.col(col).alias("id"), F.col("value").cast("long"))

    bins = spark.range(1, 10).select(F.col("id").alias("position"))
    hist = clean.groupBy(
        F.least(F.lit(9), F.floor((F.col("rating") - 0.5) / 0.5) + 1).cast("long").alias("position")
    ).agg(F.count(F.lit(1)).alias("value"))
    rating = bins.join(hist, "position", "left").select(
        F.lit("rating").alias("kind"), "position", F.lit(None).cast("long").alias("id"), F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )
    return ranked("user_id", "user").unionByName(ranked("item_id", "item")).unionByName(rating)


# Reference SQL (DuckDB; tables as views under their names) for the jobs above.
CLEAN_RATINGS_SQL = (
    "SELECT DISTINCT user_id, item_id, rating, ts FROM ratings "
    "WHERE rating IS NOT NULL AND rating BETWEEN 0.5 AND 5 AND ts >= 946684800 AND ts < 1893456000"
)

DATASET_PROFILE_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}), u AS (SELECT user_id, count(*) AS n FROM c GROUP BY user_id),
t AS (SELECT count(*) AS rows, count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, max(item_id) AS max_item_id FROM c)
SELECT t.rows, t.users, t.items, t.max_item_id, t.rows / (t.users * t.items) AS density,
       (SELECT min(n) FROM u) AS min_length, (SELECT avg(n) FROM u) AS mean_length, (SELECT max(n) FROM u) AS max_length
FROM t
"""

DEGREE_DISTRIBUTIONS_SQL = f"""
WITH c AS ({CLEAN_RATINGS_SQL}),
ud AS (SELECT user_id AS id, count(*) AS value FROM c GROUP BY user_id),
idg AS (SELECT item_id AS id, count(*) AS value FROM c GROUP BY item_id),
hist AS (SELECT CAST(least(9, floor((rating - 0.5) / 0.5) + 1) AS BIGINT) AS position, count(*) AS value FROM c GROUP BY 1)
SELECT 'user' AS kind, row_number() OVER (ORDER BY value DESC, id) AS position, id, value FROM ud
UNION ALL SELECT 'item', row_number() OVER (ORDER BY value DESC, id), id, value FROM idg
UNION ALL SELECT 'rating', b.position, NULL, coalesce(h.value, 0)
  FROM (SELECT range AS position FROM range(1, 10)) b LEFT JOIN hist h USING (position)
"""

FILTER_DISTINCT_TIMES_SQL = """
WITH r AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ratings WHERE rating IS NOT NULL),
u AS (SELECT user_id FROM r GROUP BY user_id HAVING count(DISTINCT ts) > 2)
SELECT user_id, item_id, ts, rating AS value FROM r WHERE user_id IN (SELECT user_id FROM u)
"""

TASK_LABELS_SQL = f"""
SELECT user_id, item_id, ts, rating,
       CAST([1, 2, 4, 8, 16][CAST(least(greatest(floor(rating), 1), 5) AS INTEGER)] AS BIGINT) AS action_bit,
       CASE WHEN rating >= 3.5 THEN 1.0 ELSE 0.0 END AS label, 1.0 AS weight
FROM ({CLEAN_RATINGS_SQL})
"""

CYCLIC_TIME_FEATURES_SQL = f"""
SELECT user_id, item_id, ts,
  cos(((ts // 3600) % 24) / 24.0 * 2 * 3.14) AS hour_cos, sin(((ts // 3600) % 24) / 24.0 * 2 * 3.14) AS hour_sin,
  cos(((ts // 86400) % 7) / 7.0 * 2 * 3.14) AS dow_cos, sin(((ts // 86400) % 7) / 7.0 * 2 * 3.14) AS dow_sin
FROM ({CLEAN_RATINGS_SQL})
"""

MAP_IDS_SQL = """
WITH n AS (SELECT greatest((max(item_id) + 1) // 128, 1) AS ipc FROM movies),
ids AS (SELECT item_id FROM ratings UNION SELECT video_id FROM engagements)
SELECT item_id, least(greatest(((item_id % 16384) + 16384) % 16384 + 1, 1), 16384) AS mapped_id,
       CAST(floor(item_id / ipc) AS BIGINT) AS category
FROM ids, n
"""

_SNAPSHOT_LEN = (
    "CASE WHEN trim(regexp_replace(trim({c}), '^\\[(.*)\\]$', '\\1')) = '' THEN 0 "
    "ELSE len(string_split(trim(regexp_replace(trim({c}), '^\\[(.*)\\]$', '\\1')), ',')) END"
)

VALIDATE_DATASET_SQL = f"""
SELECT 'ratings_nonpositive_id' AS "check", count(*) AS violations FROM ratings WHERE user_id <= 0 OR item_id <= 0
UNION ALL SELECT 'ratings_unknown_item', count(*) FROM ratings WHERE item_id NOT IN (SELECT item_id FROM movies)
UNION ALL SELECT 'ratings_bad_rating', count(*) FROM ratings WHERE rating IS NULL OR rating < 0.5 OR rating > 5
UNION ALL SELECT 'ratings_bad_ts', count(*) FROM ratings WHERE ts < 946684800 OR ts >= 1893456000
UNION ALL SELECT 'viewers_repeated_user', count(*) FROM (SELECT user_id FROM viewers GROUP BY user_id HAVING count(*) > 1)
UNION ALL SELECT 'snapshots_misaligned', count(*) FROM user_snapshots
  WHERE {_SNAPSHOT_LEN.format(c='sequence_item_ids')} <> {_SNAPSHOT_LEN.format(c='sequence_ratings')}
     OR {_SNAPSHOT_LEN.format(c='sequence_item_ids')} <> {_SNAPSHOT_LEN.format(c='sequence_timestamps')}
UNION ALL SELECT 'period_log_misaligned', count(*) FROM period_log
  WHERE len(cand_item_ids) <> len(cand_ratings) OR len(event_item_ids) <> len(event_ratings)
UNION ALL SELECT 'item_vectors_bad_dim', count(*) FROM item_vectors WHERE len(vec) <> 50
"""

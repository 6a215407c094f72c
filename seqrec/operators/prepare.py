"""Cleaning, filtering and scalar encodings of raw logs and side tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqrec.functions.actions import ACTION_BITS, action_mask, add_watch_bits, multi_hot, rating_action_bit
from seqrec.operators.ordering import global_rank

# Valid rating range and valid epoch-second range [2000-01-01, 2030-01-01).
MIN_RATING, MAX_RATING = 0.5, 5.0
MIN_TS, MAX_TS = 946684800, 1893456000

# Order of a user's events: time, then item, then rating.
EVENT_ORDER = ("ts", "item_id", "rating")


def valid_rating(rating: Column) -> Column:
    return rating.isNotNull() & (rating >= MIN_RATING) & (rating <= MAX_RATING)


def valid_ts(ts: Column) -> Column:
    return (ts >= MIN_TS) & (ts < MAX_TS)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with a valid rating and time, each (user, item, rating, ts) once."""
    return (
        ratings.select("user_id", "item_id", "rating", "ts")
        .filter(valid_rating(F.col("rating")) & valid_ts(F.col("ts")))
        .distinct()
    )


def filter_min_support(events: DataFrame, min_support: int = 5, user: str = "user_id", item: str = "item_id") -> DataFrame:
    """One-pass support filter.

    Keep rows whose item and whose user each have at least ``min_support`` rows
    in the unfiltered input, then drop users left with fewer than ``min_support``.
    Counts are partial aggregations; the joins are semi joins, so a hot item or
    user is split by adaptive skew handling instead of landing in one task.
    """
    items_ok = events.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_support).select(item)
    users_ok = events.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_support).select(user)
    kept = events.join(items_ok, item, "left_semi").join(users_ok, user, "left_semi")
    users_left = kept.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_support).select(user)
    return kept.join(users_left, user, "left_semi")


def filter_distinct_times(ratings: DataFrame, binary: bool = False, min_times: int = 3) -> DataFrame:
    """Rows of users having at least ``min_times`` distinct timestamps; value = rating or 1."""
    rows = ratings.select("user_id", "item_id", "rating", "ts").filter(F.col("rating").isNotNull()).distinct()
    users = rows.groupBy("user_id").agg(F.count_distinct("ts").alias("_t")).filter(F.col("_t") >= min_times).select("user_id")
    value = F.lit(1.0) if binary else F.col("rating")
    return rows.join(users, "user_id", "left_semi").select("user_id", "item_id", "ts", value.cast("double").alias("value"))


def encode_sorted(values: DataFrame, column: str, name: str, start: int = 0) -> DataFrame:
    """Dictionary of dense codes in sorted value order: (value, code). NULLs get no code."""
    distinct = values.select(column).filter(F.col(column).isNotNull()).distinct()
    return global_rank(distinct, [column], name, start=start)


def encode_first_seen(df: DataFrame, column: str, order: list[str], name: str) -> DataFrame:
    """1-based codes in order of first appearance when ``df`` is read in ``order``.

    Each distinct value's first position is a partial aggregation (min of the
    order key); the distinct values are then numbered by that position.
    """
    firsts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.min(F.struct(*order)).alias("_first"))
    return global_rank(firsts, ["_first"], name, start=1).drop("_first")


def parse_item_titles(movies: DataFrame) -> DataFrame:
    """Year from ``title[-5:-1]`` and cleaned title from ``title[:-7]``, unvalidated."""
    t = F.col("title")
    n = F.length(t)
    year = F.when(n >= 5, F.substring(t, n - 4, 4)).otherwise(
        F.when(n >= 1, F.substring(t, F.lit(1), F.greatest(n - 1, F.lit(0)))).otherwise(F.lit(""))
    )
    cleaned = F.when(n > 7, F.substring(t, F.lit(1), n - 7)).otherwise(F.lit(""))
    return movies.withColumn("year", year).withColumn("cleaned_title", cleaned)


def _bounded_hash(x: Column, modulus: int) -> Column:
    return F.pmod(F.xxhash64(x), F.lit(modulus)).cast("int")


def hash_item_features(
    movies: DataFrame, genre_buckets: int = 63, word_buckets: int = 16383, year_buckets: int = 511, max_len: int = 16
) -> DataFrame:
    """Hashed bags of genres, title words and year for each catalogue item."""
    parsed = parse_item_titles(movies)
    genres = F.when(F.col("genres").isNull(), F.array().cast("array<string>")).otherwise(F.split(F.col("genres"), r"\|"))
    words = F.split(F.col("cleaned_title"), " ")
    return parsed.select(
        "item_id",
        "year",
        "cleaned_title",
        F.slice(F.transform(genres, lambda g: _bounded_hash(g, genre_buckets)), 1, max_len).alias("genre_ids"),
        F.slice(F.transform(words, lambda w: _bounded_hash(w, word_buckets)), 1, max_len).alias("title_ids"),
        F.array(_bounded_hash(F.col("year"), year_buckets)).alias("year_ids"),
    )


def map_ids(ids: DataFrame, column: str, table_size: int, items_per_category: Column) -> DataFrame:
    """Fold ids into [1, table_size] past the padding id 0, and derive a category."""
    mapped = F.least(F.greatest(F.pmod(F.col(column), F.lit(table_size)) + 1, F.lit(1)), F.lit(table_size))
    return ids.select(
        F.col(column).alias("item_id"),
        mapped.cast("long").alias("mapped_id"),
        F.floor(F.col(column) / items_per_category).cast("long").alias("category"),
    )


def action_features(
    engagements: DataFrame, weights: list[int] | None = None, watch_thresholds: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Action bit mask (flags plus watch-time bits) and its multi-hot vector per engagement."""
    weights = weights or [b for _, b in ACTION_BITS]
    rows = engagements.distinct()
    mask = add_watch_bits(action_mask(), F.col("play_time_ms"), watch_thresholds or [])
    return rows.select("user_id", "video_id", "time_ms", "segment", mask.alias("mask")).withColumn(
        "multi_hot", multi_hot(F.col("mask"), weights)
    )


def task_labels(clean: DataFrame, positive_rating: float = 3.5) -> DataFrame:
    """History action bit, binary label (rating >= 3.5) and unit weight per rating."""
    return clean.select(
        "user_id",
        "item_id",
        "ts",
        "rating",
        rating_action_bit(F.col("rating")).alias("action_bit"),
        F.when(F.col("rating") >= positive_rating, 1.0).otherwise(0.0).alias("label"),
        F.lit(1.0).alias("weight"),
    )


def smallest_profile(viewers: DataFrame, cols: list[str]) -> DataFrame:
    """One profile per user: the smallest tuple of ``cols`` with NULLs last."""
    w = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_last() for c in cols])
    return viewers.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

"""Explicit schemas of the recommendation tables and a reader that enforces them.

Every job names the columns it needs, so Parquet scans read only those columns
(column pruning) and filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S, F32 = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.FloatType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ratings": _schema(("user_id", L), ("item_id", L), ("rating", D), ("ts", L), ("logged_at", TS)),
    "viewers": _schema(("user_id", L), ("sex", S), ("age_group", I), ("occupation", I), ("zip_code", S)),
    "app_profiles": _schema(
        ("user_id", L),
        ("user_active_degree", S),
        ("follow_user_num_range", S),
        ("fans_user_num_range", S),
        ("friend_user_num_range", S),
        ("register_days_range", S),
    ),
    "movies": _schema(("item_id", L), ("title", S), ("genres", S)),
    "item_vectors": _schema(("item_id", L), ("version", I), ("vec", T.ArrayType(F32))),
    "engagements": _schema(
        ("user_id", L),
        ("video_id", L),
        ("segment", I),
        ("date", I),
        ("hourmin", I),
        ("time_ms", L),
        ("is_click", I),
        ("is_like", I),
        ("is_follow", I),
        ("is_comment", I),
        ("is_forward", I),
        ("is_hate", I),
        ("long_view", I),
        ("is_profile_enter", I),
        ("play_time_ms", L),
        ("duration_ms", L),
        ("tab", I),
    ),
    "period_log": _schema(
        ("user_id", L),
        ("slot", I),
        ("period", I),
        ("phase", S),
        ("cand_item_ids", T.ArrayType(L)),
        ("cand_ratings", T.ArrayType(F32)),
        ("event_item_ids", T.ArrayType(L)),
        ("event_ratings", T.ArrayType(F32)),
        ("written_at", TS),
    ),
    "user_snapshots": _schema(
        ("user_id", L),
        ("sequence_item_ids", S),
        ("sequence_ratings", S),
        ("sequence_timestamps", S),
        ("event_time", D),
    ),
    "requests": _schema(("request_id", L), ("received_at", TS), ("body", S)),
    "scored_candidates": _schema(
        ("request_id", L),
        ("user_id", L),
        ("period", I),
        ("item_id", L),
        ("task", S),
        ("pred", D),
        ("label", D),
        ("weight", D),
        ("logged_at", TS),
    ),
    "prediction_log": _schema(("entry_id", L), ("sample_id", L), ("data", S)),
    "timing_log": _schema(
        ("query_id", L), ("batch_id", L), ("stage", S), ("started_at", TS), ("latency_us", L)
    ),
    "network_weights": _schema(
        ("weight_id", L),
        ("network", S),
        ("version", I),
        ("matrices", I),
        ("layer", I),
        ("name", S),
        ("n_rows", I),
        ("n_cols", I),
        ("vals", T.ArrayType(F32)),
    ),
    "pair_shards": _schema(("shard_id", L), ("file", S), ("content", S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

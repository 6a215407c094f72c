"""Per-user ordered histories and the training examples cut from them.

Events are ordered by a total order key per user, so results never depend on
arrival order.  "Newest n" and "oldest n" selections use a row_number filter,
which Spark plans as a window group limit: each map task keeps at most ``n``
rows per user before the shuffle, so a user holding a large share of the log
sends a bounded number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqrec.operators.prepare import EVENT_ORDER


def _order_cols(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_first() for c in order]


def newest_per_user(events: DataFrame, n: int, key: str = "user_id", order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Rows of each key's newest ``n`` events (by ``order``)."""
    w = Window.partitionBy(key).orderBy(*_order_cols(order, True))
    return events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def oldest_per_user(events: DataFrame, n: int, key: str = "user_id", order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Rows of each key's oldest ``n`` events (by ``order``)."""
    w = Window.partitionBy(key).orderBy(*_order_cols(order, False))
    return events.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def collect_events(
    events: DataFrame, key: str = "user_id", order: Sequence[str] = EVENT_ORDER, extra: Sequence[str] = (), name: str = "events"
) -> DataFrame:
    """One row per key with its events as a sorted ``array<struct<order..., extra...>>``."""
    fields = [*order, *[c for c in extra if c not in order]]
    return events.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def build_sequences(events: DataFrame, key: str = "user_id", order: Sequence[str] = EVENT_ORDER, max_len: int | None = None) -> DataFrame:
    """Time-ordered event list per user, optionally only the newest ``max_len``."""
    if max_len is not None:
        events = newest_per_user(events, max_len, key, order)
    return collect_events(events, key, order)


def leave_last_out(clean: DataFrame, max_len: int = 200, drop_last: int = 0, key: str = "user_id") -> DataFrame:
    """Retrieval examples: drop the last ``drop_last`` events; the last one left is the target.

    Returns (key, history array<struct<ts,item_id,rating>> of the newest ``max_len``
    events before the target, target struct, remaining count).  Users with no
    remaining event give no row.
    """
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    kept = collect_events(newest_per_user(clean, drop_last + 1 + max_len, key))
    size = F.size("events")
    body = F.slice("events", 1, F.greatest(size - drop_last, F.lit(0)))
    out = (
        kept.join(counts, key)
        .withColumn("_body", body)
        .filter(F.size("_body") >= 1)
        .select(
            key,
            F.slice("_body", 1, F.size("_body") - 1).alias("history"),
            F.try_element_at("_body", F.lit(-1)).alias("target"),
            (F.col("_total") - drop_last).alias("remaining"),
        )
    )
    return out


def ranking_examples(
    clean: DataFrame, num_candidates: int = 1, max_seq_len: int = 200, context: int = 0, key: str = "user_id",
    order: Sequence[str] = EVENT_ORDER, extra: Sequence[str] = (),
) -> DataFrame:
    """Ranking examples: the last ``num_candidates`` events are candidates, the history is the
    oldest ``max_seq_len - num_candidates - context`` events before them.  Users with at most
    ``num_candidates`` events are skipped.

    Returns (key, history array<struct>, candidates array<struct>, length).
    """
    c = num_candidates
    h = max(max_seq_len - c - context, 0)
    counts = clean.groupBy(key).agg(F.count(F.lit(1)).alias("length")).filter(F.col("length") > c)
    oldest = collect_events(oldest_per_user(clean, h + c, key, order), key, order, extra, name="_old")
    newest = collect_events(newest_per_user(clean, c, key, order), key, order, extra, name="candidates")
    return (
        counts.join(oldest, key)
        .join(newest, key)
        .select(
            key,
            F.slice("_old", 1, F.least(F.lit(h), F.col("length") - c).cast("int")).alias("history"),
            "candidates",
            "length",
        )
    )


def next_events(clean: DataFrame, key: str = "user_id", order: Sequence[str] = EVENT_ORDER) -> DataFrame:
    """Each event of a key's whole history with the one after it: (key, event, next), both structs of ``order``.

    The last event's ``next`` is null.  Events are put in order within each hour, and hours by their first event, so no
    task sorts the whole history of a key that holds a large share of the log.
    """
    event, hour = F.struct(*order), F.floor(F.col("ts") / 3600).alias("hour")
    rows = clean.select(key, hour, event.alias("event"))
    within = rows.withColumn("next", F.lead("event").over(Window.partitionBy(key, "hour").orderBy("event")))
    first = rows.groupBy(key, "hour").agg(F.min("event").alias("first"))
    after = first.select(key, "hour", F.lead("first").over(Window.partitionBy(key).orderBy("hour")).alias("following"))
    return within.join(after, [key, "hour"]).select(key, "event", F.coalesce("next", "following").alias("next"))

"""A synthetic multi-period ranking stream over the users and catalogue of the tables.

Each user of the rating log prefers a few of the catalogue's categories and is
active in a period with a fixed probability; an active period holds a
Gaussian number of engagements.  The category of each engagement follows a
Polya urn over the preferred categories, so a user's taste sharpens with use:
category c is drawn with odds (alpha / K + n_c) / (alpha + n), where n_c counts
the user's past engagements in c, n all of them and alpha is the user's own
concentration.  The catalogue grows with time: in period t only the oldest
share ``start + (1 - start) * t / (T - 1)`` of the items, in dense catalogue
order, can be drawn.  A rating is the mean of a seasonal category rating and a
fixed per-item rating.  Candidates are a random subset of the period's draw;
the remaining items are the period's history events.

Users are independent, so the generator is one ``mapInPandas`` over the user
table with a NumPy generator seeded by (seed, user id): a recomputed task
regenerates the same rows.  Dense catalogue indices are mapped back to item ids
by a join, and the result is written partitioned by period.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqrec.config import ship_package, work_path
from seqrec.operators.ordering import global_rank
from seqrec.plans.serving import PERIOD_LONG_SCHEMA
from seqrec.sources.tables import read_table

NUM_CATEGORIES = 128
USER_CATEGORIES = 4
ACTIVE_PROB = 0.7
EVENTS_MEAN = 20.0
EVENTS_SD = 5.0
CANDIDATE_SHARE = 0.3
CATALOGUE_START = 0.5

#: Users whose rows a task holds at once.
_USERS_AT_ONCE = 200
_OUT = "user_id long, slot int, phase string, role string, pos int, item_idx long, rating float, period int"


def _item_rating(idx: np.ndarray, seed: int) -> np.ndarray:
    """A fixed rating in 1..5 per dense item index (a hash of seed and index)."""
    h = (idx.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed * 7919 + 1)) >> np.uint64(33)
    return 1.0 + (h % np.uint64(5)).astype(np.float64)


def _category_rating(cat: np.ndarray, period: int, seed: int) -> np.ndarray:
    """A seasonal category rating in [1, 5] with a per-category phase."""
    phase = ((cat * 2654435761 + seed) % 1000) / 1000.0 * 2 * np.pi
    return 3.0 + 2.0 * np.sin(2 * np.pi * period / 13.0 + phase)


def _user_rows(uid: int, n_items: int, periods: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng([seed, uid])
    k = min(USER_CATEGORIES, NUM_CATEGORIES)
    cats = rng.choice(NUM_CATEGORIES, size=k, replace=False)
    alpha = float(rng.integers(1, 501))
    counts = np.zeros(k)
    rows = []
    for t in range(periods):
        phase = "eval" if t == periods - 1 else "train"
        if rng.random() >= ACTIVE_PROB:
            continue
        n = max(1, int(round(rng.normal(EVENTS_MEAN, EVENTS_SD))))
        avail = max(1, int(n_items * (CATALOGUE_START + (1 - CATALOGUE_START) * t / max(1, periods - 1))))
        items = np.empty(n, dtype=np.int64)
        for e in range(n):
            odds = alpha / k + counts
            total = np.cumsum(odds)
            j = int(np.searchsorted(total / total[-1], rng.random(), side="right"))
            counts[j] += 1
            c = int(cats[j])
            per_cat = max(0, (avail - c + NUM_CATEGORIES - 1) // NUM_CATEGORIES)
            items[e] = c + NUM_CATEGORIES * int(rng.integers(0, per_cat)) if per_cat else int(rng.integers(0, avail))
        ratings = np.rint((_category_rating(items % NUM_CATEGORIES, t, seed) + _item_rating(items, seed)) / 2.0)
        is_cand = rng.random(n) < CANDIDATE_SHARE
        for role, mask in (("candidate", is_cand), ("event", ~is_cand)):
            for pos, (i, r) in enumerate(zip(items[mask], ratings[mask])):
                rows.append((uid, t + 1, phase, role, pos, int(i), float(r), t))
    return rows


def period_rows(users: DataFrame, catalogue: DataFrame, periods: int, seed: int) -> DataFrame:
    """The long period log of ``users`` (user_id) over a numbered catalogue (item_idx, item_id)."""
    spark = users.sparkSession
    ship_package(spark)
    n_items = catalogue.count()
    # A user id is small but makes many rows, so users are dealt by number, not by the size of their ids.
    users = users.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def generate(batches):
        for pdf in batches:
            for first in range(0, len(pdf), _USERS_AT_ONCE):
                rows = [row for uid in pdf["user_id"][first : first + _USERS_AT_ONCE] for row in _user_rows(int(uid), n_items, periods, seed)]
                yield pd.DataFrame(rows, columns=["user_id", "slot", "phase", "role", "pos", "item_idx", "rating", "period"])

    # The size of the generated rows can't be told from their users, who might seem few enough to be sent to every task.
    return users.mapInPandas(generate, _OUT).join(catalogue.hint("merge"), "item_idx").select(
        "user_id", "slot", "period", "phase", "role", "pos", "item_id", "rating"
    )


def generate_period_log(
    spark: SparkSession, data_dir: str, periods: int = 10, seed: int = 0, output: str | None = None
) -> DataFrame:
    """Generate the long period log (user, slot, phase, role, position, item, rating, period)
    for every user of the rating log over the catalogue of the item table, write it
    partitioned by period, and return it as read back."""
    users = read_table(spark, data_dir, "ratings").select("user_id").distinct()
    catalogue = global_rank(read_table(spark, data_dir, "movies").select("item_id").distinct(), ["item_id"], "item_idx", start=0)
    out = output or work_path(spark, "generated-period-log")
    period_rows(users, catalogue, periods, seed).write.mode("errorifexists").partitionBy("period").parquet(out)
    return spark.read.schema(PERIOD_LONG_SCHEMA).parquet(out)

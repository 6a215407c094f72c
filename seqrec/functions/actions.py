"""Engagement action flags packed into bit masks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Engagement flag columns and the bit each one sets in the action mask.
ACTION_BITS: list[tuple[str, int]] = [
    ("is_click", 1),
    ("is_like", 2),
    ("is_follow", 4),
    ("is_comment", 8),
    ("is_forward", 16),
    ("is_hate", 32),
    ("long_view", 64),
    ("is_profile_enter", 128),
]

# Bit weights of the multi-hot action vector, one per action.
DEFAULT_ACTION_WEIGHTS: list[int] = [1, 2, 4, 8, 16, 32, 64, 128]

# History action bit by whole-star rating 1..5.
RATING_ACTION_BITS: list[int] = [1, 2, 4, 8, 16]


def action_mask(bits: list[tuple[str, int]] = ACTION_BITS) -> Column:
    """Sum of bits of the non-zero flags; a NULL flag counts as 0."""
    terms = [F.when(F.coalesce(F.col(c), F.lit(0)) != 0, F.lit(b)).otherwise(F.lit(0)) for c, b in bits]
    return reduce(lambda a, b: a + b, terms).cast("long")


def add_watch_bits(mask: Column, watch: Column, thresholds: list[tuple[int, int]]) -> Column:
    """OR in each bit whose watch threshold is met; a NULL watch time meets none."""
    out = mask
    for threshold, bit in thresholds:
        out = F.when(watch.isNotNull() & (watch >= F.lit(threshold)), out.bitwiseOR(F.lit(bit))).otherwise(out)
    return out


def multi_hot(mask: Column, weights: list[int] = DEFAULT_ACTION_WEIGHTS) -> Column:
    return F.array(*[F.when(mask.bitwiseAND(F.lit(w)) > 0, F.lit(1)).otherwise(F.lit(0)) for w in weights])


def rating_action_bit(rating: Column) -> Column:
    """Bit of ``floor(rating)`` clamped to 1..5 in 1, 2, 4, 8, 16."""
    k = F.least(F.greatest(F.floor(rating), F.lit(1)), F.lit(5)).cast("int")
    return F.try_element_at(F.array(*[F.lit(b).cast("long") for b in RATING_ACTION_BITS]), k)

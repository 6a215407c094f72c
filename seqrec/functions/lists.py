"""Parsing and slicing of list columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_list(c: Column, element_type: str) -> Column:
    """Parse ``1,2,3``, ``[1, 2, 3]``, a single value or an empty string into a typed array.

    Parts are trimmed; a part that is not a valid number becomes NULL (``try_cast``),
    so dirty text never fails the job.
    """
    s = F.trim(c)
    inner = F.when(
        s.startswith("[") & s.endswith("]"), F.substring(s, F.lit(2), F.length(s) - 2)
    ).otherwise(s)
    inner = F.trim(inner)
    parts = F.transform(F.split(inner, ","), lambda x: F.trim(x).try_cast(element_type))
    return F.when(inner == "", F.array().cast(f"array<{element_type}>")).otherwise(parts)


def last_n(arr: Column, n: int) -> Column:
    """The newest (last) ``n`` elements of an array, in order."""
    size = F.size(arr)
    return F.when(size <= n, arr).otherwise(F.slice(arr, size - n + 1, F.lit(n)))


def first_n(arr: Column, n: int) -> Column:
    """The first ``n`` elements of an array."""
    return F.slice(arr, 1, n)

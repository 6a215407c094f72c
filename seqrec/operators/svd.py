"""Truncated singular value decomposition of a sparse matrix held as a table of its entries.

Subspace iteration: a few random columns are multiplied by the matrix and its transpose in turn and made orthonormal
each time, until their singular values settle.  A product is a join with the entries and a sum per row, which Spark
pre-aggregates; the driver only sees matrices as wide and as high as the number of columns.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqrec.config import checkpoint_root
from seqrec.functions.random import u01

#: Columns beyond the wanted rank, which make the wanted ones settle sooner.
EXTRA_COLUMNS = 8
#: The iteration ends when no wanted singular value changes by more than this share of the largest.
SETTLED = 1e-3


def _multiply(entries: DataFrame, side: str, other: str, factor: DataFrame, names: list[str]) -> DataFrame:
    """The matrix (or its transpose) times ``factor`` (other, x0, x1, ...), as one row per ``side``."""
    return entries.join(factor, other).groupBy(side).agg(*[F.sum(F.col("value") * F.col(x)).alias(x) for x in names]).checkpoint()


def _values(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([batch.column(x).to_numpy() for x in names], axis=1)


def _gram(factor: DataFrame, names: list[str]) -> np.ndarray:
    """Inner products of all pairs of columns, summed in the tasks first."""
    width = len(names)

    def partial(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = _values(batch, names)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()])], ["products"])

    parts = factor.select(*names).mapInArrow(partial, "products array<double>").collect()
    return np.sum([row["products"] for row in parts] or [np.zeros(width**2)], axis=0).reshape(width, width)


def _combine(factor: DataFrame, key: str, names: list[str], matrix: np.ndarray) -> DataFrame:
    """``factor`` times a small matrix."""

    def turn(batches):
        for batch in batches:
            x = _values(batch, names) @ matrix
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, x.T.copy())], [key, *names])

    return factor.select(key, *names).mapInArrow(turn, f"{key} long, " + ", ".join(f"{x} double" for x in names))


def _principal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values in falling order, and the directions divided by them (0 for directions without length)."""
    values, directions = np.linalg.eigh(gram)
    values, directions = np.sqrt(np.maximum(values[::-1], 0)), directions[:, ::-1]
    useful = values > values[0] * 1e-9
    return values, directions * np.where(useful, 1 / np.where(useful, values, 1), 0)


def truncated_svd(entries: DataFrame, rank: int, seed: int = 0) -> tuple[DataFrame, np.ndarray, DataFrame]:
    """Left vectors (row, x0, ...), singular values in falling order, and right vectors (col, x0, ...) of a matrix.

    ``entries``: (row, col, value) with one row per stored cell.  Values beyond the matrix's own rank are 0, and so are
    their vectors.
    """
    checkpoint_root(entries.sparkSession)
    entries = entries.select("row", "col", F.col("value").cast("double").alias("value")).checkpoint()
    names = [f"x{i}" for i in range(rank + EXTRA_COLUMNS)]
    right = entries.select("col").distinct().select("col", *[(u01(seed, F.lit(x), "col") - 0.5).alias(x) for x in names])
    right = _combine(right, "col", names, _principal(_gram(right, names))[1])
    before = np.full(rank, np.inf)
    while True:
        left = _multiply(entries, "row", "col", right, names)
        values, scaled = _principal(_gram(left, names))
        if np.abs(values[:rank] - before).max(initial=0) <= SETTLED * values[0]:
            break
        before = values[:rank]
        right = _multiply(entries, "col", "row", _combine(left, "row", names, scaled), names)
        right = _combine(right, "col", names, _principal(_gram(right, names))[1])
    # ``scaled`` turns the last columns into the singular vectors of both sides.
    kept = names[:rank]
    turned = _combine(right, "col", names, scaled * values)
    return _combine(left, "row", names, scaled).select("row", *kept), values[:rank], turned.select("col", *kept)

"""Comparison helpers for the tests."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "ratings", "viewers", "app_profiles", "movies", "item_vectors", "engagements", "period_log", "user_snapshots",
    "requests", "scored_candidates", "prediction_log", "timing_log",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and np.isnan(v):
        return None
    if v is pd.NA or v is None:
        return None
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, cols: list[str] | None = None, tol: float = 1e-6):
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    a, b = rows(got, cols), rows(expected, cols)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (ra, rb)
                else:
                    assert abs(x - y) <= tol * max(1.0, abs(y)), (ra, rb)
            else:
                assert x == y, (ra, rb)

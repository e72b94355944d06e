"""Compare a Spark result with rows computed by DuckDB from the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

STAR_AND_SOURCE_TABLES = [
    "fact_measurements", "dim_geo", "dim_time", "dim_indicator", "sdmx_rows", "sheet_rows",
    "series_years", "api_responses", "map_elements", "customer", "orders",
]


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in STAR_AND_SOURCE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.itertuples(index=False, name=None)]


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False, tol: float = 1e-6):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if not ordered:
        key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
        g, e = sorted(g, key=key), sorted(e, key=key)
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)

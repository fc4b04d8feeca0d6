"""Order-insensitive comparison of a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return (2, tuple(round(float(x), 6) for x in list(v)))
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 6))
    if isinstance(v, (bool,)):
        return (1, int(v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return (1, pd.Timestamp(v).isoformat())
    if isinstance(v, dt.datetime) and not isinstance(v, pd.Timestamp):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return (1, v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat())
    return (1, v)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v if isinstance(v, (list, tuple, np.ndarray))
                               else (None if pd.isna(v) else v))
                         for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for va, vb in zip(ra, rb):
            if va == vb:
                continue
            if isinstance(va[1], float) or isinstance(vb[1], float):
                x, y = float(va[1]), float(vb[1])
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (ra, rb)
            else:
                raise AssertionError((ra, rb))

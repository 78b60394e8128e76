"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    return v


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            out[col] = pd.to_datetime(series).dt.tz_localize(None) if getattr(series.dt, "tz", None) else series
            out[col] = out[col].astype("datetime64[us]")
        elif series.dtype == object:
            out[col] = series.map(_plain)
        elif pd.api.types.is_float_dtype(series):
            out[col] = series.round(9)
    return out


def assert_same(spark_df, tables_dir: str, sql: str, float_tol: float = 1e-9) -> pd.DataFrame:
    """Rows of the Spark DataFrame equal the SQL's rows, ignoring order."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duck(tables_dir, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    cols = list(got.columns)
    key = lambda d: d.astype(object).where(pd.notna(d), None).map(repr)
    got_sorted = got.assign(_k=key(got).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    want_sorted = want.assign(_k=key(want).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)
    for col in cols:
        g, w = got_sorted[col], want_sorted[col]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(w):
            gv, wv = g.astype(float).to_numpy(), w.astype(float).to_numpy()
            same = np.isclose(gv, wv, rtol=float_tol, atol=float_tol, equal_nan=True)
            assert same.all(), f"{col}: {gv[~same][:5]} vs {wv[~same][:5]}"
        else:
            gl = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in g.tolist()]
            wl = [None if (v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT) else v for v in w.tolist()]
            gl = [int(v) if isinstance(v, (np.integer,)) else v for v in gl]
            wl = [int(v) if isinstance(v, (np.integer,)) else v for v in wl]
            bad = [(a, b) for a, b in zip(gl, wl) if a != b]
            assert not bad, f"{col}: {bad[:5]}"
    return got

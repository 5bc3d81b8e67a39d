"""Helpers: run DuckDB statements over landed tables and compare with Spark results."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

from heliogrid.sources.tables import TABLES, table_path


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _element(v):
    if v is None or v is np.ma.masked:
        return None
    f = float(v)
    return None if np.isnan(f) else round(f, 9)


def _plain(value):
    """Arrays as tuples of floats (or None), so both engines' lists compare alike."""
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_element(v) for v in value)
    return value


def _normalise(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: isinstance(v, (list, tuple, np.ndarray))).any():
            df[c] = df[c].map(_plain)
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
    return df.sort_values(keys).reset_index(drop=True)


def frame_differences(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                      rel_tol: float = 1e-9) -> list[str]:
    """Column-by-column differences after sorting both frames by ``keys``."""
    a = _normalise(actual, keys)
    b = _normalise(expected, keys)[list(a.columns)]
    if len(a) != len(b):
        return [f"row count {len(a)} != {len(b)}"]
    problems = []
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            ok = (np.isnan(xv) & np.isnan(yv)) | (np.abs(xv - yv) <= rel_tol * np.maximum(1, np.abs(yv)))
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        if not ok.all():
            problems.append(f"{c}: {int((~ok).sum())} rows differ, e.g. "
                            f"{a.loc[~ok, keys + [c]].head(2).to_dict('records')} vs "
                            f"{b.loc[~ok, keys + [c]].head(2).to_dict('records')}")
    return problems

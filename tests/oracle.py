"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].map(lambda v: isinstance(v, date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = _norm(actual).sort_values(key).reset_index(drop=True)
    e = _norm(expected).sort_values(key).reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype=float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} mismatches, e.g. rows {bad[:5]}: {xv[bad[:5]]} vs {yv[bad[:5]]}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            norm = lambda v: (bool(v) if isinstance(v, (bool, np.bool_)) else
                              int(v) if isinstance(v, (int, np.integer)) else v)
            xs = [norm(v) for v in xs]
            ys = [norm(v) for v in ys]
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} mismatches, e.g. {[(xs[i], ys[i]) for i in bad[:5]]}"


def check(spark_df, data_dir: str, sql: str, key: list[str], **tol) -> None:
    actual = spark_df.toPandas()
    expected = duck(data_dir, sql)
    assert_frames_match(actual, expected, key, **tol)

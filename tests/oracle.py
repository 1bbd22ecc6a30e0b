"""Helpers that run plain SQL over the stored inputs in DuckDB and compare
results with Spark's as multisets."""

from __future__ import annotations

import glob
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in glob.glob(f"{data_dir}/*.parquet"):
        name = os.path.basename(f)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con.execute(sql).df()


def _norm(df: pd.DataFrame) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]")
        out[c] = s.astype(object).where(s.notna(), None)
    rows = [tuple(None if (isinstance(v, float) and v != v) else (int(v) if isinstance(v, float) and v == int(v) else v)
                  for v in r) for r in out.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _norm(got), _norm(expected)
    assert len(g) == len(e), (len(g), len(e))
    assert g == e, [(a, b) for a, b in zip(g, e) if a != b][:5]

"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sales_history", "forecast_requests", "products", "stores", "store_transactions",
          "oil_prices", "holidays", "wifi_scans", "forecast_files", "sales_files"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return pd.DataFrame(rel.fetchall(), columns=cols)


def normalize(df: pd.DataFrame, columns: list[str], places: int = 6) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if s.dtype.kind == "f" or (s.dtype == object and s.map(lambda v: isinstance(v, float)).any()):
            out[c] = pd.to_numeric(s).astype("float64").round(places).replace(-0.0, 0.0)
        elif s.dtype.kind in "iub":
            out[c] = s.astype("int64")
        else:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                           else str(v))
    out = out.astype(object).where(out.notna(), None)
    return _sort(out, columns)


def _sort(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    keyed = df.copy()
    for c in columns:
        keyed[f"__{c}"] = df[c].map(lambda v: (v is None, v if isinstance(v, (int, float)) else 0,
                                               "" if isinstance(v, (int, float)) or v is None
                                               else str(v)))
    keyed = keyed.sort_values([f"__{c}" for c in columns])
    return keyed[columns].reset_index(drop=True)


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 6) -> int:
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    cols = list(got.columns)
    a, b = normalize(got, cols, places), normalize(want, cols, places)
    assert len(a) == len(b), f"rows: spark {len(a)} vs duckdb {len(b)}"
    diff = (a != b) & ~(a.isna() & b.isna())
    if diff.any().any():
        bad = diff.any(axis=1)
        raise AssertionError(f"{int(bad.sum())} rows differ, e.g.\n{a[bad].head(5)}\n{b[bad].head(5)}")
    return len(a)

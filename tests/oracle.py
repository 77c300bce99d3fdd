"""Comparing a Spark result with a DuckDB check query over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

from tillroll.sources.schemas import SCHEMAS


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_matches(spark_df, data_dir: str, sql: str, key: list[str], tol=1e-6):
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    rows_g = sorted(([_norm(v) for v in r] for r in got.itertuples(index=False)),
                    key=lambda r: [str(r[cols.index(k)]) for k in key])
    rows_w = sorted(([_norm(v) for v in r] for r in want.itertuples(index=False)),
                    key=lambda r: [str(r[cols.index(k)]) for k in key])
    bad = []
    for g, w in zip(rows_g, rows_w):
        for c, a, b in zip(cols, g, w):
            if not _same(a, b, tol):
                bad.append((c, a, b, [g[cols.index(k)] for k in key]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"

"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["adviser_roster", "product_catalog", "client_profiles", "contracts", "contract_updates",
          "premium_payments", "consultations", "portfolio_valuations", "screening_results"]


def duck(base_path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_path, t)}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float) else (1, str(v)) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def assert_matches(spark_df, con, sql: str, columns=None) -> int:
    """Same rows (as a multiset) and same columns; floats within 1e-9 relative or 1e-6 absolute."""
    cols = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want_rows = rel.fetchall()
    idx = [names.index(c) for c in cols]
    want = [tuple(_norm(r[i]) for i in idx) for r in want_rows]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row mismatch:\n spark {g}\n duck  {w}"
    return len(got)

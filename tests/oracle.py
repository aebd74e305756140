"""Compare a Spark query result with its DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from solum.schemas import TABLE_SCHEMAS


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalized_rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v) for v in rec))
    return sorted(rows, key=_sort_key)


def _same(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return len(a) == len(b)


def compare(spark_df, data_dir: str, sql: str, ignore: tuple[str, ...] = ()) -> tuple[bool, str]:
    """True when both engines return the same multiset of rows over the same columns."""
    got = spark_df.toPandas()
    want = duckdb_result(data_dir, sql)
    cols = [c for c in got.columns if c not in ignore]
    missing = [c for c in cols if c not in want.columns]
    if missing:
        return False, f"columns missing from SQL result: {missing}"
    a, b = normalized_rows(got, cols), normalized_rows(want, cols)
    if len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)):
        return True, f"{len(a)} rows match"
    sa, sb = set(a), set(b)
    only_spark = list(sa - sb)[:5]
    only_sql = list(sb - sa)[:5]
    return False, f"spark {len(a)} rows, sql {len(b)} rows; only spark {only_spark}; only sql {only_sql}"

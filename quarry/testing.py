"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in (_norm(v, 3) for v in row))


def _close(x, y, tol: float = 1e-7) -> bool:
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if hasattr(x, "item"):
        x = x.item()
    if hasattr(y, "item"):
        y = y.item()
    return x == y


def duckdb_rows(sql: str, data_dir: str, tables: list[str] | None = None):
    """Run ``sql`` with each ``<data_dir>/<name>.parquet`` registered as a view ``name``."""
    import duckdb

    con = duckdb.connect()
    names = tables or [f[:-8] for f in os.listdir(data_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    con.execute("SET TimeZone='UTC'")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def compare_with_sql(df: DataFrame, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """(equal, message): row multisets equal after rounding floats to ``digits`` decimals."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalized_rows(got, digits), normalized_rows(expected, digits)
    if a == b:
        return True, f"{len(a)} rows equal"
    if len(got) == len(expected):
        # values straddling a rounding boundary: pair rows by a coarser key, compare with tolerance
        ka = sorted(got, key=lambda r: _key(r)), sorted(expected, key=lambda r: _key(r))
        if all(_close(x, y) for x, y in zip(*ka)):
            return True, f"{len(a)} rows equal within tolerance"
    diff_a = [r for r in a if r not in set(b)][:3]
    diff_b = [r for r in b if r not in set(a)][:3]
    return False, f"{len(a)} vs {len(b)} rows; only spark: {diff_a}; only sql: {diff_b}"

"""Helpers to compare DataFrames with expected rows."""

from __future__ import annotations

import math

import duckdb


def rows(df, cols=None):
    cols = cols or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, (list, tuple)):
        return (2, tuple(_key(x) for x in v))
    return (3, str(v))


def same_rows(got, expected, tol=1e-9):
    """Multiset equality of row tuples, floats within ``tol``."""
    a = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None or not math.isclose(float(u), float(v), rel_tol=tol, abs_tol=tol):
                    return False, f"{x} != {y}"
            elif (list(u) if isinstance(u, (list, tuple)) else u) != (list(v) if isinstance(v, (list, tuple)) else v):
                if str(u) != str(v):
                    return False, f"{x} != {y}"
    return True, ""


def duckdb_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    import os

    for f in os.listdir(sf_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{sf_dir}/{f}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(r) for r in res.fetchall()]

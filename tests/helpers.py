"""Comparison of Spark results with SQL statements of the expected result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0:
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "item") and not isinstance(v, (list, tuple, dict)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.date()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def rows_of(df_or_pdf, columns=None) -> list[tuple]:
    if hasattr(df_or_pdf, "toPandas"):
        rows = [tuple(r) for r in df_or_pdf.collect()]
    else:
        pdf = df_or_pdf
        rows = [tuple(None if (x is pd.NaT) or (isinstance(x, float) and math.isnan(x)) or x is pd.NA else x for x in r)
                for r in pdf.itertuples(index=False, name=None)]
    return sorted([tuple(_norm(v) for v in r) for r in rows], key=_key)


def assert_same_rows(actual, expected, rel=1e-6, abs_tol=1e-6):
    a = rows_of(actual)
    e = rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"width {ra} vs {re_}"
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, f"{ra} != {re_}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert x == y or str(x) == str(y), f"{ra} != {re_}"


def local_dir(path: str) -> str:
    """The local file-system path of a ``file:`` URI (checkpoint folders come back as URIs)."""
    return path[len("file:"):] if path.startswith("file:") else path

"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with one view per Parquet file in ``root``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)):
        v = float(v)
    if isinstance(v, float):
        if math.isinf(v):
            return v
        return float(f"{v:.{digits}g}") + 0.0
    if isinstance(v, (pd.Timestamp,)):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def rows(df: pd.DataFrame, columns, digits: int = 10):
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def spark_rows(sdf, digits: int = 10):
    pdf = pd.DataFrame([r.asDict() for r in sdf.collect()], columns=sdf.columns)
    return rows(pdf, sdf.columns, digits)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    return a == b


def assert_same(sdf, expected: pd.DataFrame, digits: int = 10):
    """Same columns, and the same rows as a multiset (floats to ``digits``
    significant digits, then compared with a small relative tolerance)."""
    assert list(sdf.columns) == list(expected.columns), (sdf.columns, list(expected.columns))
    got = spark_rows(sdf, digits)
    want = rows(expected, sdf.columns, digits)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want)
                  if len(g) != len(w) or not all(_close(a, b) for a, b in zip(g, w))]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"

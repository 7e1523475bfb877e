"""Comparison helpers: DuckDB results over the same tables, frame equality with float tolerance."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["census_records", "census_lines", "census_clean", "model_scores", "facet_selections", "census_interviews", "csv_uploads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(location: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(location, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(location: str, sql: str) -> pd.DataFrame:
    con = duck(location)
    try:
        return con.execute(sql).fetchdf()
    finally:
        con.close()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None) if v.tzinfo else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in frame[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((2, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((0, round(float(v), 6), ""))
        else:
            key.append((1, 0.0, str(v)))
    return tuple(key)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-6, abs_tol=1e-6) -> None:
    assert sorted(actual.columns) == sorted(expected.columns), (list(actual.columns), list(expected.columns))
    cols = list(expected.columns)
    a = sorted(rows_of(actual, cols), key=_sort_key)
    e = sorted(rows_of(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for c, x, y in zip(cols, ra, re_):
            assert _close(x, y, rel, abs_tol), f"row {i} column {c}: {x!r} != {y!r}\nactual {ra}\nexpected {re_}"

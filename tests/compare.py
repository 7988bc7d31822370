"""Helpers comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "authorities",
    "practitioner_counts",
    "census_population",
    "case_reports",
    "workforce_returns",
)


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, np.ndarray):
        return [_norm_value(x) for x in v.tolist()]
    if isinstance(v, list):
        return [_norm_value(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm_value(x) for k, x in v.items()}
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(
            tuple(
                _norm_value(v if isinstance(v, (list, dict, np.ndarray)) or not pd.isna(v) else None)
                for v in rec
            )
        )
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.4g}"))
        else:
            key.append((2, str(v)))
    return key


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-6) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = sorted(_rows(actual), key=_sort_key)
    b = sorted(_rows(expected), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for i, (ra, rb) in enumerate(zip(a, b)):
        for j, (x, y) in enumerate(zip(ra, rb)):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    f"row {i} column {actual.columns[j]}: {x} != {y}\n{ra}\n{rb}"
                )
            else:
                assert x == y, f"row {i} column {actual.columns[j]}: {x!r} != {y!r}\n{ra}\n{rb}"

"""Order-insensitive comparison of a Spark result with an expected pandas frame."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return (ts.tz_convert(None) if ts.tzinfo else ts).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = df[columns]
    out = [tuple(_norm(x) for x in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, columns: list[str] | None = None):
    columns = columns or list(expected.columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a != b:
        missing = [r for r in b if r not in set(a)][:5]
        extra = [r for r in a if r not in set(b)][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")

"""Comparing Spark results with expected rows as multisets, floats within 1e-9 (relative, or absolute near 0).

Differences of sums (such as an overcount of zero) carry rounding from summation order, so values
near zero are compared absolutely.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return float(v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return str(v)


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of normalised cells."""
    rows = [tuple(_cell(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, label: str = "") -> None:
    """Same column names in the same order and the same rows as a multiset."""
    assert list(actual.columns) == list(expected.columns), f"{label}: columns {list(actual.columns)}"
    a, e = canonical_rows(actual), canonical_rows(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y)), f"{label}: first differing row\n  got      {x}\n  expected {y}"

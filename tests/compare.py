"""Comparing a Spark result with a pandas frame: same columns, same rows in any order, floats to 1e-6."""

from __future__ import annotations

import math

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if str(s.dtype).startswith("datetime64"):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df


def frame_difference(actual: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-6) -> str | None:
    """None when equal, else a description of the first difference."""
    if list(actual.columns) != list(expected.columns):
        return f"columns {list(actual.columns)} != {list(expected.columns)}"
    if len(actual) != len(expected):
        return f"{len(actual)} rows != {len(expected)} rows"
    a, b = _norm(actual), _norm(expected)
    cols = list(a.columns)
    a = a.sort_values(cols, na_position="first").reset_index(drop=True)
    b = b.sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if x.dtype.kind in "fiu" and y.dtype.kind in "fiu":
            xx, yy = x.astype(float), y.astype(float)
            ok = ((xx - yy).abs() <= tol + tol * yy.abs()) | (xx.isna() & yy.isna())
        else:
            ok = (x.astype(str) == y.astype(str)) | (x.isna() & y.isna())
        if not ok.all():
            i = int((~ok).idxmax())
            return f"column {c}: {(~ok).sum()} differences; row {i}: {x[i]!r} != {y[i]!r}"
    return None

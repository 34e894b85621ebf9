"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v == v.to_integral_value() else round(Decimal(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, duck_rows, columns=None):
    """Assert equal multisets of rows (floats to 6 places)."""
    got = normalize(tuple(r) for r in spark_df.collect())
    want = normalize(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        if a != b:
            close = all(
                (x == y) or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6))
                or (isinstance(x, (float, Decimal)) and isinstance(y, (float, Decimal)) and abs(float(x) - float(y)) <= 1e-6)
                for x, y in zip(a, b)
            )
            assert close, f"first differing row #{i}:\n spark {a}\n duck  {b}"

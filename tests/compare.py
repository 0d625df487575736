"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = "NaN" if math.isnan(x) else round(x, 6)
        elif isinstance(x, tuple):
            x = tuple(round(e, 6) if isinstance(e, float) else e for e in x)
        out.append((x is None, str(type(x)), str(x)))
    return tuple(out)


def _same(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
        if math.isnan(x) or math.isnan(float(y)):
            return math.isnan(x) and math.isnan(float(y))
        return math.isclose(x, float(y), rel_tol=rel, abs_tol=rel)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_same(a, b, rel) for a, b in zip(x, y))
    return x == y


def rows_equal(spark_rows, sql_rows, rel: float = 1e-9) -> tuple[bool, str]:
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_sort_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_same(p, q, rel) for p, q in zip(x, y)):
            return False, f"first difference: spark {x} vs sql {y}"
    return True, ""

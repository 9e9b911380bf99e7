"""Row-set comparison between a Spark result and a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(value):
    if isinstance(value, Decimal):
        return ("n", float(value))
    if isinstance(value, float):
        return ("n", value)
    if isinstance(value, bool):
        return ("b", value)
    if isinstance(value, int):
        return ("n", float(value))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_norm(v) for v in value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None))
    if value is None:
        return ("0", None)
    return ("s", value)


def _key(row):
    return tuple((tag, "" if v is None else repr(v)) for tag, v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def same_value(a, b, tol=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=tol, abs_tol=tol)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(same_value(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def assert_same_rows(spark_rows, duck_rows, ordered=False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    assert len(left) == len(right), f"{len(left)} rows against {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} against {len(b)}"
        for j, (x, y) in enumerate(zip(a, b)):
            assert same_value(x, y), f"row {i} col {j}: {a} != {b}"

"""Comparing Spark results with reference rows."""

from __future__ import annotations

import datetime as dt
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def same_rows(actual, expected, ordered: bool = False):
    a = [tuple(norm(x) for x in r) for r in actual]
    e = [tuple(norm(x) for x in r) for r in expected]
    if not ordered:
        a, e = sorted(a, key=key), sorted(e, key=key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"

"""Order-insensitive comparison of query results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v, digits: int):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 9):
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(expected, got, limit: int = 5):
    e, g = normalise(expected), normalise(got)
    missing = list((e - g).elements())[:limit]
    extra = list((g - e).elements())[:limit]
    return missing, extra

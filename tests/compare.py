"""Row-multiset comparison with a float tolerance, for engine-to-engine checks."""

from __future__ import annotations

import datetime as dt
import math


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 4))
    if isinstance(v, (dt.datetime, dt.date)):
        return (3, v.isoformat()[:19])
    if isinstance(v, bool):
        return (4, str(v))
    if isinstance(v, (int,)):
        return (2, float(v))
    return (5, str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (dt.datetime, dt.date)) or isinstance(b, (dt.datetime, dt.date)):
        return str(a)[:19] == str(b)[:19]
    return a == b


def same_rows(left: list[tuple], right: list[tuple],
              loose: dict[int, float] | None = None) -> tuple[bool, str]:
    """True when both lists hold the same rows, floats within tolerance.

    Rows are matched after sorting on their exact (non-float) parts and
    floats rounded to four places; unmatched rows are reported. ``loose``
    gives a wider absolute tolerance to chosen column positions.
    """
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"

    def exact(row):
        return tuple(_key_part(v) if not isinstance(v, float) else (2, 0) for v in row)

    def full(row):
        return tuple(_key_part(v) for v in row)

    ls = sorted(left, key=lambda r: (exact(r), full(r)))
    rs = sorted(right, key=lambda r: (exact(r), full(r)))
    for a, b in zip(ls, rs):
        loose = loose or {}
        if len(a) != len(b) or not all(_close(x, y, abs_tol=loose.get(i, 1e-9))
                                       for i, (x, y) in enumerate(zip(a, b))):
            return False, f"first differing rows: {a} vs {b}"
    return True, ""

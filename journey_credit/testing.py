"""Comparison of a Spark result with a reference result, ignoring row order.

Floats compare with a small relative tolerance.  Where both values are rounded
to 2 dp they may differ by one unit in the last place, because engines break
ties at rounding midpoints differently.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 1)) if isinstance(v, float) else (2, str(v)) for v in row)


def values_match(a, b, rel: float = 1e-9, abs_tol: float = 1e-7, rounded_step: float = 0.01) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
            return True
        both_rounded = all(math.isclose(v, round(v / rounded_step) * rounded_step, abs_tol=1e-9) for v in (a, b))
        return both_rounded and abs(a - b) <= rounded_step * (1 + 1e-9)
    return a == b


def rows_match(got: Iterable[Sequence], want: Iterable[Sequence]) -> tuple[bool, str]:
    """Multiset comparison of two row lists; returns (ok, first difference)."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"row counts differ: {len(g)} vs {len(w)}"
    unmatched = []
    for x, y in zip(g, w):
        if len(x) != len(y) or not all(values_match(p, q) for p, q in zip(x, y)):
            unmatched.append((x, y))
    if not unmatched:
        return True, ""
    # Sorting can pair rows differently when floats differ slightly; fall back to greedy matching.
    remaining = list(w)
    for x in g:
        for k, y in enumerate(remaining):
            if len(x) == len(y) and all(values_match(p, q) for p, q in zip(x, y)):
                del remaining[k]
                break
        else:
            return False, f"no match for {x}"
    return True, ""

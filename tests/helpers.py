"""Comparison helpers for test results."""

from __future__ import annotations

import math


def _key(row):
    out = []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def same_rows(left, right, rel: float = 1e-9) -> bool:
    """True when two collections of tuples hold the same rows (any order),
    floats equal within a relative tolerance, None equal to None or NaN."""
    a = sorted((tuple(r) for r in left), key=_key)
    b = sorted((tuple(r) for r in right), key=_key)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            u_null = u is None or (isinstance(u, float) and math.isnan(u))
            v_null = v is None or (isinstance(v, float) and math.isnan(v))
            if u_null or v_null:
                if u_null != v_null:
                    return False
            elif isinstance(u, float) or isinstance(v, float):
                if not math.isclose(float(u), float(v), rel_tol=rel, abs_tol=rel):
                    return False
            elif u != v:
                return False
    return True


def first_difference(left, right) -> str:
    a = sorted((tuple(r) for r in left), key=_key)
    b = sorted((tuple(r) for r in right), key=_key)
    for x, y in zip(a, b):
        if not same_rows([x], [y]):
            return f"{x} != {y}"
    return f"lengths {len(a)} vs {len(b)}"

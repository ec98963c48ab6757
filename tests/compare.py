"""Comparing result rows as multisets, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math

REL = 1e-9


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= REL * max(abs(a), abs(b))
    return a == b


def rows_equal(actual, expected, key_len: int | None = None) -> None:
    """Assert two row lists hold the same rows, floats compared with a tolerance.

    Rows are matched on their non-float values first; for each match the
    float values must be close.
    """
    act = [tuple(_norm(v) for v in r) for r in actual]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(act) == len(exp), f"{len(act)} rows, expected {len(exp)}"

    def exact_part(r):
        return tuple(None if isinstance(v, float) else v for v in r)

    groups: dict = {}
    for r in exp:
        groups.setdefault(exact_part(r), []).append(r)
    missing = []
    for r in act:
        cands = groups.get(exact_part(r), [])
        for i, c in enumerate(cands):
            if all(_close(a, b) for a, b in zip(r, c)):
                cands.pop(i)
                break
        else:
            missing.append(r)
    assert not missing, f"{len(missing)} unexpected rows, e.g. {missing[:3]}"

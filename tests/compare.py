"""Comparing Spark results with expected rows, as multisets with float tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _close(a, b) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _key(row: Sequence):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def assert_rows(actual: Iterable, expected: Iterable, columns: Sequence[str]) -> None:
    """Rows (Spark Rows or dicts) equal as multisets over ``columns``."""
    got = sorted(([_norm(r[c]) for c in columns] for r in actual), key=_key)
    want = sorted(([_norm(r[c]) for c in columns] for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"{g} != {w}"


def assert_df(df, expected: Iterable[dict], columns: Sequence[str] | None = None) -> None:
    cols = list(columns or df.columns)
    assert_rows(df.collect(), list(expected), cols)

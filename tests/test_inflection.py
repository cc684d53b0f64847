"""Take-off months agree with an exhaustive search of least-squares splits.

The brute force fits every admissible split with numpy and keeps the best one, the same
definition the Spark job answers with prefix sums in a few window passes.
"""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from adoptlens.operators.series import inflection_points


def _fit(t, y):
    slope, intercept = np.polyfit(t, y, 1)
    resid = y - (slope * t + intercept)
    return slope, float(resid @ resid)


def best_split(t, y, min_segment):
    """(k, left_slope, right_slope, sse) of the best split, or None."""
    best = None
    for k in range(min_segment, len(t) - min_segment + 1):
        ls, le = _fit(t[:k], y[:k])
        rs, re_ = _fit(t[k:], y[k:])
        if rs > ls and (best is None or le + re_ < best[3] - 1e-9):
            best = (k, ls, rs, le + re_)
    return best


def brute_force(series, min_segment=6):
    """key -> {ordinal: (month, growth_before, growth_after)}."""
    out = {}
    for key, points in series.items():
        points = sorted((m.year * 12 + m.month, m, v) for m, v in points if v > 0)
        t = np.array([p[0] for p in points], dtype=float)
        y = np.log(np.array([p[2] for p in points], dtype=float))
        months = [p[1] for p in points]
        found, offset = {}, 0
        for ordinal in (1, 2):
            b = best_split(t[offset:], y[offset:], min_segment)
            if b is None:
                break
            k, ls, rs, _ = b
            found[ordinal] = (months[offset + k], math.exp(ls) - 1, math.exp(rs) - 1)
            offset += k
        if found:
            out[key] = found
    return out


def _got(df):
    got = defaultdict(dict)
    for r in df.collect():
        assert r.ordinal not in got[r.key]
        got[r.key][r.ordinal] = (r.month, r.growth_before, r.growth_after)
    return dict(got)


def _assert_close(got, want):
    assert set(got) == set(want)
    for key in want:
        assert set(got[key]) == set(want[key]), key
        for ordinal, (month, before, after) in want[key].items():
            g = got[key][ordinal]
            assert g[0] == month, (key, ordinal, g, want[key][ordinal])
            assert math.isclose(g[1], before, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(g[2], after, rel_tol=1e-6, abs_tol=1e-9)


def test_made_up_series(spark):
    # Invented curves: flat then steep, steep then flat (no acceleration), two take-offs,
    # too short to split, and zero months that must be skipped.
    def months(n):
        return [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(n)]

    curves = {
        "kink": [100 * 1.01 ** i if i < 12 else 100 * 1.01 ** 12 * 1.2 ** (i - 12) for i in range(30)],
        "slowdown": [100 * 1.3 ** i if i < 10 else 100 * 1.3 ** 10 * 1.01 ** (i - 10) for i in range(24)],
        "two_steps": [100 * (1.0 + 0.01 * (i % 3)) * (1.02 ** i if i < 12 else
                      1.02 ** 12 * (1.15 ** (i - 12) if i < 24 else 1.15 ** 12 * 1.4 ** (i - 24)))
                      for i in range(36)],
        "short": [10.0 * (i + 1) for i in range(11)],
        "gaps": [0 if i % 5 == 0 else 50 * 1.05 ** i * (1.5 ** max(0, i - 15)) for i in range(30)],
    }
    # A fixed wobble keeps every slope comparison clear of rounding noise.
    curves = {k: [x * (1 + 0.05 * math.sin(1.7 * i + len(k))) for i, x in enumerate(v)]
              for k, v in curves.items()}
    series = {k: list(zip(months(len(v)), v)) for k, v in curves.items()}
    rows = [(k, m, float(v)) for k, pts in series.items() for m, v in pts]
    df = spark.createDataFrame(rows, "key string, month date, value double")
    got = _got(inflection_points(df))
    want = brute_force(series)
    _assert_close(got, want)
    assert "short" not in got and "kink" in got

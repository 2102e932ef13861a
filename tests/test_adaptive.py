"""The seasonal and drift-adaptive detectors against plain loops."""

from __future__ import annotations

import math

import numpy as np
import pytest

from serieswatch.operators import adaptive as A
from tests.helpers import series


def _values(n=260, seed=5):
    rnd = np.random.default_rng(seed)
    x = 100 + 20 * np.sin(2 * np.pi * np.arange(n) / 20) + rnd.normal(0, 2, n)
    x[150] += 60
    x[200:] += 40
    return [float(round(v, 3)) for v in x]


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and a == pytest.approx(b, rel=1e-7, abs=1e-7))


@pytest.mark.parametrize("block_rows", [1_000_000, 37])
def test_seasonal_moving_average(spark, block_rows):
    x = _values()
    w, period, seasons = 10, 20, 3
    got = A.seasonal_moving_average(series(spark, x, block_rows=block_rows), w=w, period=period,
                                    seasons=seasons).frame.orderBy("t").collect()
    resid = [x[t] - np.mean(x[max(0, t - w + 1): t + 1]) for t in range(len(x))]
    seas = [None if t < period else
            float(np.mean([resid[t - k * period] for k in range(1, seasons + 1) if t - k * period >= 0]))
            for t in range(len(x))]
    adj = [None if s is None else r - s for r, s in zip(resid, seas)]
    for t, row in enumerate(got):
        assert _close(row.seasonal, seas[t])
        if t <= period:
            assert row.score is None
        else:
            hist = np.array(adj[period: t + 1])
            sd = hist.std()
            want = None if sd == 0 else abs(adj[t] - hist.mean()) / sd
            assert _close(row.score, want)
    assert got[150].is_anomaly


@pytest.mark.parametrize("block_rows", [1_000_000, 53])
def test_drift_adaptive(spark, block_rows):
    x = _values()
    a, sa, warm = 0.2, 0.05, 30
    got = A.drift_adaptive(series(spark, x, block_rows=block_rows), alpha=a, slow_alpha=sa,
                           warmup=warm).frame.orderBy("t").collect()
    c = float(np.mean(x))
    m = q = s = None
    for t, v in enumerate(x):
        y = v - c
        pm, pq = m, q
        m = y if m is None else a * y + (1 - a) * m
        q = y * y if q is None else a * y * y + (1 - a) * q
        s = y if s is None else sa * y + (1 - sa) * s
        row = got[t]
        if t == 0:
            assert row.baseline is None
            continue
        assert _close(row.baseline, pm + c)
        if t >= warm:
            var = max(pq - pm * pm, 0.0)
            want = None if var == 0 else abs(y - pm) / math.sqrt(var)
            assert _close(row.score, want)
            now = max(q - m * m, 0.0)
            shift = now > 0 and abs(m - s) / math.sqrt(now) > 3.0
            assert row.regime_shift == shift
    assert got[150].is_anomaly

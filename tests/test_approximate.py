"""The approximate jobs stay within their stated error of the exact ones."""

from __future__ import annotations

import os

import numpy as np
import pytest

from serieswatch.plans import detection as det
from serieswatch.plans import evaluation_jobs as ev
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_roc_auc_within_a_hundredth(spark, folder):
    d = os.path.join(data_root(), folder)
    exact = {r.series_id: r for r in ev.roc_auc(spark, d).collect()}
    approx = {r.series_id: r for r in ev.approx_roc_auc(spark, d).collect()}
    assert exact.keys() == approx.keys()
    for sid, e in exact.items():
        a = approx[sid]
        assert (a.n_pos, a.n_neg) == (e.n_pos, e.n_neg)
        if e.roc_auc is None:
            assert a.roc_auc is None
        else:
            assert abs(a.roc_auc - e.roc_auc) <= 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_quartiles_rank_bound(spark, folder):
    d = os.path.join(data_root(), folder)
    values = {}
    for r in det.rolling_stats(spark, d).select("series_id", "value").collect():
        values.setdefault(r.series_id, []).append(r.value)
    for r in det.approx_iqr_fences(spark, d).collect():
        v = np.sort(np.array(values[r.series_id]))
        n = len(v)
        assert r.n == n
        for q, p in ((r.q1, 0.25), (r.q3, 0.75)):
            ranks = np.nonzero(v == q)[0]
            assert len(ranks) > 0
            assert np.min(np.abs(ranks - p * (n - 1))) <= 0.001 * n + 1
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))

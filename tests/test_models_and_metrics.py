"""Hand-derived cases for metrics, the seasonal model, forests and vectors."""

from __future__ import annotations

import numpy as np
import pytest

from serieswatch.operators import evaluation as E
from serieswatch.operators import seasonal as S
from tests.helpers import series

LABELS = [1, 1, 1, 0, 0, 0, 0, 0]
FLAGS = [1, 1, 0, 1, 1, 0, 0, 0]


def _eval_frame(spark, labels, scores):
    rows = [(1, i, int(lab), float(s), bool(s)) for i, (lab, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "series_id BIGINT, t BIGINT, label INT, score DOUBLE, is_anomaly BOOLEAN")


def test_flag_metrics(spark):
    r = E.flag_report(_eval_frame(spark, LABELS, FLAGS), ["series_id"]).collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (2, 2, 1, 3)
    assert (r.precision, r.recall, r.f1) == pytest.approx((1 / 2, 2 / 3, 4 / 7))
    assert r.roc_auc == pytest.approx(19 / 30)
    exact = E.roc_auc(_eval_frame(spark, LABELS, FLAGS), ["series_id"]).collect()[0]
    assert exact.roc_auc == pytest.approx(19 / 30)


def test_curves(spark):
    df = _eval_frame(spark, LABELS, FLAGS)
    roc = sorted((r.fpr, r.tpr) for r in E.roc_curve(df, ["series_id"]).collect())
    assert [v for p in roc for v in p] == pytest.approx([0, 0, 2 / 5, 2 / 3, 1, 1])
    pr = sorted((r.recall, r.precision) for r in E.pr_curve(df, ["series_id"]).collect())
    assert [v for p in pr for v in p] == pytest.approx([0, 1, 2 / 3, 1 / 2, 1, 3 / 8])


def test_tied_scores_auc(spark):
    df = _eval_frame(spark, [0, 0, 1, 1], [0.1, 0.4, 0.4, 0.8])
    assert E.roc_auc(df, ["series_id"]).collect()[0].roc_auc == pytest.approx(0.875)
    approx = E.binned_roc_auc(df, ["series_id"]).collect()[0].roc_auc
    assert approx == pytest.approx(0.875, abs=0.01)


def test_one_class(spark):
    df = _eval_frame(spark, [0, 0, 0], [0, 0, 0])
    r = E.flag_report(df, ["series_id"]).collect()[0]
    assert (r.precision, r.recall, r.f1, r.roc_auc) == (0.0, 0.0, 0.0, None)


def test_seasonal_fit_and_forecast(spark):
    model, fitted = S.fit_values([10, 20, 14, 24], 0.5, 0.5, 0.5, 2)
    assert fitted == pytest.approx([10, 20, 17.770833, 22.696366], abs=1e-6)
    assert (model["level"], model["trend"]) == pytest.approx((20.067157, 1.339526), abs=1e-6)
    assert model["seasonals"] == pytest.approx([0.683719, 1.239018], abs=1e-6)
    assert S.initial_state([10, 20, 14, 24], 2)[1:3] == pytest.approx((15, 2))
    row = {"series_id": 1, **model}
    mdf = spark.createDataFrame([row], S.MODEL_SCHEMA)
    fc = [r.forecast for r in S.forecast(mdf, 3).orderBy("h").collect()]
    assert fc == pytest.approx([20.750876, 22.645701, 23.429929], abs=1e-6)
    lim = S.ratio_limit(mdf).collect()[0].limit
    assert lim == pytest.approx(35.023, abs=1e-3)
    assert [v > lim for v in (35, 36, -100)] == [False, True, False]
    assert S.fit_values([1, 2, 3], 0.5, 0.5, 0.5, 2)[0]["status"] == "too_short"
    assert S.fit_values([1, -1, 2, 3], 0.5, 0.5, 0.5, 2)[0]["status"] == "zero_level"
    assert S.forecast(mdf, 0).count() == 0


def test_update_equals_one_longer_fit(spark):
    rnd = np.random.default_rng(3)
    x = list(100 + 10 * np.sin(np.arange(300) / 4) + rnd.normal(0, 1, 300))
    o = series(spark, x)
    short = S.fit_models(o.frame.where("t < 100"), 0.1, 0.01, 0.1, 24)
    advanced = S.advance_models(short, o.frame).collect()[0]
    whole, _ = S.fit_values(x, 0.1, 0.01, 0.1, 24)
    assert advanced.next_t == 300
    assert advanced.level == pytest.approx(whole["level"], rel=1e-12)
    assert list(advanced.seasonals) == pytest.approx(whole["seasonals"], rel=1e-12)


def test_flags_are_counted_once_for_counts_and_curves(spark):
    rows = _eval_frame(spark, LABELS, FLAGS)
    table = E.score_table(rows, ["series_id"])
    counts = E.flag_counts(table, ["series_id"]).first()
    assert (counts.tp, counts.fp, counts.fn, counts.tn) == (2, 2, 1, 3)
    for curve in (E.pr_curve, E.roc_curve):
        points = sorted(curve(table, ["series_id"], counted=True).collect(), key=str)
        assert points == sorted(curve(rows, ["series_id"]).collect(), key=str) and len(points) == 3

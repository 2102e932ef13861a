"""Hand-derived cases for the detectors and windows."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from serieswatch.operators import detectors as D
from serieswatch.operators import windows as W
from serieswatch.operators.ordering import materialize, number_rows
from tests.helpers import by_t, series


def test_zscore(spark):
    o = series(spark, [2, 4, 4, 4, 5, 5, 7, 9])
    rows = by_t(D.detect_zscore(o, threshold=1.5).frame, ["t", "score", "is_anomaly"])
    assert [r[0] for r in rows if r[2]] == [7]
    assert rows[0][1] == pytest.approx(1.5)


def test_zscore_constant_series_scores_null(spark):
    rows = by_t(D.detect_zscore(series(spark, [3, 3, 3])).frame, ["score", "is_anomaly"])
    assert rows == [(None, False)] * 3


def test_iqr(spark):
    v = D.by_value(series(spark, [1, 2, 3, 4, 5, 100]))
    f = D.quartile_fences(v).collect()[0]
    assert (f.q1, f.q3, f.lower, f.upper) == pytest.approx((2.25, 4.75, -1.5, 8.5))
    assert [r[0] for r in by_t(D.detect_iqr(v).frame, ["t", "is_anomaly"]) if r[1]] == [5]
    v2 = D.by_value(series(spark, [1, 2, 3, 4, 5, 8.5]))
    assert not any(r[0] for r in by_t(D.detect_iqr(v2).frame, ["is_anomaly"]))


def test_ema(spark):
    o = series(spark, [10, 20, 10, 50])
    e = by_t(W.ema(o, alpha=0.5).frame, ["ema"])
    assert [r[0] for r in e] == pytest.approx([10, 15, 12.5, 31.25])
    rows = by_t(D.detect_ema(o, alpha=0.5, threshold=5).frame, ["t", "score", "is_anomaly"])
    assert [r[0] for r in rows if r[2]] == [3]
    assert rows[1][1] == pytest.approx(5.0)


def test_sliding_zscore(spark):
    rows = by_t(D.detect_sliding_zscore(series(spark, [1, 1, 1, 1, 1, 11]), w=5, threshold=1.9).frame,
                ["score", "is_anomaly"])
    assert [r[0] for r in rows[:4]] == [None] * 4
    assert rows[4][0] == pytest.approx(0.0) and rows[5][0] == pytest.approx(2.0)
    assert [r[1] for r in rows] == [False] * 5 + [True]
    first_full = by_t(D.detect_sliding_zscore(series(spark, [1, 1, 1, 1, 11]), w=5, threshold=1.9).frame,
                      ["is_anomaly"])
    assert first_full[4][0] is True


def test_moving_average(spark):
    o = series(spark, [1, 3, 5, 7, 19])
    m = by_t(W.moving_average(o, w=2).frame, ["ma", "residual"])
    assert [r[0] for r in m] == pytest.approx([1, 2, 4, 6, 13])
    rows = by_t(D.detect_moving_average(o, w=2, threshold=1.5).frame, ["t", "score", "is_anomaly"])
    assert [r[1] for r in rows[:4]] == [None] * 4
    assert rows[4][1] == pytest.approx(math.sqrt(3)) and rows[4][2]


def test_knn(spark):
    v = D.by_value(series(spark, [0, 0, 1, 3, 10]))
    rows = by_t(D.detect_knn(v, k=2, threshold=2.5).frame, ["score", "is_anomaly"])
    assert [r[0] for r in rows] == pytest.approx([0.5, 0.5, 1, 2.5, 8])
    assert [r[1] for r in rows] == [False] * 4 + [True]


def test_knn_single_point_is_null(spark):
    rows = by_t(D.knn_score(D.by_value(series(spark, [4.0]))).frame, ["score"])
    assert rows == [(None,)]


def test_blocked_equals_unblocked(spark):
    """Cutting long series into parts (tiny blocks here) changes nothing."""
    import random

    rnd = random.Random(7)
    data = {1: [round(rnd.gauss(50, 10), 1) for _ in range(230)],
            2: [float(rnd.randint(0, 5)) for _ in range(120)]}
    data[1][100] = 400.0
    cols = ["series_id", "t", "value", "score_zscore", "score_moving_average", "score_ema",
            "score_sliding_zscore", "score_knn", "score_iqr"]
    from serieswatch.plans.detection import all_detectors

    results = []
    for block in (10_000, 17):
        o = series(spark, data, block_rows=block)
        assert o.parts.count() == 2 if block > 1000 else o.parts.count() >= 14 + 8
        out = all_detectors(o, block_rows=block).frame.select(*cols).orderBy("series_id", "t").collect()
        results.append(out)
    for a, b in zip(*results):
        for x, y in zip(a, b):
            assert (x is None and y is None) or x == pytest.approx(y, rel=1e-9, abs=1e-9)


def test_long_series_are_cut_evenly(spark):
    """One instant decades off and a constant value leave no large part; short series stay whole."""
    rows = spark.range(20_000).selectExpr("1 AS series_id", "IF(id = 0, -1000000000000, id) AS at", "7.0 AS value")
    rows = rows.unionByName(spark.range(900).selectExpr("2 + id % 9 AS series_id", "id AS at", "7.0 AS value"))
    o = materialize(number_rows(rows, ["series_id"], ["at"], block_rows=1_000))
    v = D.by_value(o, block_rows=1_000)
    for parts in (o.parts, v.parts):
        assert parts.agg(F.max("_cnt")).first()[0] <= 2_000
        assert parts.where("series_id > 1").count() == 9
    assert [r.t for r in o.frame.where("series_id = 1").orderBy("at").collect()] == list(range(20_000))
    assert v.frame.where("vr <> t").count() == 0


@pytest.mark.parametrize("block_rows", [37, 1_000_000])
def test_expanding_zscore_of_a_constant_is_null(spark, block_rows):
    o = series(spark, [0.1] * 400, block_rows=block_rows)
    scored = W.expanding_zscore(o, "value", start=0).frame
    assert scored.count() == 400 and scored.where("z IS NOT NULL").count() == 0


@pytest.mark.parametrize("w", [1, 7, 50])
def test_trailing_windows_equal_their_definition(spark, w):
    """Every window length, in one part and in several, with a spike and a stretch of equal values."""
    x = [1e6 + (i * 37 % 101) / 7 for i in range(90)] + [1e9] + [0.1] * 70
    for block_rows in (23, 1_000):
        o = series(spark, x, block_rows=block_rows)
        means = [r[0] for r in by_t(W.moving_average(o, w=w).frame, ["ma"])]
        rows = by_t(W.rolling_stats(o, w=w).frame, ["mean", "std"])
        for t, (mean, std) in enumerate(rows):
            last = x[max(0, t - w + 1) : t + 1]
            assert means[t] == pytest.approx(statistics.fmean(last), rel=1e-12)
            if t < w - 1:
                assert mean is None and std is None
            else:
                assert (mean, std) == pytest.approx((statistics.fmean(last), statistics.pstdev(last)), rel=1e-9)
        assert rows[-1][1] == 0


def test_trailing_windows_read_few_rows(spark, capsys):
    """The cost of a row does not grow with the window: no frame is summed up again for each row."""
    W.rolling_stats(series(spark, [1.0, 2.0]), w=400).frame.explain()
    D.knn_score(D.by_value(series(spark, [1.0, 2.0]))).frame.explain()
    plan = capsys.readouterr().out
    assert "lag(" in plan and "avg(" not in plan and "collect_list(value" not in plan


def test_flags_alone_carry_no_other_columns(spark):
    from serieswatch.plans.detection import DETECTORS, all_detectors

    o = series(spark, [float(i % 7) for i in range(60)] + [500.0])
    flags = [f"flag_{d}" for d in DETECTORS]
    whole, lean = all_detectors(o).frame, all_detectors(o, keep=()).frame
    assert by_t(lean, flags) == by_t(whole, flags)
    assert not {c for c in lean.columns if c.startswith("score_")} - {"score_knn", "score_iqr"}

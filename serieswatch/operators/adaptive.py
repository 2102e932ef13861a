"""Detectors whose baseline follows the season or the recent regime.

``seasonal_moving_average`` extends the moving-average residual detector:
the residual of a point is compared with the mean residual at the same phase
(``t mod period``) over the previous ``seasons`` seasons, so regular
seasonal swings stop looking unusual.

``drift_adaptive`` re-weights its baseline as the series changes: the mean
and variance are exponentially weighted, so old regimes fade with weight
``(1 - alpha)`` per point, and a point is scored against the baseline as it
stood just before it.  A slower average marks regime shifts where the fast
one has moved away from it.

Both are built-in window arithmetic over the part-split series, with halos
long enough for every window they use.
"""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from serieswatch.functions.columns import safe_div
from serieswatch.operators import windows
from serieswatch.operators.detectors import flag
from serieswatch.operators.ordering import HALO, PART, Ordered, materialize, part_window, with_halo


def seasonal_moving_average(
    o: Ordered, value: str = "value", w: int = 50, period: int = 100, seasons: int = 4,
    threshold: float = 3.0,
) -> Ordered:
    """Adds ``seasonal`` (mean residual at the same phase over the previous
    ``seasons`` seasons), ``score`` and ``is_anomaly``.

    The adjusted residual ``residual - seasonal`` is defined from position
    ``period``; its absolute z-score against all adjusted residuals so far
    is the score, from position ``period + 1``.
    """
    if period < 1 or seasons < 1:
        raise ValueError("period and seasons must be positive")
    t = F.col(o.pos)
    df = with_halo(o, period * seasons + w - 1)
    df = windows.moving_average_cols(df, o, value, w)
    same_phase = Window.partitionBy(*o.keys, PART, "_phase").orderBy(o.pos).rowsBetween(-seasons, -1)
    df = df.withColumn("_phase", F.pmod(t, F.lit(period)))
    df = df.withColumn("seasonal", F.when(t >= period, F.avg("residual").over(same_phase)))
    df = df.where(~F.col(HALO)).drop(HALO, "_phase")
    df = df.withColumn("_adj", F.col("residual") - F.col("seasonal"))
    x = materialize(Ordered(df, o.parts, o.keys, o.pos))
    z = windows.expanding_zscore(x, "_adj", start=period, out="_z")
    score = F.when(t > period, F.abs(F.col("_z")))
    out = z.frame.withColumn("score", score).withColumn("is_anomaly", flag(F.col("score"), threshold))
    return Ordered(out.drop("_adj", "_z", "ma"), o.parts, o.keys, o.pos)


def drift_adaptive(
    o: Ordered, value: str = "value", alpha: float = 0.05, slow_alpha: float = 0.005,
    threshold: float = 3.0, shift_threshold: float = 3.0, warmup: int = 50,
) -> Ordered:
    """Adds ``baseline``, ``score``, ``is_anomaly`` and ``regime_shift``.

    Values are centred on the series mean (so the variance does not lose
    precision), then ``m`` and ``q`` are the exponentially weighted means of
    the centred value and its square, and ``v = q - m^2`` the weighted
    variance.  ``score = |y_t - m_(t-1)| / sqrt(v_(t-1))`` from position
    ``warmup`` (NULL when the variance is 0); ``regime_shift`` holds when the
    fast mean is more than ``shift_threshold`` deviations from the slow one.
    """
    if not (0 < slow_alpha <= alpha <= 1):
        raise ValueError("need 0 < slow_alpha <= alpha <= 1")
    mean = o.frame.groupBy(*o.keys).agg(F.avg(value).alias("_c"))
    per_part = o.parts.select(*o.keys, PART).join(mean, o.keys)
    base = o.frame.join(per_part, [*o.keys, PART]).withColumn("_y", F.col(value) - F.col("_c"))
    centred = Ordered(base.withColumn("_y2", F.col("_y") * F.col("_y")), o.parts, o.keys, o.pos)
    df = with_halo(centred, windows.ema_horizon(slow_alpha))
    df = windows.ema_cols(df, o, "_y", alpha, "_m")
    df = windows.ema_cols(df, o, "_y2", alpha, "_q")
    df = windows.ema_cols(df, o, "_y", slow_alpha, "_s")
    prev = part_window(o)
    df = df.withColumn("_pm", F.lag("_m").over(prev)).withColumn("_pq", F.lag("_q").over(prev))
    df = df.where(~F.col(HALO)).drop(HALO)
    t = F.col(o.pos)
    var_prev = F.greatest(F.col("_pq") - F.col("_pm") * F.col("_pm"), F.lit(0.0))
    var_now = F.greatest(F.col("_q") - F.col("_m") * F.col("_m"), F.lit(0.0))
    score = F.when(t >= warmup, safe_div(F.abs(F.col("_y") - F.col("_pm")), F.sqrt(var_prev)))
    shift = F.when(t >= warmup, safe_div(F.abs(F.col("_m") - F.col("_s")), F.sqrt(var_now)))
    out = (
        df.withColumn("baseline", F.col("_pm") + F.col("_c"))
        .withColumn("score", score)
        .withColumn("is_anomaly", flag(F.col("score"), threshold))
        .withColumn("regime_shift", flag(shift, shift_threshold))
        .drop("_c", "_y", "_y2", "_m", "_q", "_s", "_pm", "_pq")
    )
    return Ordered(out, o.parts, o.keys, o.pos)

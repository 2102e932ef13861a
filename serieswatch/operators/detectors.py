"""Point-anomaly detectors over ordered series.

Each detector takes an :class:`Ordered` frame (dense position ``t`` per key)
and returns it with ``score`` (nullable double) and ``is_anomaly`` (non-null
boolean) added, under names the caller can change so that detectors chain
without joins.  Every comparison with a threshold is strict, an undefined
score is NULL and a NULL score never flags.

Defaults are the settings the detectors were tuned with: global z-score 3,
IQR fences at 1.5 interquartile ranges, moving-average residual window 50 and
threshold 3, kNN with k = 5 and distance 1.5, EMA weight 0.1 and distance 40,
sliding z-score window 50 and threshold 2.6879.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.functions.columns import nan_to_null, safe_div
from serieswatch.operators import windows
from serieswatch.operators.ordering import (
    CNT,
    HALO,
    OFF,
    PART,
    Ordered,
    materialize,
    number_rows,
    part_window,
    with_halo,
)

ZSCORE_THRESHOLD = 3.0
IQR_MULTIPLIER = 1.5
MOVING_AVERAGE_WINDOW = 50
MOVING_AVERAGE_THRESHOLD = 3.0
KNN_K = 5
KNN_THRESHOLD = 1.5
EMA_ALPHA = 0.1
EMA_THRESHOLD = 40.0
SLIDING_WINDOW = 50
SLIDING_THRESHOLD = 2.6879
SLIDING_ZERO_STD = 1e-6


def flag(score: Column, threshold: float) -> Column:
    """``score > threshold``; NULL and NaN scores never flag."""
    return F.coalesce(nan_to_null(score) > F.lit(float(threshold)), F.lit(False))


def _per_part(o: Ordered, per_key: DataFrame) -> DataFrame:
    """Spread a one-row-per-key table onto the parts, so that joining it back
    keeps the ``(keys, part)`` partitioning of the big frame."""
    return o.parts.select(*o.keys, PART).join(per_key, o.keys)


def series_stats(o: Ordered, value: str = "value") -> DataFrame:
    """``n``, ``mean`` and population ``std`` of each series (0 for one point).

    Aggregates map-side first, so a hot series costs one partial row per task.
    """
    return o.frame.groupBy(*o.keys).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_pop(value).alias("std"),
    )


def detect_zscore(
    o: Ordered,
    value: str = "value",
    threshold: float = ZSCORE_THRESHOLD,
    score: str = "score",
    out: str = "is_anomaly",
) -> Ordered:
    """``|x - mean| / std > threshold`` over the whole series; NULL score when
    the deviation is 0."""
    stats = _per_part(
        o, series_stats(o, value).select(*o.keys, F.col("mean").alias("_zm"), F.col("std").alias("_zs"))
    )
    df = o.frame.join(stats, [*o.keys, PART])
    df = df.withColumn(score, safe_div(F.abs(F.col(value) - F.col("_zm")), F.col("_zs")))
    df = df.withColumn(out, flag(F.col(score), threshold)).drop("_zm", "_zs")
    return Ordered(df, o.parts, o.keys, o.pos)


def by_value(o: Ordered, value: str = "value", *, block_rows: int | None = None) -> Ordered:
    """Renumber rows by ``(value, position)``: ``vr`` is the 0-based value rank.

    Equal values are cut like any others, so a constant series spreads over
    many parts as well.
    """
    kwargs = {} if block_rows is None else {"block_rows": block_rows}
    return number_rows(o.frame.drop(PART), o.keys, [value, o.pos], "vr", **kwargs)


def quartile_fences(v: Ordered, value: str = "value", multiplier: float = IQR_MULTIPLIER) -> DataFrame:
    """Exact quartiles by linear interpolation at rank ``(n-1)p`` of the
    sorted values, and fences ``q1 - m*iqr`` and ``q3 + m*iqr``.

    Takes a value-ranked frame from :func:`by_value`; only the four rows next
    to the two quartile ranks are read, so no group is ever held in memory.
    """
    n = v.parts.select(*v.keys, PART, F.sum(CNT).over(Window.partitionBy(*v.keys)).alias("n"))
    rk = F.col("vr")
    nm1 = (F.col("n") - 1).cast("double")
    r1, r3 = nm1 * 0.25, nm1 * 0.75
    f1, f3 = F.floor(r1), F.floor(r3)
    near = v.frame.join(n, [*v.keys, PART]).where(
        (rk == f1) | (rk == f1 + 1) | (rk == f3) | (rk == f3 + 1)
    )
    x = F.col(value)
    agg = near.groupBy(*v.keys, "n").agg(
        F.max(F.when(rk == f1, x)).alias("_a1"),
        F.max(F.when(rk == f1 + 1, x)).alias("_b1"),
        F.max(F.when(rk == f3, x)).alias("_a3"),
        F.max(F.when(rk == f3 + 1, x)).alias("_b3"),
        F.first(r1 - f1).alias("_g1"),
        F.first(r3 - f3).alias("_g3"),
    )

    def interp(a: str, b: str, g: str) -> Column:
        return F.when(F.col(g) == 0, F.col(a)).otherwise(F.col(a) + F.col(g) * (F.col(b) - F.col(a)))

    q = agg.select(
        *v.keys,
        F.col("n").cast("long").alias("n"),
        interp("_a1", "_b1", "_g1").alias("q1"),
        interp("_a3", "_b3", "_g3").alias("q3"),
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    m = float(multiplier)
    return q.withColumn("lower", F.col("q1") - m * F.col("iqr")).withColumn(
        "upper", F.col("q3") + m * F.col("iqr")
    )


def detect_iqr(
    v: Ordered,
    fences: DataFrame | None = None,
    value: str = "value",
    multiplier: float = IQR_MULTIPLIER,
    score: str = "score",
    out: str = "is_anomaly",
) -> Ordered:
    """``x`` strictly outside the fences; ``score = greatest(x - upper, lower - x)``.

    Works on any ordered frame of the series; ``fences`` defaults to
    :func:`quartile_fences` of ``v`` (which must then be value-ranked).
    """
    if fences is None:
        fences = quartile_fences(v, value, multiplier)
    f = _per_part(v, fences.select(*v.keys, F.col("lower").alias("_lo"), F.col("upper").alias("_hi")))
    df = v.frame.join(f, [*v.keys, PART])
    x = F.col(value)
    df = df.withColumn(score, F.greatest(x - F.col("_hi"), F.col("_lo") - x))
    df = df.withColumn(out, F.coalesce((x < F.col("_lo")) | (x > F.col("_hi")), F.lit(False)))
    return Ordered(df.drop("_lo", "_hi"), v.parts, v.keys, v.pos)


def detect_moving_average(
    o: Ordered,
    value: str = "value",
    w: int = MOVING_AVERAGE_WINDOW,
    threshold: float = MOVING_AVERAGE_THRESHOLD,
    score: str = "score",
    out: str = "is_anomaly",
) -> Ordered:
    """Absolute z-score of the moving-average residual against all residuals
    from position ``w-1`` on; scored from position ``w``."""
    m = materialize(windows.moving_average(o, value, w))
    z = windows.expanding_zscore(m, "residual", start=w - 1, out="_maz")
    df = z.frame.withColumn(score, F.when(F.col(o.pos) >= w, F.abs(F.col("_maz"))))
    df = df.withColumn(out, flag(F.col(score), threshold)).drop("_maz", "ma", "residual")
    return Ordered(df, o.parts, o.keys, o.pos)


def detect_sliding_zscore(
    o: Ordered,
    value: str = "value",
    w: int = SLIDING_WINDOW,
    threshold: float = SLIDING_THRESHOLD,
    score: str = "score",
    out: str = "is_anomaly",
    keep_stats: bool = False,
) -> Ordered:
    """``|x - mean| / std`` within the last ``w`` points, from position
    ``w-1``; a zero deviation becomes ``1e-6``."""
    r = windows.rolling_stats(o, value, w)
    std = F.when(F.col("std") == 0, F.lit(SLIDING_ZERO_STD)).otherwise(F.col("std"))
    df = r.frame.withColumn(score, F.abs(F.col(value) - F.col("mean")) / std)
    df = df.withColumn(out, flag(F.col(score), threshold))
    if not keep_stats:
        df = df.drop("mean", "std")
    return Ordered(df, o.parts, o.keys, o.pos)


def trailing_detectors(
    o: Ordered,
    value: str = "value",
    *,
    ma_window: int = MOVING_AVERAGE_WINDOW,
    ma_threshold: float = MOVING_AVERAGE_THRESHOLD,
    alpha: float = EMA_ALPHA,
    ema_threshold: float = EMA_THRESHOLD,
    sliding_window: int = SLIDING_WINDOW,
    sliding_threshold: float = SLIDING_THRESHOLD,
) -> Ordered:
    """The moving-average, EMA and sliding z-score detectors in one pass.

    One halo frame, long enough for all three, is built once; the trailing
    windows share one sort, and the expanding residual z-score then runs
    over the checkpointed result.  Adds ``score_<name>`` and
    ``flag_<name>`` for ``moving_average``, ``ema`` and ``sliding_zscore``.
    """
    halo = max(ma_window - 1, sliding_window - 1, windows.ema_horizon(alpha))
    df = with_halo(o, halo)
    if ma_window == sliding_window:
        df = windows.moving_average_cols(df, o, value, ma_window, std="std").withColumn("mean", F.col("ma"))
        df = df.withColumn("std", F.when(F.col(o.pos) >= sliding_window - 1, F.col("std")))
    else:
        df = windows.moving_average_cols(df, o, value, ma_window)
        df = windows.rolling_cols(df, o, value, sliding_window)
    df = windows.ema_cols(df, o, value, alpha, "_ema")
    df = df.where(~F.col(HALO)).drop(HALO)
    std = F.when(F.col("std") == 0, F.lit(SLIDING_ZERO_STD)).otherwise(F.col("std"))
    df = df.withColumn("score_sliding_zscore", F.abs(F.col(value) - F.col("mean")) / std)
    df = df.withColumn("flag_sliding_zscore", flag(F.col("score_sliding_zscore"), sliding_threshold))
    df = df.withColumn("score_ema", F.abs(F.col(value) - F.col("_ema")))
    df = df.withColumn("flag_ema", flag(F.col("score_ema"), ema_threshold))
    x = materialize(Ordered(df.drop("mean", "std", "_ema", "ma"), o.parts, o.keys, o.pos))
    z = windows.expanding_zscore(x, "residual", start=ma_window - 1, out="_maz")
    sc = F.when(F.col(o.pos) >= ma_window, F.abs(F.col("_maz")))
    out = z.frame.withColumn("score_moving_average", sc)
    out = out.withColumn("flag_moving_average", flag(F.col("score_moving_average"), ma_threshold))
    return Ordered(out.drop("_maz", "residual"), o.parts, o.keys, o.pos)


def detect_ema(
    o: Ordered,
    value: str = "value",
    alpha: float = EMA_ALPHA,
    threshold: float = EMA_THRESHOLD,
    score: str = "score",
    out: str = "is_anomaly",
    keep_ema: bool = False,
) -> Ordered:
    """``|x - ema| > threshold``, in value units."""
    e = windows.ema(o, value, alpha, out="_ema")
    df = e.frame.withColumn(score, F.abs(F.col(value) - F.col("_ema")))
    df = df.withColumn(out, flag(F.col(score), threshold))
    df = df.withColumnRenamed("_ema", "ema") if keep_ema else df.drop("_ema")
    return Ordered(df, o.parts, o.keys, o.pos)


def knn_score(v: Ordered, value: str = "value", k: int = KNN_K, score: str = "score") -> Ordered:
    """Mean distance from each value to its ``k`` nearest other values of the
    series, ignoring time.  Equal values are neighbours at distance 0; with
    fewer than ``k`` others all are used; one point scores NULL.

    On a value-ranked frame the ``k`` nearest values lie within ``k`` ranks on
    either side, so those ``2k`` values are enough and no pairs are formed.
    """
    if not isinstance(k, int) or k < 1:
        raise ValueError("k must be a positive integer")
    df = with_halo(v, k, k)
    names, by_rank, x = df.columns, part_window(v), F.col(value)
    near = {f"_d{i}": F.abs(F.lag(value, i).over(by_rank) - x) for i in range(-k, k + 1) if i}
    df = df.select("*", *[d.alias(name) for name, d in near.items()])
    none = F.lit(float("inf"))
    df = df.select(*names, F.sort_array(F.array(*[F.coalesce(F.col(d), none) for d in near])).alias("_d"))
    nearest = [F.col("_d")[i] for i in range(k)]
    total = reduce(add, [F.when(d < none, d).otherwise(0.0) for d in nearest], F.lit(0.0))
    df = df.withColumn(score, safe_div(total, reduce(add, [(d < none).cast("int") for d in nearest]))).drop("_d")
    df = df.where(~F.col(HALO)).drop(HALO)
    return Ordered(df, v.parts, v.keys, v.pos)


def detect_knn(
    v: Ordered,
    value: str = "value",
    k: int = KNN_K,
    threshold: float = KNN_THRESHOLD,
    score: str = "score",
    out: str = "is_anomaly",
) -> Ordered:
    """kNN score above an absolute distance."""
    s = knn_score(v, value, k, score)
    return Ordered(s.frame.withColumn(out, flag(F.col(score), threshold)), v.parts, v.keys, v.pos)


__all__ = [
    "series_stats",
    "detect_zscore",
    "by_value",
    "quartile_fences",
    "detect_iqr",
    "detect_moving_average",
    "detect_sliding_zscore",
    "detect_ema",
    "trailing_detectors",
    "knn_score",
    "detect_knn",
    "flag",
    "OFF",
]

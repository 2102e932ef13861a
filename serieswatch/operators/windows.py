"""Trailing, expanding and exponentially weighted windows over ordered series.

Every operator takes an :class:`~serieswatch.operators.ordering.Ordered` frame
and computes part by part with halo rows from the neighbouring parts, so the
result equals a single window over the whole series however it is cut.
All standard deviations are population ones, and every window includes the
current row.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieswatch.functions.columns import safe_div
from serieswatch.operators.ordering import HALO, OFF, PART, Ordered, part_window, with_halo


def _check_window(w: int) -> None:
    if not isinstance(w, int) or w < 1:
        raise ValueError(f"window must be a positive integer, got {w!r}")


def _home(df: DataFrame) -> DataFrame:
    return df.where(~F.col(HALO)).drop(HALO)


def _summary(xs: list[Column]) -> tuple[Column, Column, Column]:
    """How many of ``xs`` are not NULL, one of them, and the sum of their differences from it."""
    one = F.coalesce(*xs, F.lit(None))
    return (
        reduce(add, [x.isNotNull().cast("int") for x in xs]),
        one,
        reduce(add, [F.coalesce(x - one, F.lit(0.0)) for x in xs]),
    )


def _trailing_cols(df: DataFrame, o: Ordered, value: str, w: int, mean: str, std: str | None = None) -> DataFrame:
    """Add the mean, and the population deviation if it is named, of the last ``w`` values.

    Each row first sums up a run of about ``sqrt(w)`` values and then joins the results of
    the runs before it, so it reads about ``2 * sqrt(w)`` earlier rows instead of ``w``.
    Means and squared deviations are joined as by Chan, Golub and LeVeque (1983), which
    keeps the precision and gives exactly 0 for equal values.
    """
    names, by_part = df.columns, part_window(o)
    run = math.isqrt(w)
    runs = w // run
    # The first run, and the few oldest values that fill no run.
    spans = {"a": range(run), "b": range(runs * run, w)}
    lags = {f"_{s}{i}": F.lag(value, i).over(by_part) if i else F.col(value) for s, at in spans.items() for i in at}
    df = df.select("*", *[c.cast("double").alias(name) for name, c in lags.items()])
    groups = []
    for s, at in spans.items():
        if len(at):
            xs = [F.col(f"_{s}{i}") for i in at]
            n, one, rest = _summary(xs)
            df = df.withColumns({f"_{s}n": n, f"_{s}one": one, f"_{s}sum": rest})
            df = df.withColumn(f"_{s}m", F.col(f"_{s}one") + safe_div(F.col(f"_{s}sum"), F.col(f"_{s}n")))
            if std:
                squares = [F.coalesce((x - F.col(f"_{s}m")) * (x - F.col(f"_{s}m")), F.lit(0.0)) for x in xs]
                df = df.withColumn(f"_{s}q", reduce(add, squares))
            groups.append(s)
    parts = ["n", "m", "q"] if std else ["n", "m"]
    df = df.select(*names, *[f"_{s}{p}" for s in groups for p in parts])
    earlier = range(1, runs)
    df = df.select("*", *[F.lag(f"_a{p}", i * run).over(by_part).alias(f"_{i}{p}") for i in earlier for p in parts])
    groups += earlier
    count = reduce(add, [F.coalesce(F.col(f"_{g}n"), F.lit(0)) for g in groups])
    df = df.withColumns({"_n": count, "_one": F.coalesce(*[F.col(f"_{g}m") for g in groups], F.lit(None))})
    shift = reduce(add, [F.coalesce(F.col(f"_{g}n") * (F.col(f"_{g}m") - F.col("_one")), F.lit(0.0)) for g in groups])
    df = df.withColumn("_mean", F.col("_one") + safe_div(shift, F.col("_n")))
    out = [F.col("_mean").alias(mean)]
    if std:
        off = {g: F.col(f"_{g}m") - F.col("_mean") for g in groups}
        squares = [F.coalesce(F.col(f"_{g}q") + F.col(f"_{g}n") * off[g] * off[g], F.lit(0.0)) for g in groups]
        out.append(F.sqrt(safe_div(reduce(add, squares), F.col("_n"))).alias(std))
    return df.select(*names, *out)


def rolling_cols(df: DataFrame, o: Ordered, value: str = "value", w: int = 50) -> DataFrame:
    """Add ``mean`` and ``std`` of the last ``w`` values to a frame that
    carries at least ``w-1`` halo rows per part (see :func:`with_halo`)."""
    _check_window(w)
    full = F.col(o.pos) >= w - 1
    df = _trailing_cols(df, o, value, w, "mean", "std")
    return df.withColumns({c: F.when(full, F.col(c)) for c in ("mean", "std")})


def moving_average_cols(
    df: DataFrame, o: Ordered, value: str = "value", w: int = 50, std: str | None = None
) -> DataFrame:
    """Add ``ma`` and ``residual`` to a frame with at least ``w-1`` halo rows, and if it
    is named the deviation ``std`` of the same window."""
    _check_window(w)
    df = _trailing_cols(df, o, value, w, "ma", std)
    return df.withColumn("residual", F.col(value) - F.col("ma"))


def rolling_stats(o: Ordered, value: str = "value", w: int = 50) -> Ordered:
    """``mean`` and population ``std`` of the last ``w`` values, the point
    included; both NULL until the window is full (position < w-1)."""
    _check_window(w)
    df = rolling_cols(with_halo(o, w - 1), o, value, w)
    return Ordered(_home(df), o.parts, o.keys, o.pos)


def moving_average(o: Ordered, value: str = "value", w: int = 50) -> Ordered:
    """``ma``: mean of the last ``w`` values (all so far during warm-up), and
    ``residual = value - ma``."""
    _check_window(w)
    df = moving_average_cols(with_halo(o, w - 1), o, value, w)
    return Ordered(_home(df), o.parts, o.keys, o.pos)


def expanding_zscore(
    o: Ordered, col: str = "residual", start: int = 49, out: str = "z"
) -> Ordered:
    """Signed z-score of ``col`` against all its values from position
    ``start`` through the current row; NULL before ``start`` and when the
    deviation is 0.

    Within a part this is a growing window (Welford updates inside Spark).
    Parts before it contribute their ``(n, mean, m2)`` through a running sum
    of sums shifted by the series mean, which keeps the variance exact to
    rounding (Chan, Golub and LeVeque 1983).  Whether the deviation is 0 is
    told by the smallest and largest value so far, which no rounding touches.
    """
    keys, pos = o.keys, o.pos
    masked = F.when(F.col(pos) >= start, F.col(col))
    df = o.frame.withColumn("_x", masked)
    grow = part_window(o).rowsBetween(Window.unboundedPreceding, 0)
    df = df.select(
        "*",
        F.count("_x").over(grow).alias("_ln"),
        F.avg("_x").over(grow).alias("_lmean"),
        (F.var_pop("_x").over(grow) * F.count("_x").over(grow)).alias("_lm2"),
        F.min("_x").over(grow).alias("_llow"),
        F.max("_x").over(grow).alias("_lhigh"),
    )
    # Totals of every part, then prefix totals of the parts before each one.
    tot = df.groupBy(*keys, PART).agg(
        F.count("_x").alias("_pn"),
        F.avg("_x").alias("_pmean"),
        (F.var_pop("_x") * F.count("_x")).alias("_pm2"),
        F.min("_x").alias("_plow"),
        F.max("_x").alias("_phigh"),
    )
    series = Window.partitionBy(*keys)
    tot = tot.withColumn(
        "_c",
        F.coalesce(
            safe_div(F.sum(F.col("_pn") * F.col("_pmean")).over(series), F.sum("_pn").over(series)),
            F.lit(0.0),
        ),
    )
    d = F.coalesce(F.col("_pmean") - F.col("_c"), F.lit(0.0))
    tot = tot.select(
        *keys,
        PART,
        F.col("_c"),
        F.col("_pn").alias("_n1"),
        (F.col("_pn") * d).alias("_s1"),
        (F.coalesce(F.col("_pm2"), F.lit(0.0)) + F.col("_pn") * d * d).alias("_s2"),
        "_plow",
        "_phigh",
    )
    prior = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    pref = tot.select(
        *keys,
        PART,
        "_c",
        F.coalesce(F.sum("_n1").over(prior), F.lit(0)).alias("_qn"),
        F.coalesce(F.sum("_s1").over(prior), F.lit(0.0)).alias("_qs1"),
        F.coalesce(F.sum("_s2").over(prior), F.lit(0.0)).alias("_qs2"),
        F.min("_plow").over(prior).alias("_qlow"),
        F.max("_phigh").over(prior).alias("_qhigh"),
    ).where(F.col("_qn") > 0)
    df = df.join(pref, [*keys, PART], "left")
    qn = F.coalesce(F.col("_qn"), F.lit(0)).cast("double")
    qmean = F.col("_c") + safe_div(F.col("_qs1"), qn)
    qm2 = F.col("_qs2") - safe_div(F.col("_qs1") * F.col("_qs1"), qn)
    ln = F.col("_ln").cast("double")
    n = qn + ln
    delta = F.col("_lmean") - qmean
    comb_mean = F.when(qn == 0, F.col("_lmean")).when(ln == 0, qmean).otherwise(qmean + delta * ln / n)
    comb_m2 = (
        F.when(qn == 0, F.col("_lm2"))
        .when(ln == 0, qm2)
        .otherwise(qm2 + F.col("_lm2") + delta * delta * qn * ln / n)
    )
    std = F.sqrt(F.greatest(comb_m2, F.lit(0.0)) / n)
    varied = F.least("_llow", "_qlow") < F.greatest("_lhigh", "_qhigh")
    z = F.when((F.col(pos) >= start) & varied, safe_div(F.col(col) - comb_mean, std))
    df = df.withColumn(out, z).drop(
        "_x", "_ln", "_lmean", "_lm2", "_llow", "_lhigh", "_qn", "_qs1", "_qs2", "_qlow", "_qhigh", "_c"
    )
    return Ordered(df, o.parts, keys, pos)


def ema_horizon(alpha: float) -> int:
    """Rows after which a weight ``(1-alpha)^k`` is below 2^-56 of the newest."""
    if alpha >= 1.0:
        return 1
    return int(math.ceil(math.log(2.0**-56) / math.log(1.0 - alpha))) + 1


def ema_cols(
    df: DataFrame, o: Ordered, value: str = "value", alpha: float = 0.1, out: str = "ema"
) -> DataFrame:
    """Add the exponential moving average ``out`` to a frame that carries at
    least :func:`ema_horizon` halo rows per part.

    Rows are grouped in runs of ``K`` = horizon positions; inside a run the
    average is a scaled running sum, and the run before contributes its last
    average times ``(1-alpha)^(j+1)``.  History older than ``K`` rows weighs
    less than 2^-56 and is left out.  All of it is built-in window arithmetic.
    """
    if not (0.0 < alpha <= 1.0):
        raise ValueError(f"alpha must be in (0, 1], got {alpha!r}")
    if alpha == 1.0:
        return df.withColumn(out, F.col(value))
    t = F.col(o.pos)
    a = 1.0 - alpha
    k = ema_horizon(alpha)
    run = F.floor(t / k)
    j = t - run * k
    weight = F.when(t == 0, F.lit(1.0)).otherwise(F.lit(alpha))
    df = df.withColumn("_run", run).withColumn("_j", j)
    df = df.withColumn("_wx", F.col(value) * weight * F.pow(F.lit(a), -F.col("_j")))
    in_run = Window.partitionBy(*o.keys, PART, "_run").orderBy(o.pos).rowsBetween(
        Window.unboundedPreceding, 0
    )
    df = df.withColumn("_eloc", F.pow(F.lit(a), F.col("_j")) * F.sum("_wx").over(in_run))
    before = part_window(o).rowsBetween(Window.unboundedPreceding, -1)
    run_end = F.when(F.col("_j") == k - 1, F.col("_eloc"))
    df = df.withColumn("_prev", F.last(run_end, ignorenulls=True).over(before))
    carry = F.when(F.col("_run") > 0, F.coalesce(F.col("_prev"), F.lit(0.0))).otherwise(F.lit(0.0))
    df = df.withColumn(out, F.col("_eloc") + F.pow(F.lit(a), F.col("_j") + 1) * carry)
    return df.drop("_run", "_j", "_wx", "_eloc", "_prev")


def ema(o: Ordered, value: str = "value", alpha: float = 0.1, out: str = "ema") -> Ordered:
    """Exponential moving average with no bias correction:
    ``e[0] = x[0]``, ``e[t] = alpha*x[t] + (1-alpha)*e[t-1]``."""
    if not (0.0 < alpha <= 1.0):
        raise ValueError(f"alpha must be in (0, 1], got {alpha!r}")
    df = ema_cols(with_halo(o, ema_horizon(alpha)), o, value, alpha, out)
    return Ordered(_home(df), o.parts, o.keys, o.pos)


def recent(o: Ordered, n: int = 200) -> Ordered:
    """The ``n`` highest positions of each series (all when shorter)."""
    if n < 0:
        raise ValueError("n must be non-negative")
    whole = Window.partitionBy(*o.keys)
    total = o.parts.select(*o.keys, PART, F.sum("_cnt").over(whole).alias("_total"))
    df = o.frame.join(total, [*o.keys, PART]).where(F.col(o.pos) >= F.col("_total") - n).drop("_total")
    return Ordered(df, o.parts, o.keys, o.pos)


__all__ = [
    "rolling_cols",
    "moving_average_cols",
    "ema_cols",
    "rolling_stats",
    "moving_average",
    "expanding_zscore",
    "ema",
    "ema_horizon",
    "recent",
    "OFF",
]

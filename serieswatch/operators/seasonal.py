"""A seasonal (Holt-Winters style) model per series.

The model is one row per series: ``alpha, beta, gamma, period, next_t`` (the
points consumed), ``level``, ``trend``, ``seasonals`` (one factor per phase)
and ``status``.  It starts from the first two seasons::

    L = mean(x[0..P-1])
    B = sum over i < P of (x[i+P] - x[i]) / P^2
    S[i] = x[i] / L

and then, for every point in order with ``j = t mod P``::

    L' = alpha * x / S[j] + (1 - alpha) * (L + B)
    B' = beta * (L' - L) + (1 - beta) * B
    S[j] = gamma * x / L' + (1 - gamma) * S[j]

The season is updated as a ratio but *added* when predicting:
``fitted[t] = L + B + S[j]`` before the update at ``t`` (the value itself
during the first season), and the ``h``-step forecast is
``L + B*h + S[h mod P]``.  A series below two seasons is ``too_short``, a
first season averaging 0 is ``zero_level``, a division by zero or a
non-finite state is ``unstable``; such models have NULL state and never
flag.

The recurrence is sequential within a series.  Fits on a bounded training
prefix run as one pandas group per series; advancing a model through the
rest of a series streams the sorted rows of each partition through
``mapInPandas`` with the state carried between batches, so memory stays
``O(P)`` however long the series is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALPHA = BETA = GAMMA = 0.5
PERIOD = 100
RATIO_LIMIT = 1.68779

MODEL_COLS = [
    "series_id", "alpha", "beta", "gamma", "period", "next_t", "level", "trend", "seasonals", "status",
]
MODEL_SCHEMA = (
    "series_id BIGINT, alpha DOUBLE, beta DOUBLE, gamma DOUBLE, period INT, next_t BIGINT, "
    "level DOUBLE, trend DOUBLE, seasonals ARRAY<DOUBLE>, status STRING"
)
FITTED_SCHEMA = "series_id BIGINT, t BIGINT, value DOUBLE, fitted DOUBLE"


class Unstable(Exception):
    """A division by zero or a non-finite state."""


def _finite(*xs: float) -> bool:
    return all(math.isfinite(x) for x in xs)


def initial_state(x: list[float], period: int) -> tuple[str, float | None, float | None, list[float] | None]:
    """``(status, level, trend, seasonals)`` from the first two seasons."""
    if len(x) < 2 * period:
        return "too_short", None, None, None
    level = sum(x[:period]) / period
    if level == 0:
        return "zero_level", None, None, None
    trend = sum((x[i + period] - x[i]) / period**2 for i in range(period))
    seasonals = [v / level for v in x[:period]]
    if not _finite(level, trend, *seasonals):
        return "unstable", None, None, None
    return "ok", level, trend, seasonals


def update(state: list, x: float, t: int, alpha: float, beta: float, gamma: float) -> None:
    """Advance ``state = [level, trend, seasonals]`` by one point, in place."""
    level, trend, s = state
    j = t % len(s)
    if s[j] == 0:
        raise Unstable
    new_level = alpha * (x / s[j]) + (1 - alpha) * (level + trend)
    if new_level == 0:
        raise Unstable
    new_trend = beta * (new_level - level) + (1 - beta) * trend
    s[j] = gamma * (x / new_level) + (1 - gamma) * s[j]
    if not _finite(new_level, new_trend, s[j]):
        raise Unstable
    state[0], state[1] = new_level, new_trend


def fit_values(
    x: list[float], alpha: float, beta: float, gamma: float, period: int
) -> tuple[dict, list[float] | None]:
    """Fit on ``x`` from ``t = 0``: the model row (without ``series_id``) and
    the one-step fitted values (None unless the fit is ok)."""
    status, level, trend, seasonals = initial_state(x, period)
    model = dict(alpha=alpha, beta=beta, gamma=gamma, period=period, next_t=len(x),
                 level=None, trend=None, seasonals=None, status=status)
    if status != "ok":
        return model, None
    state = [level, trend, list(seasonals)]
    fitted = []
    try:
        for t, v in enumerate(x):
            j = t % period
            fitted.append(v if t < period else state[0] + state[1] + state[2][j])
            update(state, v, t, alpha, beta, gamma)
    except Unstable:
        model["status"] = "unstable"
        return model, None
    model.update(level=state[0], trend=state[1], seasonals=state[2])
    return model, fitted


def fit_models(
    train: DataFrame, alpha: float = ALPHA, beta: float = BETA, gamma: float = GAMMA,
    period: int = PERIOD, with_fitted: bool = False,
) -> DataFrame:
    """One model row per series of ``train`` (``series_id, t, value``, a bounded
    prefix), or with ``with_fitted`` the fitted values of the ok series."""
    if period < 1:
        raise ValueError("period must be positive")
    for w in (alpha, beta, gamma):
        if not 0.0 <= w <= 1.0:
            raise ValueError("weights must lie in [0, 1]")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("t")
        sid = int(pdf["series_id"].iloc[0])
        x = pdf["value"].astype(float).tolist()
        model, fitted = fit_values(x, alpha, beta, gamma, period)
        if with_fitted:
            if fitted is None:
                return pd.DataFrame(columns=["series_id", "t", "value", "fitted"])
            return pd.DataFrame({"series_id": sid, "t": pdf["t"].to_numpy(), "value": x, "fitted": fitted})
        return pd.DataFrame([{"series_id": sid, **model}])[MODEL_COLS]

    schema = FITTED_SCHEMA if with_fitted else MODEL_SCHEMA
    return train.select("series_id", "t", "value").groupBy("series_id").applyInPandas(run, schema)


def _advance_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stream sorted rows (a model row, then its series' later points) and
    emit each series' advanced model."""
    out: list[dict] = []
    cur: dict | None = None
    state: list | None = None

    def close() -> None:
        if cur is None:
            return
        if state is not None:
            cur.update(level=state[0], trend=state[1], seasonals=list(state[2]))
        out.append(dict(cur))

    for pdf in batches:
        for r in pdf.itertuples(index=False):
            if r.is_model:
                close()
                cur = {c: getattr(r, c) for c in MODEL_COLS}
                cur["seasonals"] = None if r.seasonals is None else list(r.seasonals)
                ok = cur["status"] == "ok"
                state = [cur["level"], cur["trend"], list(cur["seasonals"])] if ok else None
                continue
            if cur is None or r.series_id != cur["series_id"]:
                continue
            cur["next_t"] = max(int(cur["next_t"]), int(r.t) + 1)
            if state is None:
                continue
            try:
                update(state, float(r.value), int(r.t), cur["alpha"], cur["beta"], cur["gamma"])
            except Unstable:
                state = None
                cur.update(status="unstable", level=None, trend=None, seasonals=None)
        if len(out) >= 1024:
            yield pd.DataFrame(out, columns=MODEL_COLS)
            out = []
    close()
    if out:
        yield pd.DataFrame(out, columns=MODEL_COLS)


def advance_models(models: DataFrame, points: DataFrame) -> DataFrame:
    """Advance every model through its series' points at ``t >= next_t``.

    Rows are shuffled by ``series_id`` and sorted within partitions, so each
    partition meets a model row right before its points, in order.  Models
    without later points come back unchanged; ``next_t`` counts the points
    consumed.
    """
    m = models.select(*MODEL_COLS)
    later = points.select("series_id", "t", "value").join(
        m.select("series_id", F.col("next_t").alias("_from")), "series_id"
    ).where(F.col("t") >= F.col("_from")).drop("_from")
    empty_model = [F.lit(None).cast(c.dataType).alias(c.name) for c in m.schema.fields
                   if c.name != "series_id"]
    rows = m.withColumn("t", F.lit(-1).cast("long")).withColumn("value", F.lit(None).cast("double")) \
        .withColumn("is_model", F.lit(True)).unionByName(
            later.select("series_id", "t", "value", *empty_model, F.lit(False).alias("is_model"))
        )
    ordered = rows.repartition("series_id").sortWithinPartitions("series_id", "t")
    return ordered.mapInPandas(_advance_partition, MODEL_SCHEMA)


def forecast(models: DataFrame, steps: int = 100) -> DataFrame:
    """``series_id, h, forecast`` for ``h = 0 .. steps-1`` of every ok model:
    ``level + trend*h + seasonals[h mod P]``.  The models are unchanged."""
    if steps < 0:
        raise ValueError("steps must be non-negative")
    ok = models.where(F.col("status") == "ok")
    if steps == 0:
        return ok.select("series_id", F.lit(0).alias("h"), F.lit(0.0).alias("forecast")).limit(0)
    h = F.explode(F.sequence(F.lit(0), F.lit(steps - 1))).alias("h")
    ex = ok.select("series_id", "level", "trend", "seasonals", "period", h)
    season = F.element_at("seasonals", F.pmod(F.col("h"), F.col("period")) + 1)
    return ex.select("series_id", "h", (F.col("level") + F.col("trend") * F.col("h") + season).alias("forecast"))


def ratio_limit(models: DataFrame, ratio: float = RATIO_LIMIT) -> DataFrame:
    """``series_id, limit``: ``ratio`` times the first forecast
    ``level + seasonals[0]``; NULL for a model that is not ok."""
    first = F.col("level") + F.element_at("seasonals", 1)
    return models.select(
        "series_id", F.when(F.col("status") == "ok", F.lit(ratio) * first).alias("limit")
    )

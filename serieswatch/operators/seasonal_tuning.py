"""Chooses season length and smoothing weights of the seasonal model for each series.

All candidate models of many series advance together, one position at a time, as arrays
with a row per series and a column per candidate.  A partition is read once, in order;
a series longer than a block is advanced block by block and leaves only its state behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ALPHAS, BETAS, GAMMAS, PERIODS = (0.1, 0.5), (0.01, 0.5), (0.1, 0.5), (24, 100)
FIRST_SCORED = 200
SAME_ERROR = 1e-9
BLOCK_ROWS = 500_000
SETTINGS_SCHEMA = (
    "series_id BIGINT, alpha DOUBLE, beta DOUBLE, gamma DOUBLE, period INT, error DOUBLE, n_points BIGINT"
)


class Candidates:
    """The models of one season length, with every choice of weights, for some series."""

    def __init__(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, period: int):
        """Start from the first two seasons; a series below two seasons has no candidate."""
        self.period = period
        self.alpha, self.beta, self.gamma = np.array(list(product(ALPHAS, BETAS, GAMMAS))).T
        shape = (len(sizes), len(self.alpha))
        self.out = np.repeat((sizes < 2 * period)[:, None], shape[1], axis=1)
        long = np.flatnonzero(sizes >= 2 * period)
        two = np.ones((len(sizes), 2 * period))
        two[long] = values[starts[long][:, None] + np.arange(2 * period)]
        first, second = two[:, :period], two[:, period:]
        level = first.mean(axis=1)
        self.level = np.repeat(level[:, None], shape[1], axis=1)
        self.trend = np.repeat(((second - first).sum(axis=1) / period**2)[:, None], shape[1], axis=1)
        self.season = np.repeat((first / level[:, None]).T[:, :, None], shape[1], axis=2)
        self.sign = np.sign(self.level)
        self.out |= (self.sign == 0) | ~np.isfinite(self.level) | ~(self.season > 0).all(axis=0)
        self.error = np.zeros(shape)

    def advance(self, x: np.ndarray, t: int) -> None:
        """Take in the values at position ``t`` of the first ``len(x)`` series."""
        n = len(x)
        level, expected, season = self.level[:n], self.level[:n] + self.trend[:n], self.season[t % self.period, :n]
        if t >= FIRST_SCORED:
            self.error[:n] += np.abs(x - expected - season)
        new = self.alpha * (x / season) + (1 - self.alpha) * expected
        self.trend[:n] = self.beta * (new - level) + (1 - self.beta) * self.trend[:n]
        season = self.gamma * (x / new) + (1 - self.gamma) * season
        self.season[t % self.period, :n] = season
        self.level[:n] = new
        # Also false where the level is 0 or no number.
        self.out[:n] |= ~((new * self.sign[:n] > 0) & np.isfinite(new) & (season > 0))


class Tuning:
    """All candidates of some series, ordered from long to short."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.ids, self.n, self.done = ids[self.order], np.zeros(len(ids), np.int64), 0
        with np.errstate(all="ignore"):
            self.models = [Candidates(values, starts[self.order], sizes[self.order], p) for p in PERIODS]
        self.advance(values, starts, sizes)

    def advance(self, values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Take in the next ``sizes`` values of the series."""
        starts, sizes = starts[self.order], sizes[self.order]
        active = np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")
        with np.errstate(all="ignore"):
            for t, n in enumerate(active.tolist()):
                x = values[starts[:n] + t][:, None]
                for models in self.models:
                    models.advance(x, self.done + t)
        self.n += sizes
        self.done += len(active)

    def best(self) -> pd.DataFrame:
        """A row per series with the settings of least error; on ties the smallest settings."""
        names = ["alpha", "beta", "gamma", "period"]
        settings = pd.DataFrame([(*w, p) for p in PERIODS for w in product(ALPHAS, BETAS, GAMMAS)], columns=names)
        rank = settings.sort_values(names).index.to_numpy()
        points = np.maximum(self.n - FIRST_SCORED, 0)
        out = np.concatenate([m.out for m in self.models], axis=1)[:, rank]
        error = np.concatenate([m.error for m in self.models], axis=1)[:, rank] / np.maximum(points, 1)[:, None]
        error = np.where(out | ~np.isfinite(error) | (points == 0)[:, None], np.inf, error)
        least = error.min(axis=1)
        choice = (error <= least[:, None] * (1 + SAME_ERROR)).argmax(axis=1)
        found = settings.iloc[rank[choice]].reset_index(drop=True)
        found["error"] = error[np.arange(len(choice)), choice]
        found = found.astype({"period": "Int32"})
        found.loc[np.isinf(least)] = np.nan
        return pd.concat([pd.Series(self.ids, name="series_id"), found, pd.Series(points, name="n_points")], axis=1)


def _tune_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Tune the series of a partition that is sorted by series and position."""
    ids, values = np.zeros(0, np.int64), np.zeros(0)
    long: Tuning | None = None

    def tuned(upto: int) -> Iterator[pd.DataFrame]:
        """Results of the whole series among the first ``upto`` rows held."""
        nonlocal long
        own, starts, sizes = np.unique(ids[:upto], return_index=True, return_counts=True)
        if long is not None and len(own):
            if own[0] == long.ids[0]:
                long.advance(values, starts[:1], sizes[:1])
                own, starts, sizes = own[1:], starts[1:], sizes[1:]
            yield long.best()
            long = None
        if len(own):
            yield Tuning(own, values, starts, sizes).best()

    for batch in batches:
        ids = np.concatenate([ids, batch["series_id"].to_numpy(np.int64)])
        values = np.concatenate([values, batch["value"].to_numpy(float)])
        if len(ids) < BLOCK_ROWS:
            continue
        last = int(np.searchsorted(ids, ids[-1]))
        if last:
            yield from tuned(last)
            ids, values = ids[last:], values[last:]
        if len(ids) >= BLOCK_ROWS:
            whole = np.zeros(1, np.int64), np.array([len(ids)])
            if long is not None and long.ids[0] == ids[0]:
                long.advance(values, *whole)
            else:
                if long is not None:
                    yield long.best()
                long = Tuning(ids[:1], values, *whole)
            ids, values = ids[:0], values[:0]
    yield from tuned(len(ids))
    if long is not None:
        yield long.best()


def tune_settings(points: DataFrame) -> DataFrame:
    """The settings of least mean one-step forecast error for every series of ``points(series_id, t, value)``.

    The error is taken from position ``FIRST_SCORED`` on, where ``n_points`` counts the
    points.  A candidate is out if its level is ever 0, not finite or changes sign, or if
    a seasonal factor is ever not positive.  Settings and error are NULL for a series
    without a candidate or without such points.
    """
    ordered = points.select("series_id", "t", "value").repartition("series_id").sortWithinPartitions("series_id", "t")
    return ordered.select("series_id", "value").mapInPandas(_tune_partition, SETTINGS_SCHEMA)

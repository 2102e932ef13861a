"""A vote of detectors whose weights are learned from annotated labels.

What ``k`` detectors say of a point is one of ``2**k`` patterns of flags, so the labelled
points of any number of series come down to a table of counts per pattern.  A logistic
model of the single flags is fitted to that table.  It says what to expect of a pattern,
and the pattern's own labels correct it the more, the more there are.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The expectation for a pattern weighs as much as so many labelled points.
EXPECTED_POINTS = 2.0
# Holds back the weight of flags that few labels speak of.
PENALTY = 1.0


def pattern(flags: list[Column]) -> Column:
    """The flags as the bits of a number, the first one lowest."""
    return reduce(lambda a, b: a + b, [F.coalesce(f, F.lit(False)).cast("int") * (1 << i) for i, f in enumerate(flags)])


def pattern_counts(points: DataFrame, keys: list[str]) -> DataFrame:
    """``n`` and ``n_anomalous`` labelled points per key and ``pattern``; ``label`` 1 is an anomaly."""
    return points.groupBy(*keys, "pattern").agg(F.count("*").alias("n"), F.count_if(F.col("label") == 1).alias("n_anomalous"))


def _expected(flags: np.ndarray, n: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """Probabilities from a logistic model of single flags, fitted by Newton's method."""
    x = np.column_stack([np.ones(len(flags)), flags])
    weight = np.zeros(x.shape[1])
    penalty = np.full(len(weight), PENALTY)
    penalty[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        gradient = x.T @ (positive - n * p) - penalty * weight
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9), gradient)
        weight += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-10:
            break
    return 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))


def fit_patterns(counts: pd.DataFrame, detectors: int) -> pd.DataFrame:
    """``pattern, n, n_anomalous, probability`` for every pattern of the flags.

    ``counts`` has ``pattern, n, n_anomalous`` of the training points.  If they hold one
    class only, every probability is missing.
    """
    known = counts.set_index("pattern").reindex(range(1 << detectors), fill_value=0)
    n, positive = known["n"].to_numpy(float), known["n_anomalous"].to_numpy(float)
    model = known.reset_index()[["pattern", "n", "n_anomalous"]]
    if positive.sum() in (0, n.sum()):
        return model.assign(probability=np.nan)
    flags = np.arange(1 << detectors)[:, None] >> np.arange(detectors) & 1
    expected = _expected(flags.astype(float), n, positive)
    return model.assign(probability=(positive + EXPECTED_POINTS * expected) / (n + EXPECTED_POINTS))


def probability_of(model: pd.DataFrame) -> Column:
    """The probability of a point's ``pattern``, NULL for a model without any."""
    values = [None if np.isnan(p) else float(p) for p in model.sort_values("pattern")["probability"]]
    return F.element_at(F.array(*[F.lit(v).cast("double") for v in values]), F.col("pattern") + 1)


def score_report(counts: pd.DataFrame, score: pd.Series, flagged: pd.Series) -> dict[str, float | None]:
    """ROC AUC of a score per pattern and precision, recall and F1 of its flags, from ``n, n_anomalous``.

    Undefined precision, recall or F1 is 0; the AUC is missing if there is one class only.
    """
    positive = counts["n_anomalous"]
    negative = counts["n"] - positive
    by_score = pd.DataFrame({"score": score, "p": positive, "n": negative}).groupby("score")[["p", "n"]].sum()
    pairs = float(by_score["p"].sum()) * float(by_score["n"].sum())
    wins = (by_score["p"] * (by_score["n"].cumsum() - by_score["n"] / 2)).sum()
    tp, fp, fn = positive[flagged].sum(), negative[flagged].sum(), positive[~flagged].sum()
    share = lambda a, b: float(a / b) if b else 0.0
    return {
        "roc_auc": float(wins / pairs) if pairs else None,
        "precision": share(tp, tp + fp),
        "recall": share(tp, tp + fn),
        "f1": share(2 * tp, 2 * tp + fp + fn),
    }

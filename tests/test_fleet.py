"""Jobs over many series against plain loops: drift, disturbed sites, learned votes, tuned settings."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from serieswatch.operators import drift, learned_vote, seasonal, seasonal_tuning
from serieswatch.plans import fleet
from serieswatch.plans.detection import majority_vote_job


def frame(spark, series: dict[int, list[float]]):
    start = datetime(2026, 3, 2)
    rows = [(sid, t, start + timedelta(minutes=t), float(v)) for sid, values in series.items() for t, v in enumerate(values)]
    return spark.createDataFrame(rows, "series_id BIGINT, t BIGINT, ts TIMESTAMP, value DOUBLE")


def test_drift_equals_a_plain_loop(spark, monkeypatch):
    rng = np.random.default_rng(0)
    series = {
        1: [*rng.integers(0, 5, 40), *rng.integers(1, 6, 95)],
        2: [0.0, -0.0] * 20 + [-0.0] * 20,
        3: [1.0] * 20 + [2.0] * 21,
        4: list(range(20)),
    }
    monkeypatch.setattr(drift, "BLOCKS_PER_COPY", 2)
    found = {(r.series_id, r.block): r for r in drift.distance_from_training(frame(spark, series), 20).collect()}
    expected = {}
    for sid, values in series.items():
        for block in range(1, -(-len(values) // 20)):
            own, trained = values[20 * block : 20 * block + 20], values[:20]
            share = lambda sample, v: sum(x <= v for x in sample) / len(sample)
            expected[sid, block] = max(abs(share(own, v) - share(trained, v)) for v in own + trained)
    assert {key: r.distance for key, r in found.items()} == pytest.approx(expected)
    assert found[2, 1].distance == 0 and found[3, 2].distance == 1 and found[3, 2].n_points == 1


def test_disturbed_hours_equal_a_plain_loop(spark):
    rng = np.random.default_rng(3)
    rows = [("a", 2 * i + (i > 70), 100, int(rng.integers(0, 6) + 30 * (i % 33 == 32)), 1) for i in range(120)]
    # The second site has the same share in every hour but one, and the third has too few hours.
    rows += [("b", i, 10, 3 if i == 60 else 1, 1) for i in range(70)] + [("c", i, 10, 9 * (i == 48), 1) for i in range(49)]
    hours = spark.createDataFrame(rows, "site STRING, hour BIGINT, n_points BIGINT, n_flagged BIGINT, n_series_flagged BIGINT")
    found = {(r.site, r.hour): r.score for r in fleet.unusual_hours(hours, 50, 2.6879).collect()}
    expected = {}
    for site in "abc":
        own = [(hour, flagged / n) for name, hour, n, flagged, _ in rows if name == site]
        for i in range(49, len(own)):
            last = [share for _, share in own[i - 49 : i + 1]]
            std = np.std(last) if len(set(last)) > 1 else 1e-6
            if (score := (own[i][1] - np.mean(last)) / std) > 2.6879:
                expected[site, datetime(1970, 1, 1) + timedelta(hours=own[i][0])] = score
    assert found == pytest.approx(expected) and {site for site, _ in found} == {"a", "b"}


def test_learned_probabilities_follow_the_labels():
    counts = pd.DataFrame([(0, 1000, 5), (1, 100, 90), (2, 50, 2), (4, 4, 4)], columns=["pattern", "n", "n_anomalous"])
    model = learned_vote.fit_patterns(counts, 3).set_index("pattern")["probability"]
    assert model[0] < 0.01 and 0.85 < model[1] < 0.92 and model[2] < 0.1
    # Patterns that no label speaks of are judged by their flags.
    assert model[3] > model[2] and model[5] > 0.9 and len(model) == 8
    for n in ([], counts.assign(n_anomalous=0), counts.assign(n_anomalous=counts["n"])):
        one_class = learned_vote.fit_patterns(pd.DataFrame(n, columns=counts.columns), 3)
        assert one_class["probability"].isna().all()


@pytest.fixture
def relabelled(spark, sf01, tmp_path):
    """The tables of a folder with other labels: a function from a condition on ``t`` to the new folder."""

    def make(name: str, label) -> str:
        folder = tmp_path / name
        folder.mkdir()
        for file in os.listdir(sf01):
            if file != "reading_labels.parquet":
                os.symlink(os.path.join(sf01, file), folder / file)
        points = fleet.load_valid(spark, sf01).frame.select("series_id", "ts", "t")
        points = points.groupBy("series_id", "ts").agg(F.min("t").alias("t"))
        labels = spark.read.parquet(f"{sf01}/reading_labels.parquet").join(points, ["series_id", "ts"])
        labels.withColumn("label", label.cast("int")).drop("t").write.parquet(str(folder / "reading_labels.parquet"))
        return str(folder)

    return make


def test_learned_ensemble(spark, sf01, tmp_path, relabelled):
    out = str(tmp_path / "out")
    rows = fleet.learned_ensemble(spark, sf01, out).collect()
    metrics = {r.combination: r for r in spark.read.parquet(f"{out}/metrics").collect()}
    assert metrics["learned"].roc_auc >= metrics["majority"].roc_auc
    assert metrics["learned"].f1 >= metrics["majority"].f1 - 0.05
    assert spark.read.parquet(f"{out}/model").count() == 64
    assert len(rows) == majority_vote_job(spark, sf01).where("t >= 400").count()
    assert all(0 <= r.probability <= 1 and r.is_anomaly == (r.probability > 0.5) for r in rows)
    # Labels of later points never change a row; without a class among the earlier ones nothing is flagged.
    later = relabelled("later", F.when(F.col("t") >= 401, 1 - F.col("label")).otherwise(F.col("label")))
    assert sorted(fleet.learned_ensemble(spark, later).collect()) == sorted(rows)
    none = fleet.learned_ensemble(spark, relabelled("none", F.when(F.col("t") >= 401, F.col("label")).otherwise(0)))
    assert none.where("probability IS NOT NULL OR is_anomaly").count() == 0


def plainly_tuned(x: list[float]) -> tuple:
    """The best of 16 single fits."""
    found = []
    for a, b, g, period in product((0.1, 0.5), (0.01, 0.5), (0.1, 0.5), (24, 100)):
        status, level, trend, factors = seasonal.initial_state(x, period)
        if status != "ok" or min(factors) <= 0:
            continue
        state, errors = [level, trend, list(factors)], []
        try:
            for t, v in enumerate(x):
                if t >= 200:
                    errors.append(abs(v - (state[0] + state[1] + state[2][t % period])))
                seasonal.update(state, v, t, a, b, g)
                if state[0] * level <= 0 or not state[2][t % period] > 0:
                    raise seasonal.Unstable
        except seasonal.Unstable:
            continue
        if errors:
            found.append((sum(errors) / len(errors), a, b, g, period))
    if not found:
        return None, None, None, None, None, max(0, len(x) - 200)
    least = min(found)[0]
    best = min(row[1:] + row[:1] for row in found if row[0] <= least * (1 + 1e-9))
    return *best, len(x) - 200


@pytest.mark.parametrize("block_rows", [300, 500_000])
def test_tuned_settings_equal_single_fits(spark, monkeypatch, block_rows):
    rng = np.random.default_rng(5)
    wave = lambda n, period, noise: [50 + 10 * math.sin(2 * math.pi * t / period) + noise * rng.normal() for t in range(n)]
    series = {
        1: wave(700, 24, 0.5), 2: wave(950, 100, 0.5), 3: wave(199, 24, 1), 4: wave(201, 24, 1), 5: wave(230, 100, 3),
        # Equal errors, values of 0, a change of sign, too few points and a sudden jump.
        6: [5.0] * 400, 7: [0.0] * 300, 8: [*wave(300, 24, 1), *([-40.0] * 200)], 9: [3.0], 10: [*wave(250, 24, 1), 1e300, 1e-300, 7.0],
    }
    monkeypatch.setattr(seasonal_tuning, "BLOCK_ROWS", block_rows)
    ordered = frame(spark, series).orderBy("series_id", "t").select("series_id", "value").toPandas()
    batches = (ordered.iloc[i : i + 170] for i in range(0, len(ordered), 170))
    parts = pd.concat(seasonal_tuning._tune_partition(batches)).sort_values("series_id")
    whole = seasonal_tuning.tune_settings(frame(spark, series)).orderBy("series_id").collect()
    for row, part in zip(whole, parts.itertuples(index=False), strict=True):
        expected = plainly_tuned([float(v) for v in series[row.series_id]])
        for found in (row, part):
            same = [a == pytest.approx(b, rel=1e-6) if b is not None else pd.isna(a) for a, b in zip(found[1:], expected, strict=True)]
            assert all(same), (found, expected)
    assert seasonal_tuning.tune_settings(frame(spark, {1: [2.0]}).limit(0)).count() == 0

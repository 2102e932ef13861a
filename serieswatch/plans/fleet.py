"""Jobs that watch many series at once: disturbed sites, outdated models, learned votes."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieswatch.functions.columns import ratio_or_zero
from serieswatch.operators import detectors as D
from serieswatch.operators import learned_vote as L
from serieswatch.operators.drift import distance_from_training
from serieswatch.operators.labels import attach_labels
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS
from serieswatch.plans.common import load_labels, load_valid
from serieswatch.plans.detection import DETECTORS, all_detectors
from serieswatch.session import checkpoint, work_path
from serieswatch.sources.tables import read_table

N_TRAIN = 400
HOUR_MICROS = 3_600_000_000


def unusual_hours(hours: DataFrame, w: int, threshold: float) -> DataFrame:
    """The hours whose share of flagged points lies more than ``threshold`` deviations above
    the mean of the site's latest ``w`` hours, itself included.

    ``hours`` has one row per ``site`` and ``hour`` (hours since 1970) with ``n_points``,
    ``n_flagged`` and ``n_series_flagged``.  Hours without a row are skipped, not counted as 0.
    """
    hours = hours.withColumn("flagged_share", ratio_or_zero(F.col("n_flagged"), F.col("n_points")))
    order = Window.partitionBy("site").orderBy("hour")
    last = order.rowsBetween(1 - w, 0)
    std = F.stddev_pop("flagged_share").over(last)
    std = F.when(std == 0, F.lit(D.SLIDING_ZERO_STD)).otherwise(std)
    scored = hours.withColumn("score", (F.col("flagged_share") - F.avg("flagged_share").over(last)) / std)
    scored = scored.withColumn("place", F.row_number().over(order)).where((F.col("place") >= w) & (F.col("score") > threshold))
    return scored.select(
        "site", F.timestamp_micros(F.col("hour") * HOUR_MICROS).alias("hour"),
        "n_points", "n_flagged", "n_series_flagged", "flagged_share", "score",
    )


def site_disturbances(
    spark: SparkSession, data_dir: str, w: int = D.SLIDING_WINDOW, threshold: float = D.SLIDING_THRESHOLD,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Hours in which an unusually large share of a site's points is flagged.

    The share of each hour is compared with the site's latest ``w`` hours that have
    points.  Points are counted per series and hour before sites are looked up, and a site
    has a row per hour, however many series report to it.
    """
    points = D.detect_sliding_zscore(load_valid(spark, data_dir, block_rows)).frame.where(F.col("score").isNotNull())
    hour = F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS))
    own = points.groupBy("series_id", hour.alias("hour")).agg(F.count("*").alias("n"), F.count_if("is_anomaly").alias("flagged"))
    sites = read_table(spark, data_dir, "metric_series").select("series_id", "site")
    hours = own.join(sites, "series_id").groupBy("site", "hour").agg(
        F.sum("n").alias("n_points"), F.sum("flagged").alias("n_flagged"), F.count_if(F.col("flagged") > 0).alias("n_series_flagged")
    )
    return unusual_hours(hours, w, threshold)


def training_drift(spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Distance of every later block of 400 points from the 400 points that models are trained on."""
    return distance_from_training(load_valid(spark, data_dir, block_rows).frame, N_TRAIN)


def learned_ensemble(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Probability that a point is anomalous, learned from what six detectors said of labelled points.

    The labelled points of all series with ``t < 400`` train the model, and every later
    point is scored.  The model, and its quality on the labelled later points beside that
    of the equal vote, are written under ``out_dir`` as ``model`` and ``metrics``.
    """
    flags = L.pattern([F.col(f"flag_{d}") for d in DETECTORS])
    detected = all_detectors(load_valid(spark, data_dir, block_rows), block_rows=block_rows, keep=("ts",)).frame
    points = checkpoint(detected.select("series_id", "t", "ts", "value", flags.alias("pattern")))
    labelled = attach_labels(points, load_labels(spark, data_dir)).withColumn("later", F.col("t") >= N_TRAIN)
    # At most a row for each pattern and part.
    counts = L.pattern_counts(labelled, ["later"]).toPandas()
    model = L.fit_patterns(counts[~counts["later"]], len(DETECTORS))
    later = model[["pattern", "probability"]].merge(counts[counts["later"]], on="pattern")
    votes = later["pattern"].map(int.bit_count)
    equal = 2 * votes >= len(DETECTORS)
    metrics = pd.DataFrame([
        {"combination": "learned", **L.score_report(later, later["probability"], later["probability"] > 0.5)},
        {"combination": "majority", **L.score_report(later, equal, equal)},
    ])

    path = out_dir or work_path(spark, "learned_ensemble")
    saved = {
        "model": (model, "pattern INT, n BIGINT, n_anomalous BIGINT, probability DOUBLE"),
        "metrics": (metrics, "combination STRING, roc_auc DOUBLE, precision DOUBLE, recall DOUBLE, f1 DOUBLE"),
    }
    for name, (rows, schema) in saved.items():
        rows = [tuple(None if pd.isna(v) else v for v in row) for row in rows.itertuples(index=False)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/{name}")
    scored = points.where(F.col("t") >= N_TRAIN).withColumn("probability", L.probability_of(model))
    flag = F.coalesce(F.col("probability") > 0.5, F.lit(False))
    return scored.select("series_id", "t", "ts", "value", "probability", flag.alias("is_anomaly"))

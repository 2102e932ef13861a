"""Jobs for the seasonal and drift-adaptive detectors over the valid series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from serieswatch.operators import adaptive as A
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS
from serieswatch.plans.common import load_valid


def emvg_seasonal_moving_average(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Moving-average residuals (window 50) less the mean residual of the same
    phase over the previous four seasons of 100 points; flags above 3."""
    o = A.seasonal_moving_average(load_valid(spark, data_dir, block_rows))
    return o.frame.select("series_id", "t", "ts", "value", "residual", "seasonal", "score", "is_anomaly")


def drift_adaptive_detection(
    spark: SparkSession, data_dir: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Scores against an exponentially forgetting baseline (weight 0.05) with
    regime shifts against a slow one (weight 0.005)."""
    o = A.drift_adaptive(load_valid(spark, data_dir, block_rows))
    return o.frame.select("series_id", "t", "ts", "value", "baseline", "score", "is_anomaly", "regime_shift")

"""Unusual events: the sliding z-score applied to the shared ``events`` table.

Each ``event_type`` is one series (a NULL type is a series of its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieswatch.functions.columns import is_finite
from serieswatch.operators import detectors as D
from serieswatch.operators.ordering import DEFAULT_BLOCK_ROWS, materialize, number_rows
from serieswatch.sources.tables import read_table

EVENT_ORDER = ["ts", "event_id", "user_id", "value", "props"]


def unusual_events(
    spark: SparkSession,
    data_dir: str,
    w: int = D.SLIDING_WINDOW,
    threshold: float = D.SLIDING_THRESHOLD,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Events whose value lies more than ``threshold`` deviations from the mean
    of the last ``w`` events of the same type, the event itself included."""
    ev = read_table(spark, data_dir, "events").where(is_finite(F.col("value"))).dropDuplicates()
    ev = ev.withColumn("_knull", F.col("event_type").isNull()).withColumn(
        "_kval", F.coalesce(F.col("event_type"), F.lit(""))
    )
    o = materialize(number_rows(ev, ["_knull", "_kval"], EVENT_ORDER, "t", block_rows=block_rows))
    d = D.detect_sliding_zscore(o, w=w, threshold=threshold)
    return d.frame.where("is_anomaly").select("event_id", "event_type", "t", "ts", "value", "score")


UNUSUAL_EVENTS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value, props
  FROM events WHERE value IS NOT NULL AND isfinite(value)
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY event_type
                               ORDER BY ts NULLS FIRST, event_id NULLS FIRST, user_id NULLS FIRST,
                                        value NULLS FIRST, props NULLS FIRST) - 1 AS t
  FROM ev
),
sliding AS (
  SELECT *,
    CASE WHEN t >= 49 THEN avg(value) OVER w END AS mean,
    CASE WHEN t >= 49 THEN stddev_pop(value) OVER w END AS std
  FROM numbered
  WINDOW w AS (PARTITION BY event_type ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
scored AS (SELECT *, abs(value - mean) / CASE WHEN std = 0 THEN 1e-6 ELSE std END AS score FROM sliding)
SELECT event_id, event_type, t, ts, value, score FROM scored WHERE score > 2.6879
"""

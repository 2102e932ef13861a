"""Reference SQL for the jobs over many series, for DuckDB over the raw tables."""

from serieswatch.plans.detection_sql import SLIDING_ZSCORE_SCORES, VALID_SERIES

SITE_DISTURBANCES_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """,
hours AS (
  SELECT m.site, date_trunc('hour', f.ts) AS hour, count(*)::BIGINT AS n_points,
         count(*) FILTER (f.is_anomaly)::BIGINT AS n_flagged,
         count(DISTINCT f.series_id) FILTER (f.is_anomaly)::BIGINT AS n_series_flagged
  FROM sliding_flags f JOIN metric_series m USING (series_id)
  WHERE f.score IS NOT NULL GROUP BY ALL
),
compared AS (
  SELECT *, n_flagged / n_points AS flagged_share, row_number() OVER (PARTITION BY site ORDER BY hour) AS place,
         list(n_flagged / n_points) OVER (PARTITION BY site ORDER BY hour ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS shares
  FROM hours
),
scored AS (
  SELECT *, (flagged_share - list_avg(shares))
            / CASE WHEN list_min(shares) = list_max(shares) THEN 1e-6 ELSE list_stddev_pop(shares) END AS score
  FROM compared WHERE place >= 50
)
SELECT site, hour, n_points, n_flagged, n_series_flagged, flagged_share, score FROM scored WHERE score > 2.6879
"""

TRAINING_DRIFT_SQL = VALID_SERIES + """,
blocks AS (
  SELECT series_id, t // 400 AS block, count(*) AS n_points, min(ts) AS first_ts, max(ts) AS last_ts
  FROM numbered WHERE t >= 400 GROUP BY ALL
),
members AS (
  SELECT series_id, t // 400 AS block, value, 1 AS own, 0 AS trained FROM numbered WHERE t >= 400
  UNION ALL
  SELECT b.series_id, b.block, n.value, 0, 1 FROM blocks b JOIN numbered n ON n.series_id = b.series_id AND n.t < 400
),
shares AS (
  SELECT series_id, block,
         sum(own) OVER upto / sum(own) OVER whole AS own, sum(trained) OVER upto / sum(trained) OVER whole AS trained
  FROM members
  WINDOW upto AS (PARTITION BY series_id, block ORDER BY value), whole AS (PARTITION BY series_id, block)
)
SELECT b.series_id, b.block, b.n_points, b.first_ts, b.last_ts, max(abs(s.own - s.trained)) AS distance
FROM shares s JOIN blocks b USING (series_id, block) GROUP BY ALL
"""

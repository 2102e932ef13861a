"""Reference SQL for the detection jobs, for DuckDB over the raw tables.

Each constant is a self-contained statement over the tables registered as
views under their own names.  Tests run them and compare with the Spark jobs.
They state the definitions plainly: whole-series windows and recursion, with
no splitting of long series.
"""

VALID_SERIES = """
WITH valid AS (
  SELECT DISTINCT ON (r.reading_id) r.series_id, r.reading_id, r.ts, r.value, r.ingest_ts
  FROM readings r
  JOIN metric_series s ON s.series_id = r.series_id
  LEFT JOIN metric_kinds k ON k.metric = s.metric
  WHERE r.value IS NOT NULL AND isfinite(r.value)
    AND (k.valid_min IS NULL OR r.value >= k.valid_min)
    AND (k.valid_max IS NULL OR r.value <= k.valid_max)
),
numbered AS (
  SELECT series_id, reading_id, ts, value, ingest_ts,
         row_number() OVER (PARTITION BY series_id ORDER BY ts, reading_id) - 1 AS t
  FROM valid
)
"""

SLIDING_ZSCORE_SCORES = """,
sliding AS (
  SELECT *,
    CASE WHEN t >= 49 THEN avg(value) OVER w END AS mean,
    CASE WHEN t >= 49 THEN stddev_pop(value) OVER w END AS std
  FROM numbered
  WINDOW w AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
sliding_scored AS (
  SELECT *, abs(value - mean) / CASE WHEN std = 0 THEN 1e-6 ELSE std END AS score
  FROM sliding
),
sliding_flags AS (
  SELECT *, coalesce(score > 2.6879, false) AS is_anomaly FROM sliding_scored
)
"""

DETECT_SLIDING_ZSCORE_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """
SELECT series_id, t, ts, value, score, is_anomaly FROM sliding_flags
"""

FLAGGED_POINTS_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """
SELECT series_id, t, ts, value FROM sliding_flags WHERE is_anomaly
"""

ZSCORE_SCORES = """,
zs AS (
  SELECT n.*, abs(value - avg(value) OVER s) / nullif(stddev_pop(value) OVER s, 0) AS score
  FROM numbered n WINDOW s AS (PARTITION BY series_id)
),
zscore_flags AS (SELECT *, coalesce(score > 3, false) AS is_anomaly FROM zs)
"""

DETECT_ZSCORE_SQL = VALID_SERIES + ZSCORE_SCORES + """
SELECT series_id, t, ts, value, score, is_anomaly FROM zscore_flags
"""

SERIES_STATS_SQL = VALID_SERIES + """
SELECT series_id, count(*)::BIGINT AS n, avg(value) AS mean, stddev_pop(value) AS std
FROM numbered GROUP BY series_id
"""

IQR_FENCE_VALUES = """,
fences AS (
  SELECT series_id, count(*)::BIGINT AS n,
         quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
  FROM numbered GROUP BY series_id
),
fence_bounds AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM fences
),
iqr_flags AS (
  SELECT n.*, greatest(value - f.upper, f.lower - value) AS score,
         (value < f.lower OR value > f.upper) AS is_anomaly
  FROM numbered n JOIN fence_bounds f USING (series_id)
)
"""

IQR_FENCES_SQL = VALID_SERIES + IQR_FENCE_VALUES + """
SELECT series_id, n, q1, q3, iqr, lower, upper FROM fence_bounds
"""

DETECT_IQR_SQL = VALID_SERIES + IQR_FENCE_VALUES + """
SELECT series_id, t, ts, value, score, is_anomaly FROM iqr_flags
"""

MOVING_AVERAGE_VALUES = """,
ma AS (
  SELECT *, avg(value) OVER (PARTITION BY series_id ORDER BY t
                             ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS ma
  FROM numbered
),
resid AS (SELECT *, value - ma AS residual FROM ma),
expanding AS (
  SELECT *,
    CASE WHEN t >= 49 THEN
      (residual - avg(CASE WHEN t >= 49 THEN residual END) OVER e)
      / nullif(stddev_pop(CASE WHEN t >= 49 THEN residual END) OVER e, 0)
    END AS z
  FROM resid
  WINDOW e AS (PARTITION BY series_id ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ma_flags AS (
  SELECT *, CASE WHEN t >= 50 THEN abs(z) END AS score,
         coalesce(CASE WHEN t >= 50 THEN abs(z) END > 3, false) AS is_anomaly
  FROM expanding
)
"""

MOVING_AVERAGE_SQL = VALID_SERIES + MOVING_AVERAGE_VALUES + """
SELECT series_id, t, value, ma, residual FROM resid
"""

EXPANDING_ZSCORE_SQL = VALID_SERIES + MOVING_AVERAGE_VALUES + """
SELECT series_id, t, residual, z FROM expanding
"""

DETECT_MOVING_AVERAGE_SQL = VALID_SERIES + MOVING_AVERAGE_VALUES + """
SELECT series_id, t, ts, value, score, is_anomaly FROM ma_flags
"""

ROLLING_STATS_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """
SELECT series_id, t, value, mean, std FROM sliding
"""

EMA_VALUES = """,
ema_rec AS (
  SELECT series_id, t, value, value AS ema FROM numbered WHERE t = 0
  UNION ALL
  SELECT n.series_id, n.t, n.value, 0.1e0 * n.value + 0.9e0 * e.ema
  FROM numbered n JOIN ema_rec e ON n.series_id = e.series_id AND n.t = e.t + 1
),
ema_flags AS (
  SELECT n.series_id, n.t, n.ts, n.value, e.ema, abs(n.value - e.ema) AS score,
         abs(n.value - e.ema) > 40 AS is_anomaly
  FROM numbered n JOIN ema_rec e USING (series_id, t)
)
"""

EMA_SMOOTHING_SQL = "WITH RECURSIVE" + VALID_SERIES.replace("WITH", "", 1) + EMA_VALUES + """
SELECT series_id, t, value, ema FROM ema_flags
"""

DETECT_EMA_SQL = "WITH RECURSIVE" + VALID_SERIES.replace("WITH", "", 1) + EMA_VALUES + """
SELECT series_id, t, ts, value, score, is_anomaly FROM ema_flags
"""

KNN_VALUES = """,
pairs AS (
  SELECT a.series_id, a.t, abs(a.value - b.value) AS d,
         row_number() OVER (PARTITION BY a.series_id, a.t ORDER BY abs(a.value - b.value)) AS rk
  FROM numbered a JOIN numbered b ON a.series_id = b.series_id AND a.t <> b.t
),
knn AS (
  SELECT n.series_id, n.t, n.ts, n.value, k.score
  FROM numbered n LEFT JOIN (
    SELECT series_id, t, avg(d) AS score FROM pairs WHERE rk <= 5 GROUP BY series_id, t
  ) k USING (series_id, t)
)
"""

KNN_SCORE_SQL = VALID_SERIES + KNN_VALUES + """
SELECT series_id, t, value, score FROM knn
"""

DETECT_KNN_SQL = VALID_SERIES + KNN_VALUES + """
SELECT series_id, t, ts, value, score, coalesce(score > 1.5, false) AS is_anomaly FROM knn
"""

RECENT_WINDOW_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """
SELECT series_id, t, ts, value, is_anomaly,
       min(value) OVER s - 10 AS y_min, max(value) OVER s + 10 AS y_max
FROM sliding_flags
WINDOW s AS (PARTITION BY series_id)
QUALIFY t >= count(*) OVER s - 200
"""

UPSERT_ALERTS_SQL = VALID_SERIES + SLIDING_ZSCORE_SCORES + """
SELECT series_id, reading_id, t, ts, value, score FROM sliding_flags WHERE is_anomaly
"""

MAJORITY_VOTE_SQL = "WITH RECURSIVE" + VALID_SERIES.replace("WITH", "", 1) + ZSCORE_SCORES + \
    IQR_FENCE_VALUES + MOVING_AVERAGE_VALUES + SLIDING_ZSCORE_SCORES + EMA_VALUES + KNN_VALUES + """
, votes AS (
  SELECT n.series_id, n.t,
    (coalesce(z.is_anomaly, false)::INT + coalesce(i.is_anomaly, false)::INT
     + coalesce(m.is_anomaly, false)::INT + coalesce(k.score > 1.5, false)::INT
     + coalesce(e.is_anomaly, false)::INT + coalesce(s.is_anomaly, false)::INT) AS n_votes
  FROM numbered n
  JOIN zscore_flags z USING (series_id, t)
  JOIN iqr_flags i USING (series_id, t)
  JOIN ma_flags m USING (series_id, t)
  JOIN knn k USING (series_id, t)
  JOIN ema_flags e USING (series_id, t)
  JOIN sliding_flags s USING (series_id, t)
)
SELECT series_id, t, n_votes, 2 * n_votes >= 6 AS is_anomaly FROM votes
"""

ANOMALY_COUNTS_SQL = "WITH RECURSIVE" + VALID_SERIES.replace("WITH", "", 1) + ZSCORE_SCORES + \
    IQR_FENCE_VALUES + MOVING_AVERAGE_VALUES + SLIDING_ZSCORE_SCORES + EMA_VALUES + KNN_VALUES + """
, flags AS (
  SELECT n.series_id, 'zscore' AS detector, coalesce(z.is_anomaly, false) AS f
  FROM numbered n JOIN zscore_flags z USING (series_id, t)
  UNION ALL SELECT series_id, 'iqr', coalesce(is_anomaly, false) FROM iqr_flags
  UNION ALL SELECT series_id, 'moving_average', coalesce(is_anomaly, false) FROM ma_flags
  UNION ALL SELECT series_id, 'knn', coalesce(score > 1.5, false) FROM knn
  UNION ALL SELECT series_id, 'ema', coalesce(is_anomaly, false) FROM ema_flags
  UNION ALL SELECT series_id, 'sliding_zscore', coalesce(is_anomaly, false) FROM sliding_flags
)
SELECT series_id, detector, count(*)::BIGINT AS n_points, count(*) FILTER (WHERE f)::BIGINT AS n_flagged
FROM flags GROUP BY series_id, detector
"""

"""Reference SQL for the ingest jobs, for DuckDB over the raw tables."""

from serieswatch.plans.detection_sql import VALID_SERIES

NUMBER_SERIES_SQL = """
WITH finite AS (
  SELECT DISTINCT ON (reading_id) series_id, reading_id, ts, value
  FROM readings WHERE value IS NOT NULL AND isfinite(value)
)
SELECT series_id, row_number() OVER (PARTITION BY series_id ORDER BY ts, reading_id) - 1 AS t,
       reading_id, ts, value
FROM finite
"""

SPLIT_TRAINING_PREFIX_SQL = VALID_SERIES + """
SELECT series_id, t, ts, value, CASE WHEN t < 400 THEN 'train' ELSE 'score' END AS role
FROM numbered
"""

INGEST_READINGS_SQL = VALID_SERIES + """
SELECT series_id, t, reading_id, ts, value, ingest_ts FROM numbered
"""

QUARANTINE_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
classified AS (
  SELECT r.series_id, r.reading_id, r.ts,
    CASE WHEN s.series_id IS NULL THEN 'unregistered'
         WHEN r.value IS NULL THEN 'null'
         WHEN NOT isfinite(r.value) THEN 'not_finite'
         WHEN r.value < k.valid_min OR (k.valid_max IS NOT NULL AND r.value > k.valid_max) THEN 'out_of_range'
    END AS reason
  FROM r LEFT JOIN metric_series s ON s.series_id = r.series_id
  LEFT JOIN metric_kinds k ON k.metric = s.metric
)
SELECT series_id, reason, count(*)::BIGINT AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM classified WHERE reason IS NOT NULL GROUP BY series_id, reason
"""

QUARANTINE_TREND_SQL = """
WITH r AS (SELECT DISTINCT ON (reading_id) * FROM readings),
classified AS (
  SELECT r.collector, CAST(r.ingest_ts AT TIME ZONE 'UTC' AS DATE) AS day,
    s.series_id IS NULL OR r.value IS NULL OR NOT isfinite(r.value)
      OR coalesce(r.value < k.valid_min, false) OR coalesce(r.value > k.valid_max, false) AS failed
  FROM r LEFT JOIN metric_series s ON s.series_id = r.series_id
  LEFT JOIN metric_kinds k ON k.metric = s.metric
)
SELECT collector, day, count(*)::BIGINT AS n_readings, count(*) FILTER (failed)::BIGINT AS n_quarantined,
       count(*) FILTER (failed) / count(*) AS quarantined_share
FROM classified GROUP BY collector, day
"""

MATCH_WATCH_VALUES_SQL = VALID_SERIES + """
SELECT n.series_id, n.t, n.reading_id, n.ts, n.value FROM numbered n
WHERE EXISTS (SELECT 1 FROM watch_values w WHERE w.series_id = n.series_id AND w.value = n.value)
"""

LATE_READINGS_SQL = VALID_SERIES + """,
arrived AS (
  SELECT *,
    max(ts) OVER a AS max_ts,
    max(struct_pack(ts := ts, rid := reading_id)) OVER a AS max_key
  FROM numbered
  WINDOW a AS (PARTITION BY series_id ORDER BY ingest_ts, reading_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT series_id, reading_id, ts, ingest_ts,
       (epoch_us(max_ts) - epoch_us(ts))::BIGINT AS lag_us
FROM arrived
WHERE max_key > struct_pack(ts := ts, rid := reading_id)
"""

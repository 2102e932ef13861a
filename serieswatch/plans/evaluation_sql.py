"""Reference SQL for the evaluation jobs, for DuckDB over the raw tables."""

from serieswatch.plans.detection_sql import SLIDING_ZSCORE_SCORES, VALID_SERIES

LABELLED_SLIDING = VALID_SERIES + SLIDING_ZSCORE_SCORES + """,
labels AS (SELECT DISTINCT series_id, ts, label FROM reading_labels),
ev AS (
  SELECT f.series_id, f.t, f.score, f.is_anomaly, l.label
  FROM sliding_flags f JOIN labels l ON l.series_id = f.series_id AND l.ts = f.ts
),
counts AS (
  SELECT series_id,
    count(*) FILTER (WHERE is_anomaly AND label = 1)::BIGINT AS tp,
    count(*) FILTER (WHERE is_anomaly AND label <> 1)::BIGINT AS fp,
    count(*) FILTER (WHERE NOT is_anomaly AND label = 1)::BIGINT AS fn,
    count(*) FILTER (WHERE NOT is_anomaly AND label <> 1)::BIGINT AS tn
  FROM ev GROUP BY series_id
),
scored AS (SELECT * FROM ev WHERE score IS NOT NULL),
thresholds AS (
  SELECT s.series_id, s.score AS threshold,
    count(*) FILTER (WHERE e.score >= s.score AND e.label = 1)::DOUBLE AS tp,
    count(*) FILTER (WHERE e.score >= s.score AND e.label <> 1)::DOUBLE AS fp,
    count(*) FILTER (WHERE e.label = 1)::DOUBLE AS p,
    count(*) FILTER (WHERE e.label <> 1)::DOUBLE AS n
  FROM (SELECT DISTINCT series_id, score FROM scored) s
  JOIN scored e ON e.series_id = s.series_id
  GROUP BY s.series_id, s.score
)
"""

CONFUSION_COUNTS_SQL = LABELLED_SLIDING + "SELECT series_id, tp, fp, fn, tn FROM counts"

PRECISION_RECALL_F1_SQL = LABELLED_SLIDING + """
SELECT series_id,
  coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0) AS precision,
  coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0) AS recall,
  coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0) AS f1
FROM counts
"""

ROC_AUC_SQL = LABELLED_SLIDING + """,
pairs AS (
  SELECT p.series_id,
    sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS w
  FROM scored p JOIN scored q ON p.series_id = q.series_id AND p.label = 1 AND q.label <> 1
  GROUP BY p.series_id
),
classes AS (
  SELECT series_id, count(*) FILTER (WHERE label = 1)::BIGINT AS n_pos,
         count(*) FILTER (WHERE label <> 1)::BIGINT AS n_neg
  FROM scored GROUP BY series_id
)
SELECT c.series_id, c.n_pos, c.n_neg,
  CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN coalesce(p.w, 0) / (c.n_pos * c.n_neg)::DOUBLE END AS roc_auc
FROM classes c LEFT JOIN pairs p USING (series_id)
"""

PR_CURVE_SQL = LABELLED_SLIDING + """
SELECT series_id, threshold, coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(p, 0), 0) AS recall
FROM thresholds
UNION ALL
SELECT DISTINCT series_id, NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE FROM scored
"""

ROC_CURVE_SQL = LABELLED_SLIDING + """
SELECT series_id, threshold, fp / nullif(n, 0) AS fpr, tp / nullif(p, 0) AS tpr
FROM thresholds
UNION ALL
SELECT DISTINCT series_id, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM scored
"""

BEST_F1_THRESHOLD_SQL = LABELLED_SLIDING + """,
cand AS (
  SELECT series_id, threshold,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
    coalesce(tp / nullif(p, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + (p - tp), 0), 0) AS f1
  FROM thresholds
)
SELECT series_id, threshold, precision, recall, f1 FROM cand
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY f1 DESC, threshold DESC) = 1
"""

ALIGN_FLAGS_SQL = LABELLED_SLIDING + "SELECT series_id, t, is_anomaly, label FROM ev"

LABELS_TO_FLAGS_SQL = VALID_SERIES + """
SELECT n.series_id, n.t,
  coalesce(EXISTS (SELECT 1 FROM reading_labels l
                   WHERE l.series_id = n.series_id AND l.ts = n.ts AND l.label = 1), false) AS flag
FROM numbered n
WHERE n.series_id IN (SELECT series_id FROM reading_labels)
"""

KNOWN_ANOMALY_VALUES_SQL = VALID_SERIES + """
SELECT n.series_id, n.t, n.value
FROM numbered n
WHERE n.t >= 200 AND EXISTS (SELECT 1 FROM reading_labels l
                             WHERE l.series_id = n.series_id AND l.ts = n.ts AND l.label = 1)
"""

INJECT_SPIKES_SQL = VALID_SERIES + """,
draws AS (
  SELECT *,
    ('0x' || substr(md5('42:spike:' || series_id || ':' || t), 1, 13))::BIGINT / 4503599627370496.0 AS u_spike,
    ('0x' || substr(md5('42:factor:' || series_id || ':' || t), 1, 13))::BIGINT / 4503599627370496.0 AS u_factor
  FROM numbered
)
SELECT series_id, t, ts, value AS original_value,
  CASE WHEN u_spike > 0.95 THEN value * (2 + 3 * u_factor) ELSE value END AS value,
  CASE WHEN u_spike > 0.95 THEN 1 ELSE 0 END AS label
FROM draws
"""

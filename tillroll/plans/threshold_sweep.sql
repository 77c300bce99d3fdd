-- Sensitivity and specificity per cohort and threshold.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
th AS (SELECT DISTINCT t FROM (SELECT round(0.05 * range, 2) AS t FROM range(1, 20) UNION ALL SELECT 0.14 UNION ALL SELECT 0.33))
SELECT cohort, t::DOUBLE AS threshold,
  (count(*) FILTER (WHERE trips_lt_5 = 1 AND probability > t))::DOUBLE / nullif(count(*) FILTER (WHERE trips_lt_5 = 1), 0) AS sensitivity,
  (count(*) FILTER (WHERE trips_lt_5 = 0 AND probability <= t))::DOUBLE / nullif(count(*) FILTER (WHERE trips_lt_5 = 0), 0) AS specificity
FROM s CROSS JOIN th GROUP BY cohort, t

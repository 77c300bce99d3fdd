-- Rates per cohort at 0.14.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
c AS (SELECT cohort, count(*) FILTER (WHERE trips_lt_5 = 0 AND probability <= 0.14) AS tn,
        count(*) FILTER (WHERE trips_lt_5 = 0 AND probability > 0.14) AS fp,
        count(*) FILTER (WHERE trips_lt_5 = 1 AND probability <= 0.14) AS fn,
        count(*) FILTER (WHERE trips_lt_5 = 1 AND probability > 0.14) AS tp FROM s GROUP BY cohort)
SELECT cohort, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
       tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS precision
FROM c

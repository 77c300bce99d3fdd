-- AUC per cohort as the chance a label-1 row outscores a label-0 row (ties half).
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL)
SELECT a.cohort, avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
FROM s a JOIN s b ON a.cohort = b.cohort AND a.trips_lt_5 = 1 AND b.trips_lt_5 = 0
GROUP BY a.cohort

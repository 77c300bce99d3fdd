-- Log loss, AUC, mean probability and positive rate per cohort.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
auc AS (SELECT a.cohort, avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
        FROM s a JOIN s b ON a.cohort = b.cohort AND a.trips_lt_5 = 1 AND b.trips_lt_5 = 0 GROUP BY a.cohort),
g AS (SELECT cohort, count(*) AS n, count(*) FILTER (WHERE trips_lt_5 = 1) AS positives,
        avg(-(trips_lt_5 * ln(least(greatest(probability, 1e-15), 1 - 1e-15)) + (1 - trips_lt_5) * ln(1 - least(greatest(probability, 1e-15), 1 - 1e-15)))) AS log_loss,
        avg(probability) AS mean_probability FROM s GROUP BY cohort)
SELECT g.cohort, n, positives, log_loss, auc.auc, mean_probability, positives / n AS positive_rate
FROM g LEFT JOIN auc USING (cohort)

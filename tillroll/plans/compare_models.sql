-- Relative change of each quality metric from the baseline cohort to the current one.
WITH s AS (SELECT DISTINCT * FROM model_scores),
l AS (SELECT * FROM s WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
c AS (SELECT cohort, count(*) FILTER (WHERE trips_lt_5 = 0 AND probability <= 0.14) AS tn,
        count(*) FILTER (WHERE trips_lt_5 = 0 AND probability > 0.14) AS fp,
        count(*) FILTER (WHERE trips_lt_5 = 1 AND probability <= 0.14) AS fn,
        count(*) FILTER (WHERE trips_lt_5 = 1 AND probability > 0.14) AS tp FROM l GROUP BY cohort),
auc AS (SELECT a.cohort, avg(CASE WHEN a.probability > b.probability THEN 1.0 WHEN a.probability = b.probability THEN 0.5 ELSE 0.0 END) AS auc
        FROM l a JOIN l b ON a.cohort = b.cohort AND a.trips_lt_5 = 1 AND b.trips_lt_5 = 0 GROUP BY a.cohort),
r AS (SELECT cohort, sqrt(avg((spend_actual::DOUBLE - spend_predicted) ^ 2)) AS rmse, avg(abs(spend_actual::DOUBLE - spend_predicted)) AS mae,
        CASE WHEN var_pop(spend_actual::DOUBLE) > 0 THEN 1 - avg((spend_actual::DOUBLE - spend_predicted) ^ 2) / var_pop(spend_actual::DOUBLE) END AS r2
      FROM s WHERE spend_actual IS NOT NULL AND spend_predicted IS NOT NULL GROUP BY cohort),
m AS (SELECT c.cohort, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy, tp / nullif(tp + fn, 0) AS sensitivity,
        tn / nullif(tn + fp, 0) AS specificity, tp / nullif(tp + fp, 0) AS precision, auc.auc, r.rmse, r.mae, r.r2
      FROM c FULL JOIN auc USING (cohort) FULL JOIN r USING (cohort)),
u AS (UNPIVOT m ON accuracy, sensitivity, specificity, precision, auc, rmse, mae, r2 INTO NAME metric VALUE value),
w AS (SELECT metric, max(value) FILTER (WHERE cohort = 'baseline') AS baseline, max(value) FILTER (WHERE cohort = 'current') AS current
      FROM u GROUP BY metric)
SELECT metric, baseline, current, CASE WHEN baseline <> 0 THEN (current - baseline) / baseline END AS change FROM w

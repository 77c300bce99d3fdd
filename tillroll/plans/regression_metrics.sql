-- Error measures of logged spend predictions per cohort.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE spend_actual IS NOT NULL AND spend_predicted IS NOT NULL)
SELECT cohort, count(*) AS n, avg((spend_actual::DOUBLE - spend_predicted) ^ 2) AS mse,
  sqrt(avg((spend_actual::DOUBLE - spend_predicted) ^ 2)) AS rmse, avg(abs(spend_actual::DOUBLE - spend_predicted)) AS mae,
  CASE WHEN var_pop(spend_actual::DOUBLE) > 0 THEN 1 - avg((spend_actual::DOUBLE - spend_predicted) ^ 2) / var_pop(spend_actual::DOUBLE) END AS r2,
  CASE WHEN var_pop(spend_actual::DOUBLE) > 0 THEN 1 - var_pop(spend_actual::DOUBLE - spend_predicted) / var_pop(spend_actual::DOUBLE) END AS explained_variance
FROM s GROUP BY cohort

-- ROC points per cohort and distinct probability, plus +infinity.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
t AS (SELECT cohort, count(*) FILTER (WHERE trips_lt_5 = 1) AS P, count(*) FILTER (WHERE trips_lt_5 = 0) AS N FROM s GROUP BY cohort),
d AS (SELECT DISTINCT cohort, probability AS threshold FROM s)
SELECT d.cohort, d.threshold,
  CASE WHEN t.N > 0 THEN (SELECT count(*) FROM s WHERE s.cohort = d.cohort AND s.trips_lt_5 = 0 AND s.probability >= d.threshold) / t.N END AS fpr,
  CASE WHEN t.P > 0 THEN (SELECT count(*) FROM s WHERE s.cohort = d.cohort AND s.trips_lt_5 = 1 AND s.probability >= d.threshold) / t.P END AS tpr
FROM d JOIN t USING (cohort)
UNION ALL SELECT cohort, 'inf'::DOUBLE, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM t

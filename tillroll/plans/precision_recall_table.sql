-- Precision and recall per cohort when the most confident 5, 10, ..., 100 % of scores are taken.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE trips_lt_5 IS NOT NULL AND probability IS NOT NULL),
r AS (SELECT cohort, probability, row_number() OVER (PARTITION BY cohort ORDER BY probability DESC) AS rk,
             count(*) OVER (PARTITION BY cohort) AS n FROM s),
th AS (SELECT cohort, CAST(p.range AS INTEGER) AS top_pct, probability AS threshold
       FROM r JOIN range(5, 101, 5) p ON r.rk = (r.n * p.range + 99) // 100)
SELECT th.cohort, top_pct, threshold, count(*) FILTER (WHERE probability >= threshold) AS selected,
  count(*) FILTER (WHERE probability >= threshold AND trips_lt_5 = 1) AS tp,
  count(*) FILTER (WHERE probability >= threshold AND trips_lt_5 = 0) AS fp,
  tp::DOUBLE / selected AS precision, tp::DOUBLE / nullif(count(*) FILTER (WHERE trips_lt_5 = 1), 0) AS recall
FROM th JOIN s ON s.cohort = th.cohort GROUP BY th.cohort, top_pct, threshold

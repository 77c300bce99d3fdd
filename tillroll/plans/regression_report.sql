-- Spend errors per cohort overall, in the 5% tails and in the rest.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE spend_actual IS NOT NULL AND spend_predicted IS NOT NULL),
b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
x AS (SELECT s.cohort, s.spend_predicted - s.spend_actual::DOUBLE AS e, s.spend_actual::DOUBLE AS y,
             b.total_price::DOUBLE AS tp, b.total_nbr_of_items::DOUBLE AS ti
      FROM s LEFT JOIN b USING (basket_id)),
q AS (SELECT cohort, quantile_cont(e, 0.05) AS q05, quantile_cont(e, 0.95) AS q95 FROM x GROUP BY cohort),
g AS (SELECT x.*, 'all' AS grp FROM x
      UNION ALL SELECT x.*, 'under' FROM x JOIN q USING (cohort) WHERE e <= q05
      UNION ALL SELECT x.*, 'over' FROM x JOIN q USING (cohort) WHERE e >= q95
      UNION ALL SELECT x.*, 'majority' FROM x JOIN q USING (cohort) WHERE e > q05 AND e < q95)
SELECT cohort, grp, count(*) AS n, avg(e) AS mean_error, avg(abs(e)) AS mae,
       avg(CASE WHEN y <> 0 THEN abs(e) / abs(y) END) AS mape, avg(tp) AS mean_total_price, avg(ti) AS mean_items
FROM g GROUP BY ALL

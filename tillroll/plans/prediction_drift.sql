-- Drift of the logged spend prediction, and its correlation with basket features per cohort.
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE spend_predicted IS NOT NULL),
b AS (SELECT * FROM baskets QUALIFY row_number() OVER (PARTITION BY basket_id ORDER BY submitted_at DESC) = 1),
x AS (SELECT s.cohort, s.spend_predicted AS p, b.total_price::DOUBLE AS total_price,
             b.total_nbr_of_items::DOUBLE AS total_nbr_of_items FROM s LEFT JOIN b USING (basket_id)),
c AS (SELECT p AS value, count(*) FILTER (WHERE cohort = 'baseline') AS nb, count(*) FILTER (WHERE cohort = 'current') AS nc
      FROM x GROUP BY p),
f AS (SELECT value, sum(nb) OVER () AS n, sum(nc) OVER () AS m, sum(nb) OVER (ORDER BY value) AS cb,
             sum(nc) OVER (ORDER BY value) AS ccum, lead(value) OVER (ORDER BY value) AS nv FROM c),
d AS (SELECT max(abs(cb / n - ccum / m)) AS ks, sum(abs(cb / n - ccum / m) * coalesce(nv - value, 0)) AS w FROM f),
sd AS (SELECT stddev_pop(p) AS s FROM x WHERE cohort = 'baseline'),
r AS (SELECT cohort, 'total_price' AS feature,
             CASE WHEN stddev_pop(p) FILTER (WHERE total_price IS NOT NULL) > 0 AND stddev_pop(total_price) > 0
                  THEN covar_pop(p, total_price) / (stddev_pop(p) FILTER (WHERE total_price IS NOT NULL) * stddev_pop(total_price)) END AS r
      FROM x GROUP BY cohort
      UNION ALL
      SELECT cohort, 'total_nbr_of_items',
             CASE WHEN stddev_pop(p) FILTER (WHERE total_nbr_of_items IS NOT NULL) > 0 AND stddev_pop(total_nbr_of_items) > 0
                  THEN covar_pop(p, total_nbr_of_items) / (stddev_pop(p) FILTER (WHERE total_nbr_of_items IS NOT NULL) * stddev_pop(total_nbr_of_items)) END
      FROM x GROUP BY cohort)
SELECT r.cohort, r.feature, r.r, d.ks, d.w / greatest(coalesce(sd.s, 0), 0.001) AS wasserstein_norm FROM r, d, sd

-- KS statistic and (normalised) Wasserstein distance per numeric trip feature.
WITH {trips_common}, tfn AS (
  SELECT CASE WHEN receipt_date < DATE '2023-01-01' THEN 'b' ELSE 'c' END AS side,
         total_nbr_of_items::DOUBLE AS total_nbr_of_items, total_price::DOUBLE AS total_price,
         date_diff::DOUBLE AS date_diff, hour::DOUBLE AS hour, nbr_items_per_wk::DOUBLE AS nbr_items_per_wk,
         expenditure_per_wk::DOUBLE AS expenditure_per_wk, total_exp_wk_perc FROM trip_features),
u AS (SELECT * FROM tfn UNPIVOT (value FOR "column" IN (total_nbr_of_items, total_price, date_diff, hour,
        nbr_items_per_wk, expenditure_per_wk, total_exp_wk_perc))),
c AS (SELECT "column", value, count(*) FILTER (WHERE side = 'b') AS b, count(*) FILTER (WHERE side = 'c') AS cc
      FROM u GROUP BY ALL),
f AS (SELECT "column", value, sum(b) OVER (PARTITION BY "column") AS n, sum(cc) OVER (PARTITION BY "column") AS m,
             sum(b) OVER (PARTITION BY "column" ORDER BY value) AS cb, sum(cc) OVER (PARTITION BY "column" ORDER BY value) AS ccum,
             lead(value) OVER (PARTITION BY "column" ORDER BY value) AS nv FROM c),
sd AS (SELECT "column", stddev_pop(value) AS s FROM u WHERE side = 'b' GROUP BY ALL),
g AS (SELECT "column", max(n) AS n, max(m) AS m,
        max(abs(cb / nullif(n, 0) - ccum / nullif(m, 0))) AS ks,
        sum(abs(cb / nullif(n, 0) - ccum / nullif(m, 0)) * coalesce(nv - value, 0)) AS w FROM f GROUP BY ALL)
SELECT g."column", g.n::BIGINT AS n_baseline, g.m::BIGINT AS n_current,
       CASE WHEN n > 0 AND m > 0 THEN ks END AS ks, CASE WHEN n > 0 AND m > 0 THEN w END AS wasserstein,
       CASE WHEN n > 0 AND m > 0 THEN w / greatest(coalesce(sd.s, 0), 0.001) END AS wasserstein_norm
FROM g LEFT JOIN sd USING ("column")

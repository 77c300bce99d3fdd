-- A test per trip feature (by baseline size, type and number of values), drift flags and the dataset decision.
WITH {trips_common}, tf AS (
  SELECT CASE WHEN receipt_date < DATE '2023-01-01' THEN 'b' ELSE 'c' END AS side, * FROM trip_features),
nu AS (SELECT * FROM (SELECT side, total_nbr_of_items::DOUBLE AS total_nbr_of_items, total_price::DOUBLE AS total_price,
         date_diff::DOUBLE AS date_diff, hour::DOUBLE AS hour, nbr_items_per_wk::DOUBLE AS nbr_items_per_wk,
         expenditure_per_wk::DOUBLE AS expenditure_per_wk, total_exp_wk_perc FROM tf)
       UNPIVOT (value FOR "column" IN (total_nbr_of_items, total_price, date_diff, hour, nbr_items_per_wk,
                                       expenditure_per_wk, total_exp_wk_perc))),
nc AS (SELECT "column", value, count(*) FILTER (WHERE side = 'b') AS b, count(*) FILTER (WHERE side = 'c') AS c FROM nu GROUP BY ALL),
nf AS (SELECT "column", value, sum(b) OVER (PARTITION BY "column") AS n, sum(c) OVER (PARTITION BY "column") AS m,
              sum(b) OVER (PARTITION BY "column" ORDER BY value) AS cb, sum(c) OVER (PARTITION BY "column" ORDER BY value) AS cc,
              lead(value) OVER (PARTITION BY "column" ORDER BY value) AS nv FROM nc),
nsd AS (SELECT "column", stddev_pop(value) AS s FROM nu WHERE side = 'b' GROUP BY ALL),
nd AS (SELECT "column", max(abs(cb / n - cc / m)) AS ks,
              sum(abs(cb / n - cc / m) * coalesce(nv - value, 0)) / greatest(coalesce(max(nsd.s), 0), 0.001) AS wn
       FROM nf LEFT JOIN nsd USING ("column") GROUP BY ALL),
tu AS (SELECT side, "column", value FROM (
         SELECT side, 'venue' AS "column", venue AS value FROM tf
         UNION ALL SELECT side, 'payment_type', payment_type FROM tf
         UNION ALL SELECT side, 'card_source', card_source FROM tf
         UNION ALL SELECT side, 'week_day_name', week_day_name FROM tf
         UNION ALL SELECT side, 'part_of_day', part_of_day FROM tf
         UNION ALL SELECT side, "column", CAST(value AS VARCHAR) FROM nu) WHERE value IS NOT NULL),
tc AS (SELECT "column", value, count(*) FILTER (WHERE side = 'b') AS b, count(*) FILTER (WHERE side = 'c') AS c FROM tu GROUP BY ALL),
tx AS (SELECT *, sum(b) OVER (PARTITION BY "column") AS n, sum(c) OVER (PARTITION BY "column") AS m,
              row_number() OVER (PARTITION BY "column" ORDER BY value) AS rk FROM tc),
ty AS (SELECT *, b / n AS pa, c / m AS pb, (b + c) / (n + m) AS pool FROM tx),
cd AS (SELECT "column", max(n) AS n, max(m) AS m, count(*) FILTER (WHERE b > 0) AS bvals, count(*) AS vals,
         sum(CASE WHEN b > 0 THEN (c - m * b / n) ^ 2 / (m * b / n) END) AS chi, count(*) FILTER (WHERE b > 0) - 1 AS dof,
         CASE WHEN count(*) <= 2 THEN max(CASE WHEN rk = 1 THEN (pa - pb) / sqrt(pool * (1 - pool) * (1 / n + 1 / m)) END) END AS z,
         sqrt(greatest(0, sum((CASE WHEN pa > 0 THEN pa * ln(pa / ((pa + pb) / 2)) ELSE 0 END
                              + CASE WHEN pb > 0 THEN pb * ln(pb / ((pa + pb) / 2)) ELSE 0 END) / 2))) AS js
       FROM ty GROUP BY "column"),
t AS (SELECT cd."column", cd.*, nd.ks, nd.wn, nd."column" IS NOT NULL AS is_num,
        CASE WHEN cd.n <= 1000 AND nd."column" IS NOT NULL AND cd.bvals > 5 THEN 'ks'
             WHEN cd.n <= 1000 AND cd.bvals > 2 THEN 'chi_square'
             WHEN cd.n <= 1000 THEN 'z'
             WHEN nd."column" IS NOT NULL AND cd.bvals > 5 THEN 'wasserstein_norm'
             ELSE 'js_distance' END AS test
      FROM cd LEFT JOIN nd USING ("column")),
s AS (SELECT "column", test,
        CASE test WHEN 'ks' THEN ks WHEN 'chi_square' THEN chi WHEN 'z' THEN z WHEN 'wasserstein_norm' THEN wn ELSE js END AS statistic,
        CASE test WHEN 'ks' THEN 1.358 * sqrt((n + m) / (n * m))
                  WHEN 'chi_square' THEN dof * (1 - 2 / (9 * dof) + 1.6448536269514722 * sqrt(2 / (9 * dof))) ^ 3
                  WHEN 'z' THEN 1.96 ELSE 0.1 END AS threshold FROM t),
f AS (SELECT *, coalesce(CASE WHEN test IN ('ks', 'chi_square') THEN statistic > threshold
                              WHEN test = 'z' THEN abs(statistic) > threshold ELSE statistic >= threshold END, false) AS drifted FROM s)
SELECT "column", test, statistic, threshold, drifted, avg(drifted::DOUBLE) OVER () AS drift_share,
       avg(drifted::DOUBLE) OVER () >= 0.5 AS dataset_drift
FROM f

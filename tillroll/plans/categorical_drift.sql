-- Chi-square, z and Jensen-Shannon distance per categorical trip feature.
WITH {trips_common}, u AS (
  SELECT CASE WHEN receipt_date < DATE '2023-01-01' THEN 'b' ELSE 'c' END AS side, "column", value FROM (
    SELECT receipt_date, 'venue' AS "column", venue AS value FROM trip_features
    UNION ALL SELECT receipt_date, 'payment_type', payment_type FROM trip_features
    UNION ALL SELECT receipt_date, 'card_source', card_source FROM trip_features
    UNION ALL SELECT receipt_date, 'week_day_name', week_day_name FROM trip_features
    UNION ALL SELECT receipt_date, 'part_of_day', part_of_day FROM trip_features) WHERE value IS NOT NULL),
c AS (SELECT "column", value, count(*) FILTER (WHERE side = 'b') AS b, count(*) FILTER (WHERE side = 'c') AS c FROM u GROUP BY ALL),
x AS (SELECT *, sum(b) OVER (PARTITION BY "column") AS n, sum(c) OVER (PARTITION BY "column") AS m,
             row_number() OVER (PARTITION BY "column" ORDER BY value) AS rk FROM c),
y AS (SELECT *, b / n AS pa, c / m AS pb, (b + c) / (n + m) AS pool FROM x)
SELECT "column", max(n)::BIGINT AS n_baseline, max(m)::BIGINT AS n_current, count(*)::BIGINT AS "values",
  sum(CASE WHEN b > 0 THEN (c - m * b / n) ^ 2 / (m * b / n) END) AS chi_square,
  (count(*) FILTER (WHERE b > 0) - 1)::BIGINT AS dof,
  CASE WHEN count(*) <= 2 THEN max(CASE WHEN rk = 1 THEN (pa - pb) / sqrt(pool * (1 - pool) * (1 / n + 1 / m)) END) END AS z,
  sqrt(greatest(0, sum((CASE WHEN pa > 0 THEN pa * ln(pa / ((pa + pb) / 2)) ELSE 0 END
                       + CASE WHEN pb > 0 THEN pb * ln(pb / ((pa + pb) / 2)) ELSE 0 END) / 2))) AS js_distance
FROM y GROUP BY "column"

-- Infrequent values replaced by 'Rare' (venue at 5%, two category counts at 4.7%).
WITH {trips_common}, {wide_common},
u AS (SELECT receipt_id, 'venue' AS "column", venue AS value, 0.05 AS tol FROM wide
      UNION ALL SELECT receipt_id, 'house_and_kitchen', CAST(house_and_kitchen AS VARCHAR), 0.047 FROM wide
      UNION ALL SELECT receipt_id, 'seasoning_wk', CAST(seasoning_wk AS VARCHAR), 0.047 FROM wide),
c AS (SELECT "column", value, count(*) AS n, max(tol) AS tol FROM u WHERE value IS NOT NULL GROUP BY ALL),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY "column") AS share, count(*) OVER (PARTITION BY "column") AS k FROM c)
SELECT u.receipt_id, u."column", u.value,
  CASE WHEN u.value IS NULL THEN NULL WHEN s.k > 3 AND s.share < s.tol THEN 'Rare' ELSE u.value END AS grouped
FROM u LEFT JOIN s USING ("column", value)
